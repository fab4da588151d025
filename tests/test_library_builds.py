"""Tests for building, resuming and extending libraries."""

from pathlib import Path

import pytest

from cladewise.errors import InputError
from cladewise.functions.sequences import MinimizerScheme
from cladewise.operators import classify, genomes, index, membership
from cladewise.plans.library import (
    BuildSettings,
    build_libraries,
    load_missing_inputs,
    tag_genomes,
)
from cladewise.queries.study import SCHEME, Study
from cladewise.sources import library as library_source
from cladewise.sources.library import LibraryFolder
from cladewise.sources.tables import SCHEMAS
from cladewise.storage import OutputFolder, read_bucket_count, estimate_size_bytes
from tests.comparison import assert_same_table, get_executed_plan, rows_of
from tests.conftest import session_with_settings
from tests.files import modification_times, read_files


@pytest.fixture(scope="module")
def inputs(study) -> tuple:
    return study["genomes"], study.restore_fasta(), study.restore_taxonomy_dump()


def test_tagging_writes_one_file_per_genome_and_is_idempotent(spark, study, tmp_path):
    records = study["fasta_records"]
    required_genomes = genomes.select_required_genomes(
        study["library_builds"], study["genomes"]
    )
    first_result = rows_of(
        tag_genomes(records, records, required_genomes, str(tmp_path))
    )
    files = read_files(tmp_path / "genomes/files")
    assert files["tiny_tagged.fna"] == ">tiny.1 first|kraken:taxid|31\nACGTACGT\n"
    assert (
        files["wild_tagged.fna"].startswith(">w|")
        and "\n>wild.1" in files["wild_tagged.fna"]
    )
    counts = dict(rows_of(OutputFolder(spark, f"{tmp_path}/genomes").table("counts")))
    assert (counts["fowl_ref"], len(counts)) == (6, len(files))
    assert rows_of(OutputFolder(spark, f"{tmp_path}/errors").table(), "genome") == [
        ("absent",)
    ]

    mtimes_before = modification_times(tmp_path / "genomes")
    assert (
        rows_of(tag_genomes(records, records, required_genomes, str(tmp_path)))
        == first_result
    )
    assert modification_times(tmp_path / "genomes") == mtimes_before


def test_build_applies_config_changes_with_minimal_recomputation(
    spark, inputs, tmp_path
):
    def run_build(includes: list[str], output: str = "out", **settings):
        builds = [("birds", includes), ("broken", ["wild", "absent"])]
        builds = spark.createDataFrame(builds, SCHEMAS["library_builds"])
        folder = f"{tmp_path}/{output}"
        (build,) = build_libraries(builds, *inputs, folder, BuildSettings(**settings))
        return build

    def collect_outputs(build) -> tuple:
        return rows_of(build.folder.open().index), rows_of(
            build.folder.distribution(50)
        )

    def was_merged(build) -> bool:
        return Path(build.folder.indexes.current() / "changes").exists()

    wild_only_outputs = collect_outputs(run_build(["wild"]))
    assert [path.name for path in (tmp_path / "out/builds").iterdir()] == ["birds"]
    missing = load_missing_inputs(spark, f"{tmp_path}/out")
    assert rows_of(missing, "build_name", "genome", "status") == [
        ("broken", "absent", "no_fasta")
    ]

    assert {row.done_in for row in run_build(["wild"]).steps().collect()} == {1}

    extended_build = run_build(["wild", "late"])
    assert was_merged(extended_build)
    assert collect_outputs(extended_build) == collect_outputs(
        run_build(["late", "wild"], "fresh")
    )

    reduced_build = run_build(["wild"])
    assert (
        not was_merged(reduced_build)
        and collect_outputs(reduced_build) == wild_only_outputs
    )

    k25_build = run_build(
        ["wild"], scheme=MinimizerScheme(k=25), with_distribution=False
    )
    assert (
        k25_build.folder.open().scheme.k == 25
        and not k25_build.folder.has_distribution(50)
    )


def test_large_index_is_stored_with_bloom_filter(
    spark, sifting, cramped, awkward, tmp_path
):
    study = Study(sifting, awkward.folder)
    LibraryFolder(sifting, str(tmp_path)).publish_index(
        study.build_contigs(), study.tree, SCHEME
    )
    library = LibraryFolder(sifting, str(tmp_path)).open()
    assert all(str(tmp_path) in file for file in library.prefilter.table.inputFiles())
    assert (
        library.prefilter.sift(library.index, "minimizer").count()
        == library.index.count()
    )
    assert LibraryFolder(spark, str(tmp_path)).open().prefilter is None
    constrained_library = LibraryFolder(cramped, str(tmp_path)).open()
    assert constrained_library.is_large and constrained_library.prefilter is None


def test_incomplete_taxonomy_is_rejected(study, inputs, tmp_path):
    with pytest.raises(InputError, match="nodes.dmp is missing"):
        build_libraries(
            study["library_builds"], *inputs[:2], str(tmp_path), f"{tmp_path}/out"
        )


def test_merge_is_atomic_and_idempotent(spark, study, tmp_path, monkeypatch):
    contigs = study.build_contigs("extended")
    folder = LibraryFolder(spark, str(tmp_path))
    original_rows = rows_of(
        folder.publish_index(
            contigs.filter("genome = 'wild'"), study.tree, SCHEME
        ).index
    )
    new_contigs = contigs.filter("genome = 'late'")

    def fail_merge(*_):
        raise ConnectionError("a made-up stop in the middle of the merge")

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(index, "apply_changes", fail_merge)
        folder.extend_index(new_contigs, study.tree)
    assert rows_of(folder.open().index) == original_rows

    changes = folder.extend_index(new_contigs, study.tree)
    assert set(rows_of(changes, "action", "new_taxid")) == {
        ("insert", 22),
        ("update", 11),
    }
    assert folder.extend_index(new_contigs, study.tree).isEmpty()


def test_merge_avoids_shuffling_index_and_splits_full_buckets(
    spark, study, tmp_path, monkeypatch
):
    contigs = study.build_contigs("extended")
    folder, fresh_folder = (
        LibraryFolder(spark, f"{tmp_path}/{name}") for name in ("merged", "fresh")
    )
    old_index = folder.publish_index(
        contigs.filter("genome != 'late'"), study.tree, SCHEME
    ).index
    monkeypatch.setattr(
        library_source, "BUCKET_BYTES", estimate_size_bytes(old_index) // 10
    )
    changes = folder.extend_index(contigs.filter("genome = 'late'"), study.tree)

    plan = get_executed_plan(index.apply_changes(old_index, changes))
    assert plan.count("Exchange") == 1 and plan.index("Bucketed: true") < plan.index(
        "Exchange"
    )
    merged_index = folder.open().index
    n_buckets = read_bucket_count(spark, folder.indexes.current() / "table")
    assert len(merged_index.inputFiles()) == n_buckets > len(old_index.inputFiles())
    assert rows_of(merged_index) == rows_of(
        fresh_folder.publish_index(contigs, study.tree, SCHEME).index
    )


def test_sharded_bloom_filter_is_stored_and_preserves_hits(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(membership, "LEAST_BITS_PER_KEY", 16)
    monkeypatch.setattr(membership, "SHARDED_BITS_PER_KEY", 16)
    study = Study(
        session_with_settings(spark, {"spark.cladewise.broadcastLimit": "512"}),
        awkward.folder,
    )
    folder = LibraryFolder(study.spark, str(tmp_path))
    folder.publish_index(study.build_contigs(), study.tree, SCHEME)
    assert folder.open().stored_prefilter.n_shards > 1
    calls = classify.classify(study.reads, folder.open(), hit_lists=True)
    hit_lists = calls.select("record_id", "sample_id", "hit_list")
    assert_same_table(hit_lists.toArrow(), awkward.expected("hit_lists"))
