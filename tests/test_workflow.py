"""End-to-end tests of the workflow and batch job: outputs, reruns, restarts and failures."""

from functools import partial
from pathlib import Path

import pytest

from cladewise.errors import InputError
from cladewise.operators import abundance, notes
from cladewise.plans.batch import BatchSettings, classify_folder
from cladewise.queries.study import SCHEME
from cladewise.session import run_concurrently
from cladewise.sources.library import LibraryFolder
from cladewise.sources.status_log import (
    LOG_HEADER,
    append_notes,
    build_log_entries,
    read_status_log,
)
from cladewise.vocabulary import ESTIMATE_STAGE
from tests.comparison import rows_of
from tests.files import fastq_text, read_files, write_files


@pytest.fixture(scope="module")
def own_bases(awkward) -> dict[str, str]:
    """Map each genome to a 60-base sequence found in no other genome in the library."""
    query = (
        "-- uses: contigs\nSELECT genome, seq[401:460] FROM contigs WHERE length > 600"
    )
    return dict(awkward.rows(query))


@pytest.fixture
def raw(tmp_path, own_bases) -> Path:
    files = {
        "lane1/qc_S1.fq.gz": fastq_text(*[own_bases["fowl_ref"]] * 9),
        "lane2/qc_S1.fq.gz": fastq_text(own_bases["fowl_ref"], "ACGT"),
        "qc_NONE.fq.gz": fastq_text("AC" * 20),
    }
    return Path(write_files(tmp_path / "raw", files))


def test_batch_job_logs_outcomes_and_respects_continue_on_error(
    spark, library_folder, raw, tmp_path
):
    write_files(raw, {"lane1/torn.fq.gz": b"made-up bytes that are not gzip"})
    args = (spark, str(raw), library_folder.path, f"{tmp_path}/out")

    aborted_run = classify_folder(*args, BatchSettings(read_len=50))
    assert (aborted_run.processed, aborted_run.failed, aborted_run.exit_status) == (
        1,
        1,
        2,
    )
    rerun_df = notes.latest_status(
        read_status_log(spark, f"{tmp_path}/out/log")
    ).filter("needs_rerun")
    assert rows_of(rerun_df, "state") == [("failed",), ("unfinished",), ("unfinished",)]
    full_run = classify_folder(
        *args, BatchSettings(50, min_reads=5, continue_on_error=True)
    )
    assert (full_run.processed, full_run.failed) == (3, 1)
    assert rows_of(
        full_run.outcomes, "sample_id", "taxon_rank", "status", "taxonomy_id"
    ) == [
        ("lane1__qc_S1", "phylum", "OK", 10),
        ("lane1__qc_S1", "species", "OK", 13),
        ("lane1__torn", "-", "FAIL", 0),
        ("lane2__qc_S1", "phylum", "SKIP", 0),
        ("lane2__qc_S1", "species", "SKIP", 0),
        ("qc_NONE", "-", "SKIP", 0),
    ]
    output_files = read_files(tmp_path / "out/files/lane1__qc_S1")
    assert list(output_files) == [
        "calls.tsv",
        "phylum.tsv",
        "report.tsv",
        "species.tsv",
    ]

    log_text = "".join(read_files(tmp_path / "out/log").values())
    assert log_text.startswith(LOG_HEADER) and log_text.count(LOG_HEADER) == 1
    log_df = read_status_log(spark, f"{tmp_path}/out/log")
    assert log_df.filter("noted_at IS NULL").isEmpty()
    assert rows_of(notes.latest_status(log_df), "sample_id", "n_tries", "state") == [
        ("lane1__qc_S1", 2, "done"),
        ("lane1__torn", 2, "failed"),
        ("lane2__qc_S1", 2, "done"),
        ("qc_NONE", 2, "skipped"),
    ]


def test_estimation_failure_is_isolated_to_its_sample_and_rank(
    study, library_folder, raw, tmp_path
):
    other_library = LibraryFolder(study.spark, f"{tmp_path}/other")
    contigs = study.build_contigs("extended")
    other_library.publish_index(contigs.filter("taxid = 22"), study.named_tree, SCHEME)
    other_library.publish_distribution(contigs.filter("taxid = 22"), 50)
    folders = (f"{raw}/lane1", library_folder.path, f"{tmp_path}/out")
    result = classify_folder(
        study.spark, *folders, BatchSettings(50, min_reads=5), other_library.path
    )
    assert (result.processed, result.failed, result.exit_status) == (1, 1, 2)
    outcomes = rows_of(result.outcomes, "taxon_rank", "status", "taxonomy_id")
    assert outcomes == [("phylum", "OK", 10), ("species", "FAIL", 0)]
    failed_df = read_status_log(study.spark, f"{tmp_path}/out/log").filter(
        "status = 'FAIL'"
    )
    assert rows_of(failed_df, "stage", "taxon_rank") == [(ESTIMATE_STAGE, "species")]


def test_crash_during_read_leaves_start_entries_in_log(
    spark, library_folder, raw, tmp_path, monkeypatch
):
    def crash(*_):
        raise ConnectionError("a made-up crash")

    monkeypatch.setattr("cladewise.sources.fastq.read_fastq", crash)
    with pytest.raises(ConnectionError):
        classify_folder(
            spark, str(raw), library_folder.path, f"{tmp_path}/out", BatchSettings(50)
        )
    assert (
        rows_of(read_status_log(spark, f"{tmp_path}/out/log"), "status")
        == [("START",)] * 3
    )


def test_missing_distribution_error_includes_read_length_hint(
    spark, library_folder, raw, tmp_path
):
    with pytest.raises(InputError, match="--read-length 75"):
        classify_folder(spark, str(raw), library_folder.path, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_batch_job_handles_long_paths_and_logs_start_before_estimation(
    spark, library_folder, own_bases, raw, tmp_path, monkeypatch
):
    long_path = "/".join(["ö" * 50] * 3)
    write_files(raw, {f"{long_path}.fq.gz": fastq_text(own_bases["fowl_ref"])})
    original_estimate = abundance.estimate_abundance
    log_snapshots = []

    def estimate_spy(*args):
        log_snapshots.append("".join(read_files(tmp_path / "out/log").values()))
        return original_estimate(*args)

    monkeypatch.setattr(abundance, "estimate_abundance", estimate_spy)
    args = (spark, str(raw), library_folder.path, f"{tmp_path}/out")
    result = classify_folder(*args, BatchSettings(read_len=50))
    assert (result.processed, result.failed) == (4, 0)
    assert (long_path.replace("/", "__"), 13) in rows_of(
        result.outcomes, "sample_id", "taxonomy_id"
    )
    assert len([*tmp_path.glob("out/files/*/calls.tsv")]) == 4
    assert (
        log_snapshots[0].count("\tspecies\tSTART\t") == 3
        and "\tOK\t" not in log_snapshots[0]
    )


def test_concurrent_appends_preserve_all_log_entries(spark, tmp_path):
    samples = spark.range(1).selectExpr("'S' AS sample_id", "'S.fq.gz' AS input_path")
    batches = [
        build_log_entries(samples, 0, "stage", "-", "START", f"run {n}")
        for n in range(4)
    ]
    run_concurrently(
        spark, *(partial(append_notes, batch, str(tmp_path)) for batch in batches)
    )
    assert rows_of(read_status_log(spark, str(tmp_path)), "message") == [
        (f"run {n}",) for n in range(4)
    ]
    assert "".join(read_files(tmp_path).values()).count(LOG_HEADER) == 1
