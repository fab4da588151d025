"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from cladewise.operators import classify, kmers, lengths
from cladewise.queries import stored_estimates
from cladewise.queries.study import Study
from cladewise.sources.library import LibraryFolder
from tests.comparison import assert_same_table, get_executed_plan


def shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))


@pytest.mark.parametrize("hit_lists", [False, True])
def test_small_index_is_broadcast_and_reads_are_aggregated_once(
    study, library_folder, hit_lists
):
    plan = get_executed_plan(
        classify.classify(study.reads, library_folder.open(), hit_lists=hit_lists)
    )
    assert shuffle_keys(plan) == ["record_id", "record_id"]
    assert plan.count("ArrowEvalPython") == 1 and "BatchEvalPython" not in plan


def test_large_index_lookup_applies_bloom_filter_before_shuffle(
    sifting, awkward, library_folder
):
    library = LibraryFolder(sifting, library_folder.path).open()
    reads = Study(sifting, awkward.folder).reads
    calls = classify.classify(reads, library, hit_lists=True)
    hit_lists = calls.select("record_id", "sample_id", "hit_list")
    assert_same_table(hit_lists.toArrow(), awkward.expected("hit_lists"))
    plan = get_executed_plan(classify.look_up_runs(reads, library))
    assert shuffle_keys(plan) == ["_key", "record_id"] and "Bucketed: true" in plan
    assert plan.index("_words") > plan.index("hashpartitioning(_key")


def test_read_counts_are_partially_aggregated_before_shuffle(study):
    plan = get_executed_plan(
        lengths.with_slope(lengths.kmer_curve(lengths.length_histogram(study.reads)))
    )
    assert len(shuffle_keys(plan)) == 2
    assert plan.rindex("partial_count") > plan.rindex("Exchange")
    assert "sequenced_at" not in plan


def test_kmer_strings_are_decoded_only_when_selected(study):
    spectrum = kmers.kmer_spectrum(study.reads, 30)
    assert "kmer#" in get_executed_plan(spectrum)
    assert "kmer#" not in get_executed_plan(kmers.multiplicity_histogram(spectrum))


def test_file_kind_filter_is_pushed_down_to_scan(study):
    assert "EqualTo(file_kind,distribution)" in get_executed_plan(
        study.stored_distributions
    )


def test_pairwise_matrix_uses_tiled_equi_join(spark, awkward):
    plan = get_executed_plan(stored_estimates.profile_overlap(spark, awkward.folder))
    assert "_row_band" in plan and "Cartesian" not in plan and "NestedLoop" not in plan
