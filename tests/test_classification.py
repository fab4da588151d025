"""Test read classification and abundance estimation on small, hand-computed cases."""

import itertools
import random

import pytest
from pyspark.sql.functions import expr, lit

from cladewise.errors import InputError
from cladewise.functions.sequences import reverse_complement
from cladewise.operators import abundance, classify, reports, taxonomy
from cladewise.operators.classify import CallRules
from cladewise.storage import materialize
from tests.comparison import rows_of
from tests.studies import DEEP_SPECIES

# Family 11 contains genus 12 (species 13 and 14) and genus 21 (species 22).
MISS, AMBIGUOUS = 0, None


@pytest.fixture(scope="module")
def library(library_folder):
    return library_folder.open()


def classify_label_runs(
    library, reads: list[list[tuple]], thresholds: CallRules
) -> list[tuple]:
    """Classify reads given as (label, k-mer count) runs and return each taxid and hit list."""
    runs = [
        (
            record_id,
            sum(n for _, n in read),
            sum(n for _, n in read[:run_index]),
            n_kmers,
            label,
        )
        for record_id, read in enumerate(reads)
        for run_index, (label, n_kmers) in enumerate(read)
        if label != MISS
    ]
    schema = "record_id long, read_kmers int, first_kmer int, n_kmers int, taxid long"
    runs = library.index.sparkSession.createDataFrame(runs[::-1], schema)
    return [
        row[1:]
        for row in rows_of(classify.call_reads(runs, library.taxonomy, thresholds))
    ]


def test_selects_highest_scoring_lineage_and_resolves_ties_to_lca(library):
    reads = [
        [(13, 30)],
        [(13, 1), (11, 30)],
        [(13, 3), (MISS, 2), (AMBIGUOUS, 4), (14, 2), (14, 2)],
        [(13, 3), (14, 3)],
        [(13, 2), (12, 3), (22, 4)],
        [(13, 2), (12, 3), (22, 5), (14, 2)],
        [(13, 1), (DEEP_SPECIES, 1)],
        [(MISS, 2), (MISS, 3), (AMBIGUOUS, 1)],
    ]
    assert classify_label_runs(library, reads, CallRules()) == [
        (0, "13:30"),
        (13, "13:1 11:30"),
        (14, "13:3 0:2 A:4 14:4"),
        (12, "13:3 14:3"),
        (13, "13:2 12:3 22:4"),
        (11, "13:2 12:3 22:5 14:2"),
        (3, f"13:1 {DEEP_SPECIES}:1"),
        (0, "0:5 A:1"),
    ]


def test_hit_lists_match_python_reference_for_short_and_long_reads(library):
    rng = random.Random(0)
    labels = [MISS, AMBIGUOUS, 13, 14]
    reads = [[(rng.choice(labels), rng.randint(1, 3)) for _ in range(30_000)]]
    reads += [
        list(zip(run_labels, (1, 2, 3, 4)))
        for run_labels in itertools.product(labels, repeat=4)
    ][1:]

    def format_hit_list(read: list[tuple]) -> str:
        groups = itertools.groupby(
            read, lambda run: "A" if run[0] is AMBIGUOUS else run[0]
        )
        return " ".join(
            f"{label}:{sum(n for _, n in group)}" for label, group in groups
        )

    assert [
        text for _, text in classify_label_runs(library, reads, CallRules())
    ] == list(map(format_hit_list, reads))


def test_scores_long_read_with_hits_to_thousands_of_taxa(spark):
    # Taxon n has children 2n and 2n + 1, and the read has a k-mer hit on every taxon.
    nodes_df = spark.range(1, 1 << 14).selectExpr(
        "id AS taxid", "greatest(id DIV 2, 1) AS parent_taxid", "'clade' AS taxon_rank"
    )
    tree_df = materialize(
        taxonomy.build_ancestor_subtree(taxonomy.build_tree(nodes_df), nodes_df)
    )
    runs_df = nodes_df.selectExpr(
        "0L AS record_id", "taxid", "20000 AS read_kmers", "int(taxid) AS first_kmer"
    ).withColumn("n_kmers", expr("if(taxid IN (9000, 9003), 2, 1)"))
    assert rows_of(classify.call_reads(runs_df, tree_df, CallRules()), "taxid") == [
        (9000 // 4,)
    ]
    assert rows_of(classify.score_taxa(runs_df, tree_df), "taxid", "path_score") == [
        (taxid, taxid.bit_length() + (taxid in (9000, 9003)))
        for taxid in range(1, 1 << 14)
    ]


def test_call_moves_to_lowest_ancestor_meeting_confidence_threshold(library):
    reads = [
        [(13, 7), (MISS, 93), (AMBIGUOUS, 50)],
        [(13, 6), (14, 1), (MISS, 93)],
        [(13, 5), (14, 1), (22, 1), (MISS, 93)],
        [(13, 6), (MISS, 94)],
    ]
    calls = classify_label_runs(
        library, reads, CallRules(confidence=0.07, min_hit_groups=1)
    )
    assert [taxid for taxid, _ in calls] == [13, 12, 11, 0]


def test_classifying_with_confidence_matches_rescoring_hit_lists(study, library):
    calls_df = classify.classify(study.reads, library, hit_lists=True)
    lines_df = calls_df.withColumnRenamed("record_id", "line_no")
    rescored = rows_of(
        classify.rescore(lines_df, library.taxonomy, [60]), "line_no", "new_taxid"
    )
    strict_calls_df = classify.classify(study.reads, library, CallRules(confidence=0.6))
    assert rows_of(strict_calls_df, "record_id", "taxid") == rescored
    assert rescored != rows_of(calls_df, "record_id", "taxid")


def test_reverse_complement_gets_same_call(study, library):
    reverse_df = study.reads.withColumn("seq", reverse_complement("seq"))
    assert rows_of(
        classify.classify(reverse_df, library), "record_id", "taxid"
    ) == rows_of(classify.classify(study.reads, library), "record_id", "taxid")


def test_report_lists_larger_clades_first(spark, library):
    taxids = [0, 0, 13, 14, 22, 22, 22, 11]
    calls_df = spark.createDataFrame(
        [("S", n) for n in taxids], "sample_id string, taxid long"
    )
    report_df = reports.clade_report(calls_df, library.taxonomy)
    lines = rows_of(
        report_df, "line_no", "taxid", "rank_code", "clade_reads", "direct_reads", "pct"
    )
    assert [line[1:] for line in lines] == [
        (0, "U", 2, 2, 25.0),
        (1, "R", 6, 0, 75.0),
        (2, "R1", 6, 0, 75.0),
        (3, "D", 6, 0, 75.0),
        (10, "P", 6, 0, 75.0),
        (11, "F", 6, 1, 75.0),
        (21, "G", 3, 0, 37.5),
        (22, "S", 3, 3, 37.5),
        (16, "F1", 2, 0, 25.0),
        (12, "G", 2, 0, 25.0),
        (13, "S", 1, 1, 12.5),
        (14, "S", 1, 1, 12.5),
    ]


def test_ancestor_reads_are_redistributed_in_proportion_to_expected_counts(
    spark, library
):
    # The ratio of family-level to species-level calls is 1:1 for species 13 and 1:4 for 22.
    distribution_df = spark.createDataFrame(
        [(13, 13, 50, 100), (13, 11, 50, 100), (22, 22, 80, 100), (22, 11, 20, 100)],
        "genome_taxid long, mapped_taxid long, n_mapped long, n_total long",
    )
    report_df = spark.createDataFrame(
        [(11, 99, 30), (13, 20, 20), (22, 40, 40), (14, 9, 9)],
        "taxid long, clade_reads long, direct_reads long",
    ).withColumn("sample_id", lit("S"))
    estimates_df = abundance.estimate_abundance(
        report_df, distribution_df, library.taxonomy, ["species"]
    )
    assert rows_of(
        estimates_df, "taxonomy_id", "added_reads", "fraction_total_reads"
    ) == [
        (13, pytest.approx(20), pytest.approx(40 / 90)),
        (22, pytest.approx(10), pytest.approx(50 / 90)),
    ]


@pytest.mark.parametrize(
    ("ranks", "min_reads"), [(["species"], -1), (["strain"], 0), ([], 0)]
)
def test_rejects_invalid_estimation_params(ranks, min_reads):
    with pytest.raises(InputError):
        abundance.validate_estimation_params(ranks, min_reads)
