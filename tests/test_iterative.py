"""Test read clustering and genome share estimation on the single-task and distributed paths."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cladewise.operators import components, mixtures, reports
from cladewise.queries.study import Study
from tests import brute_force
from tests.comparison import assert_same_table, rows_of


@pytest.mark.parametrize(
    ("session_name", "study_name", "limits"),
    [
        ("spark", "supplied", {}),
        ("cramped", "awkward", {"kmers_per_bucket": 2000, "max_edges_per_task": 150}),
    ],
)
def test_clusters_match_union_find_over_all_kmers(
    request, session_name, study_name, limits
):
    session, study = map(request.getfixturevalue, (session_name, study_name))
    reads = study.rows(
        "-- uses: reads\nSELECT record_id, sample_id, seq FROM reads ORDER BY 1"
    )
    first_read_by_kmer = {}
    edges = [(record_id, record_id) for record_id, *_ in reads] + [
        (record_id, first_read_by_kmer.setdefault((sample, kmer), record_id))
        for record_id, sample, seq in reads
        for kmer in brute_force.run_length_encode(seq, 30)
    ]
    cluster_by_read = brute_force.connected_components(edges)
    sizes = Counter(cluster_by_read.values())
    actual_df = components.cluster_by_overlap(
        Study(session, study.folder).reads, 30, **limits
    )
    assert rows_of(actual_df) == [
        (
            record_id,
            sample,
            cluster_by_read[record_id],
            sizes[cluster_by_read[record_id]],
        )
        for record_id, sample, _ in reads
    ]


def test_connected_components_handles_long_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(3000), 3000)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((5000, leaf) for leaf in range(5001, 6000)),
        (-2, -1),
    ]
    edges_df = spark.createDataFrame(edges, "node long, other long")
    edges_df = edges_df.withColumn("sample_id", lit("S"))
    components_df = components.connected_components(edges_df, max_edges_per_task=400)
    summary_df = components_df.groupBy("component").agg(
        F.min("node").alias("least"), count("*").alias("n")
    )
    assert rows_of(summary_df, "least", "n") == [(-2, 2), (0, 3000), (5000, 1000)]


def test_join_based_genome_shares_match_expected_for_large_reports(study, awkward):
    distribution_df = study.stored_distributions.filter("read_len = 50")
    taxa_df = reports.first_line_per_taxon(study["clade_reports"])
    shares_df = mixtures.genome_shares(taxa_df, distribution_df, max_links_per_task=15)
    assert_same_table(shares_df.toArrow(), awkward.expected("genome_shares"))
