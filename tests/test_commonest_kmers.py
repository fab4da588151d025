"""Test that top k-mers match a brute-force count and that partitions scale with input size."""

import random
import re
from collections import Counter

from cladewise.operators import kmers
from tests.brute_force import random_bases, reverse_complement
from tests.comparison import get_executed_plan, rows_of


def test_partitions_scale_with_kmer_count_and_counts_are_exact(spark, monkeypatch):
    monkeypatch.setattr(kmers, "KMERS_AT_ONCE", 200, raising=False)
    rng, k = random.Random(1), 5
    rows = [(sample, random_bases(rng, 44)) for sample in (None, "A") * 50]
    rows += [("A", "AC" * 20), ("A", "ACGTNACGTA"), ("B", "N" * 500), ("C", "ACG")]
    expected = []
    for sample in (None, "A"):
        n_reads, n_windows = Counter(), Counter()
        for seq in (seq for sample_id, seq in rows if sample_id == sample):
            read_kmers = (seq[start : start + k] for start in range(len(seq) - k + 1))
            read_kmers = [
                min(kmer, reverse_complement(kmer))
                for kmer in read_kmers
                if "N" not in kmer
            ]
            n_reads.update(set(read_kmers))
            n_windows.update(read_kmers)
        ranked = enumerate(
            sorted(n_reads, key=lambda kmer: (-n_reads[kmer], kmer))[:300], 1
        )
        expected += [
            (sample, rank, kmer, n_reads[kmer], n_windows[kmer])
            for rank, kmer in ranked
        ]
    reads_df = spark.createDataFrame(rows, "sample_id string, seq string")
    actual_df = kmers.most_frequent_kmers(reads_df, k, 300)
    n_partitions = re.search(
        r"hashpartitioning\(sample_id#\d+, code#\d+L, (\d+)",
        get_executed_plan(actual_df),
    )[1]
    assert rows_of(actual_df) == expected
    assert int(n_partitions) >= 100 * 40 / 200
