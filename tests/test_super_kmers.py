"""Compare k-mer counting via super-k-mers with naive per-k-mer counting."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode

from cladewise.functions.sequences import kmer_codes
from cladewise.operators.kmers import kmer_spectrum
from cladewise.queries.study import Study
from tests.brute_force import run_length_encode, random_bases, reverse_complement
from tests.comparison import sum_plan_metric, get_executed_plan, rows_of


@pytest.mark.parametrize("k", [1, 4, 12, 30, 31])
def test_kmer_counts_match_brute_force(spark, k):
    rng = random.Random(k)
    edge_cases = [
        "",
        "A" * 200,
        "CA" * 70,
        "ACGT" * 20,
        "é" + "GATTACA" * 9 + "N" + "TTG" * 15,
    ]
    adapter = random_bases(rng, 33)
    sequences = edge_cases + [random_bases(rng, rng.randint(0, 70)) for _ in range(200)]
    sequences += [random_bases(rng, 4) + adapter for _ in range(900)]
    sequences += map(reverse_complement, sequences[:150])
    rows = [(rng.choice("ST"), seq) for seq in sequences]
    expected = Counter(
        (sample, kmer) for sample, seq in rows for kmer in run_length_encode(seq, k)
    )
    actual = kmer_spectrum(
        spark.createDataFrame(rows, "sample_id string, seq string"), k
    )
    assert rows_of(actual) == sorted((*key, count) for key, count in expected.items())


def test_super_kmers_at_least_halve_shuffle_bytes(spark, supplied):
    reads = Study(spark, supplied.folder).reads
    naive_grouped = reads.select("sample_id", explode(kmer_codes("seq", 30))).groupBy(
        "sample_id", "col"
    )
    spectrum = kmer_spectrum(reads, 30)
    assert get_executed_plan(spectrum).count("Exchange") == 1
    dfs = (spectrum, naive_grouped.count())
    super_kmer_bytes, naive_bytes = (
        sum_plan_metric(df, "Exchange", "shuffleBytesWritten") for df in dfs
    )
    assert 0 < 2 * super_kmer_bytes <= naive_bytes
