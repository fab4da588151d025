"""Compare sketch-based estimates and random sampling with exact results."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from cladewise.operators import reads, relatives
from cladewise.queries import profiling, screening, sql
from cladewise.queries.study import Study
from tests import brute_force
from tests.comparison import rows_of


@pytest.fixture(
    params=[("spark", "supplied"), ("cramped", "awkward")], ids=lambda pair: pair[1]
)
def case(request) -> tuple:
    return tuple(map(request.getfixturevalue, request.param))


def sample_minimizer_sets(study) -> dict[str, set]:
    rows = study.rows(
        "-- uses: minimizer_runs\nSELECT sample_id, list(DISTINCT minimizer) FROM minimizer_runs"
        " WHERE minimizer IS NOT NULL GROUP BY ALL"
    )
    return {sample: set(minimizers) for sample, minimizers in rows}


def genome_minimizers(study) -> dict[str, list]:
    return dict(
        study.rows(
            "-- uses: kmer_minimizers\n"
            "SELECT genome, coalesce(list(minimizer) FILTER (minimizer IS NOT NULL), [])"
            " FROM contigs LEFT JOIN kmer_minimizers ON kind = 'contig' AND id = contig_id"
            " GROUP BY genome"
        )
    )


def test_distinct_kmer_estimates_are_within_tolerance(case):
    session, study = case
    kmers = defaultdict(list)
    for sample, seq in study.rows("-- uses: reads\nSELECT sample_id, seq FROM reads"):
        for k in (21, 25, 27, 30, 35):
            kmers[sample, k] += brute_force.run_length_encode(seq, k)
    actual = rows_of(screening.distinct_kmers(session, study.folder))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(kmers[key])) for key in kmers
    )
    for sample, k, _, estimate in actual:
        assert estimate == pytest.approx(len(set(kmers[sample, k])), rel=0.05)


def test_index_size_estimates_are_within_tolerance(case):
    session, study = case
    minimizers = genome_minimizers(study)
    expected = []
    for build, includes in study.rows("SELECT * FROM library_builds ORDER BY 1"):
        genomes = set(includes or []) & set(minimizers)
        pooled = [minimizer for genome in genomes for minimizer in minimizers[genome]]
        expected.append(
            (build, len(genomes), len(pooled), pytest.approx(len(set(pooled)), 0.05))
        )
    assert rows_of(screening.index_sizes(session, study.folder)) == expected


def test_frequent_minimizers_include_heavy_hitters_and_exclude_rare_values(case):
    session, study = case
    counts = Counter()
    for *_, minimizer, n in study.rows(sql.read_sql_file("minimizer_runs")):
        counts[minimizer] += n
    del counts[None]
    total = counts.total()
    actual = rows_of(screening.frequent_minimizers(session, study.folder))
    assert {row[0] for row in actual} >= {
        key for key in counts if counts[key] >= 0.0005 * total
    }
    for minimizer, estimate, reported_total in actual:
        assert reported_total == total and counts[minimizer] >= 0.00025 * total
        assert 0 <= counts[minimizer] - estimate <= 0.0001 * total


def test_containment_is_within_tolerance_for_every_sample_and_genome(case):
    session, study = case
    genome_sets = {
        genome: set(values)
        for genome, values in genome_minimizers(study).items()
        if values
    }
    assert rows_of(screening.genome_containment(session, study.folder)) == [
        (
            sample,
            genome,
            pytest.approx(
                len(sample_set & genome_sets[genome]) / len(sample_set), abs=0.02
            ),
        )
        for sample, sample_set in sorted(sample_minimizer_sets(study).items())
        for genome in sorted(genome_sets)
    ]


def test_related_samples_match_exact_jaccard_similarity(spark, supplied):
    sets = sample_minimizer_sets(supplied)
    exact = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in itertools.combinations(sorted(sets), 2)
    }
    actual = {
        row[:2]: row[2]
        for row in rows_of(screening.related_samples(spark, supplied.folder))
    }
    assert set() < {pair for pair in exact if exact[pair] >= 0.6} <= set(actual)
    for pair, jaccard in actual.items():
        assert exact[pair] >= 0.4 and jaccard == pytest.approx(exact[pair], abs=0.05)


def test_low_similarity_samples_produce_few_false_positive_candidates(spark):
    rng = random.Random(0)

    def random_hashes(n: int) -> list[int]:
        return [rng.getrandbits(63) for _ in range(n)]

    # Jaccard similarity is 0.3 between samples, 0.6 between a sample and its rerun,
    # and 1 between blanks.
    shared_hashes = random_hashes(600)
    blank_hashes = random_hashes(3)
    samples = {f"s{n}": shared_hashes + random_hashes(700) for n in range(100)}
    reruns = {
        f"s{n} again": samples[f"s{n}"][325:] + random_hashes(325) for n in range(20)
    }
    blanks = {f"blank {n:03}": blank_hashes for n in range(300)}
    rows = [
        (name, sorted(hashes)) for name, hashes in (samples | reruns | blanks).items()
    ]
    sketches_df = spark.createDataFrame(rows, "sample_id string, hashes array<bigint>")
    related = {(name.split()[0], name) for name in reruns} | {
        *itertools.combinations(blanks, 2)
    }
    candidates = rows_of(relatives.candidate_pairs(sketches_df, 0.5))
    assert set(candidates) >= related and len(candidates) <= len(related) + 50


def test_oversized_lsh_buckets_are_split_without_losing_related_pairs(spark):
    rng = random.Random(1)

    def random_hashes(n: int) -> list[int]:
        return [rng.getrandbits(63) for _ in range(n)]

    # A shared host gives any two samples a Jaccard similarity of 0.38.
    # A sample and its rerun have a similarity of 0.6.
    host_hashes = random_hashes(770)
    samples = {f"s{n}": host_hashes + random_hashes(630) for n in range(600)}
    reruns = {
        f"s{n} again": samples[f"s{n}"][:-350] + random_hashes(350) for n in range(200)
    }
    columns = {
        "sample_id": [*samples, *reruns],
        "hashes": map(sorted, (samples | reruns).values()),
    }
    sketches_df = spark.createDataFrame(
        pa.table({name: [*values] for name, values in columns.items()})
    )
    signatures_df = relatives.signatures(sketches_df)

    def count_comparisons(max_bucket_size: int) -> int:
        sizes_df = (
            relatives.assign_lsh_buckets(signatures_df, max_bucket_size)
            .groupBy("band")
            .count()
        )
        return sum(math.comb(size, 2) for _, size in sizes_df.collect())

    assert (
        count_comparisons(max_bucket_size=8)
        < count_comparisons(max_bucket_size=1000) / 2
    )
    related = {(name.split()[0], name) for name in reruns}
    assert set(rows_of(relatives.candidate_pairs(sketches_df, 0.5, crowd=8))) >= related


def test_oversized_bucket_of_related_samples_keeps_all_pairs(spark):
    rng = random.Random(2)
    shared_hashes = [rng.getrandbits(63) for _ in range(1000)]
    rows = [(f"s{n:02}", sorted(rng.sample(shared_hashes, 950))) for n in range(30)]
    sketches_df = spark.createDataFrame(rows, "sample_id string, hashes array<bigint>")
    all_pairs = [*itertools.combinations([name for name, _ in rows], 2)]
    assert rows_of(relatives.candidate_pairs(sketches_df, 0.5, crowd=4)) == all_pairs


@pytest.mark.parametrize("session_name", ["spark", "cramped"])
def test_identical_sketches_are_deduplicated_without_losing_pairs(
    request, monkeypatch, session_name
):
    rng = random.Random(3)
    hashes_a, hashes_b = ([rng.getrandbits(63) for _ in range(100)] for _ in range(2))
    distinct_sketches = [hashes_a, hashes_a[:90], hashes_b]
    sets = {f"s{n:02}": set(distinct_sketches[n % 3]) for n in range(20)}
    rows = [(name, sorted(hashes)) for name, hashes in sets.items()]
    session = request.getfixturevalue(session_name)
    sketches_df = session.createDataFrame(
        rows, "sample_id string, hashes array<bigint>"
    )
    captured_dfs = []
    original_signatures = relatives.signatures
    monkeypatch.setattr(
        relatives,
        "signatures",
        lambda df: captured_dfs.append(df) or original_signatures(df),
    )
    assert rows_of(relatives.find_related_samples(sketches_df)) == [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if sets[a] & sets[b]
    ]
    assert [df.count() for df in captured_dfs] == [len(distinct_sketches)]


def test_subsample_has_exact_size_and_is_uniform_and_deterministic(spark, supplied):
    query = "-- uses: reads\nSELECT sample_id, list_sort(list(record_id)) FROM reads GROUP BY 1"
    ids = dict(supplied.rows(query))
    sampled = rows_of(profiling.subsampled_reads(spark, supplied.folder))
    assert Counter(row[1] for row in set(sampled)) == {
        s: min(len(ids[s]), 100) for s in ids
    }
    assert all(
        record in ids[sample] and n == len(ids[sample])
        for record, sample, _, n in sampled
    )
    in_first_half = [
        record < ids[sample][n // 2] for record, sample, _, n in sampled if n > 100
    ]
    assert abs(sum(in_first_half) - len(in_first_half) / 2) < 2 * math.sqrt(
        len(in_first_half)
    )

    shuffled_df = Study(spark, supplied.folder).reads.select(
        "record_id", "sample_id", "seq"
    )
    shuffled_df = shuffled_df.repartition(5, "seq")
    assert rows_of(reads.subsample(shuffled_df, 100, seed=0)) == sampled
    assert rows_of(reads.subsample(shuffled_df, 100, seed=1)) != sampled
    assert set(rows_of(reads.subsample(shuffled_df, 1001, seed=0))) > set(sampled)
