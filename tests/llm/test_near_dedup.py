import itertools
import random

import numpy as np
import pytest

from cladewise.llm import graph, minhash, near_dedup, queries, statements
from cladewise.llm.minhash import MinHashConfig
from cladewise.llm.near_dedup import find_near_duplicates
from tests.comparison import assert_same_table, rows_of
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
    run_sql,
)


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))
        }
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b]):
            low, high = sorted((component[a], component[b]))
            component = {
                key: low if label == high else label for key, label in component.items()
            }
    return sorted(
        (n, len(shingles[n]), component[n], n == component[n]) for n in shingles
    )


def test_query_matches_reference_sql(spark, corpus):
    actual = queries.near_duplicates(spark, corpus).toArrow()
    assert False in actual["kept"].to_pylist()
    assert_same_table(actual, run_sql(corpus, statements.NEAR_DUPLICATES))


def test_skewed_buckets_with_small_tiles_match_brute_force(cramped):
    base_text = random_text(1, 120)
    long_words = random_text(2, 400).split()
    threshold_words = random_text(3, 104).split()
    texts = [apply_random_edits(base_text, 1 + n % 5, n) for n in range(150)]
    texts += [apply_random_edits(random_text(4, 100), 2, n) for n in range(60)]
    texts += [" ".join(long_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [f"{random_text(5, 60)} {random_text(n, 15)}" for n in range(100, 130)]
    texts += [" ".join(threshold_words[:size]) for size in (104, 79, 60)]
    texts += [random_text(6, 50)] * 130 + [
        "Few Words",
        "few\twords\n",
        "FEW WÖRDS",
        "few wörds",
    ]
    rows = list(zip(random.Random(0).sample(range(-300, 800), len(texts)), texts))
    actual = rows_of(
        find_near_duplicates(
            make_documents_df(cramped, rows + edge_case_rows()), block_docs=8
        )
    )
    assert [row for row in actual if (row[0] or 0) < 900][2:] == brute_force_near_dedup(
        rows
    )
    assert actual[:2] + actual[-9:] == [
        (None, 0, None, True),
        (None, 36, None, True),
        *((n, 0, n, True) for n in (900, 901, 902)),
        (903, 149_996, 903, True),
        (904, 1, 904, True),
        *((n, 36, n, True) for n in (906, 906, 907, 907)),
    ]


def test_templated_pages_are_pruned_before_tiling_and_match_brute_force(
    spark, monkeypatch
):
    template = random_text(1, 334)
    texts = [f"{template} {random_text(n, 70)}" for n in range(10, 410)]
    texts += [apply_random_edits(text, 1, 0) for text in texts[:20]]
    texts += [f"{template} {random_text(n + 1000, n)}" for n in (52, 54, 57, 61)]
    original_in_tiles = near_dedup._in_tiles
    max_group_sizes = []

    def spy_in_tiles(members, *args):
        sizes = [n for _, n in members.groupBy("group").count().collect()]
        max_group_sizes.append(max(sizes, default=0))
        return original_in_tiles(members, *args)

    monkeypatch.setattr(near_dedup, "_in_tiles", spy_in_tiles)
    rows = list(enumerate(texts))
    assert rows_of(
        find_near_duplicates(make_documents_df(spark, rows), block_docs=16)
    ) == brute_force_near_dedup(rows)
    assert 0 < max(max_group_sizes) <= 20


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("size", [8, 400, 20_000])
def test_sketch_distance_at_jaccard_threshold_stays_within_max_distance(size):
    rng, distances = np.random.default_rng(size), []
    for _ in range(150):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        sketch_a, sketch_b = map(
            minhash.odd_sketch, (hashes[size // 8 :], hashes[: -size // 8])
        )
        distances.append(minhash.distances(sketch_a, sketch_b))
    expected = minhash.expected_distance(0.75)
    max_distance = MinHashConfig().max_distance
    assert np.mean(distances) == pytest.approx(expected, rel=0.02)
    assert (
        expected + 4.3 * np.std(distances)
        < max_distance
        < minhash.expected_distance(0.65)
    )


def test_connected_components_of_chain_and_star_spanning_multiple_tasks(cramped):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(500, 700)]
        + [(-5, -5)]
    )
    random.Random(0).shuffle(edges)
    components_df = graph.connected_components(
        cramped.createDataFrame(edges, "a long, b long"), links_per_task=150
    )
    expected = [
        (-5, -5),
        *((n, 0) for n in range(301)),
        *((n, 500) for n in range(500, 700)),
    ]
    assert rows_of(graph.relabel_by_min_node(components_df)) == [*expected, (1000, 500)]
