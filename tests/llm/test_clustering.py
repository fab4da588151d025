"""Test progressive nearest-centroid search and clustering against brute-force references."""

import hashlib
import math
import random

import numpy as np
import pyarrow as pa
import pytest

from cladewise.errors import InputError
from cladewise.llm import clustering, hadamard, queries, statements
from cladewise.llm.clustering import cluster_vectors, quantise_embeddings
from tests.comparison import assert_same_table, rows_of
from tests.llm.corpora import run_sql, make_arrow_table, write_tables

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    | dict.fromkeys(["vector", "cluster", "distance"], pa.string())
)


def make_vectors_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def reference_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    distances = [
        sum((a - b) ** 2 for a, b in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_centroids(
    rows: list[tuple], n_clusters: int, n_iterations: int = 3
) -> list[list[int]]:
    def sampling_key(row: tuple) -> tuple:
        return (
            row[0] is None,
            hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:n_clusters]]
    for _ in range(n_iterations):
        assignments = [
            reference_nearest_centroid(vector, centroids)[0] for _, vector in rows
        ]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), cluster in zip(rows, assignments)
                if cluster == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids


@pytest.mark.parametrize("width", [1, 2, 8, 64])
def test_hadamard_basis_is_orthogonal_and_sequency_ordered(width):
    basis = hadamard.transform(np.eye(width, dtype=np.int64)).T
    assert (basis @ basis.T == width * np.eye(width)).all()
    assert (np.diff(basis) != 0).sum(axis=1).tolist() == list(range(width))


@pytest.mark.parametrize("largest", [1, 40, 1 << 23, 1 << 24, (1 << 63) - 1])
@pytest.mark.parametrize("width", [2, 5, 64])
def test_search_finds_nearest_centroid_and_breaks_ties_by_index(
    monkeypatch, width, largest
):
    monkeypatch.setattr(hadamard, "PAIRS_AT_ONCE", 500)
    vectors = np.random.default_rng(0).integers(
        -largest, largest, (200, width), endpoint=True
    )
    centroids = vectors[[*range(12), 3, 0]]
    actual = zip(*hadamard.nearest_centroids(vectors, centroids))
    assert list(actual) == [
        reference_nearest_centroid(vector, centroids.tolist())
        for vector in vectors.tolist()
    ]


def test_prunes_distant_centroids():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-30, 30, (16, 64))
    vectors = centroids[rng.integers(0, 16, 500)] + rng.integers(-3, 3, (500, 64))
    candidate_rows, _, _ = hadamard.prune_candidate_pairs(
        *map(hadamard.transform, (vectors, centroids))
    )
    assert len(candidate_rows) < 1.1 * len(vectors)


@pytest.mark.parametrize("session_name", ["spark", "cramped"])
def test_clustering_matches_reference_on_edge_cases(request, session_name, tmp_path):
    spark = request.getfixturevalue(session_name)
    rng = random.Random(2)
    valid_rows = [
        (n, [rng.randint(-99, 99) / 256 for _ in range(64)]) for n in range(-20, 100)
    ]
    valid_rows += [(n, valid_rows[0][1]) for n in range(100, 180)] + [
        valid_rows[1],
        (None, valid_rows[2][1]),
    ]
    non_finite_vectors = [
        [0.5] * 63 + [value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_rows = list(
        enumerate(
            [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 64 + [None], *non_finite_vectors]
        )
    )
    folder = write_tables(
        tmp_path,
        embeddings=make_arrow_table(valid_rows + invalid_rows, EMBEDDING_SCHEMA),
    )
    actual = queries.embedding_clusters(spark, folder).toArrow()
    assert_same_table(actual, run_sql(folder, statements.EMBEDDING_CLUSTERS))

    rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    centroids = reference_centroids(rows, 16)
    expected = [
        (vec_id, *reference_nearest_centroid(vector, centroids))
        for vec_id, vector in rows
    ]
    assignments = zip(
        *actual.select(["vec_id", "cluster", "distance"]).to_pydict().values()
    )
    assert sorted(assignments, key=str) == sorted(expected, key=str)


def test_sums_are_exact_and_distances_are_null_on_int64_overflow(spark):
    rows = [(n, [2**62 + n, -(2**62)]) for n in range(5)] + [(5, [0, 1])]
    result = cluster_vectors(make_vectors_df(spark, rows), 1)
    assert rows_of(result.centroids) == [(0, reference_centroids(rows, 1)[0], 6, None)]
    assert (
        rows_of(result.members, "distance") == [(None,)] * 6 and result.inertia is None
    )


def test_caps_centroids_at_vector_count_and_keeps_empty_clusters(spark):
    rows = [(1, [0.5, -0.01]), (2, [0.5, -0.01]), (3, [1e30, 0.0])]
    result = cluster_vectors(
        quantise_embeddings(
            spark.createDataFrame(make_arrow_table(rows, EMBEDDING_SCHEMA)), width=2
        )
    )
    assert rows_of(result.centroids) == [(0, [32, -1], 2, 0), (1, [32, -1], 0, 0)]


def test_empty_input_returns_no_rows(spark, tmp_path):
    folder = write_tables(tmp_path, embeddings=make_arrow_table([], EMBEDDING_SCHEMA))
    assert queries.embedding_clusters(spark, folder).isEmpty()


def test_warm_starts_from_saved_centroids_of_any_dimension_and_assigns_new_vectors(
    spark, tmp_path
):
    rows = list(enumerate(np.random.default_rng(3).integers(-9, 9, (90, 384)).tolist()))
    train_df = make_vectors_df(spark, rows[:60])
    new_df = make_vectors_df(spark, rows[60:])
    cluster_vectors(train_df, 5, n_rounds=1).centroids.write.parquet(
        f"{tmp_path}/centroids"
    )
    refined = cluster_vectors(
        train_df, n_rounds=2, start=spark.read.parquet(f"{tmp_path}/centroids")
    )
    centroids = reference_centroids(rows[:60], 5)
    assert rows_of(refined.centroids, "cluster", "centroid") == list(
        enumerate(centroids)
    )

    assignments_df = cluster_vectors(
        new_df, n_rounds=0, start=refined.centroids
    ).members
    assert rows_of(assignments_df) == [
        (n, *reference_nearest_centroid(vector, centroids)) for n, vector in rows[60:]
    ]
    empty_clusters_df = cluster_vectors(
        new_df.limit(0), start=refined.centroids
    ).centroids
    assert rows_of(empty_clusters_df) == [
        (cluster_id, centroid, 0, 0) for cluster_id, centroid in enumerate(centroids)
    ]


@pytest.mark.parametrize("n_ids", [3, 3000])
def test_initialization_picks_smallest_hashes_with_or_without_leading_zeros(
    spark, n_ids
):
    rows = [(n % n_ids, [n]) for n in range(3000)]
    centroids_df = cluster_vectors(
        make_vectors_df(spark, rows), 4, n_rounds=0
    ).centroids
    assert rows_of(centroids_df, "cluster", "centroid") == list(
        enumerate(reference_centroids(rows, 4, 0))
    )


def test_stops_early_when_centroids_converge(spark, monkeypatch):
    original_moved, calls = clustering._moved, []
    monkeypatch.setattr(
        clustering, "_moved", lambda *args: calls.append(1) or original_moved(*args)
    )
    result = cluster_vectors(
        make_vectors_df(spark, [(1, [0]), (2, [9])]), 1, n_rounds=1000
    )
    assert rows_of(result.centroids) == [(0, [4], 2, 41)] and len(calls) == 2


def test_rejects_mismatched_dimensions(spark):
    with pytest.raises(InputError, match="one width"):
        cluster_vectors(make_vectors_df(spark, [(1, [1, 2, 3]), (2, [1])]))
    initial_centroids_df = spark.sql("SELECT 0 AS cluster, array(1L, 2L) AS centroid")
    with pytest.raises(InputError, match="the vectors' width"):
        cluster_vectors(
            make_vectors_df(spark, [(1, [1, 2, 3])]), start=initial_centroids_df
        )


def test_query_matches_reference_sql(spark, corpus):
    actual = queries.embedding_clusters(spark, corpus).toArrow()
    assert_same_table(actual, run_sql(corpus, statements.EMBEDDING_CLUSTERS))
