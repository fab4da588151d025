"""K-means over embeddings in exact integer arithmetic, deterministic across Spark clusters and retries.

Vectors are never shuffled. In each iteration a task assigns its vectors by progressive search and
emits one partial sum per centroid, regardless of how many vectors are assigned to it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    sha2,
    transform,
    when,
    zeroifnull,
)

from cladewise.errors import require
from cladewise.llm.hadamard import nearest_centroids
from cladewise.storage import materialize, materialize_with_metrics

# Centroids are sent to every task, so cap them at 32 MB.
MAX_CENTROID_COMPONENTS = 1 << 22
LONG_LIMIT = 1 << 63


@dataclass(frozen=True)
class ClusteringResult:
    """Result of :func:`cluster_vectors`. Distances and sums that overflow 64 bits are null.

    ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance``. ``centroids``
    has a row per ``cluster`` with its ``centroid``, ``n_vectors`` and ``cluster_inertia``, the sum
    of its distances. ``inertia`` is the sum of all distances.
    """

    members: DataFrame
    centroids: DataFrame
    inertia: int | None


def quantise_embeddings(
    embeddings: DataFrame, width: int = 64, scale: int = 64
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the ``embedding`` multiplied by ``scale`` and floored.

    Drops embeddings that are null, do not match ``width``, or have a component that is null,
    non-finite or overflows 64 bits when scaled. Null ids and duplicate rows are kept.
    """

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < float(LONG_LIMIT), floor(scaled))

    # Pass the vector through a generator so that Spark does not recompute it for the size check.
    vector = array(array_compact(transform("embedding", quantise)))
    valid_vector = explode(F.filter(vector, lambda vec: array_size(vec) == width))
    valid_width_df = embeddings.filter(array_size("embedding") == width)
    return valid_width_df.select("vec_id", valid_vector.alias("vector"))


def cluster_vectors(
    vectors: DataFrame,
    n_clusters: int = 16,
    n_rounds: int = 3,
    seed: int = 1,
    start: DataFrame | None = None,
) -> ClusteringResult:
    """Run k-means on the output of :func:`quantise_embeddings`.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``; null ids
    sort last, and duplicate ids are ordered by vector. Fewer than ``n_clusters`` vectors yield fewer
    centroids, and empty input yields empty tables. Each iteration updates the centroid of every
    non-empty cluster to the floored mean of its vectors, and a final pass reassigns the vectors.
    Ties go to the lower cluster id. Iteration stops early once no centroid changes.

    To warm-start, pass the ``centroids`` of a previous result as ``start``. With ``n_rounds=0``,
    this assigns new vectors to the existing clusters.
    """
    require(
        n_clusters >= 1 and n_rounds >= 0,
        "give at least one cluster and no negative rounds",
    )
    spark = vectors.sparkSession
    width = zeroifnull(array_size("vector"))
    vectors, metrics = materialize_with_metrics(
        vectors.select("vec_id", "vector"),
        n=count("*"),
        least=F.min(width),
        width=F.max(width),
    )
    require(
        metrics["least"] == metrics["width"] != 0,
        "the vectors must have one width above 0",
    )
    if start is None:
        centroids = _sample_initial_centroids(
            vectors, metrics["n"], metrics["width"] or 1, n_clusters, seed
        )
    else:
        centroids = _collect_centroids(start)
        require(
            metrics["width"] in (None, centroids.shape[1]),
            "no centroid has the vectors' width",
        )
    for _ in range(n_rounds):
        centroids, previous = _moved(vectors, centroids), centroids
        if np.array_equal(centroids, previous):
            break
    members = materialize(assign_vectors(vectors, centroids))

    total = F.sum(
        coalesce(col("distance").cast("decimal(28)"), expr(f"{LONG_LIMIT}BD"))
    )
    cluster_stats = members.groupBy("cluster").agg(count("*"), total).collect()
    sizes = {cluster: size for cluster, size, _ in cluster_stats}
    inertias = {cluster: int(inertia) for cluster, _, inertia in cluster_stats}
    cluster_ids = range(len(centroids))
    centroid_columns = {
        "cluster": pa.array(cluster_ids, pa.int32()),
        "centroid": pa.array(list(centroids), pa.list_(pa.int64())),
        "n_vectors": pa.array([sizes.get(i, 0) for i in cluster_ids], pa.int64()),
        "cluster_inertia": pa.array(
            [_long_or_none(inertias.get(i, 0)) for i in cluster_ids], pa.int64()
        ),
    }
    inertia = _long_or_none(sum(inertias.values()))
    return ClusteringResult(
        members, spark.createDataFrame(pa.table(centroid_columns)), inertia
    )


def assign_vectors(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each row's ``vec_id``, nearest ``cluster`` in ``centroids``, and squared ``distance``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters, distances = nearest_centroids(_to_matrix(batch), centroids)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "cluster": pa.array(clusters, pa.int32()),
                    "distance": pa.array(
                        distances, pa.int64(), mask=distances >= LONG_LIMIT
                    ),
                }
            )

    schema = (
        vectors.select("vec_id")
        .schema.add("cluster", "integer")
        .add("distance", "long")
    )
    return vectors.select("vec_id", "vector").mapInArrow(assign, schema)


def _sample_initial_centroids(
    vectors: DataFrame, n_vectors: int, width: int, n_clusters: int, seed: int
) -> np.ndarray:
    """Return the vectors with the smallest seeded id hashes.

    The first attempt considers only hashes with leading zeros, so that on a large table not every
    task has to return its own top candidates.
    """
    _require_broadcastable(n_clusters * width)
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    n_zeros = int(math.log(max(n_vectors / n_clusters / 16, 1), 16))
    for candidates in (vectors.filter(id_hash.startswith("0" * n_zeros)), vectors):
        sample = candidates.orderBy(id_hash.asc_nulls_last(), "vector").take(n_clusters)
        if len(sample) == n_clusters:
            break
    return np.array([row.vector for row in sample], np.int64).reshape(
        len(sample), width
    )


def _collect_centroids(centroids: DataFrame) -> np.ndarray:
    shape = centroids.agg(count("*"), zeroifnull(F.max(array_size("centroid")))).first()
    _require_broadcastable(math.prod(shape))
    table = centroids.select("cluster", "centroid").toArrow().sort_by("cluster")
    return table["centroid"].combine_chunks().flatten().to_numpy().reshape(shape)


def _require_broadcastable(n_components: int) -> None:
    require(
        n_components <= MAX_CENTROID_COMPONENTS,
        "too many clusters to send to each task",
    )


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, object)
        sizes = np.zeros(len(centroids), np.int64)
        for matrix in map(_to_matrix, batches):
            clusters, distances = nearest_centroids(matrix, centroids)
            order = clusters.argsort()
            cluster_ids, offsets, counts = np.unique(
                clusters[order], True, return_counts=True
            )
            sums[cluster_ids] += np.add.reduceat(
                matrix[order].astype(distances.dtype), offsets
            )
            sizes[cluster_ids] += counts
        cluster_ids = np.flatnonzero(sizes)
        totals = pa.array(sums[cluster_ids].tolist(), pa.list_(pa.decimal128(38)))
        yield pa.record_batch(
            {"cluster": cluster_ids, "size": sizes[cluster_ids], "sums": totals}
        )

    totals = (
        vectors.select("vector")
        .mapInArrow(
            compute_partial_sums, "cluster bigint, size bigint, sums array<decimal(38)>"
        )
        .select("cluster", "size", posexplode("sums").alias("place", "sum"))
        .groupBy("cluster", "place")
        .agg(F.sum("sum"), F.sum("size"))
    )
    clusters, dims, sums, sizes = (
        column.to_pylist() for column in totals.toArrow().columns
    )
    updated = centroids.copy()
    updated[clusters, dims] = [int(total) // size for total, size in zip(sums, sizes)]
    return updated


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _long_or_none(total: int) -> int | None:
    return total if total < LONG_LIMIT else None
