"""Community typing (k-means) and ordination (PCA) of species profiles across samples.

Each sample is a sparse vector of the square roots of its species' relative abundances, so Euclidean
distance equals Hellinger distance. Samples, centroids and principal axes are all DataFrames,
multiplied using joins. Only a few aggregates are collected to the driver, regardless of the number
of samples or species.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    expr,
    lit,
    sqrt,
    zip_with,
)

from cladewise.errors import require
from cladewise.operators.profiles import taxon_shares
from cladewise.operators.skew import lookup
from cladewise.storage import materialize, materialize_with_metrics

SAMPLE_KEYS = ("run_id", "sample_id")
SPECIES_KEYS = ("taxonomy_id",)
MAX_ITERATIONS = 100
KMEANS_RESTARTS = 4

# Each iteration refines the axes using a block of new search directions and the best earlier ones.
DAVIDSON_BLOCK_SIZE = 16
RETAINED_BASIS_SIZE = 48
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpeciesVectors:
    """Sparse sample-by-species matrix.

    ``entries`` is a materialized table with one ``value`` per sample and species, and ``samples``
    lists all samples.
    """

    entries: DataFrame
    samples: DataFrame
    n_samples: int

    def times(
        self, matrix: DataFrame, group_keys: Sequence[str], width: int
    ) -> DataFrame:
        """Multiply by a materialized ``matrix`` with one ``vector`` per species or per sample.

        Grouping by ``SAMPLE_KEYS`` takes per-species vectors and returns per-sample vectors.
        Grouping by ``SPECIES_KEYS`` does the reverse.
        """
        join_keys = SPECIES_KEYS if group_keys == SAMPLE_KEYS else SAMPLE_KEYS
        joined = lookup(self.entries, matrix.select(*join_keys, "vector"), join_keys)
        return joined.groupBy(*group_keys).agg(
            _build_array_expr("sum(value * vector[{n}])", width).alias("vector")
        )


def _build_array_expr(template: str, width: int) -> Column:
    """Build an array column by formatting the SQL ``template`` for each ``n`` below ``width``."""
    return expr(f"array({', '.join(template.format(n=n) for n in range(width))})")


def build_species_vectors(estimates: DataFrame) -> SpeciesVectors:
    shares = taxon_shares(estimates.filter(col("taxon_rank") == "species"))
    entries = materialize(
        shares.select(*SAMPLE_KEYS, *SPECIES_KEYS, sqrt("share").alias("value"))
    )
    samples, metrics = materialize_with_metrics(
        entries.select(*SAMPLE_KEYS).distinct(), n=count("*")
    )
    return SpeciesVectors(entries, samples, metrics["n"])


def cluster_communities(
    vectors: SpeciesVectors, n_clusters: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster the samples with k-means, keeping the best of several restarts.

    Returns each sample's ``cluster_id`` with its ``distance`` to the centroid, and the centroids.
    """
    require(n_clusters > 1, "at least two community types are needed")
    assignments = vectors.samples.withColumn("cluster_id", lit(0))
    if vectors.n_samples > 1:
        assignments = _assign_clusters(vectors, n_clusters)
    sizes = assignments.groupBy("cluster_id").agg(count("*").alias("n_samples"))
    entries = vectors.entries.join(assignments, list(SAMPLE_KEYS))
    centroids = materialize(
        entries.groupBy("cluster_id", "taxonomy_id")
        .agg(F.sum("value").alias("total"))
        .join(sizes, "cluster_id")
        .selectExpr(
            "cluster_id", "n_samples", "taxonomy_id", "total / n_samples AS mean"
        )
    )
    squared_norms = centroids.groupBy("cluster_id").agg(
        expr("sum(mean * mean) AS norm")
    )
    members = (
        lookup(entries, centroids, ["cluster_id", "taxonomy_id"])
        .groupBy(*SAMPLE_KEYS, "cluster_id")
        .agg(expr("sum(value * (value - 2 * mean)) AS excess"))
        .join(squared_norms, "cluster_id")
        .selectExpr(
            *SAMPLE_KEYS, "cluster_id", "sqrt(greatest(norm + excess, 0)) AS distance"
        )
    )
    return members, centroids


def _assign_clusters(vectors: SpeciesVectors, n_clusters: int) -> DataFrame:
    """Run Lloyd's algorithm with k-means++ initialization.

    All restarts are packed into array columns so that they share each pass over the data.
    """
    width = KMEANS_RESTARTS * n_clusters
    sample_hash = f"xxhash64({', '.join(SAMPLE_KEYS)})"
    restart_slice = f"slice(vector, {{n}} * {n_clusters} + 1, {n_clusters})"
    min_distance = f"array_min({restart_slice})"

    def compute_squared_distances(members: DataFrame, sizes: list[int]) -> DataFrame:
        cluster_sums, metrics = materialize_with_metrics(
            vectors.times(members, SPECIES_KEYS, width),
            norms=_build_array_expr("sum(pow(vector[{n}], 2))", width),
        )
        # Unit vectors are at most 2 apart, so a squared distance of 5 keeps an empty cluster empty.
        distance_exprs = (
            f"1 - 2 * vector[{n}] / {size} + {norm / size**2}D" if size else "5D"
            for n, (size, norm) in enumerate(zip(sizes, metrics["norms"]))
        )
        dot_products = vectors.times(cluster_sums, SAMPLE_KEYS, width)
        return dot_products.withColumn(
            "vector", expr(f"array({', '.join(distance_exprs)})")
        )

    seeds = [None] * width
    distances = vectors.samples.withColumn("vector", _build_array_expr("1D", width))
    exponential_draw = (
        f"-ln((pmod(hash({sample_hash}, {{n}}, step), 1000000007) + 1) / 1000000008)"
    )
    for step in range(n_clusters):
        weighted_choice = f"min_by({sample_hash}, if({min_distance} > {TOLERANCE}, {exponential_draw} / {min_distance}, NULL))"
        new_seeds = distances.withColumn("step", lit(step)).agg(
            _build_array_expr(weighted_choice, KMEANS_RESTARTS)
        )
        seeds[step::n_clusters] = new_seeds.first()[0]
        indicators = ", ".join(
            "0" if seed is None else f"int({sample_hash} = {seed}L)" for seed in seeds
        )
        members = vectors.samples.withColumn("vector", expr(f"array({indicators})"))
        distances = compute_squared_distances(
            members, [int(seed is not None) for seed in seeds]
        )

    cluster_ids = _build_array_expr(
        f"int(array_position({restart_slice}, {min_distance}) - 1)", KMEANS_RESTARTS
    )
    indicators = _build_array_expr(
        f"int(clusters[int({{n}} DIV {n_clusters})] = {{n}} % {n_clusters})", width
    )
    previous_costs = [np.inf] * KMEANS_RESTARTS
    for _ in range(MAX_ITERATIONS):
        assignments = distances.select(
            *SAMPLE_KEYS,
            cluster_ids.alias("clusters"),
            _build_array_expr(min_distance, KMEANS_RESTARTS),
        )
        members, metrics = materialize_with_metrics(
            assignments.toDF(*SAMPLE_KEYS, "clusters", "costs").withColumn(
                "vector", indicators
            ),
            sizes=_build_array_expr("sum(vector[{n}])", width),
            costs=_build_array_expr("round(avg(costs[{n}]), 12)", KMEANS_RESTARTS),
        )
        best_restart = int(np.argmin(metrics["costs"]))
        if previous_costs[best_restart] - metrics["costs"][best_restart] <= TOLERANCE:
            return members.select(
                *SAMPLE_KEYS, col("clusters")[best_restart].alias("cluster_id")
            )
        previous_costs = metrics["costs"]
        distances = compute_squared_distances(members, metrics["sizes"])
    raise ArithmeticError(
        f"the clusters have not settled after {MAX_ITERATIONS} passes"
    )


def compute_ordination(vectors: SpeciesVectors) -> tuple[DataFrame, DataFrame]:
    """Project the samples onto their first two principal components.

    Returns the sample coordinates with each axis's explained variance ratio, and the species
    loadings. Each axis is oriented so that its largest loading by magnitude is positive. An axis
    with no variance is set to zero.
    """
    mean = (F.sum("value") / max(vectors.n_samples, 1)).alias("mean")
    axes = vectors.entries.groupBy(*SPECIES_KEYS).agg(mean)
    variances = np.zeros(2)
    axes = axes.withColumn("vector", _build_array_expr("0D", 2))
    if vectors.n_samples > 1:
        axes, variances = _compute_principal_axes(vectors, axes)
    axes, metrics = materialize_with_metrics(
        axes,
        total=expr("1 - zeroifnull(sum(mean * mean))"),
        centres=_build_array_expr("zeroifnull(sum(mean * vector[{n}]))", 2),
        signs=_build_array_expr(
            "min_by(sign(vector[{n}]), (-round(abs(vector[{n}]), 9), taxonomy_id))", 2
        ),
    )
    signs = np.where(variances > TOLERANCE, metrics["signs"], 0.0).tolist()
    variance_ratios = (
        np.abs(signs) * variances / max(metrics["total"], TOLERANCE)
    ).tolist()
    coordinates = vectors.times(axes, SAMPLE_KEYS, 2).select(
        *SAMPLE_KEYS,
        *((col("vector")[n] - metrics["centres"][n]) * signs[n] for n in range(2)),
        *map(lit, variance_ratios),
    )
    loadings = axes.select(
        *SPECIES_KEYS, *(col("vector")[n] * signs[n] for n in range(2))
    )
    return (
        coordinates.toDF(*SAMPLE_KEYS, "pc1", "pc2", "explained1", "explained2"),
        loadings.toDF(*SPECIES_KEYS, "weight1", "weight2"),
    )


def _compute_principal_axes(
    vectors: SpeciesVectors, species: DataFrame
) -> tuple[DataFrame, np.ndarray]:
    """Return each species' loadings on the first two axes as ``vector``, and the axes' variances.

    Uses block Davidson iteration. Each species holds its row of the ``basis``, of the basis's
    ``image`` under the covariance matrix, and of the residuals, which the next iteration adds to
    the basis.
    """
    block_size = DAVIDSON_BLOCK_SIZE
    basis_size = RETAINED_BASIS_SIZE
    zero_vector = _build_array_expr("0D", basis_size)
    random_vector = _build_array_expr("hash(taxonomy_id, {n}) / 2e9", block_size)
    state = species.withColumns(
        {"basis": zero_vector, "image": zero_vector, "vector": random_vector}
    )
    for _ in range(MAX_ITERATIONS):
        state = materialize(state)
        scores, metrics = materialize_with_metrics(
            vectors.times(state, SAMPLE_KEYS, block_size),
            means=_build_array_expr("avg(vector[{n}])", block_size),
        )
        image = zip_with(
            "product",
            lit(metrics["means"]),
            lambda product, mean_score: product / vectors.n_samples
            - col("mean") * mean_score,
        )
        products = vectors.times(scores, SPECIES_KEYS, block_size).withColumnRenamed(
            "vector", "product"
        )
        basis_and_image = concat("basis", "vector", "image", image).alias("vector")
        subspace = materialize(
            state.join(products, *SPECIES_KEYS).select(
                *SPECIES_KEYS, "mean", basis_and_image
            )
        )
        gram, covariance = np.hsplit(
            _compute_gram_matrix(subspace)[: basis_size + block_size], 2
        )
        variances, rotation = _solve_rayleigh_ritz(gram, covariance)
        if gram.diagonal()[basis_size : basis_size + 2].max() <= TOLERANCE**2:
            axes = _rotate_vectors(
                np.vstack([rotation[:, :2], np.zeros((basis_size + block_size, 2))])
            )
            return subspace.withColumn("vector", axes), variances[:2]
        zeros = np.zeros_like(rotation)
        leading = rotation[:, :block_size]
        state = subspace.select(
            *SPECIES_KEYS,
            "mean",
            _rotate_vectors(np.vstack([rotation, zeros])).alias("basis"),
            _rotate_vectors(np.vstack([zeros, rotation])).alias("image"),
            _rotate_vectors(
                np.vstack([-leading * variances[:block_size], leading])
            ).alias("vector"),
        )
    raise ArithmeticError(f"the axes have not settled after {MAX_ITERATIONS} passes")


def _solve_rayleigh_ritz(
    gram: np.ndarray, covariance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a subspace's largest Ritz values (variances) and the coefficients of their vectors."""
    norms = np.sqrt(gram.diagonal()).clip(min=1e-15)
    eigenvalues, eigenvectors = np.linalg.eigh(gram / np.outer(norms, norms))
    is_independent = eigenvalues > 1e-7
    orthonormal = (
        eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
        / norms[:, None]
    )
    variances, rotation = np.linalg.eigh(orthonormal.T @ covariance @ orthonormal)
    padding = (0, RETAINED_BASIS_SIZE)
    rotation = np.pad((orthonormal @ rotation)[:, ::-1], [(0, 0), padding])
    return (
        np.pad(variances[::-1], padding)[:RETAINED_BASIS_SIZE],
        rotation[:, :RETAINED_BASIS_SIZE],
    )


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _rotate_vectors(matrix: np.ndarray) -> Column:
    @arrow_udf("array<double>")
    def rotate(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * matrix.shape[1]
        return pa.ListArray.from_arrays(offsets, (_as_matrix(vectors) @ matrix).ravel())

    return rotate("vector")


def _compute_gram_matrix(df: DataFrame) -> np.ndarray:
    """Compute ``X.T @ X``, where the rows of ``X`` are the values of the ``vector`` column."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matrix in (_as_matrix(batch["vector"]) for batch in batches):
            products = (matrix.T @ matrix).ravel()
            yield pa.record_batch({"cell": np.arange(len(products)), "value": products})

    partial_sums = df.select("vector").mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    )
    sums = partial_sums.groupBy("cell").sum("value").toArrow().sort_by("cell")
    return sums["sum(value)"].to_numpy().reshape(round(len(sums) ** 0.5), -1)
