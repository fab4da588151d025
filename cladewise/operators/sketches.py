"""Approximate aggregations using small sketches that are built map-side, before the shuffle."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    when,
    zeroifnull,
)

from cladewise.functions import kernels
from cladewise.functions.batches import splitmix64, group_sorted_batches
from cladewise.functions.sequences import MinimizerScheme
from cladewise.operators.classify import extract_minimizer_runs
from cladewise.operators.genomes import explode_build_genomes
from cladewise.operators.index import genome_minimizers
from cladewise.operators.skew import lookup, matrix_cells, tiled_join
from cladewise.storage import materialize, materialize_with_metrics

# 2^14 HyperLogLog registers give a standard error below 1%.
HLL_PRECISION = 14
# A bottom-k sketch keeps the set members with the smallest hashes. 4,096 members estimate
# cardinality with a standard error of 1.6%, and 8,192 estimate a proportion with one below 0.006.
CARDINALITY_SKETCH_SIZE = 4096
SIMILARITY_SKETCH_SIZE = 8192
HASH_RANGE = 2.0**63
# Number of groups per sample in the first stage of merging per-task sketches.
MERGE_GROUPS = 64

Extractor = Callable[[pa.Array], pa.Array]


def _hash_members(members: np.ndarray) -> np.ndarray:
    return (splitmix64(members) >> 1).astype(np.int64)


def _merge_bottom_k(
    sketch: np.ndarray, candidates: np.ndarray, size: int
) -> np.ndarray:
    if len(sketch) == size:
        candidates = candidates[_hash_members(candidates) < _hash_members(sketch[-1:])]
    members = np.append(sketch, candidates)
    return members[np.unique(_hash_members(members), return_index=True)[1][:size]]


def _sketch_row(
    sample_id: str, k: int, n_values: int, members: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "sample_id": [sample_id],
            "k": pa.array([k], pa.int32()),
            "n_values": [n_values],
            "members": [members],
            "hashes": [_hash_members(members)],
        }
    )


def _build_sketches(
    reads: DataFrame, extractors: Mapping[int, Extractor], size: int
) -> DataFrame:
    """Build a bottom-k sketch (``members``, ``hashes``) and count ``n_values`` per sample and ``k``.

    Each task sketches its own partition, and the sketches are merged in two stages. Only per-task
    sketches are shuffled, and no task merges more than a small fraction of a large sample's sketches.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sample_id, sample_batches in group_sorted_batches(batches, "sample_id"):
            counts = dict.fromkeys(extractors, 0)
            members_by_k = dict.fromkeys(extractors, np.zeros(0, np.int64))
            for batch in sample_batches:
                for k, extract in extractors.items():
                    values = kernels.apply_in_slices(extract, batch["seq"]).to_numpy()
                    counts[k] += len(values)
                    members_by_k[k] = _merge_bottom_k(members_by_k[k], values, size)
            yield from (
                _sketch_row(sample_id, k, counts[k], members_by_k[k])
                for k in extractors
            )

    def merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sample_id, sample_batches in group_sorted_batches(batches, "sample_id"):
            for k, k_batches in group_sorted_batches(sample_batches, "k"):
                count, members = 0, np.zeros(0, np.int64)
                for batch in k_batches:
                    count += sum(batch["n_values"].to_pylist())
                    members = _merge_bottom_k(
                        members, batch["members"].flatten().to_numpy(), size
                    )
                yield _sketch_row(sample_id, k, count, members)

    schema = "sample_id string, k int, n_values bigint, members array<bigint>, hashes array<bigint>"
    sequences = reads.select("sample_id", "seq").sortWithinPartitions("sample_id")
    sketches = sequences.mapInArrow(sketch_partition, schema)
    for salt_cols in ([pmod(F.hash("members"), lit(MERGE_GROUPS))], []):
        shuffled = sketches.drop("hashes").repartition("sample_id", "k", *salt_cols)
        sketches = shuffled.sortWithinPartitions("sample_id", "k").mapInArrow(
            merge_sketches, schema
        )
    return sketches


def estimate_distinct_kmers(reads: DataFrame, kmer_sizes: Sequence[int]) -> DataFrame:
    """Compute exact ``n_windows`` and estimated ``distinct_kmers`` per sample and k in one pass.

    Uses the k-minimum-values (KMV) estimator. Sets smaller than the sketch are counted exactly.
    """

    def extract_kmers(k: int, sequences: pa.Array) -> pa.Array:
        return kernels.canonical_kmers(sequences, k).values

    n_hashes = array_size("hashes")
    kmv_estimate = F.round(
        (CARDINALITY_SKETCH_SIZE - 1) * HASH_RANGE / array_max("hashes")
    )
    estimate = (
        when(n_hashes < CARDINALITY_SKETCH_SIZE, n_hashes)
        .otherwise(kmv_estimate)
        .cast("long")
    )
    return _build_sketches(
        reads,
        {k: partial(extract_kmers, k) for k in kmer_sizes},
        CARDINALITY_SKETCH_SIZE,
    ).select(
        "sample_id",
        "k",
        col("n_values").alias("n_windows"),
        estimate.alias("distinct_kmers"),
    )


def estimate_index_sizes(
    builds: DataFrame, contigs: DataFrame, scheme: MinimizerScheme
) -> DataFrame:
    """Estimate each build's index entries from the union of per-genome HyperLogLog sketches."""
    build_genomes = explode_build_genomes(builds)
    build_contigs = contigs.join(build_genomes, "genome", "left_semi")
    sketches = (
        genome_minimizers(build_contigs, scheme, "genome")
        .groupBy("genome")
        .agg(
            F.sum("n_kmers").alias("kmers"),
            hll_sketch_agg("minimizer", HLL_PRECISION).alias("hll"),
        )
    )
    build_stats = (
        build_genomes.join(contigs.select("genome").distinct(), "genome")
        .join(sketches, "genome", "left")
        .groupBy("build_name")
        .agg(
            F.count("*").alias("n_genomes"),
            F.sum("kmers").alias("n_kmers"),
            hll_sketch_estimate(hll_union_agg("hll", True)).alias("est_minimizers"),
        )
    )
    return builds.select("build_name").join(build_stats, "build_name", "left").fillna(0)


def frequent_minimizers(
    reads: DataFrame,
    scheme: MinimizerScheme,
    min_support: float = 0.0005,
    error: float = 0.0001,
) -> DataFrame:
    """Find minimizers covering at least ``min_support`` of all k-mers, with no false negatives.

    Each batch prunes minimizers below the ``error`` fraction of its own k-mers. So ``est_kmers``
    undercounts by less than ``error * total_kmers``, and rare minimizers are never shuffled.
    """
    min_buffer_rows = int(50 / error)

    def summarize(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        sums = pa.Table.from_batches(batches).group_by("minimizer", use_threads=False)
        sums = sums.aggregate([("n_kmers", "sum")])
        minimizers = sums["minimizer"].to_numpy()
        kmer_counts = sums["n_kmers_sum"].to_numpy()
        keep_mask = kmer_counts >= error * kmer_counts.sum()
        # Pruned k-mers are counted under a null minimizer to keep the total exact.
        return pa.record_batch(
            {
                "minimizer": pa.array(
                    [*minimizers[keep_mask].tolist(), None], pa.int64()
                ),
                "n_kmers": np.append(
                    kmer_counts[keep_mask], kmer_counts[~keep_mask].sum()
                ),
            }
        )

    def prune_infrequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= min_buffer_rows:
                yield summarize(buffer)
                buffer = []
        if buffer:
            yield summarize(buffer)

    runs = extract_minimizer_runs(reads, scheme).select("minimizer", "n_kmers").dropna()
    counts, metrics = materialize_with_metrics(
        runs.mapInArrow(prune_infrequent, "minimizer bigint, n_kmers bigint")
        .groupBy("minimizer")
        .agg(F.sum("n_kmers").alias("est_kmers")),
        total=F.sum("est_kmers"),
    )
    total = lit(metrics["total"]).cast("long")
    is_frequent = col("minimizer").isNotNull() & (
        col("est_kmers") >= (min_support - error) * total
    )
    return counts.filter(is_frequent).withColumn("total_kmers", total)


def build_sample_sketches(reads: DataFrame, scheme: MinimizerScheme) -> DataFrame:
    """Materialize a bottom-k sketch (a uniform subset) of each sample's distinct minimizers.

    All samples use the same hash function, so their sketches are comparable. A sample with few
    minimizers keeps them all, so its results are exact.
    """
    scheme_args = (scheme.k, scheme.length, scheme.mask, scheme.toggle)

    def extract_minimizers(sequences: pa.Array) -> pa.Array:
        return (
            kernels.minimizer_runs(sequences, *scheme_args)
            .values.field("minimizer")
            .drop_null()
        )

    sketches = _build_sketches(
        reads, {scheme.k: extract_minimizers}, SIMILARITY_SKETCH_SIZE
    ).filter("n_values > 0")
    return materialize(sketches.select("sample_id", "members", "hashes"))


def genome_containment(
    sketches: DataFrame, contigs: DataFrame, scheme: MinimizerScheme
) -> DataFrame:
    """Estimate, for every sample and genome, the fraction of the sample's minimizers in the genome."""
    members = sketches.select("sample_id", explode("members").alias("minimizer"))
    distinct_members = materialize(
        members.select("minimizer", col("minimizer").alias("drawn")).distinct()
    )
    # Null out minimizers that are in no sketch, so each genome keeps a row but the shuffle is small.
    genome_matches = materialize(
        lookup(
            genome_minimizers(contigs, scheme, "genome"),
            distinct_members,
            ["minimizer"],
            "left",
        )
        .select("genome", col("drawn").alias("minimizer"))
        .distinct()
    )
    match_counts = (
        tiled_join(members, genome_matches, ["minimizer"])
        .groupBy("sample_id", "genome")
        .count()
    )
    sketch_sizes = sketches.select("sample_id", array_size("members").alias("size"))
    return (
        matrix_cells(sketch_sizes, genome_matches.select("genome").distinct())
        .join(match_counts, ["sample_id", "genome"], "left")
        .select(
            "sample_id",
            "genome",
            (zeroifnull("count") / col("size")).alias("containment"),
        )
    )
