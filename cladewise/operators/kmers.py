"""Exact counts of k-mers and molecules.

K-mers are encoded as 64-bit integers and only decoded to strings for output. To limit skew, hot
k-mers are pre-aggregated before any shuffle and large samples are spread across all partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, least, length

from cladewise.errors import require
from cladewise.functions import kernels
from cladewise.functions.batches import splitmix64, slice_by_size
from cladewise.functions.kernels import COUNT_BITS, MAX_PACKED_BASES
from cladewise.functions.sequences import (
    MinimizerScheme,
    canonical,
    minimizer_runs,
    reverse_complement_code,
    decode_kmer,
)
from cladewise.operators.skew import (
    PROBE_SAMPLE_FRACTION,
    estimate_key_stats,
    top_n_per_group,
)
from cladewise.session import task_count
from cladewise.storage import materialize_with_metrics

# Shorter minimizers give longer runs; this length still has enough distinct keys for any cluster.
BIN_MINIMIZER_LENGTH = 11
BINS_PER_TASK = 16
# Approximate limit on the k-mers a task counts at a time, since each needs an entry in memory.
KMERS_AT_ONCE = 1 << 20


def kmer_spectrum(reads: DataFrame, k: int) -> DataFrame:
    """Return the ``kmer_count`` of every unambiguous canonical ``kmer`` in each sample.

    Consecutive k-mers that share a minimizer are packed into one super-k-mer and shuffled to that
    minimizer's bin. This co-locates all copies of a k-mer, so they can be unpacked and counted
    within the partition.
    """
    require(1 <= k <= MAX_PACKED_BASES, f"k must be from 1 to {MAX_PACKED_BASES}")
    last_step = f"int(tail & {(1 << COUNT_BITS) - 1})"
    kmer_bits = f"shiftleft(head, 2 * step) | shiftright(tail, {COUNT_BITS} + 2 * ({last_step} - step))"
    return (
        _super_kmers(reads, k)
        .repartition(task_count(reads.sparkSession), "sample_id", "bin")
        .selectExpr("*", f"explode(sequence(0, {last_step})) AS step")
        .selectExpr("sample_id", "bin", "copies", f"({kmer_bits}) & {4**k - 1} AS code")
        .groupBy(
            "sample_id",
            "bin",
            least("code", reverse_complement_code("code", k)).alias("code"),
        )
        .agg(F.sum("copies").alias("kmer_count"))
        .select("sample_id", decode_kmer("code", k).alias("kmer"), "kmer_count")
    )


def _super_kmers(reads: DataFrame, k: int) -> DataFrame:
    """Return each batch's distinct super-k-mers with their ``bin`` and number of ``copies``.

    Hot minimizers, detected by sampling the reads, would skew their bins, so their k-mers are
    distributed individually across all bins. There are at most four hot minimizers per task.
    """
    scheme = MinimizerScheme(k, min(k, BIN_MINIMIZER_LENGTH), spaces=0)
    sampled_runs = reads.sample(PROBE_SAMPLE_FRACTION, seed=0).select(
        inline(minimizer_runs("seq", scheme))
    )
    hot_keys, _ = estimate_key_stats(sampled_runs.dropna(), col("minimizer"))
    hot_keys = np.array([row[0] for row in hot_keys.collect()], np.int64)
    kernel_args = (hot_keys, k, scheme.length, scheme.mask, scheme.toggle)
    n_bins = BINS_PER_TASK * task_count(reads.sparkSession)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = kernels.apply_in_slices(
                kernels.super_kmers, batch["seq"], *kernel_args
            )
            keys, head, tail = packed.values.flatten()
            sample_ids = batch["sample_id"].take(packed.value_parent_indices())
            bins = (splitmix64(keys.to_numpy()) % n_bins).astype(np.int32)
            table = pa.table(
                {"sample_id": sample_ids, "bin": bins, "head": head, "tail": tail}
            )
            counts = table.group_by(table.column_names, False).aggregate(
                [([], "count_all")]
            )
            yield from counts.rename_columns({"count_all": "copies"}).to_batches()

    schema = "sample_id string, bin int, head bigint, tail bigint, copies bigint"
    return reads.select("sample_id", "seq").mapInArrow(pack_batches, schema)


def _count_histogram(
    df: DataFrame, count: str, frequency_col: str, fraction_col: str
) -> DataFrame:
    """Return the number of rows with each count and their fraction of the sample's occurrences.

    A sample with n occurrences has fewer than sqrt(2n) distinct counts, so the window is small.
    """
    occurrences = col(count) * col(frequency_col)
    return (
        df.groupBy("sample_id", count)
        .agg(F.count("*").alias(frequency_col))
        .withColumn(
            fraction_col,
            occurrences / F.sum(occurrences).over(Window.partitionBy("sample_id")),
        )
    )


def multiplicity_histogram(spectrum: DataFrame) -> DataFrame:
    """Count each sample's distinct k-mers by multiplicity."""
    multiplicities = spectrum.withColumnRenamed("kmer_count", "multiplicity")
    return _count_histogram(
        multiplicities, "multiplicity", "n_kmers", "window_fraction"
    )


def copy_histogram(reads: DataFrame) -> DataFrame:
    """Count each sample's molecules by how many times they were sequenced, on either strand."""
    molecules = (
        reads.filter(col("length") > 0)
        .groupBy("sample_id", canonical("seq"))
        .agg(F.count("*").alias("n_copies"))
    )
    return _count_histogram(molecules, "n_copies", "n_molecules", "read_fraction")


def most_frequent_kmers(reads: DataFrame, k: int, n: int) -> DataFrame:
    """Return the top ``n`` k-mers per sample, ranked by the number of reads containing them.

    K-mers are pre-aggregated per batch, and the partition count for the final aggregation scales
    with the total number of k-mers, so task memory does not grow with the input.
    """
    require(1 <= k <= MAX_PACKED_BASES, f"k must be from 1 to {MAX_PACKED_BASES}")
    eligible_reads = reads.filter(length("seq") >= k).select("sample_id", "seq")
    materialized, metrics = materialize_with_metrics(
        eligible_reads, n_kmers=F.sum(length("seq") - k + 1)
    )
    n_partitions = max(
        task_count(reads.sparkSession), (metrics["n_kmers"] or 0) // KMERS_AT_ONCE + 1
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["seq"]).to_numpy(), KMERS_AT_ONCE
            ):
                yield _count_kmers(batch[row_slice], k)

    sample_type = materialized.schema["sample_id"].dataType.simpleString()
    schema = f"sample_id {sample_type}, code bigint, n_reads bigint, kmer_count bigint"
    counts = (
        materialized.mapInArrow(count_batches, schema)
        .repartition(n_partitions, "sample_id", "code")
        .groupBy("sample_id", "code")
        .agg(F.sum("n_reads").alias("n_reads"), F.sum("kmer_count").alias("kmer_count"))
    )
    return top_n_per_group(counts, ["sample_id"], [desc("n_reads"), "code"], n).select(
        "sample_id",
        "place",
        decode_kmer("code", k).alias("kmer"),
        "n_reads",
        "kmer_count",
    )


def _count_kmers(reads: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Count occurrences and distinct reads per sample and k-mer in one batch.

    The sort is stable, so a read's occurrences of a k-mer are adjacent and only the first counts
    towards ``n_reads``.
    """
    kmers = kernels.apply_in_slices(kernels.canonical_kmers, reads["seq"], k)
    sample_codes = reads["sample_id"].dictionary_encode("encode").indices.to_numpy()
    codes = kmers.flatten().to_numpy()
    read_indices = kmers.value_parent_indices().to_numpy()
    order = np.lexsort([codes, sample_codes[read_indices]])
    codes = codes[order]
    read_indices = read_indices[order]
    is_new_group = (np.diff(codes, prepend=-1) != 0) | (
        np.diff(sample_codes[read_indices], prepend=-1) != 0
    )
    starts = np.flatnonzero(is_new_group)
    is_new_read = is_new_group | (np.diff(read_indices, prepend=-1) != 0)
    return pa.record_batch(
        {
            "sample_id": reads["sample_id"].take(read_indices[starts]),
            "code": codes[starts],
            "n_reads": np.add.reduceat(is_new_read, starts, dtype=np.int64),
            "kmer_count": np.diff(starts, append=len(codes)),
        }
    )
