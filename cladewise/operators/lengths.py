"""Read-length histograms and the k-mer counts derived from them.

Reads are aggregated by length first, leaving at most one row per sample and length, so window
partitions stay small regardless of the number of reads.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
)

from cladewise.errors import require
from cladewise.session import task_count

# The exclusive upper bound on k is the longest read's length or this value, whichever is greater.
MIN_K_UPPER_BOUND = 201


@dataclass(frozen=True)
class KmerSizes:
    """The values of k to profile, starting at ``least`` in increments of ``step``."""

    least: int = 20
    step: int = 1

    def __post_init__(self):
        require(
            self.least > 0 and self.step > 0,
            "the least k and the step must be positive",
        )

    def between(self, low: Column, high: Column) -> Column:
        """Return an array of the k values from ``low`` to ``high``, inclusive."""
        n_steps = ceil(greatest(low - self.least, lit(0)) / self.step)
        first_k = (self.least + n_steps * self.step).cast("int")
        return when(first_k <= high, sequence(first_k, high, lit(self.step))).otherwise(
            array()
        )

    def for_reads_up_to(self, max_length: Column) -> Column:
        """Return all k values for a sample whose longest read has ``max_length`` bases."""
        return self.between(lit(self.least), max_k(max_length))


def max_k(max_length: Column) -> Column:
    return greatest(max_length, lit(MIN_K_UPPER_BOUND)) - 1


def kmers_of_length(k: Column) -> Column:
    """Return the total number of k-mers in the reads of a histogram row."""
    return greatest(col("length") - k + 1, lit(0)) * col("read_count")


def read_lengths(reads: DataFrame) -> DataFrame:
    return reads.select("sample_id", "record_id", "read_name", "length")


def length_histogram(reads: DataFrame, key: str = "sample_id") -> DataFrame:
    return reads.groupBy(key, "length").agg(F.count("*").alias("read_count"))


def with_max_length(histogram: DataFrame, key: str) -> DataFrame:
    return histogram.withColumn(
        "longest", F.max("length").over(Window.partitionBy(key))
    )


def _with_cumulative_counts(histogram: DataFrame) -> DataFrame:
    sample_window = Window.partitionBy("sample_id")
    return histogram.withColumns(
        {
            "reads_so_far": F.sum("read_count").over(sample_window.orderBy("length")),
            "all_reads": F.sum("read_count").over(sample_window),
        }
    )


def with_cumulative_fraction(histogram: DataFrame) -> DataFrame:
    fraction = col("reads_so_far") / col("all_reads")
    return _with_cumulative_counts(histogram).select(
        *histogram.columns, fraction.alias("cumulative_fraction")
    )


def summarize_lengths(histogram: DataFrame, k: int) -> DataFrame:
    """Compute exact length statistics per sample, including the number of reads shorter than k."""
    length = col("length")
    count = col("read_count")
    midpoint_offset = 2 * col("reads_so_far") - col("all_reads")
    lower_median = F.min(when(midpoint_offset >= 0, length))
    upper_median = F.min(when(midpoint_offset > 0, length))
    return (
        _with_cumulative_counts(histogram)
        .groupBy("sample_id")
        .agg(
            F.sum(count).alias("n_reads"),
            F.sum(count * length).alias("n_bases"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            (F.sum(count * length) / F.sum(count)).alias("mean_length"),
            (lower_median / 2 + upper_median / 2).alias("median_length"),
            max_by(length, struct(count, -length)).alias("modal_length"),
            F.sum(when(length < k, count).otherwise(0)).alias("n_too_short"),
        )
    )


def kmer_matrix(
    histogram: DataFrame, key: str = "sample_id", sizes: KmerSizes = KmerSizes()
) -> DataFrame:
    """Return the k-mer count for every read length and k, in long format."""
    lengths = with_max_length(histogram, key)
    repartitioned = lengths.repartition(
        task_count(histogram.sparkSession), key, "length"
    )
    exploded = repartitioned.withColumn(
        "k", explode(sizes.for_reads_up_to(col("longest")))
    )
    return exploded.select(
        key, "length", "k", "read_count", kmers_of_length(col("k")).alias("kmer_count")
    )


def _compute_suffix_sums(
    histogram: DataFrame, count_cols: list[str], sizes: KmerSizes
) -> DataFrame:
    """Per sample and k, sum each count column over lengths >= k and add its k-mer total.

    The k-mer totals are named ``<column>_windows``. All k values between two adjacent lengths
    share the same suffix sums, so each output row is generated once instead of being aggregated
    from a length-by-k matrix.
    """
    length_desc_window = Window.partitionBy("sample_id").orderBy(desc("length"))
    length, k = col("length"), col("k")
    is_longest = row_number().over(length_desc_window) == 1
    suffix_sums = histogram.select(
        "sample_id",
        length,
        (lead(length, 1, 0).over(length_desc_window) + 1).alias("low"),
        when(is_longest, max_k(length)).otherwise(length).alias("high"),
        *(
            F.sum(name).over(length_desc_window).alias(f"{name}_tail")
            for name in count_cols
        ),
        *(
            F.sum(col(name) * length).over(length_desc_window).alias(f"{name}_bases")
            for name in count_cols
        ),
    )
    per_k = suffix_sums.withColumn("k", explode(sizes.between(col("low"), col("high"))))
    for name in count_cols:
        suffix_count = col(f"{name}_tail")
        suffix_bases = col(f"{name}_bases")
        per_k = per_k.withColumns(
            {
                name: when(k <= length, suffix_count).otherwise(0),
                f"{name}_windows": when(
                    k <= length, suffix_bases - (k - 1) * suffix_count
                ).otherwise(0),
            }
        )
    return per_k


def kmer_curve(histogram: DataFrame, sizes: KmerSizes = KmerSizes()) -> DataFrame:
    """Compute ``kmer_count`` and ``n_reads`` (reads of length >= k) per sample and k."""
    return _compute_suffix_sums(histogram, ["read_count"], sizes).select(
        "sample_id",
        "k",
        col("read_count_windows").alias("kmer_count"),
        col("read_count").alias("n_reads"),
    )


def with_slope(curve: DataFrame, key: str = "sample_id") -> DataFrame:
    """Add ``dkmer_dk``, the curve's first derivative, using second-order central differences.

    The k values may be unevenly spaced. Endpoints use one-sided differences, and a single-point
    curve has a null slope.
    """
    k_window = Window.partitionBy(key).orderBy("k")
    k, count = col("k"), col("kmer_count")
    gap_before = k - lag(k).over(k_window)
    gap_after = lead(k).over(k_window) - k
    slope_before = (count - lag(count).over(k_window)) / gap_before
    slope_after = (lead(count).over(k_window) - count) / gap_after
    central_slope = (gap_after * slope_before + gap_before * slope_after) / (
        gap_before + gap_after
    )
    slope = coalesce(central_slope, slope_before, slope_after)
    return curve.select(key, "k", "kmer_count", slope.alias("dkmer_dk"))


def usable_kmer_curve(reads: DataFrame, sizes: KmerSizes = KmerSizes()) -> DataFrame:
    """Compute the k-mer curve with counts of usable (ACGT-only) k-mers and reads containing one.

    Unambiguous segments are aggregated by length just like reads, so k-mers are never enumerated.
    """
    segment_lengths = transform(
        split("seq", "[^ACGT]+"), lambda segment: F.length(segment)
    )
    length_profiles = reads.groupBy(
        "sample_id", "length", segment_lengths.alias("stretches")
    ).count()
    # Position 0 is the read length, 1 is its longest segment, and the rest are all its segments.
    lengths = concat(array("length", array_max("stretches")), "stretches")
    position = col("place")

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    histogram = (
        length_profiles.select(
            "sample_id", "count", posexplode(lengths).alias("place", "length")
        )
        .groupBy("sample_id", "length")
        .agg(
            sum_counts_where(position == 0).alias("reads"),
            sum_counts_where(position == 1).alias("usable_reads"),
            sum_counts_where(position > 1).alias("stretches"),
        )
    )
    return _compute_suffix_sums(
        histogram, ["reads", "usable_reads", "stretches"], sizes
    ).select(
        "sample_id",
        "k",
        col("reads_windows").alias("kmer_count"),
        col("stretches_windows").alias("usable_kmers"),
        "usable_reads",
    )
