"""Data skipping for lookup tables sorted by a string key, so key lookups scan few row groups."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, left, lit, sequence

from cladewise.storage import materialize, estimate_size_bytes

# Parquet skips whole row groups using min/max statistics, so keep row groups small.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 << 20)}
# Every row read is tested against its scan's range predicates, so extra ranges go in extra scans.
RANGES_PER_SCAN = 64
MAX_RANGES = 2048
MAX_PREFIX_LENGTH = 24


def sort_by_key_range(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort the rows by key, for writing with SMALL_ROW_GROUP_OPTIONS."""
    return rows.repartitionByRange(key).sortWithinPartitions(key)


def prune_by_key_ranges(
    table: DataFrame, key: str, lookup_keys: DataFrame
) -> DataFrame:
    """Return a superset of the table rows whose key is in the single-column ``lookup_keys``.

    The keys are grouped by the longest prefix that stays within the range limit, and only each
    group's min/max range is scanned. The limit grows with the table's row group count, up to
    MAX_RANGES. Sequential keys, such as the accessions of one assembly, therefore touch only a few
    row groups regardless of how many there are.
    """
    n_row_groups = estimate_size_bytes(table) // int(
        SMALL_ROW_GROUP_OPTIONS["parquet.block.size"]
    )
    range_limit = min(max(n_row_groups, RANGES_PER_SCAN), MAX_RANGES)
    prefix_lengths = explode(sequence(lit(0), lit(MAX_PREFIX_LENGTH))).alias("length")
    ranges = materialize(
        lookup_keys.toDF("key")
        .dropna()
        .select("key", prefix_lengths)
        .groupBy("length", left("key", "length").alias("prefix"))
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
    )
    valid_lengths = ranges.groupBy("length").count().filter(col("count") <= range_limit)
    selected_ranges = ranges.filter(
        col("length") == lit(valid_lengths.agg(F.max("length")).first()[0])
    ).collect()
    predicates = [
        col(key).between(row.low, row.high) for row in sorted(selected_ranges)
    ] or [lit(False)]
    predicate_batches = (
        predicates[i : i + RANGES_PER_SCAN]
        for i in range(0, len(predicates), RANGES_PER_SCAN)
    )
    return reduce(
        DataFrame.union, (table.filter(_any_of(batch)) for batch in predicate_batches)
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) == 1:
        return conditions[0]
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
