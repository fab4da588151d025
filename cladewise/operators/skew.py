"""Skew-resistant joins and window operations that stay parallel when one key has most rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cladewise.functions.text import ColumnOrName
from cladewise.operators.membership import BloomFilter
from cladewise.session import get_size_setting, task_count
from cladewise.storage import (
    is_well_below_size_limit,
    materialize,
    materialize_with_metrics,
    estimate_size_bytes,
)

# Session config key and default for the maximum size of a broadcast lookup table.
BROADCAST_LIMIT_KEY = "spark.cladewise.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = "128m"

WORD_BYTES = 8
# Assumed ratio of a hash table's in-memory size to the Parquet size of its rows.
HASHING_MARGIN = 8
# Fraction of rows sampled to detect hot keys.
PROBE_SAMPLE_FRACTION = 0.01
TILE_ROWS = 256
JOIN_TILE_ROWS = 1000
# Materialized tables up to this size are sorted in a single task.
ONE_TASK_BYTES = 4 << 20


def get_broadcast_limit(spark: SparkSession) -> int:
    return get_size_setting(spark, BROADCAST_LIMIT_KEY, DEFAULT_BROADCAST_LIMIT)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialized table's in-memory size is within the broadcast limit.

    The rows are scanned and measured only when the file size is inconclusive.
    """
    limit = get_broadcast_limit(table.sparkSession)
    if estimate_size_bytes(table) > limit:
        return False
    if is_well_below_size_limit(table, limit):
        return True
    row_bytes = lit(WORD_BYTES * (1 + len(table.columns))).cast("long")
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(name))
        elif dtype.startswith("array"):
            row_bytes += zeroifnull(array_size(name)) * WORD_BYTES
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join large, skewed ``rows`` with a materialized lookup table.

    Broadcasts the table if it fits the broadcast limit; otherwise uses :func:`salted_join`.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on), how)
    return salted_join(rows, table, on, how, probe)


def sparse_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run an inner :func:`lookup` optimized for the case where most rows have no match.

    If the table exceeds the broadcast limit but a Bloom filter of its keys fits, only the rows
    that pass the filter are shuffled. The filter never changes the result.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key)
    if bloom := BloomFilter.of(table, key, get_broadcast_limit(table.sparkSession)):
        rows = materialize(bloom.sift(rows.filter(F.col(key).isNotNull()), key))
    return salted_join(rows, table, [key])


def selective_left_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Left or left anti join wide ``rows`` with a materialized table that only some of them match.

    Broadcasts the table if it fits the broadcast limit. Otherwise, if a Bloom filter of its keys
    fits, the rows are scanned twice and definite non-matches bypass the shuffle. The filter never
    changes the result. Hot keys are left to adaptive query execution (AQE) to split.
    """
    on = list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), on, how)
    # Cast to the table's key types, since equal numbers of different types can hash differently.
    key = struct(*(F.col(name).try_cast(table.schema[name].dataType) for name in on))
    if not (
        bloom := BloomFilter.of(table, key, get_broadcast_limit(table.sparkSession))
    ):
        return rows.join(table, on, how)
    candidates, unmatched = bloom.split(rows, key)
    return candidates.join(table, on, how).unionByName(
        unmatched, allowMissingColumns=True
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table fits the limit; for joins without hot keys."""
    return broadcast(table) if fits_broadcast(table) else table


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left shuffle join, salting the hot keys of ``rows``.

    Each hot key is salted in proportion to its frequency, and only the table rows for those keys
    are replicated. Hot keys are detected in ``probe``, which defaults to a sample of the rows.
    The choice of hot keys never changes the result.
    """
    spark, on = rows.sparkSession, list(on)
    key_hash = xxhash64(*on)
    hot_keys, _ = estimate_key_stats(
        rows.sample(PROBE_SAMPLE_FRACTION, seed=0) if probe is None else probe, key_hash
    )
    n_salts = coalesce("_n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            broadcast(hot_keys), key_hash == F.col("_hot_key"), "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    salted_rows = add_salt(rows, pmod(_row_hash(rows), n_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    # If the table's partitions are small, a shuffle hash join avoids sorting the large side.
    use_hash_join = (
        estimate_size_bytes(table)
        < task_count(spark) * get_broadcast_limit(spark) // HASHING_MARGIN
    )
    replicated_table = replicated_table.hint(
        "shuffle_hash" if use_hash_join else "merge"
    )
    return salted_rows.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def bucketed_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`lookup` against a table bucketed by a unique 64-bit ``key``.

    The table is never shuffled. If a sample suggests that the rows have few distinct keys, only
    those keys are shuffled, and the matching entries are broadcast back. Otherwise rows with a hot
    key get their values from a broadcast of the hot entries. Those rows, and rows with a null key,
    go through the bucketed join with a row hash as their join key to avoid skew.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), key, how)
    probe = rows.sample(PROBE_SAMPLE_FRACTION, seed=0) if probe is None else probe
    hot_keys, n_distinct = estimate_key_stats(probe, F.col(key))
    if n_distinct * WORD_BYTES * (1 + len(table.columns)) < get_broadcast_limit(
        rows.sparkSession
    ):
        distinct_keys = rows.select(key).distinct().hint("merge")
        return lookup(
            rows, materialize(table.join(distinct_keys, key)), [key], how, probe
        )
    hot_keys = hot_keys.withColumnRenamed("_hot_key", key)
    entries = table.select(key, struct(*table.drop(key).columns).alias("_hot"))
    hot_entries = hot_keys.join(
        broadcast(entries.join(broadcast(hot_keys), key, "semi")), key, "left"
    )
    is_hot_or_null = F.col("_n_salts").isNotNull() | F.col(key).isNull()
    # Only rows with a hot or null key carry their original key in addition to the join key.
    resolved_entry = F.col("_served")
    is_cold = F.col("_served").isNull()
    joined = (
        rows.join(broadcast(materialize(hot_entries)), key, "left")
        .withColumn("_served", when(is_hot_or_null, struct(key, "_hot")))
        .withColumn("_key", when(is_hot_or_null, _row_hash(rows)).otherwise(F.col(key)))
        .join(entries.toDF("_key", "_cold").hint("merge"), "_key", "left")
        .withColumn(key, when(is_cold, F.col("_key")).otherwise(resolved_entry[key]))
        .withColumn(
            "_found", when(is_cold, F.col("_cold")).otherwise(resolved_entry["_hot"])
        )
    )
    joined = joined if how == "left" else joined.filter(F.col("_found").isNotNull())
    return joined.select(*rows.columns, "_found.*")


def tiled_join(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join with a materialized table when keys may be skewed on both sides.

    Unless the table is broadcast, each side of a hot key is split into bands of about
    JOIN_TILE_ROWS rows based on sampled counts, and each pair of bands is joined as one tile.
    Banding never changes the result.
    """
    on, band_cols = list(on), ["_row_band", "_table_band"]
    if fits_broadcast(table):
        return rows.join(broadcast(table), on)

    def count_bands(df: DataFrame, band_col: str) -> DataFrame:
        n_bands = ceil(count("*") / PROBE_SAMPLE_FRACTION / JOIN_TILE_ROWS).alias(
            f"{band_col}s"
        )
        return (
            df.sample(PROBE_SAMPLE_FRACTION, seed=0)
            .groupBy(*on)
            .agg(n_bands)
            .filter(f"{band_col}s > 1")
        )

    band_counts = materialize(
        count_bands(rows, band_cols[0]).join(
            count_bands(table, band_cols[1]), on, "full"
        )
    )

    def assign_tiles(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        n_own_bands, n_other_bands = (
            coalesce(f"{col}s", lit(1)) for col in (own_col, other_col)
        )
        return lookup(df, band_counts, on, "left").select(
            *df.columns,
            pmod(_row_hash(df), n_own_bands).alias(own_col),
            explode(sequence(lit(0), n_other_bands - 1)).alias(other_col),
        )

    return (
        assign_tiles(rows, *band_cols)
        .join(assign_tiles(table, *band_cols[::-1]), on + band_cols)
        .drop(*band_cols)
    )


def bloom_filtered_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    n_rows: float,
    table_filter: BloomFilter | None = None,
) -> DataFrame:
    """Run a :func:`tiled_join` optimized for the case where most rows on both sides have no match.

    ``n_rows`` is the approximate row count of ``rows``. A Bloom filter on the smaller side's first
    join key, if it fits the broadcast limit, drops non-matches from the larger side before the
    shuffle. If that leaves fewer rows than the table has, they are used to filter the table in turn.
    A prebuilt ``table_filter`` is applied to the rows regardless of their count.
    """
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(on))
    key = on[0]
    limit = get_broadcast_limit(table.sparkSession)
    n_table_rows = table.count()
    if n_rows >= n_table_rows and not table_filter:
        table_filter = BloomFilter.of(table, key, limit)
    if table_filter:
        rows = materialize(table_filter.sift(rows, key))
        n_rows = rows.count()
    if n_rows < n_table_rows and (bloom := BloomFilter.of(rows, key, limit)):
        table = materialize(bloom.sift(table, key))
    return tiled_join(rows, table, on)


def _row_hash(rows: DataFrame) -> Column:
    return xxhash64(*(name for name, dtype in rows.dtypes if "map<" not in dtype))


def estimate_key_stats(probe: DataFrame, key: Column) -> tuple[DataFrame, float]:
    """Return the hot keys and a high estimate of key cardinality from a PROBE_SAMPLE_FRACTION sample.

    A key is hot if it has over a quarter of an average partition's rows, so there are at most four
    per partition. Each key sampled exactly once counts as 1 / PROBE_SAMPLE_FRACTION distinct keys.
    """
    counts, metrics = materialize_with_metrics(
        probe.groupBy(key.alias("_hot_key")).count(),
        total=F.sum("count"),
        n_distinct=F.sum(
            when(F.col("count") == 1, 1 / PROBE_SAMPLE_FRACTION).otherwise(1)
        ),
    )
    hot_threshold = max((metrics["total"] or 0) / task_count(probe.sparkSession) / 4, 1)
    n_salts = ceil(F.col("count") / hot_threshold).cast("int")
    hot_keys = counts.filter(F.col("count") > hot_threshold).select(
        "_hot_key", n_salts.alias("_n_salts")
    )
    return hot_keys, metrics["n_distinct"] or math.inf


def _range_partition(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Materialize sorted range partitions, adding partition ID ``_slice`` and row ID ``_place``."""
    return materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )


def with_group_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number within groups of any size, by a unique ``order``.

    The rows are range-partitioned, so a large group spans many partitions. A row's number is its
    position in its group within the partition plus the group's row count in earlier partitions.
    """
    partitioned = _range_partition(rows, [*keys, *order])
    cumulative_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(
            *keys,
            "_slice",
            (F.sum("_rows").over(cumulative_window) - F.col("_last")).alias("_by"),
        )
    )
    with_offsets = partitioned.join(offsets, [*keys, "_slice"])
    return with_offsets.select(
        *rows.columns, (F.col("_place") + F.col("_by")).alias(name)
    )


def with_global_row_index(
    table: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 0-based global row index to a materialized table, by a unique ``order``."""
    if estimate_size_bytes(table) <= ONE_TASK_BYTES:
        sorted_table = table.coalesce(1).sortWithinPartitions(*order)
        return sorted_table.withColumn(name, monotonically_increasing_id())
    numbered = with_group_row_number(
        table.withColumn("_all", lit(0)), ["_all"], order, name
    )
    return materialize(numbered.drop("_all").withColumn(name, F.col(name) - 1))


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by a unique ``order``, ranked from 1 in ``place``.

    For ``n`` up to the window group limit threshold, Spark applies the limit before the shuffle.
    """
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n <= int(threshold):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked = rows.withColumn("place", row_number)
    else:
        ranked = with_group_row_number(rows, keys, order, "place")
    return ranked.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("int")
    )


def with_previous_non_null(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the last non-null ``value`` preceding each row in its group, by a unique ``order``.

    The window runs within range partitions, and only one row per group and partition is needed to
    forward-fill values across partition boundaries.
    """
    partition_keys = [*keys, "_slice"]
    partitioned = _range_partition(rows, [*keys, *order]).withColumn("_value", value)

    def previous_non_null(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.last("_value", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    non_null_position = when(F.col("_value").isNotNull(), F.col("_place"))
    carryover_values = (
        partitioned.groupBy(*partition_keys)
        .agg(max_by("_value", non_null_position).alias("_value"))
        .select(*partition_keys, previous_non_null(keys, "_slice").alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    return (
        partitioned.withColumn("_near", previous_non_null(partition_keys, "_place"))
        .join(carryover_values, partition_keys, "left")
        .select(*rows.columns, coalesce("_near", "_carried").alias(name))
    )


def matrix_cells(
    rows: DataFrame,
    columns: DataFrame,
    keys: Sequence[str] = (),
    upper: Column | None = None,
) -> DataFrame:
    """Cross join row labels with column labels to produce the cells of one dense matrix per group.

    Use only for results that are defined as a full matrix. Each matrix is split into tiles of about
    TILE_ROWS x TILE_ROWS cells, so a large one is spread over many tasks. If rows and columns are
    the same items, pass the ``upper`` triangle condition: only half of the tiles are then
    generated, and each pair appears once, in either order.
    """
    keys = list(keys)
    tile_keys = [*keys, "_row_band", "_column_band"]
    n_bands = greatest(ceil(count("*") / TILE_ROWS), lit(1)).cast("int")
    row_band_counts = rows.groupBy(*keys).agg(n_bands.alias("_row_bands"))
    column_band_counts = columns.groupBy(*keys).agg(n_bands.alias("_column_bands"))
    global_band_counts = (
        {}
        if keys
        else {**row_band_counts.first().asDict(), **column_band_counts.first().asDict()}
    )

    def assign_tiles(labels: DataFrame, own_col: str, other_col: str) -> DataFrame:
        if keys:
            with_band_counts = labels.join(row_band_counts, keys).join(
                column_band_counts, keys
            )
        else:
            with_band_counts = labels.withColumns(
                {name: lit(n) for name, n in global_band_counts.items()}
            )
        band = pmod(_row_hash(labels), f"{own_col}s")
        first = lit(0)
        last = F.col(f"{other_col}s") - 1
        if upper is not None:
            first, last = (band, last) if labels is rows else (first, band)
        return with_band_counts.select(
            *labels.columns,
            band.alias(own_col),
            explode(sequence(first, last.cast("long"))).alias(other_col),
        ).repartition(task_count(rows.sparkSession), *tile_keys)

    tiled_rows = assign_tiles(rows, "_row_band", "_column_band")
    tiled_columns = assign_tiles(columns, "_column_band", "_row_band")
    cells = tiled_rows.join(tiled_columns.hint("merge"), tile_keys)
    if upper is not None:
        cells = cells.filter(upper | (F.col("_row_band") < F.col("_column_band")))
    return cells.drop("_row_band", "_column_band")
