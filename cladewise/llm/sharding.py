"""Sharding by jump consistent hashing (Lamping and Veach, 2014) in pure Spark SQL expressions.

A row's shard depends only on its key and the shard count, so no lookup table is needed. When shards
are added, only the rows assigned to the new shards move.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from cladewise.errors import require
from cladewise.llm.documents import wrap_rows, unwrap_rows
from cladewise.operators.skew import with_group_row_number

# Multiplier of the paper's 64-bit linear congruential generator (LCG), whose increment is 1.
MULTIPLIER = 2862933555777941757
# A key needs about ln(n_shards) jumps. Even with 2^31 shards, fewer than 1 in 10^50 exceed this.
MAX_JUMPS = 128
LOW_32_MASK = (1 << 32) - 1


def jump_hash(key: Column, n_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit integer key, matching the published algorithm."""
    require(0 < n_shards < 1 << 31, "the number of shards must be from 1 to 2^31 - 1")

    def make_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _lcg_step(state["high"], state["low"])
        target = (state["target"] + 1) * (float(1 << 31) / (shiftright(high, 1) + 1))
        next_state = make_state(high, low, state["target"], target)
        return when(state["target"] < n_shards, next_state).otherwise(state)

    key = key.cast("long")
    initial_state = make_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(LOW_32_MASK), lit(0), lit(0)
    )
    iterations = sequence(lit(1), lit(min(n_shards, MAX_JUMPS)))
    return aggregate(
        iterations, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def _lcg_step(high: Column, low: Column) -> tuple[Column, Column]:
    """Advance the LCG one step, using 32-bit halves because ANSI arithmetic fails on overflow.

    The multiplier's low half is treated as signed, which keeps every product within 64 bits.
    """
    multiplier_high, multiplier_low = divmod(MULTIPLIER + (1 << 31), 1 << 32)
    multiplier_low -= 1 << 31
    next_low = low * multiplier_low + 1
    next_high = high * multiplier_low + low * multiplier_high + shiftright(next_low, 32)
    return next_high.bitwiseAND(LOW_32_MASK), next_low.bitwiseAND(LOW_32_MASK)


def compute_shard(df: DataFrame, key: str, n_shards: int) -> Column:
    """Compute each row's shard. Integer keys are used as is, others are hashed, and null gets 0."""
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    int_key = when(col(key).isNull(), 0).otherwise(
        col(key) if is_integer else xxhash64(key)
    )
    return jump_hash(int_key, n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based, gapless index in its shard in key order.

    Rows with the same key, including null, share a shard and get consecutive slots ordered by row
    hash. Existing ``shard`` and ``slot`` columns are replaced. Row numbering is distributed across
    tasks, even within a single shard or a hot key with many distinct rows.
    """
    numbered_df = with_group_row_number(
        _with_shard_keys(df, n_shards, key), ["shard"], ["key", "digest"], "number"
    )
    return unwrap_rows(numbered_df, shard=col("shard"), slot=col("number") - 1)


def write_shards(
    df: DataFrame, folder: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write a new Parquet table with a ``shard=<n>`` partition for each non-empty shard.

    A large shard is written by multiple tasks; reading its files in name order yields its rows in
    slot order. An existing ``shard`` column is replaced.
    """
    sort_cols = ["shard", "key", "digest"]
    sorted_df = (
        _with_shard_keys(df, n_shards, key)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    unwrap_rows(sorted_df, shard=col("shard")).write.partitionBy("shard").parquet(
        folder
    )


def _with_shard_keys(df: DataFrame, n_shards: int, key: str) -> DataFrame:
    """Wrap rows and add ``shard``, ``key`` and a row ``digest`` that salts hot keys."""
    return wrap_rows(
        df,
        compute_shard(df, key, n_shards).alias("shard"),
        col(key).alias("key"),
        xxhash64(struct("*").cast("string")).alias("digest"),
    )


def find_moved_rows(
    df: DataFrame, n_before: int, n_after: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``shard`` and ``new_shard``."""
    shard_cols = {
        "shard": compute_shard(df, key, n_before),
        "new_shard": compute_shard(df, key, n_after),
    }
    return df.withColumns(shard_cols).filter("shard != new_shard")
