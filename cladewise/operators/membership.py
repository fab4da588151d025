"""A DataFrame-backed Bloom filter that drops non-matching rows before a join shuffles them.

Spark only injects runtime Bloom filters for keys that are read directly from a file. A filter that
is too large to broadcast is split into shards, which are broadcast one at a time.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from cladewise.functions.text import ColumnOrName
from cladewise.storage import materialize

# Each key sets a few bits of a single 64-bit word, so a lookup costs one memory access.
WORD_BITS = 64
WORDS_PER_ROW = 64
BITS_PER_KEY = 16
MAX_PROBES = 4
# With fewer bits per key, the false positive rate is too high for the filter to be useful.
LEAST_BITS_PER_KEY = 2
# Each shard costs a Spark job, so sharded filters use fewer bits per key (~3% false positives).
SHARDED_BITS_PER_KEY = 8


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter materialized as ``n_rows`` arrays of words, with ``n_probes`` bits per key.

    The rows are split into ``n_shards`` ranges of equal size.
    """

    table: DataFrame
    n_rows: int
    n_probes: int
    n_shards: int = 1

    @classmethod
    def of(
        cls, df: DataFrame, key: ColumnOrName, max_bytes: int, in_shards: bool = False
    ) -> "BloomFilter | None":
        """Build a filter from the keys in ``df``, or return None if it would be saturated.

        The false positive rate is about 1%, or higher if ``max_bytes`` limits the size. With
        ``in_shards``, a filter that would be saturated uses as many ``max_bytes`` shards as needed.
        """
        n_keys = max(df.count(), 1)
        row_bits = WORDS_PER_ROW * WORD_BITS
        n_rows = max(min(BITS_PER_KEY * n_keys, 8 * max_bytes) // row_bits, 1)
        n_shards = 1
        if n_rows * row_bits < LEAST_BITS_PER_KEY * n_keys:
            if not in_shards or row_bits > 8 * max_bytes:
                return None
            n_shards = math.ceil(SHARDED_BITS_PER_KEY * n_keys / (n_rows * row_bits))
            n_rows *= n_shards
        n_probes = min(
            max(round(math.log(2) * n_rows * row_bits / n_keys), 1), MAX_PROBES
        )
        row_index, word_index, mask = _bloom_address(key, n_rows, n_probes)
        word_indices = sequence(lit(0), lit(WORDS_PER_ROW - 1))
        dense_words = transform(word_indices, lambda i: zeroifnull(col("used")[i]))
        table = (
            df.groupBy(row_index.alias("_row"), word_index.alias("word"))
            .agg(bit_or(mask).alias("bits"))
            .groupBy("_row")
            .agg(map_from_entries(collect_list(struct("word", "bits"))).alias("used"))
            .select("_row", dense_words.alias("_words"))
        )
        table = materialize(table.sortWithinPartitions("_row"))
        return cls(table, n_rows, n_probes, n_shards)

    def sift(self, df: DataFrame, key: str) -> DataFrame:
        """Keep the rows whose key is null or may be in the filter. There are no false negatives."""
        if self.n_shards > 1:
            return self._sift_by_shard(df, key)
        probed, might_contain = self._probe(df, key)
        return probed.filter(col(key).isNull() | might_contain).select(*df.columns)

    def _sift_by_shard(self, df: DataFrame, key: str) -> DataFrame:
        """Filter shard by shard, sorting within partitions so each job skips other shards' pages.

        This writes the input once but does not shuffle it. The result is materialized.
        """
        rows_per_shard = self.n_rows // self.n_shards
        shard = floor(
            _bloom_address(key, self.n_rows, self.n_probes)[0] / rows_per_shard
        )
        staged = materialize(
            df.withColumn("_shard", shard).sortWithinPartitions("_shard")
        )
        results = []
        for shard_id in range(self.n_shards):
            in_shard = col("_row").between(
                shard_id * rows_per_shard, (shard_id + 1) * rows_per_shard - 1
            )
            shard_filter = replace(self, table=self.table.filter(in_shard), n_shards=1)
            results.append(
                materialize(
                    shard_filter.sift(staged.filter(col("_shard") == shard_id), key)
                )
            )
        return reduce(DataFrame.union, results).drop("_shard")

    def split(self, df: DataFrame, key: ColumnOrName) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, for a single-shard filter."""
        probed, might_contain = self._probe(df, key)
        return tuple(
            probed.filter(cond).select(*df.columns)
            for cond in (might_contain, ~might_contain)
        )

    def _probe(self, df: DataFrame, key: ColumnOrName) -> tuple[DataFrame, Column]:
        row_index, word_index, mask = _bloom_address(key, self.n_rows, self.n_probes)
        probed = df.join(broadcast(self.table), row_index == col("_row"), "left")
        return probed, get("_words", word_index).bitwiseAND(mask).eqNullSafe(mask)


def _bloom_address(
    key: ColumnOrName, n_rows: int, n_probes: int
) -> tuple[Column, Column, Column]:
    """Derive a key's row index, word index and bit mask from disjoint parts of one hash."""
    key_hash = xxhash64(key)
    word_index, *bit_positions = (
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(WORD_BITS - 1).cast("int")
        for i in range(1 + n_probes)
    )
    mask = lit(0).cast("long")
    for position in bit_positions:
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))
    return shiftrightunsigned(key_hash, 32) % n_rows, word_index, mask
