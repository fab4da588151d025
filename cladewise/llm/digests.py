"""Checksums of id lists, for comparing two runs without keeping the full lists."""

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, expr, sort_array

IDS_PER_PART = 4096
DIGESTS_PER_BATCH = 10_000


def compute_id_list_digests(df: DataFrame, key: str, member: str) -> DataFrame:
    """Return the ``sha256`` of each binary ``key``'s distinct integer members, joined by commas.

    Members are sorted in ascending order. Long lists are serialized in parallel chunks, which a
    single task then streams in order because SHA-256 is sequential. A long list is never held in
    memory in full.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_digests() -> Iterator[dict]:
            chunks = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for key_value, group in itertools.groupby(chunks, itemgetter(0)):
                hasher = hashlib.sha256(next(group)[1])
                for _, text in group:
                    hasher.update(b"," + text)
                yield {key: key_value, "sha256": hasher.hexdigest()}

        digests = iter_digests()
        while records := list(itertools.islice(digests, DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records)

    serialized_ids = array_join(
        sort_array(collect_set(member)).cast("array<string>"), ","
    )
    return (
        df.groupBy(key, expr(f"{member} DIV {IDS_PER_PART}").alias("part"))
        .agg(serialized_ids.cast("binary").alias("text"))
        .repartition(key)
        .sortWithinPartitions(key, "part")
        .select(key, "text")
        .mapInArrow(hash_partition, f"{key} binary, sha256 string")
    )
