"""Plain Parquet tables, ``<path>/table``, that micro-batches append to or update exactly once.

Each batch id is recorded in the table's commit marker. After a restart, Spark replays any batch
that it had not yet committed; a table that has already recorded that id skips it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from cladewise.errors import require
from cladewise.session import task_count
from cladewise.storage import (
    SCHEMA_FILE,
    Location,
    OutputFolder,
    scale_bucket_count,
    materialize,
    partition_folder_name,
    read_table,
    estimate_size_bytes,
    write_table,
)

# An upsert table doubles its bucket count when the average bucket exceeds this size.
SHELF_BYTES = 32 << 20


class AppendTable:
    """An append-only table to which each batch adds new files."""

    def __init__(self, spark: SparkSession, path: str, *divided_by: str):
        self.folder = OutputFolder(spark, path)
        self.divided_by = divided_by

    def append(self, df: DataFrame, batch_id: int, aligned: bool = False) -> DataFrame:
        """Append the batch unless it is already committed, and return its rows.

        Set ``aligned`` to skip the shuffle when each output partition's rows are already
        colocated in as few tasks as that partition needs.
        """
        if _is_batch_committed(self.folder, batch_id):
            return df
        with self.folder.publish(
            len(self.divided_by) + 2, batch_id=batch_id
        ) as staging_dir:
            write_table(df, staging_dir / "table", *self.divided_by, aligned=aligned)
        files = [
            name for name in self.folder.latest_entries() if name.endswith(".parquet")
        ]
        return _read_entries(self.folder, files)

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the partitions in ``touched_by`` without listing the others."""
        if touched_by is None:
            return self.folder.table()
        return _read_partitions(self.folder, touched_by.select(*self.divided_by))


class UpsertTable:
    """A table with one row per key, partitioned by the hash bucket column ``shelf``.

    The bucket is a hash of ``shelved_by``, a column that never changes for a key. A batch rewrites
    only the affected buckets. The bucket count grows with the table to keep rewrites cheap.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], shelved_by: str
    ):
        self.folder = OutputFolder(spark, path)
        self.keys = list(keys)
        self.shelved_by = shelved_by

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Insert the rows, replacing existing rows with the same keys."""

        def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            join_condition = [
                existing_df[key].eqNullSafe(new_df[key]) for key in self.keys
            ]
            return new_df.unionByName(
                existing_df.join(new_df, join_condition, "left_anti")
            )

        self._rewrite(updates_df, batch_id, merge)

    def accumulate(
        self,
        increments_df: DataFrame,
        batch_id: int,
        **agg_funcs: Callable[[str], Column],
    ) -> None:
        """Merge the rows into existing rows by key, using one aggregate function per column."""

        def merge(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            aggregates = (
                agg_func(name).alias(name) for name, agg_func in agg_funcs.items()
            )
            return new_df.unionByName(existing_df).groupBy(*self.keys).agg(*aggregates)

        self._rewrite(increments_df, batch_id, merge)

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only the buckets that the rows of ``touched_by`` hash to."""
        require(
            self.folder.is_finished(),
            f"no batch has been written to {self.folder.path} yet",
        )
        if touched_by is None:
            return self.folder.table().drop("shelf")
        buckets_df = touched_by.select(self._shelf(self.folder.facts()["n_shelves"]))
        return _read_partitions(self.folder, buckets_df).drop("shelf")

    def _shelf(self, n_shelves: int) -> Column:
        return pmod(xxhash64(self.shelved_by), lit(n_shelves)).alias("shelf")

    def _rewrite(
        self, df: DataFrame, batch_id: int, merge: Callable[..., DataFrame]
    ) -> None:
        # Spark saves a batch's streaming state only when its rows are consumed, even on a replay.
        df = materialize(df)
        if _is_batch_committed(self.folder, batch_id):
            return
        spark = self.folder.spark
        metadata = self.folder.facts()
        n_buckets = prev_n_buckets = metadata.get("n_shelves", task_count(spark))
        if metadata:
            existing_df = self.read(df)
            if estimate_size_bytes(existing_df) > SHELF_BYTES:
                n_buckets = scale_bucket_count(
                    spark,
                    prev_n_buckets,
                    estimate_size_bytes(self.read()) / SHELF_BYTES,
                )
            df = merge(existing_df if n_buckets == prev_n_buckets else self.read(), df)
        depth = 2 if n_buckets == prev_n_buckets else 1
        with self.folder.publish(
            depth, batch_id=batch_id, n_shelves=n_buckets
        ) as staging_dir:
            write_table(
                df.select("*", self._shelf(n_buckets)), staging_dir / "table", "shelf"
            )


def compact(spark: SparkSession, path: str) -> None:
    """Compact an append-only table into full-size files. Concurrent reads or appends are unsafe."""
    folder = OutputFolder(spark, path)
    require("batch_id" in folder.facts(), f"{path} is no table of a stream")
    partition_cols = Location(spark, f"{path}/table/{SCHEMA_FILE}").read_json()[
        "divided_by"
    ]
    with folder.publish(**folder.facts()) as staging_dir:
        write_table(
            folder.table().hint("rebalance"), staging_dir / "table", *partition_cols
        )


def _is_batch_committed(folder: OutputFolder, batch_id: int) -> bool:
    return folder.facts().get("batch_id", -1) >= batch_id


def _read_partitions(folder: OutputFolder, keys: DataFrame) -> DataFrame:
    spark = folder.spark
    root = Location(folder.spark, folder.path)
    partition_paths = (
        "/".join(
            [
                "table",
                *(
                    partition_folder_name(spark, key, str(row[key]))
                    for key in keys.columns
                ),
            ]
        )
        for row in keys.distinct().toLocalIterator()
    )
    return _read_entries(
        folder, [path for path in partition_paths if (root / path).exists()]
    )


def _read_entries(folder: OutputFolder, relative_paths: Sequence[str]) -> DataFrame:
    table_path = f"{folder.path}/table"
    return read_table(
        folder.spark,
        table_path,
        [f"{folder.path}/{path}" for path in relative_paths],
        base=table_path,
    )
