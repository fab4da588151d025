"""Scratch tables on shared cluster storage, and crash-safe output folders."""

import json
import re
import tempfile
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from copy import copy
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StringType, StructType

from cladewise.errors import require
from cladewise.session import is_local

DONE_MARKER = "_DONE"
SCHEMA_FILE = "_SCHEMA"
COMPRESSION_MARGIN = 100
# Renames are I/O-bound, so run them concurrently.
MAX_CONCURRENT_MOVES = 16

# Scratch folders owned by the innermost scratch_scope, or by the process outside any scope.
_owned_scratch_folders: ContextVar[list[str]] = ContextVar("own_scratch", default=[])


class Location:
    """A file or folder on any file system available through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __truediv__(self, name: str) -> "Location":
        """Return a child location. Reusing the file system handle avoids most JVM calls."""
        child = copy(self)
        child._path = self._new_path(f"{self.qualified()}/{name}")
        return child

    def qualified(self) -> str:
        """Return the absolute path, including its scheme."""
        return self._path.toString()

    def uri(self) -> str:
        """Return the absolute path as an encoded URI, as Spark reports it in file metadata."""
        return self._path.toUri().toString().replace(":///", ":/", 1)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        return self._fs.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match ``pattern``."""
        statuses = self._fs.globStatus(self._path.suffix(f"/{pattern}")) or []
        return sorted(status.getPath().toString() for status in statuses)

    def entries(self, depth: int = 1) -> list[str]:
        """List the relative paths ``depth`` levels deep, plus any files at shallower levels."""
        paths = []
        for status in self._fs.listStatus(self._path):
            name = status.getPath().getName()
            if depth > 1 and status.isDirectory():
                paths += (
                    f"{name}/{entry}" for entry in (self / name).entries(depth - 1)
                )
            else:
                paths.append(name)
        return sorted(paths)

    def move_to(self, target: "Location") -> None:
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.qualified()} to {target.qualified()}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically create a small JSON file."""
        temp_path = self._path.suffix(".draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"cannot create {self.qualified()}")


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        require(
            is_local(spark),
            "set spark.checkpoint.dir to a folder that all executors reach",
        )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cladewise-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing has used yet, in the folder that ``spark.checkpoint.dir`` names."""
    path = f"{_get_scratch_root(spark)}/cladewise-{prefix}-{uuid.uuid4().hex}"
    _owned_scratch_folders.get().append(path)
    return path


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders. Call only once no DataFrame depends on them."""
    folders = _owned_scratch_folders.get()
    while folders:
        _delete_recursively(Location(spark, folders.pop()))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    token = _owned_scratch_folders.set([])
    try:
        yield
    finally:
        cleanup_scratch(spark)
        _owned_scratch_folders.reset(token)


def _delete_recursively(location: Location) -> None:
    location._fs.delete(location._path, True)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it.

    This truncates lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for choosing between a broadcast and a shuffle.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute whole-table aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for ``df``, which is based on its source files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_well_below_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the estimated size is far enough below the limit to skip an exact check."""
    return estimate_size_bytes(df) * COMPRESSION_MARGIN <= max_bytes


def write_table(
    df: DataFrame, path: str, *divided_by: str, aligned: bool = False, **options: str
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it.

    ``divided_by`` lists the partition columns. Rows are rebalanced first, so that a small partition
    gets one file and a large one is written by many tasks. Set ``aligned`` to skip the rebalance
    if the rows are already distributed that way.
    """
    if divided_by and not aligned:
        df = df.hint("rebalance", *divided_by)
    df.write.options(**options).partitionBy(*divided_by).parquet(path)
    return _write_table_schema(df, path, divided_by)


def write_tables(
    df: DataFrame,
    folder: str,
    table_name: Column,
    columns: Mapping[str, list[str]],
    *divided_by: str,
) -> dict[str, DataFrame]:
    """Route rows to several new tables in one pass, without a shuffle, and return the tables.

    ``table_name`` gives each row's target table under ``folder``, and ``columns`` lists each
    table's columns. Each task should hold only a few values of the partition columns
    ``divided_by``.
    """
    spark = df.sparkSession
    staging_path = f"{folder}/_dealt"
    df.withColumn("table", table_name).write.partitionBy("table", *divided_by).parquet(
        staging_path
    )
    for name in columns:
        staged_table = Location(spark, f"{staging_path}/table={name}")
        if staged_table.exists():
            staged_table.move_to(Location(spark, f"{folder}/{name}"))
    return {
        name: _write_table_schema(
            df.select(*table_columns), f"{folder}/{name}", divided_by
        )
        for name, table_columns in columns.items()
    }


def _write_table_schema(
    df: DataFrame, path: str, divided_by: Sequence[str]
) -> DataFrame:
    metadata = {"schema": df.schema.jsonValue(), "divided_by": divided_by}
    Location(df.sparkSession, f"{path}/{SCHEMA_FILE}").write_json(metadata)
    return read_table(df.sparkSession, path)


def read_table(
    spark: SparkSession,
    path: str,
    only: Sequence[str] | None = None,
    base: str | None = None,
) -> DataFrame:
    """Read a table written by :func:`write_table`. An empty table keeps its schema.

    ``only`` lists files or folders with the same layout to read instead of ``path``. Folders named
    ``key=value`` between ``base`` and those paths become partition columns.
    """
    metadata = Location(spark, f"{path}/{SCHEMA_FILE}").read_json()
    paths = [path] if only is None else only
    schema = StructType.fromJson(metadata["schema"])
    reader = spark.read.schema(schema)
    df = (reader.option("basePath", base) if base else reader).parquet(*paths)
    for name in metadata["divided_by"]:
        # Spark reads an empty-string partition value back as null.
        if schema[name].dataType == StringType():
            df = df.withColumn(name, coalesce(name, lit("")))
    return df.select(
        *schema.names, *(name for name in df.columns if name not in schema.names)
    )


def write_bucketed(
    df: DataFrame, path: str, key: str, n_buckets: int, aligned: bool = False
) -> DataFrame:
    """Write a new Parquet table bucketed and sorted by ``key``, and read it back.

    Set ``aligned`` to skip the shuffle if each bucket's rows are already in a single partition.
    """
    spark = df.sparkSession
    partitioned_df = df if aligned else df.repartition(n_buckets, key)
    writer = partitioned_df.write.bucketBy(n_buckets, key).sortBy(key)
    with _temporary_table_name(spark) as name:
        writer.saveAsTable(name, "parquet", path=Location(spark, path).qualified())
    metadata = {
        "schema": df.schema.jsonValue(),
        "divided_by": [],
        "buckets": [key, n_buckets],
    }
    Location(spark, f"{path}/{SCHEMA_FILE}").write_json(metadata)
    return read_bucketed(spark, path)


def scale_bucket_count(
    spark: SparkSession, n_buckets: int, target_buckets: float
) -> int:
    """Double the bucket count until it reaches the target, without exceeding Spark's maximum.

    Doubling ensures that each new bucket is a subset of one old bucket.
    """
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    while n_buckets < target_buckets and 2 * n_buckets <= max_buckets:
        n_buckets *= 2
    return n_buckets


def read_bucket_count(spark: SparkSession, path: str) -> int:
    return Location(spark, f"{path}/{SCHEMA_FILE}").read_json()["buckets"][1]


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed`. Joins on the bucket key do not shuffle it."""
    metadata = Location(spark, f"{path}/{SCHEMA_FILE}").read_json()
    key, n_buckets = metadata["buckets"]
    location = (
        Location(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({StructType.fromJson(metadata["schema"]).toNullable().toDDL()})
            USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS
            LOCATION '{location}'"""
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark only tracks bucketing through its catalog.

    The table is external, so dropping it on exit leaves its files in place.
    """
    name = f"cladewise_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def partition_folder_name(spark: SparkSession, column: str, value: str) -> str:
    """Return the folder name that Spark uses for a partition value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


@dataclass(frozen=True)
class Folder:
    path: str

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"


@dataclass(frozen=True)
class Version(Folder):
    """A numbered version of a versioned folder."""

    number: int


class OutputFolder:
    """A folder whose entries, such as ``table`` and ``files``, hold a job's latest output.

    A job stages its output under ``_drafts``, so a failure leaves the previous output intact. On
    commit, the staged entries are moved into place by name. Replaced entries are archived under
    ``_superseded``, which Spark's readers skip, and nothing else in the folder is modified. If a
    commit is interrupted between moves, the next job completes it. Independently published
    outputs can share a folder by each using a different ``part``.
    """

    def __init__(self, spark: SparkSession, path: str, part: str = ""):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._root = Location(spark, self.path)
        self._mark = f"{DONE_MARKER}.{part}" if part else DONE_MARKER

    def is_finished(self) -> bool:
        """Return whether any output has been published to this folder."""
        self._settle()
        return (self._root / self._mark).exists()

    def facts(self) -> dict[str, Any]:
        """Return the metadata of the latest commit, or an empty dict if there is none."""
        return (
            (self._root / self._mark).read_json()["facts"] if self.is_finished() else {}
        )

    def table(self, name: str = "table") -> DataFrame:
        table_exists = (self._root / name / SCHEMA_FILE).exists()
        require(table_exists, f"{self.path} holds no finished output")
        return read_table(self.spark, f"{self.path}/{name}")

    def latest_entries(self) -> list[str]:
        """Return the relative paths published by the latest commit."""
        return (self._root / self._mark).read_json()["entries"]

    def publish_table(self, df: DataFrame, *divided_by: str) -> DataFrame:
        """Publish ``df`` as the folder's ``table`` and return the published table."""
        with self.publish() as staging_dir:
            write_table(df, staging_dir / "table", *divided_by)
        return self.table()

    @contextmanager
    def publish(
        self, depth: int = 1, outdated: Sequence[str] = (), **facts: Any
    ) -> Iterator[Folder]:
        """Yield an empty staging folder and commit it if the block succeeds.

        Staged entries at ``depth`` replace existing entries with the same path, so a depth of 2 or
        more merges into their parent folders. The relative paths in ``outdated`` are archived even
        if nothing replaces them. Committing moves the staged tables, so read them again afterwards.
        """
        self._settle()
        name = f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex}"
        staging_dir = self._root / f"_drafts/{name}"
        staging_dir.make_folder()
        yield Folder(f"{self.path}/_drafts/{name}")
        entries = staging_dir.entries(depth)
        manifest = {
            "facts": facts,
            "entries": entries,
            "outdated": sorted({*outdated} - {*entries}),
        }
        (staging_dir / self._mark).write_json(manifest)
        self._move_in(name)
        _delete_recursively(staging_dir)

    def _settle(self) -> None:
        staging_root = self._root / "_drafts"
        for name in staging_root.entries() if staging_root.exists() else []:
            if (staging_root / f"{name}/{self._mark}").exists():
                self._move_in(name)

    def _move_in(self, name: str) -> None:
        """Apply the manifest in a staged done marker. Steps are idempotent; the marker moves last."""
        staging_dir = self._root / f"_drafts/{name}"
        archive_dir = self._root / f"_superseded/{name}"
        manifest = (staging_dir / self._mark).read_json()

        def archive_entry(entry: str) -> None:
            if (existing := self._root / entry).exists():
                existing.move_to(archive_dir / entry)

        def commit_entry(entry: str) -> None:
            if (staged := staging_dir / entry).exists():
                archive_entry(entry)
                staged.move_to(self._root / entry)

        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(archive_entry, manifest["outdated"]))
            list(pool.map(commit_entry, manifest["entries"]))
        commit_entry(self._mark)


class VersionedFolder:
    """A folder of immutable, numbered versions, for state that running jobs continue to read.

    A version is committed once its done marker exists. The marker is written last, so an
    interrupted job leaves the previous version readable and nothing ever has to be deleted.
    Versions are listed once and newer ones are probed by number, so a long history adds no cost.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._last_seen = 0

    def version(self, number: int) -> Version:
        return Version(f"{self.path}/version={number}", number)

    def finished(self, since: int = 1) -> list[Version]:
        """Return the committed versions numbered ``since`` or higher, oldest first."""
        return list(self._finished_among(range(since, self.next_number())))

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self._finished_among(reversed(range(1, self.next_number()))), None)

    def facts(self, version: Version | None = None) -> dict[str, Any]:
        """Return a version's metadata (default: current), or an empty dict if none is committed."""
        version = version or self.current()
        return (
            Location(self.spark, version / DONE_MARKER).read_json() if version else {}
        )

    def table(self, name: str = "table") -> DataFrame:
        """Read a table from the current version."""
        current = self.current()
        require(current is not None, f"{self.path} holds no finished output")
        return read_table(self.spark, current / name)

    def next_number(self) -> int:
        """Return the next version number not used by any committed or uncommitted version."""
        latest = self._last_seen
        if not self._exists(latest):
            paths = Location(self.spark, self.path).glob("version=*")
            matches = (re.search(r"version=(\d+)$", path) for path in paths)
            latest = max((int(match[1]) for match in matches if match), default=0)
        while self._exists(latest + 1):
            latest += 1
        self._last_seen = latest
        return latest + 1

    @contextmanager
    def publish(self, number: int | None = None, **facts: Any) -> Iterator[Version]:
        """Yield a new version and commit it if the block succeeds."""
        version = self.version(number or self.next_number())
        yield version
        Location(self.spark, version / DONE_MARKER).write_json(facts)

    def _exists(self, number: int) -> bool:
        return number > 0 and Location(self.spark, self.version(number).path).exists()

    def _finished_among(self, numbers: Iterable[int]) -> Iterator[Version]:
        versions = map(self.version, numbers)
        return (
            version
            for version in versions
            if Location(self.spark, version / DONE_MARKER).exists()
        )
