"""List input files recursively on executors, without collecting the listing to the driver."""

import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count_if, isnull, lit

from cladewise.operators.skew import with_global_row_index
from cladewise.session import task_count
from cladewise.sources.file_systems import require_existing_path, resolve_shared_folder
from cladewise.storage import Location, materialize_with_metrics

# Maximum number of discovered subfolders a task lists before deferring the rest to the next pass.
# A small tree then takes one job regardless of depth, and a wide one is spread across all tasks.
FURTHER_FOLDERS = 128
# Glob wildcards and their regex equivalents.
WILDCARDS = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "bytes": pa.int64(), "modified": pa.int64()}
)


def list_files(
    spark: SparkSession, source: str, suffixes: tuple[str, ...]
) -> DataFrame:
    """List the files under a folder, or matching a glob, that end with one of the suffixes.

    Globs support ``?``, ``*`` and ``**``. Each row has ``uri``, ``bytes``, ``modified``, a still
    escaped ``path`` relative to the last folder before any wildcard, and a zero-based ``file_no``
    in path order.
    """
    folder, pattern = source, "**"
    if not Location(spark, source).exists() and (
        glob_match := re.search(r"[^/]*[*?]", source)
    ):
        folder = source[: glob_match.start()] or "."
        pattern = source[glob_match.start() :]
    indexed_files = with_global_row_index(
        walk_files(spark, folder, pattern, suffixes), ["path"], "file_no"
    )
    base_uri = lit(f"{Location(spark, folder).qualified()}/")
    return indexed_files.withColumn("uri", concat(base_uri, "path"))


def walk_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "**",
    suffixes: tuple[str, ...] = ("",),
) -> DataFrame:
    """Return a materialized listing (``path``, ``bytes``, ``modified``) of a folder's matching files."""
    tokens = re.split(f"({'|'.join(map(re.escape, WILDCARDS))})", pattern)
    path_regex = re.compile(
        "".join(WILDCARDS.get(t) or re.escape(t) for t in tokens), re.DOTALL
    )
    qualified_path = require_existing_path(spark, folder).qualified()

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_shared_folder(qualified_path)
        pending = deque(path for batch in batches for path in batch["path"].to_pylist())
        remaining_listings = len(pending) + FURTHER_FOLDERS
        while pending and remaining_listings:
            files = []
            remaining_listings = remaining_listings - 1
            selector = fs.FileSelector(
                f"{base_path}/{pending.popleft()}".removesuffix("/")
            )
            for info in file_system.get_file_info(selector):
                path = info.path[len(base_path) :].lstrip("/")
                if info.type == fs.FileType.Directory:
                    if "**" in pattern or path.count("/") < pattern.count("/"):
                        pending.append(path)
                elif (
                    info.is_file
                    and path.endswith(suffixes)
                    and path_regex.fullmatch(path)
                ):
                    files.append(
                        {"path": path, "bytes": info.size, "modified": info.mtime_ns}
                    )
            yield pa.RecordBatch.from_pylist(files, _LISTING_SCHEMA)
        yield pa.RecordBatch.from_pylist(
            [{"path": path} for path in pending], _LISTING_SCHEMA
        )

    folders, files = (
        spark.range(0, 1, numPartitions=1).select(lit("").alias("path")),
        None,
    )
    while True:
        entries, metrics = materialize_with_metrics(
            folders.mapInArrow(
                list_folders, "path string, bytes bigint, modified bigint"
            ),
            n_folders=count_if(isnull("bytes")),
        )
        files = entries if files is None else files.union(entries)
        if not metrics["n_folders"]:
            return files.filter("bytes IS NOT NULL")
        n_tasks = min(metrics["n_folders"], task_count(spark))
        folders = entries.filter("bytes IS NULL").repartition(n_tasks, "path")
