"""Distributed reading and writing of folders of named text files."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    replace,
    row_number,
    substr,
    url_decode,
    when,
)

from cladewise.functions.text import ColumnOrName, as_column, format_delimited_line
from cladewise.operators.skew import lookup
from cladewise.session import get_size_setting, task_count
from cladewise.sources.file_systems import require_existing_path
from cladewise.sources.filenames import (
    strip_top_level_folder,
    render_file_path,
    top_level_folder,
)
from cladewise.sources.listing import walk_files
from cladewise.sources.named_files import concatenate_files, save_files
from cladewise.storage import (
    Location,
    is_well_below_size_limit,
    materialize_with_metrics,
    new_scratch_path,
    scratch_scope,
)

PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def build_file_fragments(
    df: DataFrame, template: str, text: Column, *extra_columns: str
) -> DataFrame:
    """Return each row's ``text`` and target ``file``, rendered from a template over its columns."""
    return df.select(
        render_file_path(template).alias("file"), *extra_columns, text.alias("text")
    )


def write_files(
    fragments: DataFrame,
    folder: str,
    order: Sequence[ColumnOrName],
    headers: DataFrame | None = None,
    divisible: bool = False,
) -> None:
    """Write each row's ``text`` to its ``file`` under ``folder``, in ``order``, after ``headers``.

    The text must include its line endings, and a file may contain only a header. Files ending in
    ``.gz`` are compressed. Set ``divisible`` for files that grow with the input: large files are
    then sorted and compressed in parallel parts, which a single task concatenates. Otherwise file
    sizes must be bounded, for example by the taxonomy. Either way, each name produces one file.
    """
    if headers is not None:
        order = ["section", *order]
        fragments = fragments.withColumn("section", lit(1)).unionByName(
            headers.withColumn("section", lit(0)), allowMissingColumns=True
        )
    spark = fragments.sparkSession
    with scratch_scope(spark):
        large_files = _find_large_files(fragments) if divisible else None
        if large_files is None:
            partitioned_df = fragments.repartition(task_count(spark), "file")
            sorted_df = partitioned_df.sortWithinPartitions("file", *order)
            save_files(sorted_df.selectExpr("file", "text AS content"), folder)
        else:
            _write_in_parts(
                lookup(fragments, large_files, ["file"], "left"), folder, order
            )


def _find_large_files(fragments: DataFrame) -> DataFrame | None:
    max_bytes = get_size_setting(fragments.sparkSession, PARTITION_SIZE_SETTING, "64m")
    if is_well_below_size_limit(fragments, max_bytes):
        return None
    sizes = fragments.groupBy("file").agg(F.sum(octet_length("text")).alias("bytes"))
    large_files, metrics = materialize_with_metrics(
        sizes.filter(col("bytes") > max_bytes), n=count("*")
    )
    return large_files if metrics["n"] else None


def _write_in_parts(
    fragments: DataFrame, folder: str, order: Sequence[ColumnOrName]
) -> None:
    """Range-partition, splitting only files with non-null ``bytes``, then concatenate the parts."""
    spark = fragments.sparkSession
    staging_path = new_scratch_path(spark, "parts")
    range_keys = (when(col("bytes").isNotNull(), as_column(key)) for key in order)
    sorted_df = fragments.repartitionByRange("file", *range_keys).sortWithinPartitions(
        "file", *order
    )
    part_path_expr = "format_string('%07d/%s', spark_partition_id(), file) AS file"
    save_files(sorted_df.selectExpr(part_path_expr, "text AS content"), staging_path)
    parts = (
        walk_files(spark, staging_path)
        .selectExpr("substr(path, instr(path, '/') + 1) AS file", "path AS part")
        .repartition(task_count(spark), "file")
        .sortWithinPartitions("file", "part")
    )
    concatenate_files(parts, folder, staging_path)


def restore_lines(lines: DataFrame, folder: str, template: str) -> None:
    """Write archived lines back to their files. A missing first line is written as a blank line."""
    fragments = build_file_fragments(
        lines, template, format_delimited_line("", "line_text"), "line_no"
    )
    is_first = col("line_no") == 1
    first_lines = fragments.groupBy("file").agg(
        coalesce(F.max(when(is_first, col("text"))), lit("\n")).alias("text")
    )
    write_files(
        fragments.filter(~is_first), folder, ["line_no"], first_lines, divisible=True
    )


def relative_path(spark: SparkSession, folder: str, uri: ColumnOrName) -> Column:
    """Convert a scanned file's URI to a path relative to ``folder``, keeping file name escapes."""
    location = Location(spark, folder)
    base = posixpath.dirname(location.uri()) if location.is_file() else location.uri()
    path = substr(replace(uri, lit(":///"), lit(":/")), lit(len(base.rstrip("/")) + 2))
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)


def _scan_text_files(
    spark: SparkSession, folder: str, pattern: str, separator: str
) -> DataFrame:
    return spark.read.text(
        require_existing_path(spark, folder).qualified(),
        lineSep=separator,
        pathGlobFilter=pattern,
        recursiveFileLookup=True,
    )


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read ``path`` and ``line_text`` from one file, or recursively from all matching files."""
    return _scan_text_files(spark, folder, pattern, "\n").select(
        relative_path(spark, folder, "_metadata.file_path").alias("path"),
        col("value").alias("line_text"),
    )


def read_numbered_lines(
    spark: SparkSession, folder: str, pattern: str = "*", separator: str = "\n"
) -> DataFrame:
    """Like :func:`read_lines`, with a 1-based ``line_no``. Large files are still read in splits."""
    raw_df = _scan_text_files(spark, folder, pattern, separator)
    return _add_line_numbers(raw_df, relative_path(spark, folder, "uri"))


def read_listed_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Like :func:`read_numbered_lines` for a list of files, with each file's URI as ``path``."""
    paths = sorted({require_existing_path(spark, file).qualified() for file in files})
    return _add_line_numbers(spark.read.text(paths), col("uri"))


def _add_line_numbers(raw_df: DataFrame, path: Column) -> DataFrame:
    """Number lines within each split, offset by the line count of the file's preceding splits."""
    split_keys = ["uri", "split_start"]
    lines = raw_df.selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS arrival",
        "value AS line_text",
    ).withColumn(
        "place", row_number().over(Window.partitionBy(*split_keys).orderBy("arrival"))
    )
    # Reference the same columns as `lines` so that the count reuses its scan and shuffle.
    n_lines = F.max(when(col("line_text").isNotNull(), col("place")))
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy(*split_keys)
    )
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(n_lines.alias("n_lines"))
        .withColumn("path", path)
        .withColumn("lines_before", cumulative_lines - col("n_lines"))
    )
    line_no = (col("lines_before") + col("place")).alias("line_no")
    return lines.join(split_offsets, split_keys).select("path", line_no, "line_text")


def read_run_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read numbered lines from files laid out as ``<run_id>/<file_path>`` under ``folder``."""
    return read_numbered_lines(spark, folder, pattern).select(
        top_level_folder("path").alias("run_id"),
        strip_top_level_folder("path").alias("file_path"),
        "line_no",
        "line_text",
    )
