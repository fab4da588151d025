"""The status log: a folder of TSV files that form one table when concatenated in name order.

Object stores do not support appends, task retries must not duplicate entries, and runs may overlap.
Each append therefore writes a new timestamped file, and the header is a separate file sorted first.
"""

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    date_format,
    get,
    lit,
    replace,
    split,
)

from cladewise.functions.text import format_delimited_line
from cladewise.operators.skew import with_group_row_number
from cladewise.sources.textfiles import (
    build_file_fragments,
    read_numbered_lines,
    write_files,
)

# File name template, header line, and the columns written after the timestamp.
LOG_FILE = "notes-{}.tsv"
LOG_HEADER = "timestamp\tsample\tinput\tstage\trank\tstatus\tmessage\n"
LOG_FIELDS = ("sample_id", "input_path", "stage", "taxon_rank", "status", "message")


def build_log_entries(samples: DataFrame, *values: Column | str | int) -> DataFrame:
    """Build a log entry per sample and input path from the step, stage, rank, status and message."""
    names = ("step", *LOG_FIELDS[2:])
    value_cols = (
        lit(value).alias(name) for name, value in zip(names, values, strict=True)
    )
    return samples.select(*LOG_FIELDS[:2], *value_cols)


def append_notes(notes: DataFrame, folder: str) -> None:
    """Timestamp entries and append them to the log, sorted by ``input_path`` and ``step``."""
    file_name = LOG_FILE.format(f"{time.time_ns()}-{uuid.uuid4().hex}")
    now = date_format(current_timestamp(), "yyyy-MM-dd'T'HH:mm:ssxxx")
    fields = (replace(name, lit("\t"), lit(" ")) for name in LOG_FIELDS)
    lines = build_file_fragments(
        notes,
        file_name,
        format_delimited_line("\t", now, *fields),
        "input_path",
        "step",
    )
    single_row_df = notes.sparkSession.range(0, 1, numPartitions=1)
    header = build_file_fragments(single_row_df, LOG_FILE.format(0), lit(LOG_HEADER))
    write_files(lines, folder, ["input_path", "step"], header, divisible=True)


def read_status_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per log entry, with a ``note_id`` that increases in write order."""
    lines = read_numbered_lines(spark, folder, LOG_FILE.format("*"))
    lines = lines.filter(col("path") != LOG_FILE.format(0)).withColumn("log", lit(0))
    return (
        with_group_row_number(lines, ["log"], ["path", "line_no"], "note_id")
        .withColumn("fields", split("line_text", "\t", len(LOG_FIELDS) + 1))
        .select(
            "note_id",
            get("fields", 0).try_cast("timestamp").alias("noted_at"),
            *(get("fields", i).alias(name) for i, name in enumerate(LOG_FIELDS, 1)),
        )
    )
