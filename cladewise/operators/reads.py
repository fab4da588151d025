"""Validation of raw FASTQ records into reads, plus file and sample metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    replace,
    substr,
    substring_index,
    when,
    xxhash64,
)

from cladewise.errors import require
from cladewise.functions.sequences import upper_ascii
from cladewise.functions.text import ColumnOrName, or_empty, remove_suffix
from cladewise.operators.skew import top_n_per_group
from cladewise.vocabulary import FASTQ_SUFFIX


def sample_id_from_name(path: ColumnOrName) -> Column:
    """Return the file name after its last underscore, without the suffix. Ids may not be unique."""
    name = substring_index(substring_index(path, "/", -1), "_", -1)
    return remove_suffix(name, FASTQ_SUFFIX)


def sample_id_from_path(path: ColumnOrName) -> Column:
    """Return the relative path without the suffix, replacing each slash with two underscores."""
    return replace(remove_suffix(path, FASTQ_SUFFIX), lit("/"), lit("__"))


def read_id(read_name: ColumnOrName) -> Column:
    """Return the read name without its comment."""
    return substring_index(substring_index(read_name, " ", 1), "\t", 1)


def _is_fastq_file() -> Column:
    return col("file_path").endswith(FASTQ_SUFFIX)


def _validation_error() -> Column:
    return when(
        ~or_empty("header_line").startswith("@"), "header does not start with @"
    ).when(
        length(or_empty("seq")) != length(or_empty("qual")),
        "sequence and qualities differ in length",
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Keep records from FASTQ files, adding ``sample_id`` and any validation error as ``fault``.

    An error already reported by the file reader takes precedence.
    """
    error = (
        coalesce("fault", _validation_error())
        if "fault" in records.columns
        else _validation_error()
    )
    return records.filter(_is_fastq_file()).withColumns(
        {"sample_id": sample_id_from_name("file_path"), "fault": error}
    )


def with_read_fields(validated: DataFrame) -> DataFrame:
    """Add ``read_name`` and ``length``, upper-case ``seq``, and fill null ``seq`` and ``qual``."""
    return validated.withColumns(
        {
            "read_name": substr("header_line", lit(2)),
            "seq": upper_ascii(or_empty("seq")),
            "qual": or_empty("qual"),
            "length": length(or_empty("seq")),
        }
    )


def valid_reads(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation, converted to reads."""
    return with_read_fields(validated.filter(col("fault").isNull())).drop(
        "fault", "header_line"
    )


def malformed_records(validated: DataFrame) -> DataFrame:
    return validated.filter(col("fault").isNotNull())


def find_sample_id_collisions(files: DataFrame) -> DataFrame:
    """Return the files that share a sample id with another file, which pools their reads."""
    duplicate_ids = files.groupBy("sample_id").count().filter(col("count") > 1)
    return files.join(duplicate_ids, "sample_id", "left_semi").select(
        "sample_id", "file_path"
    )


def file_manifest(records: DataFrame) -> DataFrame:
    """Return one row per raw file with its accepted flag, ids, id collisions and record counts."""
    files = (
        records.groupBy("file_path")
        .agg(
            count("*").alias("n_records"),
            count(_validation_error()).alias("n_malformed"),
        )
        .withColumns(
            {
                "accepted": _is_fastq_file(),
                "sample_id": when(_is_fastq_file(), sample_id_from_name("file_path")),
                "batch_sample_id": when(
                    _is_fastq_file(), sample_id_from_path("file_path")
                ),
            }
        )
    )
    file_counts = files.groupBy("sample_id").agg(count("*").alias("files_with_id"))
    return files.join(file_counts, "sample_id", "left").select(
        "file_path",
        "accepted",
        "sample_id",
        "batch_sample_id",
        "files_with_id",
        "n_records",
        "n_malformed",
    )


def subsample(reads: DataFrame, depth: int, seed: int) -> DataFrame:
    """Subsample each sample to at most ``depth`` reads, without replacement.

    Reads with the smallest seeded hashes of ``record_id`` are selected, so the result is
    deterministic, independent of partitioning, and a superset of any shallower subsample.
    """
    require(depth > 0, "the depth must be positive")
    sort_key = xxhash64(lit(seed).cast("long"), "record_id")
    sampled = top_n_per_group(reads, ["sample_id"], [sort_key, "record_id"], depth)
    read_counts = reads.groupBy("sample_id").agg(count("*").alias("sample_reads"))
    return sampled.join(read_counts, "sample_id").select(*reads.columns, "sample_reads")
