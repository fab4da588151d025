"""Read and write folders of gzipped single-end FASTQ files.

A quality line may start with ``@``, so record boundaries can only be found by counting lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cladewise.functions.text import format_delimited_line, remove_suffix
from cladewise.operators.reads import sample_id_from_name
from cladewise.sources.filenames import unescape_name
from cladewise.sources.gzip_records import read_records
from cladewise.sources.listing import list_files
from cladewise.sources.textfiles import build_file_fragments, write_files
from cladewise.vocabulary import FASTQ_SUFFIX

_RECORD_FIELDS = ("header_line", "seq", "separator", "qual")


def list_fastq(spark: SparkSession, source: str) -> DataFrame:
    """List the FASTQ files in a folder or matching a glob, with ``file_path`` and ``sample_id``."""
    files = list_files(spark, source, (FASTQ_SUFFIX,))
    with_file_path = files.withColumn("file_path", unescape_name("path"))
    return with_file_path.withColumn("sample_id", sample_id_from_name("file_path"))


def read_fastq(
    spark: SparkSession, source: str, listing: DataFrame | None = None
) -> DataFrame:
    """Read one row per FASTQ record from a folder or glob, or only from the files in ``listing``.

    ``fault`` describes any record framing or gzip error. Large files are read in parallel; see
    :func:`~cladewise.sources.gzip_records.read_records`.
    """
    records = read_records(
        list_fastq(spark, source) if listing is None else listing, _RECORD_FIELDS
    )

    def strip_cr(name: str) -> Column:
        has_crlf = col("separator").endswith("\r")
        return (
            when(has_crlf, remove_suffix(name, "\r")).otherwise(col(name)).alias(name)
        )

    framing_error = when(
        ~col("separator").startswith("+"), "third line does not start with +"
    )
    parse_error = coalesce("fault", framing_error).alias("fault")
    return records.select(
        "record_id",
        "file_path",
        strip_cr("header_line"),
        strip_cr("seq"),
        strip_cr("qual"),
        parse_error,
    )


def write_fastq(records: DataFrame, folder: str, template: str = "{file_path}") -> None:
    """Write four-line records in ``record_id`` order."""
    text = format_delimited_line("\n", "header_line", "seq", lit("+"), "qual")
    fragments = build_file_fragments(records, template, text, "record_id")
    write_files(fragments, folder, ["record_id"], divisible=True)
