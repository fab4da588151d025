"""Parsers and writers for read profiling files: read lengths, wide k-mer matrices and k-mer curves."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    regexp_extract,
    replace,
    split,
    substr,
    transform,
    when,
    zeroifnull,
)

from cladewise.functions.text import format_delimited_line, parse_unsigned_int
from cladewise.operators.lengths import KmerSizes, kmers_of_length, with_max_length
from cladewise.session import task_count
from cladewise.sources.filenames import render_file_path
from cladewise.sources.textfiles import build_file_fragments, write_files

LENGTHS_FILE = "{sample_id}_read_length_dist.txt"
KMER_MATRIX_FILE = "{sample_id}_kmer_dist.csv"
KMER_CURVE_FILE = "{sample_id}_kmer_long_dist.csv"

MAX_LENGTH_DIGITS = 5
K_PREFIX = "k_"


def write_lengths(reads: DataFrame, folder: str) -> None:
    """Write headerless TSV files of read name and length, replacing tabs in names with spaces."""
    text = format_delimited_line(
        "\t", replace("read_name", lit("\t"), lit(" ")), "length"
    )
    fragments = build_file_fragments(reads, LENGTHS_FILE, text, "record_id")
    write_files(fragments, folder, ["record_id"], divisible=True)


def parse_lengths(lines: DataFrame) -> DataFrame:
    """Add a ``length`` column parsed from read-length file lines; it is null for invalid lines."""
    pattern = rf"\A[^\t]*+\t([0-9]{{1,{MAX_LENGTH_DIGITS}}})\z"
    return lines.withColumn(
        "length", regexp_extract("line_text", pattern, 1).try_cast("int")
    )


def write_kmer_matrices(
    histogram: DataFrame,
    folder: str,
    sizes: KmerSizes,
    template: str = KMER_MATRIX_FILE,
) -> None:
    """Write wide CSVs (``length,count,k_20,...``), each with the k columns its longest read needs."""
    df = histogram.withColumn("file", render_file_path(template))
    df = with_max_length(df.repartition(task_count(df.sparkSession), "file"), "file")
    k_values = sizes.for_reads_up_to(col("longest"))

    def format_line(prefix: Column, cell_fn: Callable[[Column], Column]) -> Column:
        cells = transform(k_values, lambda k: cell_fn(k).cast("string"))
        return format_delimited_line("", concat_ws(",", prefix, cells)).alias("text")

    header = format_line(lit("length,count"), lambda k: concat(lit(K_PREFIX), k))
    body = format_line(concat_ws(",", "length", "read_count"), kmers_of_length)
    headers = df.filter(col("length") == col("longest")).select("file", header)
    write_files(df.select("file", "length", body), folder, ["length"], headers)


def parse_k_label(label: Column) -> Column:
    """Parse k from a column label such as ``k_25``; return null for any other format."""
    digits = when(label.startswith(K_PREFIX), substr(label, lit(len(K_PREFIX) + 1)))
    return parse_unsigned_int(digits, MAX_LENGTH_DIGITS).cast("int")


def sum_kmer_matrices(lines: DataFrame) -> DataFrame:
    """Compute ``kmer_count`` per ``file_path`` and ``k`` from the numbered lines of wide matrices.

    Cells are grouped by column position along with their header cell, so files with different
    columns share one query plan. Cells that are not unsigned integers are ignored.
    """
    is_header = col("line_no") == 1
    cells = lines.select(
        "*", posexplode(split("line_text", ",")).alias("position", "cell")
    )
    return (
        cells.groupBy("file_path", "position")
        .agg(
            F.max(when(is_header, parse_k_label(col("cell")))).alias("k"),
            F.sum(when(~is_header, parse_unsigned_int("cell"))).alias("total"),
        )
        .filter(col("k").isNotNull())
        .groupBy("file_path", "k")
        .agg(zeroifnull(F.sum("total")).alias("kmer_count"))
    )


def write_kmer_curves(
    curves: DataFrame, folder: str, template: str = KMER_CURVE_FILE
) -> None:
    columns = ("k", "kmer_count", "dkmer_dk")
    fragments = build_file_fragments(
        curves, template, format_delimited_line(",", *columns), "k"
    )
    headers = fragments.select(
        "file", lit(",".join(columns) + "\n").alias("text")
    ).distinct()
    write_files(fragments, folder, ["k"], headers)
