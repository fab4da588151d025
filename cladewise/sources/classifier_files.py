"""Readers and writers for classifier files: per-read calls, clade reports and read distributions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    posexplode,
    regexp_extract,
    repeat,
    split,
    struct,
    when,
)

from cladewise.functions.text import format_delimited_line, or_empty, parse_unsigned_int
from cladewise.operators.reports import REPORT_FIELDS
from cladewise.sources.filenames import parse_run_and_sample
from cladewise.sources.textfiles import (
    build_file_fragments,
    read_numbered_lines,
    write_files,
)
from cladewise.vocabulary import AMBIGUOUS_LABEL

CALLS_FILE = "{sample_id}/calls.tsv"
REPORT_FILE = "{sample_id}/report.tsv"
REPORT_TYPES = dict(
    zip(REPORT_FIELDS, ("double", "long", "long", "string", "long", "string"))
)

# File name template and header line for distribution files.
DISTRIBUTION_FILE = "database{read_len}mers.kmer_distrib"
DISTRIBUTION_HEADER = "mapped_taxid\tgenome_taxids:kmers_mapped:total_genome_kmers"

_NUMBER_PATTERN = "[0-9]{1,15}+"


def write_calls(calls: DataFrame, folder: str) -> None:
    """Write headerless TSV files of status, read ID, taxid, length and hit list, in read order."""
    text = format_delimited_line(
        "\t", "status", "read_id", "taxid", "length", "hit_list"
    )
    fragments = build_file_fragments(calls, CALLS_FILE, text, "record_id")
    write_files(fragments, folder, ["record_id"], divisible=True)


def parse_calls(lines: DataFrame) -> DataFrame:
    """Parse the read ID, taxid and hit list from call file lines; ``is_call`` flags valid lines."""
    hit_pattern = f"(?:{AMBIGUOUS_LABEL}|{_NUMBER_PATTERN}):{_NUMBER_PATTERN}"
    line_pattern = rf"\A[^\t]*+\t[^\t]*+\t{_NUMBER_PATTERN}\t[^\t]*+\t{hit_pattern}(?: {hit_pattern})*+\z"
    return lines.withColumn("fields", split("line_text", "\t")).select(
        *lines.columns,
        or_empty("line_text").rlike(line_pattern).alias("is_call"),
        get("fields", 1).alias("read_id"),
        get("fields", 2).try_cast("long").alias("taxid"),
        get("fields", 4).alias("hit_list"),
    )


def write_clade_reports(reports: DataFrame, folder: str) -> None:
    """Write six-column reports with two-decimal percentages and names indented two spaces per level."""
    lines = reports.withColumns(
        {
            "pct": col("pct").cast("decimal(5, 2)"),
            "taxon_name": concat(
                repeat(lit("  "), col("depth")), or_empty("taxon_name")
            ),
        }
    )
    write_report_lines(lines, folder, REPORT_FILE, divisible=False)


def write_report_lines(
    lines: DataFrame, folder: str, template: str, divisible: bool
) -> None:
    """Write report lines without reformatting, truncating each at a null rank code or taxon name."""
    count_cols = map(or_empty, ("pct", "clade_reads", "direct_reads"))
    taxon = concat_ws("\t", "rank_code", or_empty("taxid"), "taxon_name")
    text = format_delimited_line(
        "", concat_ws("\t", *count_cols, when(isnotnull("rank_code"), taxon))
    )
    fragments = build_file_fragments(lines, template, text, "line_no")
    write_files(fragments, folder, ["line_no"], divisible=divisible)


def read_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of ``<run>/<sample>/*report.tsv`` files. Unparseable fields are null.

    Lines are split on tabs only, so taxon names keep their indentation and quotes.
    """
    fields = [
        get("fields", i).try_cast(data_type).alias(name)
        for i, (name, data_type) in enumerate(REPORT_TYPES.items())
    ]
    return (
        read_numbered_lines(spark, folder, "*report.tsv")
        .withColumn("fields", split("line_text", "\t", len(REPORT_TYPES)))
        .select(*parse_run_and_sample("path"), "line_no", *fields)
    )


def write_distribution(distribution: DataFrame, folder: str) -> None:
    """Write one file per read length, listing each mapped taxid's ``genome:mapped:total`` entries.

    The root taxon's line lists nearly every genome, so entries are written one at a time rather
    than aggregated into a single row.
    """
    entry = concat_ws(":", "genome_taxid", "n_mapped", "n_total")
    entries = distribution.withColumn("entry", entry)
    line_window = Window.partitionBy("read_len", "mapped_taxid").orderBy("entry")
    is_first, is_last = (
        offset_fn("entry").over(line_window).isNull() for offset_fn in (lag, lead)
    )
    prefix = when(is_first, format_string("%d\t", "mapped_taxid")).otherwise(" ")
    text = concat(prefix, "entry", when(is_last, "\n").otherwise(""))
    headers = build_file_fragments(
        distribution, DISTRIBUTION_FILE, lit(DISTRIBUTION_HEADER + "\n")
    )
    sort_cols = ["mapped_taxid", "entry"]
    fragments = build_file_fragments(entries, DISTRIBUTION_FILE, text, *sort_cols)
    write_files(fragments, folder, sort_cols, headers.distinct(), divisible=True)


def parse_distribution_entries(lines: DataFrame) -> DataFrame:
    """Explode numbered distribution file lines into one row per entry or malformed line.

    ``fault`` holds the error message for an invalid line or entry.
    """
    file_pattern = DISTRIBUTION_FILE.replace(".", r"\.").format(read_len="([0-9]{1,5})")
    read_len = regexp_extract("file_path", rf"(?<![^/]){file_pattern}\z", 1).try_cast(
        "int"
    )
    fields = split("line_text", "\t")
    mapped_taxid = when(array_size(fields) == 2, parse_unsigned_int(get(fields, 0)))
    entries = when(col("mapped_taxid").isNull(), array("line_text")).otherwise(
        array_remove(split(get(fields, 1), " "), "")
    )
    is_valid_entry = col("entry").rlike(
        rf"\A{_NUMBER_PATTERN}:{_NUMBER_PATTERN}:{_NUMBER_PATTERN}\z"
    )
    numeric_cols = ("genome_taxid", "n_mapped", "n_total")
    parse_error = (
        when(col("mapped_taxid").isNull(), "not a taxid, a tab and entries")
        .when(col("n_total").isNull(), "not three numbers joined by colons")
        .when(col("n_total") == 0, "the total is 0")
    )
    return (
        lines.withColumns({"read_len": read_len, "mapped_taxid": mapped_taxid})
        .filter(
            col("read_len").isNotNull()
            & ~col("line_text").eqNullSafe(DISTRIBUTION_HEADER)
        )
        .select("*", posexplode(entries).alias("place", "entry"))
        .withColumn(
            "numbers", when(is_valid_entry, split("entry", ":")).cast("array<bigint>")
        )
        .withColumns({name: get("numbers", i) for i, name in enumerate(numeric_cols)})
        .withColumn("fault", parse_error)
        .drop("line_text", "numbers")
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the first valid entry for each run, read length, mapped taxid and genome."""
    keys = ["run_id", "read_len", "mapped_taxid", "genome_taxid"]
    first_entry = F.min(struct("file_path", "line_no", "place", "n_mapped", "n_total"))
    return (
        entries.filter(col("fault").isNull())
        .groupBy(*keys)
        .agg(first_entry.alias("first"))
        .select(*keys, "first.n_mapped", "first.n_total")
    )
