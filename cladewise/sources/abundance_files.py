"""Read and write abundance files: seven-column estimates, standardized tables and merged matrices.

If the input has a ``run_id`` column, each run's files are written to a separate folder. If it has
a ``file_name`` column, that value overrides the default path.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    from_csv,
    get,
    lag,
    lit,
    repeat,
    substring_index,
    when,
    zeroifnull,
)

from cladewise.functions.text import (
    parse_csv_line,
    parse_finite_number,
    format_delimited_line,
    quoted,
    remove_suffix,
)
from cladewise.operators.matrices import TAXON_KEYS
from cladewise.operators.skew import lookup, with_group_row_number
from cladewise.sources.filenames import unescape_name, parse_run_and_sample
from cladewise.sources.textfiles import build_file_fragments, read_lines, write_files
from cladewise.storage import materialize, scratch_scope

ESTIMATE_FILE = "{sample_id}/{taxon_rank}.tsv"
STANDARDIZED_FILE = "{sample_id}/{sample_id}_{taxon_rank}.csv"
MERGED_FILE = "{taxon_rank}_merged.csv"
# Each matrix row is written in chunks of at most this many columns.
COLUMNS_PER_CHUNK = 256

# Schema of an estimate file, mapping header names to Spark SQL types.
ESTIMATE_TYPES = {
    "name": "string",
    "taxonomy_id": "bigint",
    "taxonomy_lvl": "string",
    "kraken_assigned_reads": "bigint",
    "added_reads": "double",
    "new_est_reads": "double",
    "fraction_total_reads": "double",
}
ESTIMATE_HEADER = "\t".join(ESTIMATE_TYPES)


def _resolve_path_template(df: DataFrame, default_template: str) -> str:
    if "file_name" in df.columns:
        return "{file_name}"
    return (
        "{run_id}/" + default_template if "run_id" in df.columns else default_template
    )


def write_estimates(
    estimates: DataFrame, profiles: DataFrame, folder: str, divisible: bool = False
) -> None:
    """Write one TSV per profile, largest estimate first. Empty profiles get a header-only file."""
    template = _resolve_path_template(profiles, ESTIMATE_FILE)
    estimates = estimates.withColumnRenamed("taxon_name", "name")
    text = format_delimited_line("\t", *(quoted(name, "\t") for name in ESTIMATE_TYPES))
    rows = build_file_fragments(estimates, template, text, "new_est_reads")
    headers = build_file_fragments(profiles, template, lit(ESTIMATE_HEADER + "\n"))
    write_files(rows, folder, [-col("new_est_reads"), "text"], headers, divisible)


def read_estimates(
    spark: SparkSession, folder: str, pattern: str = "*.tsv"
) -> DataFrame:
    """Read ``<run>/<sample>/<rank>.tsv`` files into typed rows.

    Headers are kept as rows flagged with ``is_header`` so that header-only files are not lost.
    """
    lines = read_lines(spark, folder, pattern).filter(col("line_text") != "")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ESTIMATE_TYPES.items()
    )
    # Fields cannot contain a newline, so using it as the null marker distinguishes a quoted empty
    # string ("") from a blank field.
    options = {"sep": "\t", "escape": '"', "nullValue": "\n"}
    rank = remove_suffix(substring_index("path", "/", -1), ".tsv")
    return (
        lines.withColumn("row", from_csv("line_text", schema, options))
        .select(
            *parse_run_and_sample("path"),
            unescape_name(rank).alias("taxon_rank"),
            col("line_text").startswith(ESTIMATE_HEADER).alias("is_header"),
            "row.*",
        )
        .withColumnRenamed("name", "taxon_name")
    )


def write_standardized(
    standardized: DataFrame, profiles: DataFrame, folder: str, divisible: bool = False
) -> None:
    """One CSV ``classifier,clade,tax_id,<sample>`` for each of ``profiles``, even an empty one."""
    template = _resolve_path_template(profiles, STANDARDIZED_FILE)
    text = format_delimited_line(",", *map(quoted, TAXON_KEYS), "abundance")
    header = format_delimited_line(",", *map(lit, TAXON_KEYS), quoted("sample_id"))
    rows = build_file_fragments(standardized, template, text, "abundance")
    headers = build_file_fragments(profiles, template, header)
    write_files(rows, folder, [-col("abundance"), "text"], headers, divisible)


def parse_standardized(lines: DataFrame) -> DataFrame:
    """Parse numbered lines, adding the file's ``taxon_rank``, the taxon keys and ``last_field``.

    The parsed fields are null for malformed lines. ``abundance`` is 0 unless ``last_field`` is a
    finite number.
    """
    rank = remove_suffix(substring_index("file_path", "_", -1), ".csv")
    field_names = (*TAXON_KEYS, "last_field")
    return (
        lines.withColumns(
            {
                "taxon_rank": rank,
                "fields": parse_csv_line("line_text", len(field_names)),
            }
        )
        .withColumns({name: get("fields", i) for i, name in enumerate(field_names)})
        .withColumn("abundance", zeroifnull(parse_finite_number("last_field")))
        .drop("fields")
    )


def write_matrices(cells: DataFrame, samples: DataFrame, folder: str) -> None:
    """Write one wide CSV per matrix in ``samples``, with sample columns sorted by name.

    The matrices are sparse, so only nonzero cells and the last cell of each row chunk are sorted.
    Each of these cells also emits the run of zeros that precedes it, so neither a full matrix nor
    a full row is ever held in memory.
    """
    template = _resolve_path_template(samples, MERGED_FILE)
    matrix_keys = [name for name in samples.columns if f"{{{name}}}" in template]
    join_keys = [*matrix_keys, "sample_id"]
    column_no = col("column")
    prev_column_no = col("previous")
    is_zero = col("abundance").eqNullSafe(0)
    is_last_column = column_no == col("width")
    chunk_offset = column_no - 1 - (column_no - 1) % COLUMNS_PER_CHUNK
    chunk_window = Window.partitionBy(*matrix_keys, *TAXON_KEYS, chunk_offset).orderBy(
        column_no
    )

    def build_cell_fragments(df: DataFrame, label: Column, value: Column) -> DataFrame:
        zeros = repeat(lit(",0.0"), (column_no - prev_column_no - 1).cast("int"))
        prefix = when(prev_column_no == 0, col("label"))
        suffix = when(is_last_column, "\n")
        text = concat_ws("", prefix, zeros, lit(","), value, suffix)
        return build_file_fragments(
            df.withColumn("label", label), template, text, "label", "column"
        )

    with scratch_scope(cells.sparkSession):
        cells, samples = cells.select(
            *join_keys, *TAXON_KEYS, "abundance"
        ), samples.select(*join_keys)
        numbered_samples = with_group_row_number(
            samples, matrix_keys, ["sample_id"], "column"
        )
        widths = samples.groupBy(*matrix_keys).agg(count("*").alias("width"))
        sample_columns = materialize(numbered_samples.join(widths, matrix_keys))
        chunk_ends = sample_columns.filter(
            (column_no % COLUMNS_PER_CHUNK == 0) | is_last_column
        )
        sparse_cells = lookup(cells.filter(~is_zero), sample_columns, join_keys)
        sparse_cells = sparse_cells.unionByName(
            lookup(cells.filter(is_zero), chunk_ends, join_keys)
        )
        lagged_column_no = coalesce(lag(column_no).over(chunk_window), chunk_offset)
        sparse_cells = materialize(
            sparse_cells.withColumn("previous", lagged_column_no)
        )
        header_cells = sample_columns.withColumn("previous", column_no - 1)
        headers = build_cell_fragments(
            header_cells, lit(",".join(TAXON_KEYS)), quoted("sample_id")
        )
        rows = build_cell_fragments(
            sparse_cells, concat_ws(",", *map(quoted, TAXON_KEYS)), col("abundance")
        )
        write_files(rows, folder, ["label", "column"], headers, divisible=True)


def copy_as_matrices(lines: DataFrame, folder: str) -> None:
    """Write matrices that have a single standardized file by copying that file's lines verbatim."""
    text = format_delimited_line("", "line_text")
    fragments = build_file_fragments(
        lines, _resolve_path_template(lines, MERGED_FILE), text, "line_no"
    )
    write_files(fragments, folder, ["line_no"], divisible=True)
