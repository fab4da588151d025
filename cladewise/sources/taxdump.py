"""Read and write a folder containing the public taxonomy dump and its accession maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    from_csv,
    get,
    isnull,
    lit,
    raise_error,
    split,
    substring_index,
    when,
)

from cladewise.errors import InputError
from cladewise.functions.text import format_delimited_line, or_empty
from cladewise.sources.filenames import unescape_name
from cladewise.sources.gzip_records import read_records
from cladewise.sources.listing import list_files
from cladewise.sources.textfiles import build_file_fragments, relative_path, write_files
from cladewise.storage import Location

# File names, field separator and line ending of the dump.
NODES_FILE = "nodes.dmp"
NAMES_FILE = "names.dmp"
FIELD_SEPARATOR = "\t|\t"
LINE_ENDING = "\t|\n"

# Names, file suffix and header of the required accession maps.
ACCESSION_MAPS = ("nucl_gb", "nucl_wgs")
ACCESSION_SUFFIX = ".accession2taxid"
ACCESSION_HEADER = "accession\taccession.version\ttaxid\tgi\n"
ACCESSION_SCHEMA = "accession string, accession_version string, taxid bigint, gi bigint"
ACCESSION_CSV_OPTIONS = {"sep": "\t", "quote": "", "lineSep": "\n"}
# Spark's readers skip files and folders whose names start with a dot or an underscore.
HIDDEN_PATH_PATTERN = "(^|/)[._]"

NODE_TYPES = {"taxid": "long", "parent_taxid": "long", "taxon_rank": "string"}
NAME_TYPES = {
    "taxid": "long",
    "name_txt": "string",
    "unique_name": "string",
    "name_class": "string",
}


def _find_dump_file(spark: SparkSession, folder: str, file_name: str) -> str:
    for candidate in (file_name, f"{file_name}.gz"):
        if Location(spark, f"{folder}/{candidate}").exists():
            return f"{folder}/{candidate}"
    raise InputError(f"the taxonomy in {folder} is incomplete: {file_name} is missing")


def _read_dump(
    spark: SparkSession, folder: str, file_name: str, column_types: dict[str, str]
) -> DataFrame:
    lines = spark.read.text(_find_dump_file(spark, folder, file_name), lineSep="\n")
    fields = lines.select(split("value", r"\t\|(?:\t|\r?\z)").alias("fields"))
    return fields.select(
        [
            get("fields", index).try_cast(data_type).alias(column)
            for index, (column, data_type) in enumerate(column_types.items())
        ]
    )


def read_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first three fields of the nodes file. Unparseable values become null."""
    return _read_dump(spark, folder, NODES_FILE, NODE_TYPES)


def read_names(spark: SparkSession, folder: str) -> DataFrame:
    return _read_dump(spark, folder, NAMES_FILE, NAME_TYPES)


def write_dump(nodes: DataFrame, names: DataFrame, folder: str) -> None:
    """Write nodes and names as a dump that :func:`read_nodes` and :func:`read_names` accept."""

    def to_fragments(
        df: DataFrame, file_name: str, fields: dict[str, str]
    ) -> DataFrame:
        text = concat(
            concat_ws(FIELD_SEPARATOR, *map(or_empty, fields)), lit(LINE_ENDING)
        )
        return build_file_fragments(df, file_name, text, "taxid")

    fragments = to_fragments(nodes, NODES_FILE, NODE_TYPES).union(
        to_fragments(names, NAMES_FILE, NAME_TYPES)
    )
    dump_files = _values_to_df(nodes.sparkSession, "file", (NODES_FILE, NAMES_FILE))
    write_files(fragments, folder, ["taxid"], headers=dump_files, divisible=True)


def read_accessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all accession maps, adding ``source_file``. Both ``ACCESSION_MAPS`` must exist.

    Compressed maps are also parsed in parallel. A corrupt one fails the job.
    """
    for map_name in ACCESSION_MAPS:
        _find_dump_file(spark, folder, map_name + ACCESSION_SUFFIX)
    reader = spark.read.options(**ACCESSION_CSV_OPTIONS, recursiveFileLookup=True)
    df = reader.csv(folder, ACCESSION_SCHEMA, pathGlobFilter=f"*{ACCESSION_SUFFIX}")
    df = df.withColumn(
        "source_file", relative_path(spark, folder, "_metadata.file_path")
    )
    gzip_files = list_files(spark, folder, (f"{ACCESSION_SUFFIX}.gz",))
    gzip_files = gzip_files.filter(~col("path").rlike(HIDDEN_PATH_PATTERN))
    if not gzip_files.isEmpty():
        df = df.unionByName(_read_compressed_accessions(gzip_files))
    source_file = unescape_name(substring_index("source_file", ACCESSION_SUFFIX, 1))
    # Only the first part of a split file has a header, so detect header rows by content.
    is_header = col("accession_version").eqNullSafe("accession.version") & isnull(
        "taxid"
    )
    return df.withColumn("source_file", source_file).filter(~is_header).fillna("")


def _read_compressed_accessions(files: DataFrame) -> DataFrame:
    lines = read_records(files.withColumn("file_path", col("path")), ["line"])
    read_error = raise_error(concat_ws(" in ", "fault", "file_path"))
    line = when(isnull("fault"), col("line")).otherwise(read_error)
    fields = from_csv("line", ACCESSION_SCHEMA, ACCESSION_CSV_OPTIONS).alias("fields")
    parsed = lines.filter(line.rlike(r"\S")).select(fields, "file_path")
    return parsed.selectExpr("fields.*", "file_path AS source_file")


def write_accessions(accessions: DataFrame, folder: str) -> None:
    """Write one map per ``source_file``. Both ``ACCESSION_MAPS`` are written even if empty."""
    template = "{source_file}" + ACCESSION_SUFFIX
    required_maps = _values_to_df(
        accessions.sparkSession, "source_file", ACCESSION_MAPS
    )
    all_maps = accessions.select("source_file").union(required_maps).distinct()
    text = format_delimited_line("\t", "accession", "accession_version", "taxid", "gi")
    headers = build_file_fragments(all_maps, template, lit(ACCESSION_HEADER))
    write_files(
        build_file_fragments(accessions, template, text),
        folder,
        ["text"],
        headers,
        divisible=True,
    )


def _values_to_df(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    return spark.range(0, 1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
