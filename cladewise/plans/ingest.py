"""Jobs that ingest raw input files into validated tables."""

from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, when

from cladewise.operators import genomes, reads, taxonomy
from cladewise.operators.alignment import Search
from cladewise.operators.skipping import SMALL_ROW_GROUP_OPTIONS, sort_by_key_range
from cladewise.plans.findings import write_findings, warn_if_any
from cladewise.session import run_concurrently
from cladewise.sources import fasta, fastq, taxdump
from cladewise.storage import (
    Folder,
    OutputFolder,
    materialize,
    write_table,
    write_tables,
)

# Subdirectory of a sequence catalogue that holds its search tables.
SEEDS_DIR = "seeds"


def write_reads(records: DataFrame, staging: Folder) -> None:
    """Write valid records as reads partitioned by sample, and quarantine malformed records.

    The records are already grouped by file, so this takes one pass and adds no shuffle.
    """
    validated = reads.validate_records(records)
    is_malformed = col("fault").isNotNull()
    observation = Observation()
    rows = (
        reads.with_read_fields(validated)
        .withColumn("header_line", when(is_malformed, col("header_line")))
        .observe(observation, count("fault").alias("n"))
    )
    target_table = when(is_malformed, "quarantine").otherwise("table")
    columns_by_table = {
        "table": reads.valid_reads(validated).columns,
        "quarantine": validated.columns,
    }
    write_tables(rows, staging.path, target_table, columns_by_table, "sample_id")
    warn_if_any(observation.get["n"], staging / "quarantine", "malformed records")


def ingest_fastq(spark: SparkSession, raw_folder: str, output: str) -> DataFrame:
    """Ingest gzipped FASTQ files from a folder or glob into a reads table, and return it."""
    records = fastq.read_fastq(spark, raw_folder)
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        write_reads(records, staging)
    return folder.table()


def ingest_fasta(
    spark: SparkSession, genome_folder: str, output: str, chunked: bool = False
) -> DataFrame:
    """Ingest the FASTA files of all genomes into a contigs table partitioned by genome.

    With ``chunked``, contigs may be of any size. Each contig then has one row per ``piece_no``,
    whose ``seq`` starts at the 0-based ``base_offset``.
    """
    records = (fasta.read_pieces if chunked else fasta.read_fasta)(spark, genome_folder)
    contigs = genomes.parse_contigs(records).drop("masked_seq")
    return OutputFolder(spark, output).publish_table(contigs, "genome")


def measure_genomes(spark: SparkSession, genome_folder: str, output: str) -> DataFrame:
    """Write each genome's size, N50, ambiguous bases and GC content without shuffling sequences."""
    chunks = genomes.parse_contigs(fasta.read_pieces(spark, genome_folder))
    return OutputFolder(spark, output).publish_table(genomes.contig_stats(chunks))


def prepare_taxonomy(spark: SparkSession, dump_folder: str, output: str) -> DataFrame:
    """Build the taxonomy tree with taxon names from a dump; later calls reuse the stored tree."""
    folder = OutputFolder(spark, output)
    if not folder.is_finished():
        nodes = taxdump.read_nodes(spark, dump_folder)
        names = taxdump.read_names(spark, dump_folder)
        nodes = materialize(nodes)
        tree = taxonomy.build_tree(nodes)
        unrooted = taxonomy.find_unrooted_nodes(nodes, tree)
        with folder.publish() as staging:
            run_concurrently(
                spark,
                lambda: write_table(
                    taxonomy.with_names(tree, names), staging / "table"
                ),
                lambda: write_findings(
                    unrooted, staging / "quarantine", "nodes outside the tree"
                ),
            )
    return folder.table()


def load_accession_map(dump_folder: str, nodes: DataFrame, output: str) -> DataFrame:
    """Merge the accession maps of a taxonomy dump into one sorted lookup table, and return it."""
    spark = nodes.sparkSession
    merged = taxonomy.build_accession_map(
        taxdump.read_accessions(spark, dump_folder), nodes
    )
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        write_table(
            sort_by_key_range(merged, "accession_version"),
            staging / "table",
            **SMALL_ROW_GROUP_OPTIONS,
        )
    return folder.table()


def resolve_taxids(
    genome_folder: str, accessions: DataFrame, catalogue: DataFrame, output: str
) -> DataFrame:
    """Resolve each contig's taxid from its header tag or the accession map, and write the table."""
    spark = catalogue.sparkSession
    contigs = genomes.parse_contigs(
        genomes.first_row_per_contig(fasta.read_pieces(spark, genome_folder))
    )
    resolved = genomes.resolve_taxids(contigs, accessions, catalogue)
    return OutputFolder(spark, output).publish_table(resolved)


def catalogue_sequences(
    records: DataFrame,
    catalogue: DataFrame,
    output: str,
    search: Search = Search(),
    **metadata: Any,
) -> DataFrame:
    """Write each catalogued genome's sequences keyed by id, and return the stored table.

    Empty sequences and repeat occurrences of an id are quarantined. The tables for a short-read
    ``search`` are written to ``seeds``; later searches add their own, and publishing a new
    catalogue invalidates them all. Chunked records stay chunked, so no single value holds an
    entire chromosome.
    """
    spark = records.sparkSession
    validated = materialize(
        genomes.validate_catalogue_contigs(genomes.parse_contigs(records), catalogue)
    )
    valid = validated.filter(col("fault").isNull()).drop("fault")
    invalid = (
        genomes.first_row_per_contig(validated)
        .filter(col("fault").isNotNull())
        .drop("seq")
    )
    folder = OutputFolder(spark, output)
    with folder.publish(outdated=[SEEDS_DIR], **metadata) as staging:
        run_concurrently(
            spark,
            lambda: write_table(valid, staging / "table", "genome"),
            lambda: write_findings(
                invalid, staging / "quarantine", "sequences left out of the catalogue"
            ),
        )
    search.tables(folder.table(), f"{output}/{SEEDS_DIR}")
    return folder.table()
