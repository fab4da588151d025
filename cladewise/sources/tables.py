"""Schemas and reader for the Parquet tables holding a study's raw records and earlier run outputs."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "fastq_records": """record_id bigint, file_path string, header_line string, seq string,
        qual string, sequenced_at timestamp""",
    "read_labels": "record_id bigint, taxid bigint, ancient boolean, held_out boolean",
    "genomes": """genome string, accession string, genome_label string, taxid bigint,
        fetch_method string""",
    "library_builds": "build_name string, includes array<string>",
    "fasta_records": """contig_id bigint, genome string, file_path string, header_line string,
        seq_lines string""",
    "taxon_nodes": "taxid bigint, parent_taxid bigint, taxon_rank string",
    "taxon_names": "taxid bigint, name_txt string, unique_name string, name_class string",
    "accession_taxids": """accession string, accession_version string, taxid bigint, gi bigint,
        source_file string""",
    "clade_reports": """run_id string, sample_id string, line_no int, pct double,
        clade_reads bigint, direct_reads bigint, rank_code string, taxid bigint,
        taxon_name string""",
    "abundance_estimates": """run_id string, sample_id string, taxon_rank string,
        published_at timestamp, taxon_name string, taxonomy_id bigint, taxonomy_lvl string,
        kraken_assigned_reads bigint, added_reads bigint, new_est_reads bigint,
        fraction_total_reads double""",
    "stage_lines": """file_path string, line_no bigint, run_id string, file_kind string,
        line_text string""",
    "run_notes": """note_id bigint, noted_at timestamp, sample_id string, input_path string,
        stage string, taxon_rank string, status string, message string""",
}


def read_input_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
