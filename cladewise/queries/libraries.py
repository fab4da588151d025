"""Queries for reference genomes and the libraries built from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cladewise.operators import genomes, index, masking, taxonomy
from cladewise.plans import ingest, library
from cladewise.plans.library import Build, BuildSettings
from cladewise.queries.study import EXTENDED_BUILD, SCHEME, STANDARD_BUILD, Study
from cladewise.session import run_concurrently
from cladewise.sources.library import LibraryFolder
from cladewise.vocabulary import WORKFLOW_READ_LEN


def ingested_contigs(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the nested FASTA files and ingest them into a table of contigs."""
    study = Study(spark, folder)
    contigs = ingest.ingest_fasta(
        spark, study.restore_fasta(), study.scratch("contigs")
    )
    return contigs.select("genome", "file_path", "header", "seq_id", "seq", "length")


def contig_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each genome's size, fragmentation, ambiguous bases and GC content."""
    return genomes.contig_stats(Study(spark, folder).contigs)


def contig_taxids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve contig taxids by header tag or accession and check them against the catalogue."""
    study = Study(spark, folder)
    accession_map = taxonomy.build_accession_map(
        study["accession_taxids"], study["taxon_nodes"]
    )
    return genomes.resolve_taxids(study.contigs, accession_map, study["genomes"])


def sequence_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue each genome's sequences by sequence ID, with the genome's taxid."""
    study = Study(spark, folder)
    output_dir = study.scratch("catalogue")
    catalogue = ingest.catalogue_sequences(
        study["fasta_records"], study["genomes"], output_dir
    )
    return catalogue.select("genome", "seq_id", "title", "taxid", "length", "n_records")


def build_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List each build's required genomes and missing inputs without running the build."""
    study = Study(spark, folder)
    return genomes.plan_builds(
        study["library_builds"], study["genomes"], study["fasta_records"], study.tree
    )


def tagged_genomes(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each required genome's FASTA files and tag the headers with its taxid."""
    study = Study(spark, folder)
    required_genomes = genomes.select_required_genomes(
        study["library_builds"], study["genomes"]
    )
    records = study["fasta_records"]
    tagged = library.tag_genomes(
        records, records, required_genomes, study.scratch("tagged")
    )
    return tagged.select("genome", "seq_no", "contig_id", "tagged_header", "seq_lines")


def masked_genomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contigs of all required genomes with low-complexity regions masked."""
    study = Study(spark, folder)
    inputs = (study["fasta_records"], study["library_builds"], study["genomes"])
    return masking.concat_contig_chunks(
        library.mask_genomes(*inputs, study.scratch("masked")), "genome"
    )


def minimizer_index(
    spark: SparkSession, folder: str, build: str = STANDARD_BUILD
) -> DataFrame:
    """Build and store an index mapping each minimizer to its genomes' lowest common ancestor."""
    return Study(spark, folder).library(build).index


def index_changes(
    spark: SparkSession,
    folder: str,
    build: str = STANDARD_BUILD,
    larger: str = EXTENDED_BUILD,
) -> DataFrame:
    """Merge a larger build's additional genomes into a stored index and return the changes."""
    study = Study(spark, folder)
    library_folder = LibraryFolder(spark, study.scratch("library"))
    library_folder.publish_index(study.build_contigs(build), study.tree, SCHEME)
    new_contigs = study.build_contigs(larger).join(
        study.build_genomes(build), "genome", "left_anti"
    )
    return library_folder.extend_index(new_contigs, study.tree)


def read_distribution(
    spark: SparkSession, folder: str, read_len: int = WORKFLOW_READ_LEN
) -> DataFrame:
    """Build and store the expected distribution of each library genome's reads across taxa."""
    return Study(spark, folder).library_folder(read_len).distribution(read_len)


def genome_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of each library genome resolves to its own taxon versus an ancestor."""
    study = Study(spark, folder)
    return index.genome_resolution(study.build_contigs(), study.library())


def genome_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Count shared minimizers per genome pair to show which genomes a library can distinguish."""
    return index.genome_similarity(Study(spark, folder).contigs, SCHEME)


def _get_build_inputs(study: Study) -> tuple:
    input_dirs = run_concurrently(
        study.spark, study.restore_fasta, study.restore_taxonomy_dump
    )
    return (
        study["library_builds"],
        study["genomes"],
        *input_dirs,
        study.scratch("libraries"),
    )


def _build_sequentially(study: Study, *run_settings: BuildSettings) -> list[Build]:
    inputs = _get_build_inputs(study)
    return [library.build_libraries(*inputs, settings) for settings in run_settings][-1]


def _union_all(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    return (
        reduce(DataFrame.unionByName, parts)
        if parts
        else spark.createDataFrame([], schema)
    )


def library_contents(
    spark: SparkSession, folder: str, settings: BuildSettings = BuildSettings()
) -> DataFrame:
    """Build all ready libraries from FASTA files and the taxonomy dump; return counts per taxon."""
    builds = _build_sequentially(Study(spark, folder), settings)
    return _union_all(
        spark, [build.content() for build in builds], library.CONTENT_SCHEMA
    )


def staged_build_steps(
    spark: SparkSession, folder: str, urgent: str = STANDARD_BUILD
) -> DataFrame:
    """Build only the ``urgent`` index, resume for the rest, and list which run did each step."""
    index_only = BuildSettings(builds=[urgent], with_distribution=False)
    builds = _build_sequentially(Study(spark, folder), index_only, BuildSettings())
    return _union_all(spark, [build.steps() for build in builds], library.STEPS_SCHEMA)


def library_validation(
    spark: SparkSession, folder: str, read_len: int = WORKFLOW_READ_LEN
) -> DataFrame:
    """Build all ready indexes with masking and run leave-one-out validation.

    Each organism's windows are classified with and without that organism in the index.
    """
    settings = BuildSettings(read_len=read_len, with_distribution=False)
    return library.validate_libraries(
        *_get_build_inputs(Study(spark, folder)), settings
    )
