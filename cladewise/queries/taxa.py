"""Queries for the taxonomy and accession-to-taxid mappings."""

from pyspark.sql import DataFrame, SparkSession

from cladewise.operators import taxonomy
from cladewise.plans import ingest
from cladewise.queries.study import Study
from cladewise.sources import taxdump


def prepared_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the taxonomy dump into the validated, named tree used by builds and reports."""
    study = Study(spark, folder)
    tree = ingest.prepare_taxonomy(
        spark, study.restore_taxonomy_dump(), study.scratch("taxonomy")
    )
    return tree.select(
        "taxid", "parent_taxid", "taxon_rank", "depth", "taxon_name", "rank_code"
    )


def taxonomy_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closure table of taxon-ancestor pairs, for roll-ups in plain SQL."""
    return taxonomy.ancestor_closure(Study(spark, folder).tree)


def ancestors_at_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each taxon's phylum, class, order, family, genus and species."""
    return taxonomy.ancestors_at_ranks(Study(spark, folder).named_tree)


def accession_map(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the accession map files into one taxid per versioned accession."""
    study = Study(spark, folder)
    dump_dir = study.scratch("dump")
    taxdump.write_accessions(study["accession_taxids"], dump_dir)
    return ingest.load_accession_map(
        dump_dir, study["taxon_nodes"], study.scratch("accessions")
    )
