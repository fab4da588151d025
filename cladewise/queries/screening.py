"""Fast approximate queries for screening reads and genomes before expensive exact analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cladewise.operators import relatives, sketches
from cladewise.queries.study import SCHEME, Study


def distinct_kmers(
    spark: SparkSession, folder: str, sizes: Sequence[int] = (21, 25, 27, 30, 35)
) -> DataFrame:
    """Estimate the number of distinct k-mers per sample, a measure of its complexity."""
    return sketches.estimate_distinct_kmers(Study(spark, folder).reads, sizes)


def index_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of entries in each build's index."""
    study = Study(spark, folder)
    return sketches.estimate_index_sizes(study["library_builds"], study.contigs, SCHEME)


def frequent_minimizers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent minimizers across all samples, such as repeats and adapters."""
    return sketches.frequent_minimizers(Study(spark, folder).reads, SCHEME)


def genome_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sample's containment in each genome, used to select a library's genomes."""
    study = Study(spark, folder)
    sample_sketches = sketches.build_sample_sketches(study.reads, SCHEME)
    return sketches.genome_containment(sample_sketches, study.contigs, SCHEME)


def related_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of near-duplicate samples, such as the same extract under two names."""
    return relatives.find_related_samples(
        sketches.build_sample_sketches(Study(spark, folder).reads, SCHEME)
    )
