"""Queries that train models on the study's labelled reads and sample profiles."""

from pyspark.sql import DataFrame, SparkSession

from cladewise.plans import analyses
from cladewise.queries.study import Study


def predicted_phyla(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each read's phylum from its composition, even for reads that match no library."""
    study = Study(spark, folder)
    output_dir = study.scratch("model")
    return analyses.learn_phyla(
        study.reads, study["read_labels"], study.tree, output_dir
    )


def predicted_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each read is ancient DNA from its length and terminal bases."""
    study = Study(spark, folder)
    return analyses.learn_ages(
        study.reads, study["read_labels"], study.scratch("model")
    )


def community_types(spark: SparkSession, folder: str, n_types: int = 6) -> DataFrame:
    """Cluster the samples of all runs by species profile."""
    study = Study(spark, folder)
    output_dir = study.scratch("communities")
    return analyses.find_community_types(
        study["abundance_estimates"], output_dir, n_types
    )


def sample_ordination(spark: SparkSession, folder: str) -> DataFrame:
    """Project the species profiles of all runs' samples onto their first two principal axes."""
    study = Study(spark, folder)
    return analyses.ordinate_samples(
        study["abundance_estimates"], study.scratch("ordination")
    )
