"""Queries that standardize, merge and compare abundance estimates from previous runs."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cladewise.operators import profiles, publications
from cladewise.plans import analyses, merging, stages
from cladewise.queries.study import Study
from cladewise.sources.abundance_files import write_estimates
from cladewise.vocabulary import MIN_ABUNDANCE

FIRST_LOAD_END = datetime(2025, 4, 15, tzinfo=UTC)


def _read_abundance_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return Study(spark, folder)["abundance_estimates"]


def standardized_estimates(
    spark: SparkSession, folder: str, minimum: float = MIN_ABUNDANCE
) -> DataFrame:
    """Restore the estimate files and convert them to the standard schema, zeroing low abundances."""
    study = Study(spark, folder)
    estimates = study["abundance_estimates"]
    estimates_dir = study.scratch("estimates")
    profile_keys = estimates.select(*profiles.PROFILE_KEYS).distinct()
    write_estimates(estimates, profile_keys, estimates_dir, divisible=True)
    return stages.standardize_estimates(
        spark, estimates_dir, study.scratch("standardized"), minimum
    )


def merged_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each run's standardized files into one taxon-by-sample matrix per rank."""
    study = Study(spark, folder)
    standardized_dir = study.restore_files("standardized", "{run_id}/{file_path}")
    return stages.merge_standardized(spark, standardized_dir, study.scratch("merged"))


def study_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Build one study-wide matrix per rank from each sample's latest estimates across runs."""
    study = Study(spark, folder)
    return merging.publish_study_matrices(
        study["abundance_estimates"], study.scratch("matrices")
    )


def rank_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each sample has estimates at all four ranks, and sum their fractions."""
    return profiles.rank_coverage(_read_abundance_estimates(spark, folder))


def current_estimates(
    spark: SparkSession, folder: str, since: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Load estimates published before ``since``, upsert the rest, and flag what was replaced."""
    study = Study(spark, folder)
    estimates = study["abundance_estimates"]
    store_path = study.scratch("store")
    is_initial_load = col("published_at") < lit(since)
    analyses.update_abundance_store(estimates.filter(is_initial_load), store_path)
    return analyses.update_abundance_store(
        estimates.filter(~is_initial_load), store_path
    )


def rerun_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each reprocessed sample's latest estimates with its previous ones."""
    return publications.compare_reruns(_read_abundance_estimates(spark, folder))


def taxon_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Count the samples in which each taxon is detected and summarize its abundance."""
    return profiles.prevalence(_read_abundance_estimates(spark, folder))


def top_taxa(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Return the ``n`` most abundant taxa per sample and rank."""
    return profiles.top_taxa(_read_abundance_estimates(spark, folder), n)


def sample_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute richness and diversity per sample and rank."""
    return profiles.diversity(_read_abundance_estimates(spark, folder))


def rarefaction_curves(
    spark: SparkSession,
    folder: str,
    percentages: Sequence[int] = (1, 5, 10, 25, 50, 100),
) -> DataFrame:
    """Compute each sample's expected richness at lower sequencing depths to assess saturation."""
    return profiles.rarefaction(_read_abundance_estimates(spark, folder), percentages)


def profile_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise profile similarity between the samples of each run."""
    return profiles.profile_similarity(_read_abundance_estimates(spark, folder))


def suspect_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """Flag likely contaminants: taxa as abundant in a run's negative controls as in the sample."""
    return profiles.flag_control_taxa(_read_abundance_estimates(spark, folder))
