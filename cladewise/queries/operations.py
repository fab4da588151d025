"""Monitoring queries over the batch job's status log."""

from pyspark.sql import DataFrame, SparkSession

from cladewise.operators import notes
from cladewise.queries.study import Study


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each sample's latest attempt and whether it needs a rerun."""
    return notes.latest_status(Study(spark, folder)["run_notes"])


def daily_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of started, skipped, processed and failed work."""
    return notes.daily_status_counts(Study(spark, folder)["run_notes"])
