"""Queries that replay a study's tables through a streaming job and return its final state."""

from pyspark.sql import DataFrame, SparkSession

from cladewise.queries.study import Study
from cladewise.streaming import jobs
from cladewise.streaming.replay import replay


def _run_backfill(
    study: Study, table: str, job: type[jobs.StreamingJob], *job_args
) -> DataFrame:
    return replay(study[table], job(study.spark, study.scratch("stream"), *job_args))


def landed_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest streaming records exactly once and count the ingested reads per sample and day."""
    return _run_backfill(Study(spark, folder), "fastq_records", jobs.ReadLanding)


def live_kmer_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each sample's k-mer counts per k as reads arrive."""
    return _run_backfill(Study(spark, folder), "fastq_records", jobs.LiveProfile)


def live_clade_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify reads as they arrive and incrementally update each sample's clade counts."""
    study = Study(spark, folder)
    return _run_backfill(
        study, "fastq_records", jobs.LiveClassification, study.library()
    )


def live_abundance_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize estimates as they are published and update each run's matrix cells."""
    return _run_backfill(
        Study(spark, folder), "abundance_estimates", jobs.LiveAbundance
    )


def hourly_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the status log and count outcomes and failures per hour and stage."""
    return _run_backfill(Study(spark, folder), "run_notes", jobs.HourlyOutcomes)


def stage_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Match each START event in the log stream to its end event, keeping unmatched starts."""
    return _run_backfill(Study(spark, folder), "run_notes", jobs.StageDurations)
