"""End-to-end jobs that run on the study's FASTQ files with a newly built library."""

from pyspark.sql import DataFrame, SparkSession

from cladewise.plans.batch import BatchSettings, classify_folder
from cladewise.plans.workflow import Genomes, Workflow, WorkflowSettings
from cladewise.queries.study import SCHEME, Study
from cladewise.session import run_concurrently


def _prepare_fastq_and_library(study: Study, read_len: int) -> list[str]:
    return run_concurrently(
        study.spark, study.restore_fastq, lambda: study.library_folder(read_len).path
    )


def _create_workflow(study: Study, settings: WorkflowSettings) -> Workflow:
    fastq_dir, library_dir = _prepare_fastq_and_library(study, settings.read_len)
    return Workflow(
        study.spark, fastq_dir, study.scratch("workflow"), library_dir, settings
    )


def abundance_matrices(
    spark: SparkSession, folder: str, settings: WorkflowSettings = WorkflowSettings()
) -> DataFrame:
    """Classify, estimate, standardize and merge; return each rank's abundance matrix cells."""
    return (
        _create_workflow(Study(spark, folder), settings)
        .run(up_to=["merged"])
        .table("merged")
    )


def workflow_summary(
    spark: SparkSession, folder: str, settings: WorkflowSettings = WorkflowSettings()
) -> DataFrame:
    """Run all workflow stages and return output counts per sample."""
    study = Study(spark, folder)
    genomes = Genomes(study["fasta_records"], study["genomes"])
    return _create_workflow(study, settings).run(genomes=genomes).summary(SCHEME.k)


def batch_outcomes(
    spark: SparkSession,
    folder: str,
    settings: BatchSettings = BatchSettings(continue_on_error=True),
) -> DataFrame:
    """Run the batch job and return each file's phyla and species, or its skipped/failed status."""
    study = Study(spark, folder)
    fastq_dir, library_dir = _prepare_fastq_and_library(study, settings.read_len)
    return classify_folder(
        spark, fastq_dir, library_dir, study.scratch("batch"), settings
    ).outcomes
