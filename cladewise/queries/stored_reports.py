"""Queries that reuse the calls, clade reports and read distributions of previous runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cladewise.operators import mixtures, reports
from cladewise.operators.reports import REPORT_KEYS
from cladewise.operators.skew import with_group_row_number
from cladewise.plans import stages
from cladewise.plans.batch import BatchSettings
from cladewise.plans.estimation import estimate_reports
from cladewise.queries.study import Study
from cladewise.sources.classifier_files import REPORT_FILE, write_report_lines
from cladewise.vocabulary import WORKFLOW_MIN_READS, WORKFLOW_RANKS, WORKFLOW_READ_LEN


def parsed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the report files and derive each line's depth and parent from its indentation."""
    study = Study(spark, folder)
    reports_dir = study.scratch("reports")
    # The archive may be missing lines, so its line numbers can differ from the restored files'.
    archived = (
        study["clade_reports"].distinct().withColumnRenamed("line_no", "archived_no")
    )
    lines = with_group_row_number(archived, REPORT_KEYS, ["archived_no"], "line_no")
    write_report_lines(lines, reports_dir, "{run_id}/" + REPORT_FILE, divisible=True)
    parsed = stages.parse_reports(spark, reports_dir, study.scratch("parsed"))
    renumbered = parsed.join(
        lines.select(*REPORT_KEYS, "line_no", "archived_no"), [*REPORT_KEYS, "line_no"]
    )
    return renumbered.withColumn("line_no", col("archived_no")).select(*parsed.columns)


def parsed_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the archived distribution files and store their entries as a table."""
    study = Study(spark, folder)
    return stages.parse_distributions(
        study.lines("distribution"), study.scratch("distributions")
    )


def rescored_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Rescore the archived calls at stricter confidence thresholds without reclassifying."""
    study = Study(spark, folder)
    return stages.rescore_calls(
        study.lines("calls"), study.tree, study.scratch("rescored")
    )


def classified_read_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each report has classified reads, a precondition for estimation."""
    return reports.check_classified_reads(Study(spark, folder)["clade_reports"])


def min_reads_sweep(
    spark: SparkSession, folder: str, thresholds: Sequence[int] = (0, 10, 100)
) -> DataFrame:
    """Count the taxa and reads retained per report at each candidate minimum-read threshold."""
    return reports.sweep_min_reads(Study(spark, folder)["clade_reports"], thresholds)


def report_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each report for truncated, duplicate, stale and inconsistent lines before reuse."""
    study = Study(spark, folder)
    return reports.audit_reports(study["clade_reports"], study.tree)


def pooled_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each run's samples into one clade report using the current taxonomy."""
    study = Study(spark, folder)
    return reports.pool_reports(study["clade_reports"], study.named_tree)


def reestimated_reports(
    spark: SparkSession,
    folder: str,
    read_len: int = WORKFLOW_READ_LEN,
    ranks: Sequence[str] = WORKFLOW_RANKS,
    min_reads: int = WORKFLOW_MIN_READS,
) -> DataFrame:
    """Re-estimate abundance from each report and its run's distribution, without the raw reads."""
    study = Study(spark, folder)
    inputs = (study["clade_reports"], study.stored_distributions, study.named_tree)
    estimates = stages.reestimate(
        *inputs, study.scratch("estimates"), read_len, ranks, min_reads
    )
    return estimates.drop("taxon_name", "taxonomy_lvl")


def genome_shares(
    spark: SparkSession,
    folder: str,
    read_len: int = WORKFLOW_READ_LEN,
    iterations: int = 20,
) -> DataFrame:
    """Estimate each library genome's share of each report using expectation maximization."""
    study = Study(spark, folder)
    distribution = study.stored_distributions.filter(col("read_len") == read_len)
    taxa = reports.first_line_per_taxon(study["clade_reports"])
    return mixtures.genome_shares(taxa, distribution, iterations)


def estimation_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the estimation outcome per report and rank, with a breakdown of classified reads."""
    study = Study(spark, folder)
    estimation_params = (WORKFLOW_READ_LEN, WORKFLOW_MIN_READS, WORKFLOW_RANKS)
    settings = BatchSettings(*estimation_params, continue_on_error=True)
    inputs = (study["clade_reports"], study.stored_distributions, study.named_tree)
    return estimate_reports(*inputs, study.scratch("outcomes"), settings).outcomes
