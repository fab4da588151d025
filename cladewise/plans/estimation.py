"""Estimate abundances from stored reports, logging an outcome for every sample and rank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    struct,
    when,
)

from cladewise.operators import abundance, reports
from cladewise.operators.profiles import PROFILE_KEYS
from cladewise.operators.reports import REPORT_KEYS
from cladewise.plans.batch import BatchResult, BatchSettings
from cladewise.plans.findings import log
from cladewise.session import run_concurrently
from cladewise.sources.abundance_files import write_estimates
from cladewise.sources.status_log import append_notes, build_log_entries
from cladewise.storage import OutputFolder, materialize, write_table
from cladewise.vocabulary import ESTIMATE_STAGE


def estimate_reports(
    report_lines: DataFrame,
    distributions: DataFrame,
    tree: DataFrame,
    output: str,
    settings: BatchSettings,
) -> BatchResult:
    """Estimate abundances per report and rank, recording OK, SKIP or FAIL with a ``reason``.

    ``distributions`` is the estimation library, which may differ from the classification library.
    If it has a ``run_id`` column, each run uses its own distribution; otherwise all reports share
    one. OK outcomes include read accounting, and all others get a header-only estimate file.
    Without ``continue_on_error``, the job stops at the first failure in run, sample and rank order.
    """
    spark = report_lines.sparkSession
    ranks = settings.ranks
    log_folder = f"{output}/log"
    distribution = distributions.filter(col("read_len") == settings.read_len)
    distribution, taxa = run_concurrently(
        spark,
        lambda: materialize(distribution),
        lambda: materialize(reports.first_line_per_taxon(report_lines)),
    )
    planned = _plan_estimation(report_lines, distribution, settings)
    step, rank = col("step"), col("taxon_rank")

    def build_end_events(completed: DataFrame) -> DataFrame:
        message = coalesce("reason", lit("estimates written"))
        return build_log_entries(
            completed, step + 1, ESTIMATE_STAGE, rank, col("status"), message
        )

    start_events = build_log_entries(
        planned, step, ESTIMATE_STAGE, rank, "START", "estimating"
    )
    append_notes(
        start_events.union(build_end_events(planned.filter("status IS NOT NULL"))),
        log_folder,
    )

    pending = planned.filter("status IS NULL")
    inputs = (taxa.join(pending, list(REPORT_KEYS), "left_semi"), distribution, tree)
    params = (ranks, settings.min_reads, ["run_id"])
    estimates = abundance.with_taxon_labels(
        abundance.estimate_abundance(*inputs, *params), tree
    )
    read_accounting = abundance.compute_read_accounting(*inputs, *params).filter(
        "kept_reads > 0"
    )
    is_ok = col("kept_reads").isNotNull()
    outcomes = planned.join(read_accounting, list(PROFILE_KEYS), "left").withColumns(
        {
            "status": coalesce("status", when(is_ok, "OK").otherwise("SKIP")),
            "reason": coalesce("reason", when(~is_ok, "no_reads")),
        }
    )
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        outcomes, _ = run_concurrently(
            spark,
            lambda: materialize(outcomes),
            lambda: write_estimates(estimates, planned, staging / "files"),
        )
        write_table(outcomes.drop("step", "input_path"), staging / "table")
    append_notes(
        build_end_events(outcomes.join(pending, list(PROFILE_KEYS), "left_semi")),
        log_folder,
    )
    per_report = outcomes.groupBy(*REPORT_KEYS).agg(
        expr("bool_or(status = 'FAIL') AS failed")
    )
    processed, failed = per_report.selectExpr(
        "count_if(NOT failed)", "count_if(failed)"
    ).first()
    log.info("processed %d reports, %d failed", processed, failed)
    return BatchResult(folder.table(), processed, failed)


def _plan_estimation(
    report_lines: DataFrame, distribution: DataFrame, settings: BatchSettings
) -> DataFrame:
    """Return each report and rank to process, with its outcome if known before estimation."""
    if "run_id" in distribution.columns:
        covered_runs = distribution.select("run_id")
    else:
        covered_runs = report_lines.select("run_id").filter(
            lit(not distribution.isEmpty())
        )
    completeness = report_lines.groupBy(*REPORT_KEYS).agg(
        bool_and(reports.is_complete()).alias("is_whole")
    )
    outcome = expr("""CASE WHEN is_served IS NULL THEN array('FAIL', 'no_distribution')
        WHEN decision = 'SKIP' THEN array('SKIP', 'unclassified')
        WHEN NOT is_whole THEN array('FAIL', 'incomplete_report') END""")
    report_checks = (
        reports.check_classified_reads(report_lines)
        .join(completeness, list(REPORT_KEYS))
        .join(
            covered_runs.distinct().withColumn("is_served", lit(True)), "run_id", "left"
        )
    )
    planned = materialize(
        abundance.explode_ranks(report_checks, settings.ranks).select(
            *PROFILE_KEYS,
            outcome[0].alias("status"),
            outcome[1].alias("reason"),
            (2 * array_position(lit(list(settings.ranks)), col("taxon_rank"))).alias(
                "step"
            ),
            concat_ws("/", *REPORT_KEYS).alias("input_path"),
        )
    )
    if settings.continue_on_error:
        return planned
    sort_key = struct(*REPORT_KEYS, "step")
    first_failure = planned.filter("status = 'FAIL'").agg(F.min(sort_key)).first()[0]
    if first_failure is None:
        return planned
    cutoff = struct(
        *(lit(value).alias(name) for name, value in first_failure.asDict().items())
    )
    return planned.filter(sort_key <= cutoff)
