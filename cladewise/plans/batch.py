"""Batch job that classifies each FASTQ file under a folder as one sample and writes a status log.

Unlike the workflow, it validates at file level: one malformed record fails the whole file. The
remaining files still go through classification and estimation in a single plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    when,
    xxhash64,
)

from cladewise.errors import require
from cladewise.operators import abundance, notes, reads, reports
from cladewise.operators.classify import CALL_COLUMNS, CallRules, classify
from cladewise.operators.skew import lookup
from cladewise.plans.findings import log, write_findings
from cladewise.session import run_concurrently
from cladewise.sources import abundance_files, classifier_files, fastq
from cladewise.sources.library import LibraryFolder
from cladewise.sources.status_log import append_notes, build_log_entries
from cladewise.storage import OutputFolder, materialize, write_table
from cladewise.vocabulary import (
    BATCH_MIN_READS,
    BATCH_RANKS,
    BATCH_READ_LEN,
    CLASSIFY_STAGE,
    ESTIMATE_STAGE,
    FASTQ_SUFFIX,
    NO_RANK,
    UNCLASSIFIED_TAXID,
)

FAILURE_EXIT_CODE = 2
UNMODELLED_MESSAGE = "the estimation library has no genome of any taxon at this rank"

_PROFILE_KEYS = ["sample_id", "taxon_rank"]


@dataclass(frozen=True)
class BatchSettings:
    read_len: int = BATCH_READ_LEN
    min_reads: int = BATCH_MIN_READS
    ranks: Sequence[str] = BATCH_RANKS
    rules: CallRules = CallRules()
    continue_on_error: bool = False

    def __post_init__(self):
        abundance.validate_estimation_params(self.ranks, self.min_reads)


@dataclass(frozen=True)
class BatchResult:
    """Job result; ``outcomes`` has a row per estimate, skipped rank and skipped or failed file."""

    outcomes: DataFrame
    processed: int
    failed: int

    @property
    def exit_status(self) -> int:
        return FAILURE_EXIT_CODE if self.failed else 0


def classify_folder(
    spark: SparkSession,
    raw_folder: str,
    library_path: str,
    output: str,
    settings: BatchSettings = BatchSettings(),
    estimation_library: str | None = None,
) -> BatchResult:
    """Classify each file, estimate abundances and append status events to ``output/log``.

    Without ``continue_on_error``, files after the first failure, in path order, are excluded. Every
    file is logged as started before any is opened, so excluded files have no end event, and a crash
    leaves all files without one. Estimates use the read distribution of ``estimation_library`` if
    given, otherwise that of the classification library. A sample fails at a rank if
    ``estimation_library`` contains none of its taxa at that rank.
    """
    listing = fastq.list_fastq(spark, raw_folder)
    require(not listing.isEmpty(), f"no {FASTQ_SUFFIX} files below {raw_folder}")
    library_folder = LibraryFolder(spark, library_path)
    estimation_folder = LibraryFolder(spark, estimation_library or library_path)
    library = library_folder.open()
    distribution = estimation_folder.distribution(settings.read_len)
    tree = estimation_folder.tree_with(library_folder)
    ranks = settings.ranks
    log_folder = f"{output}/log"

    sample_files = _assign_unique_sample_ids(listing)
    append_notes(
        _build_start_events(sample_files, CLASSIFY_STAGE, [NO_RANK]), log_folder
    )
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        validated = materialize(
            reads.validate_records(fastq.read_fastq(spark, raw_folder, listing))
        )
        malformed = reads.malformed_records(validated)
        files, _ = run_concurrently(
            spark,
            lambda: _files_to_process(
                sample_files, malformed, settings.continue_on_error
            ),
            lambda: write_findings(
                malformed, staging / "quarantine", "malformed records"
            ),
        )
        valid_files = files.filter(col("fault").isNull()).select(
            "file_path", "sample_id"
        )
        valid_reads = lookup(
            reads.valid_reads(validated).drop("sample_id"), valid_files, ["file_path"]
        )
        calls = classify(valid_reads, library, settings.rules, hit_lists=True)
        calls = write_table(calls.select(*CALL_COLUMNS, "hit_list"), staging / "calls")
        clades = write_table(
            reports.clade_report(calls, library.taxonomy), staging / "reports"
        )
        is_root = (col("depth") == 0) & (col("taxid") != UNCLASSIFIED_TAXID)
        classified = files.join(clades.filter(is_root), "sample_id", "left_semi")

        def run_estimation() -> tuple[DataFrame, DataFrame]:
            append_notes(
                _build_start_events(classified, ESTIMATE_STAGE, ranks), log_folder
            )
            params = (ranks, settings.min_reads)
            abundances = abundance.estimate_abundance(
                clades, distribution, tree, *params
            )
            failures = abundances.select(*_PROFILE_KEYS).limit(0)
            if estimation_library:
                abundances = materialize(abundances)
                failures = materialize(
                    abundance.find_unmodelled_profiles(abundances, distribution, tree)
                )
                abundances = abundances.join(failures, _PROFILE_KEYS, "left_anti")
            return (
                write_table(
                    abundance.with_taxon_labels(abundances, tree), staging / "estimates"
                ),
                failures,
            )

        (estimates, failures), *_ = run_concurrently(
            spark,
            run_estimation,
            lambda: classifier_files.write_calls(calls, staging / "files"),
            lambda: classifier_files.write_clade_reports(clades, staging / "files"),
        )
        outcomes = materialize(
            _build_outcomes(files, classified, estimates, failures, ranks)
        )
        if estimation_library and not settings.continue_on_error:
            outcomes = _truncate_at_first_failure(outcomes)
        end_events = _build_end_events(outcomes, ranks)
        profiles = estimates.select(*_PROFILE_KEYS).distinct()
        status_counts, *_ = run_concurrently(
            spark,
            lambda: end_events.agg(*notes.status_count_aggregates(ranks)).first(),
            lambda: write_table(_format_outcomes(outcomes), staging / "table"),
            lambda: abundance_files.write_estimates(
                estimates, profiles, staging / "files"
            ),
        )
    append_notes(end_events, log_folder)
    log.info(
        "processed %d files, %d failed",
        status_counts.n_processed,
        status_counts.n_failed,
    )
    return BatchResult(
        folder.table(), status_counts.n_processed, status_counts.n_failed
    )


def _assign_unique_sample_ids(listing: DataFrame) -> DataFrame:
    """Assign a unique ``sample_id`` to each file."""
    files = listing.select(
        "file_path", reads.sample_id_from_path("file_path").alias("sample_id")
    )
    files = files.distinct()
    # The paths a/b and a__b map to the same id but must not share an output folder.
    disambiguated_id = concat_ws("-", "sample_id", F.hex(xxhash64("file_path")))
    sample_id = when(col("count") > 1, disambiguated_id).otherwise(col("sample_id"))
    return materialize(
        files.join(files.groupBy("sample_id").count(), "sample_id")
        .select("file_path", sample_id.alias("sample_id"))
        .withColumn("input_path", col("file_path"))
    )


def _files_to_process(
    sample_files: DataFrame, malformed: DataFrame, continue_on_error: bool
) -> DataFrame:
    """Return the files to process, each with its first validation error, if any, in ``fault``."""
    first_errors = malformed.groupBy("file_path").agg(
        min_by("fault", "record_id").alias("fault")
    )
    files = materialize(sample_files.join(first_errors, "file_path", "left"))
    return files if continue_on_error else _truncate_at_first_failure(files)


def _truncate_at_first_failure(df: DataFrame) -> DataFrame:
    first_failure = (
        df.filter(col("fault").isNotNull()).agg(F.min("file_path")).first()[0]
    )
    return df if first_failure is None else df.filter(col("file_path") <= first_failure)


def _build_outcomes(
    files: DataFrame,
    classified: DataFrame,
    estimates: DataFrame,
    failures: DataFrame,
    ranks: Sequence[str],
) -> DataFrame:
    sample_ranks = abundance.explode_ranks(classified.select("sample_id"), ranks)
    status = (
        when(col("fault").isNotNull(), "FAIL")
        .when(col("taxonomy_id").isNull(), "SKIP")
        .otherwise("OK")
    )
    return (
        files.join(sample_ranks, "sample_id", "left")
        .join(estimates, _PROFILE_KEYS, "left")
        .join(
            failures.withColumn("rank_fault", lit(UNMODELLED_MESSAGE)),
            _PROFILE_KEYS,
            "left",
        )
        .withColumn("fault", coalesce("fault", "rank_fault"))
        .withColumn("status", status)
        .fillna({"taxon_rank": NO_RANK, "taxonomy_id": UNCLASSIFIED_TAXID})
    )


def _format_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.select(
        "file_path",
        reads.sample_id_from_path("file_path").alias("sample_id"),
        "taxon_rank",
        "status",
        "taxonomy_id",
        "new_est_reads",
        "fraction_total_reads",
    )


def _build_start_events(
    files: DataFrame, stage: str, ranks: Sequence[str]
) -> DataFrame:
    rank = col("taxon_rank")
    message = "classifying" if stage == CLASSIFY_STAGE else "estimating"
    step = array_position(lit(list(ranks)), rank)
    return build_log_entries(
        abundance.explode_ranks(files, ranks), step, stage, rank, "START", message
    )


def _build_end_events(outcomes: DataFrame, ranks: Sequence[str]) -> DataFrame:
    rank = col("taxon_rank")
    status = col("status")
    final_statuses = outcomes.select(
        "input_path", "sample_id", rank, status, "fault"
    ).distinct()
    step = array_position(lit(list(ranks)), rank)
    stage = when((status == "FAIL") & (rank == NO_RANK), CLASSIFY_STAGE).otherwise(
        ESTIMATE_STAGE
    )
    message = (
        when(status == "FAIL", col("fault"))
        .when(status == "OK", "estimates written")
        .when(rank == NO_RANK, "no classified reads")
        .otherwise("no taxon at this rank")
    )
    return build_log_entries(final_statuses, step, stage, rank, status, message)
