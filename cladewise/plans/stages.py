"""Standalone pipeline stages that process files published by earlier runs or other tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from cladewise.operators import abundance, lengths, matrices, reports
from cladewise.operators.classify import rescore
from cladewise.operators.lengths import KmerSizes
from cladewise.operators.profiles import MATRIX_KEYS, PROFILE_KEYS
from cladewise.operators.reports import REPORT_KEYS
from cladewise.plans.findings import write_findings
from cladewise.session import run_concurrently
from cladewise.sources import (
    abundance_files,
    classifier_files,
    profile_files,
    textfiles,
)
from cladewise.sources.filenames import unescape_name
from cladewise.storage import OutputFolder, materialize, write_table
from cladewise.vocabulary import (
    MIN_ABUNDANCE,
    WORKFLOW_MIN_READS,
    WORKFLOW_RANKS,
    WORKFLOW_READ_LEN,
)

CONFIDENCE_PERCENTAGES = (10, 25, 50)


def write_kmer_matrices(
    spark: SparkSession,
    lengths_folder: str,
    output: str,
    kmer_sizes: KmerSizes = KmerSizes(),
) -> DataFrame:
    """Write a wide k-mer matrix for each read-length file and return the matrix cells."""
    lines = textfiles.read_lines(spark, lengths_folder)
    lines = profile_files.parse_lengths(lines).withColumn(
        "file_path", unescape_name("path")
    )
    is_valid = col("length").isNotNull()
    invalid_lines = lines.filter(~is_valid).select("file_path", "line_text")
    histogram = lengths.length_histogram(lines.filter(is_valid), "file_path")
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        histogram, _ = run_concurrently(
            spark,
            lambda: write_table(histogram, staging / "table"),
            lambda: write_findings(
                invalid_lines, staging / "quarantine", "invalid read-length lines"
            ),
        )
        template = "{file_path}.kmer_matrix.csv"
        profile_files.write_kmer_matrices(
            histogram, staging / "files", kmer_sizes, template
        )
    return lengths.kmer_matrix(folder.table(), "file_path", kmer_sizes)


def write_kmer_curves(
    spark: SparkSession, matrix_folder: str, output: str
) -> DataFrame:
    """Write and return the totals per k and their slope for each wide k-mer matrix."""
    lines = textfiles.read_numbered_lines(spark, matrix_folder)
    totals = profile_files.sum_kmer_matrices(
        lines.withColumn("file_path", unescape_name("path"))
    )
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        curves = write_table(lengths.with_slope(totals, "file_path"), staging / "table")
        profile_files.write_kmer_curves(
            curves, staging / "files", "{file_path}.kmer_curve.csv"
        )
    return folder.table()


def parse_reports(spark: SparkSession, report_folder: str, output: str) -> DataFrame:
    """Parse clade reports into a table with depth and parent, quarantining incomplete lines."""
    lines = materialize(classifier_files.read_report_lines(spark, report_folder))
    incomplete_lines = lines.filter(~reports.is_complete())
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        run_concurrently(
            spark,
            lambda: write_table(reports.infer_parents(lines), staging / "table"),
            lambda: write_findings(
                incomplete_lines, staging / "quarantine", "incomplete report lines"
            ),
        )
    return folder.table()


def parse_distributions(lines: DataFrame, output: str) -> DataFrame:
    """Parse distribution file lines into a table of entries partitioned by read length."""
    spark = lines.sparkSession
    entries = classifier_files.parse_distribution_entries(lines)
    valid_entries = classifier_files.deduplicate_entries(entries)
    malformed = entries.filter(col("fault").isNotNull())
    malformed = malformed.select("run_id", "file_path", "line_no", "entry", "fault")
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        run_concurrently(
            spark,
            lambda: write_table(valid_entries, staging / "table", "read_len"),
            lambda: write_findings(
                malformed, staging / "quarantine", "malformed lines and entries"
            ),
        )
    return folder.table()


def rescore_calls(
    lines: DataFrame,
    taxonomy: DataFrame,
    output: str,
    percentages: Sequence[int] = CONFIDENCE_PERCENTAGES,
) -> DataFrame:
    """Rescore call file lines at stricter confidence thresholds and write the resulting calls."""
    spark = lines.sparkSession
    calls = classifier_files.parse_calls(lines)
    rescored = rescore(calls.filter("is_call"), taxonomy, percentages)
    malformed = calls.filter("NOT is_call").select("file_path", "line_no", "line_text")
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        run_concurrently(
            spark,
            lambda: write_table(rescored, staging / "table"),
            lambda: write_findings(
                malformed, staging / "quarantine", "malformed call lines"
            ),
        )
    return folder.table()


def reestimate(
    report_lines: DataFrame,
    distributions: DataFrame,
    taxonomy: DataFrame,
    output: str,
    read_len: int = WORKFLOW_READ_LEN,
    ranks: Sequence[str] = WORKFLOW_RANKS,
    min_reads: int = WORKFLOW_MIN_READS,
) -> DataFrame:
    """Estimate abundance from stored reports and each run's own distribution, without the reads.

    Ranks and ancestry come from ``taxonomy``, which must include taxon names, not from the reports.
    Runs without a distribution for ``read_len`` are reported and skipped.
    """
    spark = report_lines.sparkSession
    distribution, taxa = run_concurrently(
        spark,
        lambda: materialize(distributions.filter(col("read_len") == read_len)),
        lambda: materialize(reports.first_line_per_taxon(report_lines)),
    )
    runs_with_distribution = distribution.select("run_id").distinct()
    matched_taxa = taxa.join(runs_with_distribution, "run_id", "left_semi")
    estimates = abundance.estimate_abundance(
        matched_taxa, distribution, taxonomy, ranks, min_reads, model=["run_id"]
    )
    hint = f"build the distribution of this run's library for read length {read_len}"
    skipped_runs = (
        taxa.select("run_id")
        .subtract(runs_with_distribution)
        .withColumn("hint", lit(hint))
    )
    samples = matched_taxa.select(*REPORT_KEYS).distinct()
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        stored_estimates, _ = run_concurrently(
            spark,
            lambda: write_table(
                abundance.with_taxon_labels(estimates, taxonomy), staging / "table"
            ),
            lambda: write_findings(
                skipped_runs, staging / "unserved_runs", "runs without a distribution"
            ),
        )
        profiles = abundance.explode_ranks(samples, ranks)
        run_concurrently(
            spark,
            lambda: write_table(
                abundance.compute_rank_status(samples, stored_estimates, ranks),
                staging / "status",
            ),
            lambda: abundance_files.write_estimates(
                stored_estimates, profiles, staging / "files"
            ),
        )
    return folder.table()


def standardize_estimates(
    spark: SparkSession,
    estimate_folder: str,
    output: str,
    min_abundance: float = MIN_ABUNDANCE,
) -> DataFrame:
    """Write a standardized CSV for each estimate file and return all standardized rows."""
    lines = materialize(
        abundance_files.read_estimates(spark, estimate_folder).hint("rebalance")
    )
    rows = matrices.standardize(
        lines.filter("NOT is_header"), PROFILE_KEYS, min_abundance
    )
    profiles = lines.select(*PROFILE_KEYS).distinct()
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        files_dir = staging / "files"
        run_concurrently(
            spark,
            lambda: write_table(rows, staging / "table"),
            lambda: abundance_files.write_standardized(
                rows, profiles, files_dir, divisible=True
            ),
        )
    return folder.table()


def merge_standardized(spark: SparkSession, runs_folder: str, output: str) -> DataFrame:
    """Merge the files ``<run>/..._<rank>.csv`` into one matrix per run and rank; return the cells.

    A matrix with duplicate samples is reported and skipped. A single-sample matrix is published
    as a copy of that sample's file.
    """
    file_keys = ["run_id", "file_path", "taxon_rank"]
    lines = textfiles.read_run_lines(spark, runs_folder)
    lines = materialize(abundance_files.parse_standardized(lines))
    is_well_formed = col("last_field").isNotNull()
    is_header = col("line_no") == 1
    files = lines.filter(is_well_formed & is_header).selectExpr(
        *file_keys, "last_field AS sample_id"
    )
    matrix_counts = files.groupBy(*MATRIX_KEYS).agg(
        count("*").alias("n_files"), count_distinct("sample_id").alias("n_samples")
    )
    files = materialize(files.join(matrix_counts, list(MATRIX_KEYS)))
    samples = files.filter("n_files = n_samples")
    conflicting_files = files.filter("n_files > n_samples")
    data_rows = lines.filter(is_well_formed & ~is_header).join(samples, file_keys)
    single_sample_lines = lines.join(
        samples.filter("n_files = 1"), file_keys, "left_semi"
    )
    error_reason = when(col("sample_id").isNull(), "the file has no header").when(
        ~is_well_formed, "not four well-formed fields"
    )
    rejected_lines = (
        lines.join(files, file_keys, "left")
        .select(
            "run_id", "file_path", "line_no", "line_text", error_reason.alias("fault")
        )
        .filter(col("fault").isNotNull())
    )

    folder = OutputFolder(spark, output)
    with folder.publish() as staging:

        def write_merged_matrices() -> None:
            cells = write_table(
                matrices.merge_samples(data_rows, samples, MATRIX_KEYS),
                staging / "table",
            )
            abundance_files.write_matrices(
                cells, samples.filter("n_files > 1"), staging / "files"
            )

        run_concurrently(
            spark,
            write_merged_matrices,
            lambda: abundance_files.copy_as_matrices(
                single_sample_lines, staging / "files"
            ),
            lambda: write_findings(
                rejected_lines, staging / "quarantine", "ignored lines"
            ),
            lambda: write_findings(
                conflicting_files,
                staging / "clashes",
                "files of matrices with a sample twice",
            ),
        )
    return folder.table()
