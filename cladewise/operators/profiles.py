"""Summaries and comparisons of stored abundance profiles.

A profile is one run's estimates for one sample at one rank. Its rows are aggregated by taxon
first, which bounds its size by the size of the taxonomy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    map_from_entries,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    when,
)

from cladewise.functions.lineages import rank_to_code
from cladewise.functions.text import finite_or_null, strip
from cladewise.operators.abundance import explode_ranks
from cladewise.operators.matrices import threshold_abundance
from cladewise.operators.skew import matrix_cells, top_n_per_group
from cladewise.storage import materialize
from cladewise.vocabulary import MIN_ABUNDANCE, WORKFLOW_RANKS

PROFILE_KEYS = ("run_id", "sample_id", "taxon_rank")
MATRIX_KEYS = ("run_id", "taxon_rank")
CONTROL_PREFIX = "BLANK"


def taxon_shares(estimates: DataFrame) -> DataFrame:
    """Return ``est_reads``, ``share`` and ``clade`` name for each profile's taxa that have reads."""
    total_reads = F.sum("est_reads").over(Window.partitionBy(*PROFILE_KEYS))
    return (
        estimates.filter(col("taxonomy_id").isNotNull() & (col("new_est_reads") > 0))
        .groupBy(*PROFILE_KEYS, "taxonomy_id")
        .agg(
            F.min(strip("taxon_name")).alias("clade"),
            F.sum("new_est_reads").alias("est_reads"),
        )
        .withColumn("share", col("est_reads") / total_reads)
    )


def top_taxa(estimates: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` taxa with the most reads in each profile."""
    top = top_n_per_group(
        taxon_shares(estimates), PROFILE_KEYS, [desc("est_reads"), "taxonomy_id"], n
    )
    return top.select(
        *PROFILE_KEYS, "place", "taxonomy_id", "clade", "est_reads", "share"
    )


def diversity(estimates: DataFrame) -> DataFrame:
    """Compute the richness, Shannon index and inverse Simpson index of each profile."""
    share = col("share")
    return (
        taxon_shares(estimates)
        .groupBy(*PROFILE_KEYS)
        .agg(
            F.sum("est_reads").alias("total_reads"),
            count("*").alias("n_taxa"),
            F.sum(-share * ln(share)).alias("shannon"),
            (1 / F.sum(share * share)).alias("inverse_simpson"),
        )
    )


def rarefaction(estimates: DataFrame, percentages: Sequence[int]) -> DataFrame:
    """Compute each profile's expected taxon count under Bernoulli sampling at each percentage.

    A curve that is still rising near 100% indicates that deeper sequencing would find more taxa.
    """
    miss_prob = F.pow(1 - col("depth_pct") / 100, "est_reads")
    return (
        taxon_shares(estimates)
        .withColumn("depth_pct", explode(lit(list(percentages))))
        .groupBy(*PROFILE_KEYS, "depth_pct")
        .agg(
            (F.sum("est_reads") / 100 * col("depth_pct")).alias("expected_reads"),
            F.sum(1 - miss_prob).alias("expected_taxa"),
        )
    )


def profile_similarity(estimates: DataFrame) -> DataFrame:
    """Compute the upper triangle of the Bray-Curtis similarity matrix for each run and rank.

    Each cell is computed once from its two profiles, so the pairwise join emits only output rows.
    """
    profiles = materialize(
        taxon_shares(estimates)
        .groupBy(*MATRIX_KEYS, "sample_id")
        .agg(sort_array(collect_list(struct("taxonomy_id", "share"))).alias("taxa"))
        .withColumn("taxa", map_from_entries("taxa"))
    )
    cells = matrix_cells(
        profiles.toDF(*MATRIX_KEYS, "sample_a", "taxa_a"),
        profiles.toDF(*MATRIX_KEYS, "sample_b", "taxa_b"),
        MATRIX_KEYS,
        upper=col("sample_a") < col("sample_b"),
    )
    min_shares = map_zip_with(
        "taxa_a", "taxa_b", lambda _, a, b: when(a <= b, a).when(b < a, b)
    )
    return cells.withColumn("shared", array_compact(map_values(min_shares))).select(
        *MATRIX_KEYS,
        least("sample_a", "sample_b").alias("sample_a"),
        greatest("sample_a", "sample_b").alias("sample_b"),
        array_size("shared").cast("long").alias("n_shared"),
        aggregate("shared", lit(0.0), lambda acc, share: acc + share).alias("overlap"),
    )


def flag_control_taxa(
    estimates: DataFrame, control_prefix: str = CONTROL_PREFIX
) -> DataFrame:
    """Flag a sample's taxon as ``suspect`` if a control in its run has at least as many reads."""
    is_control = col("sample_id").startswith(control_prefix)
    controls = taxon_shares(estimates.filter(is_control))
    control_counts = controls.groupBy(*MATRIX_KEYS).agg(
        count_distinct("sample_id").alias("n_controls")
    )
    max_reads = controls.groupBy(*MATRIX_KEYS, "taxonomy_id").agg(
        F.max("est_reads").alias("control_reads")
    )
    return (
        taxon_shares(estimates.filter(~is_control))
        .join(control_counts, list(MATRIX_KEYS), "left")
        .join(max_reads, [*MATRIX_KEYS, "taxonomy_id"], "left")
        .fillna({"n_controls": 0, "control_reads": 0})
        .select(
            *PROFILE_KEYS,
            "taxonomy_id",
            "est_reads",
            "share",
            "n_controls",
            "control_reads",
        )
        .withColumn(
            "suspect", expr("if(n_controls > 0, est_reads <= control_reads, NULL)")
        )
    )


def prevalence(estimates: DataFrame, min_abundance: float = MIN_ABUNDANCE) -> DataFrame:
    """Compute prevalence and abundance per rank and taxon, with ``min_abundance`` as the cutoff."""
    abundances = estimates.groupBy(*PROFILE_KEYS, "taxonomy_id").agg(
        F.sum(threshold_abundance("fraction_total_reads", min_abundance)).alias(
            "abundance"
        )
    )
    profile_counts = estimates.groupBy("taxon_rank").agg(
        count_distinct("run_id", "sample_id").alias("n_files")
    )
    return (
        abundances.filter(col("taxonomy_id").isNotNull())
        .groupBy("taxon_rank", "taxonomy_id")
        .agg(
            count_if(col("abundance") > 0).alias("n_detected"),
            F.sum("abundance").alias("total"),
            F.max("abundance").alias("max_abundance"),
        )
        .join(profile_counts, "taxon_rank")
        .selectExpr(
            "taxon_rank",
            "taxonomy_id",
            "n_files",
            "n_detected",
            "n_detected / n_files AS prevalence",
            "total / n_files AS mean_abundance",
            "max_abundance",
        )
    )


def rank_coverage(
    estimates: DataFrame, ranks: Sequence[str] = WORKFLOW_RANKS
) -> DataFrame:
    """Report whether each sample of each run has estimates at each rank, with their totals."""
    profiles = estimates.groupBy(*PROFILE_KEYS).agg(
        count("*").alias("n_rows"),
        F.sum("new_est_reads").alias("est_reads"),
        F.sum(finite_or_null("fraction_total_reads")).alias("fraction_sum"),
    )
    sample_counts = profiles.groupBy(*MATRIX_KEYS).agg(
        count("*").alias("n_samples_at_rank")
    )
    return (
        explode_ranks(profiles.select("run_id", "sample_id").distinct(), ranks)
        .join(profiles, list(PROFILE_KEYS), "left")
        .join(sample_counts, list(MATRIX_KEYS), "left")
        .fillna(0)
        .select(
            *PROFILE_KEYS,
            rank_to_code("taxon_rank").alias("rank_code"),
            "n_rows",
            when(col("n_rows") > 0, "OK").otherwise("EMPTY").alias("status"),
            "est_reads",
            "fraction_sum",
            "n_samples_at_rank",
        )
    )
