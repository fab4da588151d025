"""Abundance estimation: redistribute reads classified at higher ranks to taxa of a target rank.

Implements the Bayesian redistribution of Lu et al., PeerJ Computer Science 3:e104 (2017).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    nullifzero,
    posexplode,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from cladewise.errors import require
from cladewise.functions.lineages import rank_to_code
from cladewise.operators.taxonomy import select_lineages
from cladewise.vocabulary import RANK_CODES, WORKFLOW_MIN_READS, WORKFLOW_RANKS

ESTIMATE_VALUE_COLUMNS = (
    "kraken_assigned_reads",
    "added_reads",
    "new_est_reads",
    "fraction_total_reads",
)


def validate_estimation_params(ranks: Sequence[str], min_reads: int) -> None:
    """Raise if ``ranks`` is empty or has an unknown rank, or if ``min_reads`` is negative."""
    require(min_reads >= 0, f"the threshold must not be negative, got {min_reads}")
    require(
        len(ranks) > 0 and set(ranks) <= set(RANK_CODES),
        f"ranks must be among {', '.join(RANK_CODES)}",
    )


def _ancestor_odds(
    distribution: DataFrame, tree: DataFrame, ranks: Sequence[str], model: Sequence[str]
) -> DataFrame:
    """For each taxon in ``ranks``, compute expected reads at each ``ancestor`` per clade read."""
    model = [key for key in model if key in distribution.columns]
    genome_window = Window.partitionBy(*model, "genome_taxid").orderBy(desc("n_total"))
    entries = (
        distribution.withColumn("counts_total", row_number().over(genome_window) == 1)
        .join(
            select_lineages(tree, "mapped_taxid", "mapped_lineage"),
            "mapped_taxid",
            "left",
        )
        .join(tree.withColumnRenamed("taxid", "genome_taxid"), "genome_taxid")
        .select("*", posexplode("lineage_ranks").alias("level", "rank"))
        .filter(col("rank").isin(*ranks))
        .withColumn("taxid", get("lineage", "level"))
    )
    mapped_taxid = col("mapped_taxid")
    n_mapped = col("n_mapped")
    is_in_clade = get("mapped_lineage", "level") == col("taxid")
    is_ancestor = array_position("lineage", mapped_taxid).between(1, col("level"))
    taxon_window = Window.partitionBy(*model, "taxid")
    totals = entries.groupBy(
        *model, "taxid", when(is_ancestor, mapped_taxid).alias("ancestor")
    ).agg(
        F.sum(n_mapped).alias("windows"),
        F.sum(when(is_in_clade, n_mapped)).alias("windows_inside"),
        F.sum(when(col("counts_total"), col("n_total"))).alias("all_windows"),
    )
    # If none of a taxon's sequence windows map within its clade, fall back to its total count.
    n_in_clade = coalesce(
        nullifzero(F.sum("windows_inside").over(taxon_window)),
        F.sum("all_windows").over(taxon_window),
    )
    odds = totals.select(
        *model, "taxid", "ancestor", try_divide("windows", n_in_clade).alias("odds")
    )
    return odds.filter(col("ancestor").isNotNull() & (col("odds") > 0))


def estimate_abundance(
    reports: DataFrame,
    distribution: DataFrame,
    tree: DataFrame,
    ranks: Sequence[str] = WORKFLOW_RANKS,
    min_reads: int = WORKFLOW_MIN_READS,
    model: Sequence[str] = (),
) -> DataFrame:
    """Estimate abundance for all reports and ranks in a single query plan.

    A taxon at a target rank is retained if its clade has at least ``min_reads`` reads. Each
    ancestor's direct reads are redistributed to its retained descendants, in proportion to how
    many of their reads are expected to be classified at that ancestor. ``reports`` has one row per
    ``sample_id`` and taxid. ``model`` lists extra join keys, such as ``run_id``, that select a
    report's distribution; a distribution without those columns applies to all reports. A window
    partition holds one report at one rank, so its size is bounded by the taxonomy.
    """
    validate_estimation_params(ranks, min_reads)
    report_keys = [*model, "sample_id"]
    odds = _ancestor_odds(distribution, tree, ranks, model)
    profile_keys = [*report_keys, "taxon_rank"]
    retained_taxa = reports.filter(col("clade_reads") >= max(min_reads, 1)).select(
        *report_keys, "taxid", "clade_reads"
    )
    ancestor_reads = reports.filter(col("direct_reads") > 0).select(
        *report_keys, col("taxid").alias("ancestor"), "direct_reads"
    )
    target_taxa = tree.filter(col("taxon_rank").isin(*ranks)).select(
        "taxid", "taxon_rank"
    )
    expected_reads = col("odds") * col("clade_reads")
    total_expected = F.sum(expected_reads).over(
        Window.partitionBy(*profile_keys, "ancestor")
    )
    estimated_reads = col("clade_reads") + col("added_reads")
    total_estimated = F.sum(estimated_reads).over(Window.partitionBy(*profile_keys))
    return (
        retained_taxa.join(target_taxa, "taxid")
        .join(odds, odds.drop("ancestor", "odds").columns, "left")
        .withColumn("ancestor", coalesce("ancestor", "taxid"))
        .join(ancestor_reads, [*report_keys, "ancestor"], "left")
        .repartition(*profile_keys)
        .withColumn("received", col("direct_reads") * expected_reads / total_expected)
        .groupBy(*profile_keys, "taxid", "clade_reads")
        .agg(coalesce(F.sum("received"), lit(0.0)).alias("added_reads"))
        .select(
            *profile_keys,
            col("taxid").alias("taxonomy_id"),
            col("clade_reads").alias("kraken_assigned_reads"),
            "added_reads",
            estimated_reads.alias("new_est_reads"),
            (estimated_reads / total_estimated).alias("fraction_total_reads"),
        )
    )


def find_unmodelled_profiles(
    estimates: DataFrame, distribution: DataFrame, tree: DataFrame
) -> DataFrame:
    """Return the (sample, rank) pairs where no estimated taxon has a genome in the distribution."""
    genomes = distribution.select(col("genome_taxid").alias("taxid"))
    modelled = tree.join(genomes, "taxid", "left_semi").select(
        explode("lineage").alias("known")
    )
    joined = estimates.join(
        modelled.distinct(), col("taxonomy_id") == col("known"), "left"
    )
    profiles = joined.groupBy("sample_id", "taxon_rank").agg(
        count("known").alias("n_known")
    )
    return profiles.filter("n_known = 0").drop("n_known")


def compute_read_accounting(
    reports: DataFrame,
    distribution: DataFrame,
    tree: DataFrame,
    ranks: Sequence[str],
    min_reads: int,
    model: Sequence[str] = (),
) -> DataFrame:
    """Summarize how :func:`estimate_abundance` allocates each report's reads at each rank.

    Reads within clades of the rank count as ``kept_reads`` or ``dropped_reads``, depending on the
    threshold. Reads redistributed from ancestors count as ``moved_reads``, and reads at any other
    node outside those clades count as ``stranded_reads``.
    """
    profile_keys = [*model, "sample_id", "taxon_rank"]
    nodes = tree.select("taxid", col("taxon_rank").alias("own_rank"), "lineage_ranks")
    report_rows = explode_ranks(reports.join(nodes, "taxid"), ranks)
    is_target_rank = col("own_rank") == col("taxon_rank")
    meets_threshold = col("clade_reads") >= max(min_reads, 1)
    odds = _ancestor_odds(distribution, tree, ranks, model)
    source_ancestors = (
        report_rows.filter(is_target_rank & meets_threshold)
        .join(odds, odds.drop("ancestor", "odds").columns)
        .select(
            *profile_keys, col("ancestor").alias("taxid"), lit(True).alias("has_heir")
        )
        .distinct()
    )
    is_redistributed = expr("(has_heir AND direct_reads > 0) IS TRUE")
    is_outside_clades = expr("array_contains(lineage_ranks, taxon_rank) IS NOT TRUE")
    read_categories = {
        "kept_reads": when(is_target_rank & meets_threshold, col("clade_reads")),
        "dropped_reads": when(is_target_rank & ~meets_threshold, col("clade_reads")),
        "moved_reads": when(is_redistributed, col("direct_reads")),
        "stranded_reads": when(
            is_outside_clades & ~is_redistributed, col("direct_reads")
        ),
    }
    agg_exprs = (
        zeroifnull(F.sum(reads)).alias(name) for name, reads in read_categories.items()
    )
    return (
        report_rows.join(source_ancestors, [*profile_keys, "taxid"], "left")
        .groupBy(*profile_keys)
        .agg(*agg_exprs)
    )


def with_taxon_labels(estimates: DataFrame, tree: DataFrame) -> DataFrame:
    """Add taxon names from ``tree`` and rank codes, completing the seven estimate file columns."""
    keys = estimates.drop("taxonomy_id", *ESTIMATE_VALUE_COLUMNS).columns
    taxon_names = tree.select(col("taxid").alias("taxonomy_id"), "taxon_name")
    return estimates.join(taxon_names, "taxonomy_id", "left").select(
        *keys,
        "taxon_name",
        "taxonomy_id",
        rank_to_code("taxon_rank").alias("taxonomy_lvl"),
        *ESTIMATE_VALUE_COLUMNS,
    )


def explode_ranks(samples: DataFrame, ranks: Sequence[str]) -> DataFrame:
    return samples.withColumn("taxon_rank", explode(lit(list(dict.fromkeys(ranks)))))


def compute_rank_status(
    samples: DataFrame, estimates: DataFrame, ranks: Sequence[str]
) -> DataFrame:
    """Return the estimate count (``n_rows``) and ``status`` (OK or EMPTY) per sample and rank."""
    keys = [*samples.columns, "taxon_rank"]
    counts = estimates.groupBy(*keys).agg(count("*").alias("n_rows"))
    return (
        explode_ranks(samples, ranks)
        .join(counts, keys, "left")
        .fillna({"n_rows": 0})
        .withColumn("status", when(col("n_rows") > 0, "OK").otherwise("EMPTY"))
    )
