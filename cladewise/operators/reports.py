"""Build clade reports from read classifications, and parse, validate and pool stored reports.

Classifications and report lines are aggregated to one row per report and taxon before lineages are
exploded, so the rows per report scale with the taxonomy rather than with the number of reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    length,
    lit,
    ltrim,
    min_by,
    posexplode,
    row_number,
    struct,
    try_divide,
    when,
)

from cladewise.operators.skew import with_previous_non_null
from cladewise.vocabulary import (
    RANK_CODES,
    ROOT_CODE,
    ROOT_TAXID,
    UNCLASSIFIED_CODE,
    UNCLASSIFIED_TAXID,
)

REPORT_KEYS = ("run_id", "sample_id")
REPORT_FIELDS = (
    "pct",
    "clade_reads",
    "direct_reads",
    "rank_code",
    "taxid",
    "taxon_name",
)


def explode_ancestors(rows: DataFrame, tree: DataFrame) -> DataFrame:
    """Explode each row into one row per ``ancestor`` and its ``depth``, including the taxid itself.

    Unclassified rows appear once, as their own ancestor. Other taxids not in the tree are dropped.
    """
    unclassified_lineage = when(col("taxid") == UNCLASSIFIED_TAXID, array("taxid"))
    ancestors = posexplode(coalesce("lineage", unclassified_lineage)).alias(
        "depth", "ancestor"
    )
    return rows.join(tree.select("taxid", "lineage"), "taxid", "left").select(
        *rows.columns, ancestors
    )


def clade_read_aggregates() -> list[Column]:
    """Return ``direct_reads`` and ``clade_reads`` aggregates for :func:`explode_ancestors` rows."""
    direct_reads = when(col("taxid") == col("ancestor"), col("direct_reads")).otherwise(
        0
    )
    return [
        F.sum(direct_reads).alias("direct_reads"),
        F.sum("direct_reads").alias("clade_reads"),
    ]


def clade_report(calls: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Build clade reports from per-read classifications; see :func:`clade_report_from_counts`."""
    counts = calls.groupBy("sample_id", "taxid").agg(count("*").alias("n_reads"))
    return clade_report_from_counts(counts, taxonomy)


def clade_report_from_counts(counts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Roll up ``n_reads`` per sample and taxid into direct and clade counts in report order.

    The unclassified line comes first, then the tree depth-first with larger clades before smaller
    ones. This is done by sorting on each node's path of (-clade_reads, taxid) from the root.
    """
    sample_window = Window.partitionBy("sample_id")
    clade_window = Window.partitionBy("sample_id", "ancestor")
    lineage_window = Window.partitionBy("sample_id", "taxid").orderBy("depth")
    direct_counts = counts.select(
        "sample_id",
        "taxid",
        col("n_reads").alias("reads"),
        F.sum("n_reads").over(sample_window).alias("sample_reads"),
    )
    direct_reads = when(col("taxid") == col("ancestor"), col("reads")).otherwise(0)
    sort_key = struct(-col("clade_reads"), "ancestor")
    is_unclassified = col("taxid") == UNCLASSIFIED_TAXID
    nodes = (
        explode_ancestors(direct_counts, taxonomy)
        .withColumns(
            {
                "clade_reads": F.sum("reads").over(clade_window),
                "direct_reads": F.sum(direct_reads).over(clade_window),
                "witness": F.min("taxid").over(clade_window),
            }
        )
        .withColumn("path", collect_list(sort_key).over(lineage_window))
        .filter(col("taxid") == col("witness"))
        .withColumn("taxid", col("ancestor"))
        .withColumn(
            "line_no",
            row_number().over(sample_window.orderBy(~is_unclassified, "path")),
        )
    )
    return nodes.join(
        taxonomy.select("taxid", "rank_code", "taxon_name"), "taxid", "left"
    ).select(
        "sample_id",
        "line_no",
        (100 * col("clade_reads") / col("sample_reads")).alias("pct"),
        "clade_reads",
        "direct_reads",
        when(is_unclassified, UNCLASSIFIED_CODE)
        .otherwise(col("rank_code"))
        .alias("rank_code"),
        "taxid",
        when(is_unclassified, "unclassified")
        .otherwise(col("taxon_name"))
        .alias("taxon_name"),
        "depth",
    )


def is_complete() -> Column:
    """Return whether all required fields of a report line are non-null; ``pct`` is optional."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in REPORT_FIELDS[1:]))


def infer_parents(lines: DataFrame) -> DataFrame:
    """Return the complete report lines with their depth and parent inferred from indentation.

    Each line is exploded into two rows: one provides its taxid at its own depth, and the other
    looks up the closest preceding taxid one level up.
    """
    trimmed_name = ltrim("taxon_name")
    indent = length("taxon_name") - length(trimmed_name)
    complete_lines = (
        lines.filter(is_complete())
        .select(*REPORT_KEYS, "line_no", *REPORT_FIELDS)
        .distinct()
        .withColumns(
            {"depth": floor(indent / 2).cast("int"), "taxon_name": trimmed_name}
        )
    )
    exploded = complete_lines.withColumn(
        "level", explode(array("depth", col("depth") - 1))
    )
    is_own_level = col("level") == col("depth")
    parent_candidate = when(is_own_level, col("taxid"))
    with_parents = with_previous_non_null(
        exploded, [*REPORT_KEYS, "level"], ["line_no"], parent_candidate, "parent_taxid"
    )
    return with_parents.filter(~is_own_level).drop("level")


def first_line_per_taxon(lines: DataFrame) -> DataFrame:
    """Deduplicate by report and taxid, keeping the first line's counts and rank code, even if null."""
    fields = ("clade_reads", "direct_reads", "rank_code")
    return lines.groupBy(*REPORT_KEYS, "taxid").agg(
        *(min_by(f, "line_no").alias(f) for f in fields)
    )


def check_classified_reads(
    lines: DataFrame, keys: Sequence[str] = REPORT_KEYS
) -> DataFrame:
    """Count classified and unclassified reads per report and decide to RUN or SKIP estimation."""

    def first_clade_reads(condition: Column) -> Column:
        return coalesce(min_by("clade_reads", when(condition, col("line_no"))), lit(0))

    is_root = (col("rank_code") == ROOT_CODE) & (col("taxid") == ROOT_TAXID)
    counts = lines.groupBy(*keys).agg(
        first_clade_reads(is_root).alias("classified_reads"),
        first_clade_reads(col("rank_code") == UNCLASSIFIED_CODE).alias(
            "unclassified_reads"
        ),
    )
    classified = col("classified_reads")
    unclassified = col("unclassified_reads")
    return counts.withColumns(
        {
            "classified_fraction": try_divide(classified, classified + unclassified),
            "decision": when(classified == 0, "SKIP").otherwise("RUN"),
        }
    )


def sweep_min_reads(lines: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count the taxa and reads kept and dropped per report, rank and minimum-read threshold."""
    reads = col("clade_reads")
    taxon_counts = first_line_per_taxon(lines).filter(
        col("taxid").isNotNull() & (reads > 0)
    )
    rank_codes = explode(lit(list(RANK_CODES.values())))
    report_ranks = (
        lines.select(*REPORT_KEYS).distinct().withColumn("rank_code", rank_codes)
    )
    meets_threshold = reads >= col("min_reads")
    return (
        report_ranks.join(taxon_counts, report_ranks.columns, "left")
        .withColumn("min_reads", explode(lit(list(thresholds))))
        .groupBy(*report_ranks.columns, "min_reads")
        .agg(
            count_if(meets_threshold).alias("taxa_kept"),
            F.sum(when(meets_threshold, reads).otherwise(0)).alias("reads_kept"),
            count_if(~meets_threshold).alias("taxa_dropped"),
            F.sum(when(~meets_threshold, reads).otherwise(0)).alias("reads_dropped"),
        )
    )


def audit_reports(lines: DataFrame, tree: DataFrame) -> DataFrame:
    """Count each report's incomplete lines, duplicate and unknown taxids, and clade sum mismatches."""
    has_counts = expr("clade_reads IS NOT NULL AND direct_reads IS NOT NULL")
    # Incomplete lines are grouped under a null taxid.
    taxa = (
        lines.select(*REPORT_KEYS, "line_no", "clade_reads", "direct_reads", "taxid")
        .distinct()
        .withColumn("taxid", when(has_counts, col("taxid")))
        .groupBy(*REPORT_KEYS, "taxid")
        .agg(
            count("*").alias("lines"),
            min_by("clade_reads", "line_no").alias("clade_reads"),
            min_by("direct_reads", "line_no").alias("direct_reads"),
        )
        .join(tree.select("taxid", "lineage"), "taxid", "left")
        .withColumn("in_tree", col("lineage").isNotNull())
    )
    is_self = col("node").eqNullSafe(col("taxid"))
    nodes = (
        taxa.withColumn("node", explode(coalesce("lineage", array("taxid"))))
        .groupBy(*REPORT_KEYS, "node", "in_tree")
        .agg(
            F.max(when(is_self, col("lines"))).alias("lines"),
            F.max(when(is_self, col("clade_reads"))).alias("stated"),
            F.sum("direct_reads").alias("summed"),
        )
        .filter(col("lines").isNotNull())
    )
    return (
        nodes.groupBy(*REPORT_KEYS)
        .agg(
            expr("sum(lines) AS n_lines"),
            expr("sum(if(node IS NULL, lines, 0)) AS n_incomplete"),
            expr("sum(if(node IS NULL, 0, lines - 1)) AS n_repeated"),
            expr(
                f"count_if(NOT in_tree AND node != {UNCLASSIFIED_TAXID}) AS n_unknown"
            ),
            expr("count_if(in_tree AND stated != summed) AS n_unbalanced"),
        )
        .withColumn(
            "passed", expr("n_incomplete + n_repeated + n_unknown + n_unbalanced = 0")
        )
    )


def pool_reports(lines: DataFrame, tree: DataFrame) -> DataFrame:
    """Roll up each run's direct reads into one pooled report; ``tree`` must include taxon names."""
    taxon_counts = first_line_per_taxon(lines).filter(col("direct_reads") > 0)
    clades = (
        explode_ancestors(taxon_counts, tree)
        .groupBy("run_id", "ancestor")
        .agg(*clade_read_aggregates(), count_distinct("sample_id").alias("n_samples"))
        .withColumnRenamed("ancestor", "taxid")
    )
    root_reads = F.max("clade_reads").over(Window.partitionBy("run_id"))
    return clades.join(tree, "taxid").select(
        "run_id",
        "taxid",
        "rank_code",
        "taxon_name",
        "direct_reads",
        "clade_reads",
        "n_samples",
        (100.0 * col("clade_reads") / root_reads).alias("pct_classified"),
    )
