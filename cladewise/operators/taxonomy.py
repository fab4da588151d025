"""Build and query the taxonomy table, which stores each node's lineage as a materialized path.

With the lineage in the row, ancestry tests, roll-ups and lowest common ancestors need one join
on the taxid and no recursion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_size,
    col,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    right,
    rtrim,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from cladewise.functions.lineages import (
    ancestor_at_rank,
    lowest_common_ancestor,
    rank_to_code,
)
from cladewise.operators.skew import lookup
from cladewise.storage import materialize_with_metrics
from cladewise.vocabulary import RANK_CODES, REPORT_RANK_CODES, ROOT_CODE

# Each iteration multiplies the maximum resolved path length by this factor.
PATH_GROWTH_FACTOR = 6
MAX_TAXID = 2**63 - 1


def build_tree(nodes: DataFrame) -> DataFrame:
    """Return the nodes connected to the root, which is the smallest taxid that is its own parent.

    Adds ``depth``, ``rank_code``, ``lineage`` (taxids from the root down to the node) and
    ``lineage_ranks``. The number of iterations is logarithmic in the tree depth. Nodes in a cycle
    or under a missing parent never reach a root and add no iterations: once the longest complete
    path is shorter than the current maximum path length, no longer one exists.
    """
    paths = nodes.dropna(subset=["taxid", "parent_taxid", "taxon_rank"]).selectExpr(
        "taxid",
        "nullif(parent_taxid, taxid) AS above",
        "array(taxid) AS lineage",
        "array(taxon_rank) AS lineage_ranks",
    )
    max_path_length = 1
    while True:
        max_path_length *= PATH_GROWTH_FACTOR
        paths, metrics = materialize_with_metrics(
            _extend_paths(paths),
            longest=expr("max(if(above IS NULL, size(lineage), 0))"),
            root=expr("min(if(above IS NULL, lineage[0], NULL))"),
        )
        if (metrics["longest"] or 0) < max_path_length:
            break
    is_rooted = col("above").isNull() & (get("lineage", 0) == lit(metrics["root"]))
    return _derive_node_columns(paths.filter(is_rooted))


def _derive_node_columns(paths: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive each node's columns from its lineage, passing ``extra_cols`` through."""
    return paths.select(
        "taxid",
        try_element_at("lineage", lit(-2)).alias("parent_taxid"),
        element_at("lineage_ranks", -1).alias("taxon_rank"),
        (array_size("lineage") - 1).alias("depth"),
        _rank_code().alias("rank_code"),
        "lineage",
        "lineage_ranks",
        *extra_cols,
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Prepend ancestor paths to each path; ``above`` is null once a path starts at a root."""
    ancestor_paths = paths.toDF(
        "upper_taxid", "upper_above", "upper_lineage", "upper_ranks"
    )
    complete_paths = paths.filter("above IS NULL")
    paths = paths.filter("above IS NOT NULL")
    # Paths completed mid-loop join on their own taxid; null join keys would skew into one task.
    join_condition = expr("coalesce(above, taxid) = upper_taxid")
    for _ in range(PATH_GROWTH_FACTOR - 1):
        paths = paths.join(ancestor_paths, join_condition).selectExpr(
            "taxid",
            "if(above IS NULL, NULL, upper_above) AS above",
            "if(above IS NULL, lineage, concat(upper_lineage, lineage)) AS lineage",
            "if(above IS NULL, lineage_ranks, concat(upper_ranks, lineage_ranks)) AS lineage_ranks",
        )
    return paths.union(complete_paths)


def _rank_code() -> Column:
    """Return the nearest rank letter in the lineage plus its distance if nonzero, e.g. ``G1``."""
    rank_letters = transform(
        "lineage_ranks",
        lambda rank, depth: when(depth == 0, ROOT_CODE).otherwise(
            rank_to_code(rank, REPORT_RANK_CODES)
        ),
    )
    trimmed_letters = rtrim(array_join(rank_letters, "", " "))
    distance = nullif(array_size("lineage") - length(trimmed_letters), lit(0))
    return concat_ws("", right(trimmed_letters, lit(1)), distance.cast("string"))


def with_names(tree: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``taxon_name``: the least scientific name of the node, null if it has none."""
    scientific_names = (
        names.filter(col("name_class") == "scientific name")
        .groupBy("taxid")
        .agg(F.min("name_txt").alias("taxon_name"))
    )
    return tree.join(scientific_names, "taxid", "left")


def find_unrooted_nodes(nodes: DataFrame, tree: DataFrame) -> DataFrame:
    """Return the nodes that :func:`build_tree` excluded, with a ``reason`` column."""
    unrooted = nodes.join(tree, "taxid", "left_anti")
    return unrooted.withColumn(
        "reason", lit("its chain of parents never reaches the root")
    )


def build_ancestor_subtree(tree: DataFrame, taxa: DataFrame) -> DataFrame:
    """Return the nodes on the lineages of ``taxa``, with depth-first (nested set) numbering.

    A node is in another's clade if and only if its ``enter`` is between the other's ``enter`` and
    ``leave``. The numbering is only stable once the result is materialized.
    """
    leaves = tree.join(taxa.select("taxid").distinct(), "taxid", "left_semi")
    lineage_prefixes = {
        name: F.slice(name, 1, "length") for name in ("lineage", "lineage_ranks")
    }
    exit_sort_key = array_append("lineage", lit(MAX_TAXID))
    intervals = (
        leaves.withColumn("length", explode(sequence(lit(1), array_size("lineage"))))
        .withColumns(lineage_prefixes)
        .withColumn("moment", explode(array("lineage", exit_sort_key)))
        .orderBy("moment")
        .withColumn("step", monotonically_increasing_id())
        .groupBy(element_at("lineage", -1).alias("taxid"), *lineage_prefixes)
        .agg(F.min("step").alias("enter"), F.max("step").alias("leave"))
    )
    nodes = _derive_node_columns(intervals, "enter", "leave")
    has_names = "taxon_name" in tree.columns
    return (
        nodes.join(tree.select("taxid", "taxon_name"), "taxid") if has_names else nodes
    )


def with_lowest_common_ancestor(spans: DataFrame, subtree: DataFrame) -> DataFrame:
    """Replace ``first`` and ``last``, a node set's min and max ``enter``, with its LCA ``taxid``.

    A clade that contains the first and last nodes in depth-first order contains all nodes between
    them, so min and max aggregates are enough to find the lowest common ancestor of any set of taxa.
    """
    passthrough_cols = spans.drop("first", "last").columns
    for endpoint in ("first", "last"):
        lineages = subtree.select("enter", "lineage").toDF(
            endpoint, f"{endpoint}_lineage"
        )
        spans = lookup(spans, lineages, [endpoint], "left")
    lca_taxid = when(
        col("first") == col("last"), element_at("first_lineage", -1)
    ).otherwise(lowest_common_ancestor("first_lineage", "last_lineage"))
    return spans.select(*passthrough_cols, lca_taxid.alias("taxid"))


def select_lineages(tree: DataFrame, taxid_col: str, lineage_col: str) -> DataFrame:
    """Select the tree's taxids and lineages, aliased to the given column names for a join."""
    return tree.select(col("taxid").alias(taxid_col), col("lineage").alias(lineage_col))


def ancestor_closure(tree: DataFrame) -> DataFrame:
    """Build the closure table: one row per node and ancestor, including the node itself."""
    pairs = tree.select(
        "taxid",
        "depth",
        posexplode("lineage").alias("ancestor_depth", "ancestor_taxid"),
    )
    distance = col("depth") - col("ancestor_depth")
    return pairs.select(
        "taxid", "ancestor_taxid", distance.alias("distance"), "ancestor_depth"
    )


def ancestors_at_ranks(
    tree: DataFrame, ranks: Sequence[str] = tuple(RANK_CODES)
) -> DataFrame:
    """Return each node's ancestor at each rank, or null if none; ``tree`` must include taxon names."""
    names = tree.filter(col("taxon_rank").isin(*ranks)).select(
        col("taxid").alias("named_taxid"), col("taxon_name").alias("name")
    )
    ancestors = tree.withColumn("taxon_rank", explode(lit(list(ranks)))).select(
        "taxid",
        "taxon_rank",
        ancestor_at_rank(col("taxon_rank")).alias("ancestor_taxid"),
    )
    return ancestors.join(
        names, col("ancestor_taxid") == col("named_taxid"), "left"
    ).select(
        "taxid",
        "taxon_rank",
        rank_to_code("taxon_rank").alias("rank_code"),
        "ancestor_taxid",
        col("name").alias("ancestor_name"),
    )


def build_accession_map(accessions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Deduplicate to one taxid per versioned accession: first by source file name, then by taxid.

    ``n_taxids`` above 1 marks a conflict, and ``known`` is false for a retired taxid.
    """
    mappings = (
        accessions.filter(col("taxid") != 0)
        .groupBy("accession_version", "taxid")
        .agg(F.min("source_file").alias("source_file"))
    )
    deduplicated = mappings.groupBy("accession_version").agg(
        F.min(struct("source_file", "taxid")).alias("winner"),
        count("*").alias("n_taxids"),
    )
    return (
        deduplicated.select("accession_version", "winner.*", "n_taxids")
        .join(nodes.select("taxid", lit(True).alias("known")), "taxid", "left")
        .fillna({"known": False})
        .select("accession_version", "taxid", "source_file", "n_taxids", "known")
    )
