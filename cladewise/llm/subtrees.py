"""Compute subtree sums over a forest in O(log height) passes using pointer jumping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cladewise.operators.skew import lookup
from cladewise.storage import materialize_with_metrics


def compute_subtree_sums(nodes_df: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Return one row per ``id``, with the ``sums`` columns summed over it and its descendants.

    A node's values may span several rows. Unless the node is a root, one of those rows must give
    its parent id in ``above``. In each pass, a node adds its partial sums to the ancestor it points
    to, then doubles the distance of that pointer.
    """
    agg_exprs = [
        F.max("above").alias("above"),
        *(F.sum(name).alias(name) for name in sums),
    ]
    while True:
        totals_df, metrics = materialize_with_metrics(
            nodes_df.groupBy("id").agg(*agg_exprs), n=count("above")
        )
        if not metrics["n"]:
            return totals_df.drop("above")
        ancestors_df = lookup(
            totals_df,
            totals_df.selectExpr("id AS above", "above AS beyond"),
            ["above"],
            "left",
        )
        contributions_df = totals_df.filter("above IS NOT NULL").selectExpr(
            "above AS id", *sums
        )
        nodes_df = ancestors_df.selectExpr("id", "beyond AS above", *sums).unionByName(
            contributions_df, True
        )
