"""Connected components of an arbitrary graph, using partition-local contraction."""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, col, collect_set, explode

from cladewise.functions.batches import splitmix64
from cladewise.operators.components import find_component_roots
from cladewise.operators.skew import lookup
from cladewise.storage import materialize, materialize_with_metrics

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return a materialized table of each ``node`` in a two-column edge list and its ``component``.

    Each task contracts its edges, ``links_per_task`` at a time, to one root per local component. A
    node assigned several roots adds edges between them, and that smaller graph is solved
    recursively. Roots are re-randomized at each level so that long chains also shrink by a constant
    factor. Each component is labelled with the id of one of its nodes.
    """
    batch_size = int(
        edges.sparkSession.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    n_batches = max(links_per_task // max(batch_size, 1), 1)

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, n_batches)):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            priorities = splitmix64(splitmix64(endpoints) + np.uint64(level))
            _, first_indices, local_ids = np.unique(
                priorities, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_indices]
            roots = nodes[find_component_roots(local_ids, len(nodes))]
            yield pa.record_batch({"node": nodes, "root": roots})

    node_roots, metrics = materialize_with_metrics(
        edges.mapInArrow(contract, "node bigint, root bigint")
        .groupBy("node")
        .agg(F.min("root").alias("component"), collect_set("root").alias("roots")),
        n_links=F.sum(array_size("roots") - 1),
    )
    labels = node_roots.select("node", "component")
    if not metrics["n_links"]:
        return labels
    root_edges = node_roots.select(
        "component", explode(array_remove("roots", node_roots.component))
    )
    n_tasks = math.ceil(metrics["n_links"] / links_per_task)
    root_labels = connected_components(
        root_edges.coalesce(n_tasks), links_per_task, level + 1
    )
    labels = lookup(
        labels, root_labels.toDF("component", "merged"), ["component"], "left"
    )
    return materialize(
        labels.selectExpr("node", "coalesce(merged, component) AS component")
    )


def relabel_by_min_node(labels: DataFrame) -> DataFrame:
    """Relabel :func:`connected_components` output by minimum node id and materialize the result."""
    min_nodes = materialize(
        labels.groupBy("component").agg(F.min("node").alias("least"))
    )
    joined_df = lookup(labels, min_nodes, ["component"])
    return materialize(joined_df.select("node", col("least").alias("component")))
