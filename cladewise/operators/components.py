"""Compute connected components within samples, and cluster reads that share k-mers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    xxhash64,
)

from cladewise.errors import require
from cladewise.functions import kernels
from cladewise.functions.batches import splitmix64, group_sorted_batches
from cladewise.operators.skew import lookup
from cladewise.session import task_count
from cladewise.storage import materialize, materialize_with_metrics

KMERS_PER_BUCKET = 1_000_000
MAX_EDGES_PER_TASK = 1_000_000


def cluster_by_overlap(
    reads: DataFrame,
    k: int,
    kmers_per_bucket: int = KMERS_PER_BUCKET,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Return each read's ``cluster_id`` (the cluster's minimum ``record_id``) and ``cluster_size``.

    A cluster contains the reads of one sample that are transitively connected by shared k-mers.
    """
    require(
        k <= kernels.MAX_PACKED_BASES, f"k must be at most {kernels.MAX_PACKED_BASES}"
    )
    edges = _build_kmer_edges(reads, k, kmers_per_bucket)
    members = connected_components(edges, max_edges_per_task)
    clusters = members.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("size")
    )
    members = members.join(clusters, "component").withColumnRenamed("node", "record_id")
    return reads.join(members, "record_id", "left").select(
        "record_id",
        "sample_id",
        coalesce("first", "record_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _build_kmer_edges(reads: DataFrame, k: int, kmers_per_bucket: int) -> DataFrame:
    """Build edges between reads that share a k-mer, using n - 1 edges for n reads.

    Each batch first links its own reads and keeps one representative per k-mer, which limits skew
    from hot k-mers. The k-mers are then shuffled as arrays to hash buckets and linked there in the
    same way. The number of buckets scales with the sample's size. A batch's local edges are sent to
    one bucket in the same shuffle.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sample_batches in group_sorted_batches(batches, "sample_id"):
            yield from (_pack_kmer_buckets(batch, k) for batch in sample_batches)

    eligible_reads = reads.filter(col("length") >= k)
    bucket_counts = eligible_reads.groupBy("sample_id").agg(
        ceil(F.sum(col("length") - k + 1) / kmers_per_bucket).alias("n_buckets")
    )
    sequences = eligible_reads.select("sample_id", "record_id", "seq")
    payload_schema = "are_links boolean, keys array<bigint>, nodes array<bigint>"
    return (
        lookup(sequences, materialize(bucket_counts), ["sample_id"])
        .sortWithinPartitions("sample_id", "record_id")
        .mapInArrow(pack_batches, f"sample_id string, bucket bigint, {payload_schema}")
        .repartition(task_count(reads.sparkSession), "sample_id", "bucket")
        .groupBy("sample_id", "bucket")
        .applyInArrow(
            _build_bucket_edges, "sample_id string, node bigint, other bigint"
        )
    )


def _link_nodes_by_key(
    keys: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Link each node to one representative of the nodes that share its key.

    Returns the sorted distinct keys, their representatives, and the deduplicated edges.
    """
    order = np.argsort(keys)
    keys, nodes = keys[order], nodes[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    representatives = nodes[is_first]
    edges = pa.table(
        {"node": nodes, "other": representatives[np.cumsum(is_first) - 1]}
    ).filter(~is_first)
    return (
        keys[is_first],
        representatives,
        edges.group_by(edges.column_names, False).aggregate([]),
    )


def _pack_kmer_buckets(reads: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Pack a single-sample batch into one row of k-mers per bucket, plus a final row of edges."""
    n_buckets = reads["n_buckets"][0].as_py()
    record_ids = reads["record_id"].to_numpy()
    kmers = kernels.apply_in_slices(kernels.canonical_kmers, reads["seq"], k)
    keys, nodes, edges = _link_nodes_by_key(
        splitmix64(kmers.values.to_numpy()),
        np.repeat(record_ids, kmers.value_lengths()),
    )
    buckets, starts = np.unique((keys >> 32) * n_buckets >> 32, return_index=True)
    offsets = [*starts, len(keys), len(keys) + len(edges)]
    keys = np.append(keys.view(np.int64), edges["other"])
    nodes = np.append(nodes, edges["node"])
    return pa.record_batch(
        {
            "sample_id": pa.repeat(reads["sample_id"][0], len(buckets) + 1),
            "bucket": [*buckets.tolist(), int(record_ids[0]) % n_buckets],
            "are_links": [False] * len(buckets) + [True],
            "keys": pa.ListArray.from_arrays(offsets, keys),
            "nodes": pa.ListArray.from_arrays(offsets, nodes),
        }
    )


def _build_bucket_edges(parcels: pa.Table) -> pa.Table:
    def unpack_rows(are_links: bool) -> list[np.ndarray]:
        rows = parcels.filter(pc.equal(parcels["are_links"], are_links))
        return [pc.list_flatten(rows[name]).to_numpy() for name in ("keys", "nodes")]

    neighbours, nodes = unpack_rows(are_links=True)
    *_, new_edges = _link_nodes_by_key(*unpack_rows(are_links=False))
    edges = pa.concat_tables(
        [pa.table({"node": nodes, "other": neighbours}), new_edges]
    )
    return edges.append_column(
        "sample_id", pa.repeat(parcels["sample_id"][0], len(edges))
    )


def connected_components(
    edges: DataFrame, max_edges_per_task: int, depth: int = 0
) -> DataFrame:
    """Return a materialized table mapping each connected ``node`` to its ``component``.

    A component is identified by one of its nodes. Edges connect ``node`` and ``other`` within a
    ``sample_id``. A sample with at most ``max_edges_per_task`` edges is solved in a single task.
    Larger graphs are contracted recursively: every node merges into its neighbour with the lowest
    random priority, which shrinks any graph, including long paths, by a constant factor in
    expectation (Boegeholz et al., ICDE 2020).
    """
    edges = materialize(edges.filter(col("node") != col("other")).distinct())
    large_samples, metrics = materialize_with_metrics(
        edges.groupBy("sample_id").count().filter(col("count") > max_edges_per_task),
        n=count("*"),
    )
    small_sample_edges = (
        edges.join(large_samples, "sample_id", "left_anti") if metrics["n"] else edges
    )
    local_components = (
        small_sample_edges.repartition(task_count(edges.sparkSession), "sample_id")
        .groupBy("sample_id")
        .applyInArrow(_compute_local_components, "node bigint, component bigint")
    )
    if not metrics["n"]:
        return materialize(local_components)

    edges = edges.join(large_samples, "sample_id", "left_semi")
    endpoints = array("node", "other")
    neighbours = edges.select(
        explode(endpoints).alias("end"), endpoints.alias("ends")
    ).select(col("end").alias("node"), explode("ends").alias("neighbour"))
    representative = min_by("neighbour", xxhash64(lit(depth), "neighbour"))
    node_mapping = materialize(
        neighbours.groupBy("node").agg(representative.alias("to"))
    )
    for endpoint in ("node", "other"):
        edges = (
            edges.join(node_mapping.toDF(endpoint, "to"), endpoint)
            .withColumn(endpoint, col("to"))
            .drop("to")
        )
    contracted_components = connected_components(
        edges, max_edges_per_task, depth + 1
    ).toDF("to", "component")
    expanded_components = node_mapping.join(contracted_components, "to", "left").select(
        "node", coalesce("component", "to")
    )
    return materialize(local_components.union(expanded_components))


def _compute_local_components(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    return pa.table(
        {"node": nodes, "component": nodes[find_component_roots(endpoints, len(nodes))]}
    )


def find_component_roots(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes numbered from 0.

    Edges connect ``endpoints[0]`` and ``endpoints[1]``. Uses a vectorized union-find that attaches
    higher-numbered roots to lower-numbered ones.
    """
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(n_nodes)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return root
