"""Near-duplicate document clustering: MinHash LSH, odd sketch filtering, then exact verification.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH band,
and no step enumerates all pairs in a bucket:

1. Each document is compared with a few hubs, the lowest-id documents in its buckets. This connects
   most of any duplicate cluster with work linear in its size.
2. A bucket that still contains multiple components is split into tiles of bounded size. In those,
   every document outside the bucket's largest component is compared with all others by odd sketch.
3. Only documents whose sketch is close to another component are joined with their text. Tiles
   compare their full shingle sets and emit only the edges that merge two components.

Pages generated from one template create hot buckets without being near-duplicates. So before a hot
bucket is tiled, and again in each tile, shingles that occur in only one component are discounted.
Documents with too few shared shingles to match even the smallest candidate are never paired.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_count,
    ceil,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    md5,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from cladewise.functions.batches import group_sorted_batches
from cladewise.llm import graph, minhash
from cladewise.llm.documents import wrap_rows, unwrap_rows
from cladewise.llm.minhash import MinHashConfig
from cladewise.llm.text import per_document_udf, to_utf8_bytes
from cladewise.operators.skew import (
    broadcast_if_small,
    selective_left_join,
    lookup,
    salted_join,
    sparse_lookup,
    top_n_per_group,
)
from cladewise.session import task_count
from cladewise.storage import materialize, materialize_with_metrics

HUBS_PER_DOCUMENT = 3
BLOCK_DOCS = 1024
# When text is shuffled to tiles, a document counts once toward the block size per this many bytes.
BYTES_PER_POSITION = 8192


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    The component id is the minimum id among transitively similar documents, and that document is
    the one kept. A text shorter than one shingle counts as a single shingle. A text with no words
    never matches, and neither does a row with a null id, which gets a null component and is kept.
    Rows that share an id are one document, which can match on any of their texts. A tile holds two
    blocks of about ``block_docs`` documents; the block size does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    signature_udf = per_document_udf(
        config.signature, "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    )
    signatures = texts.select("doc_id", signature_udf("text").alias("own")).select(
        "doc_id", "own.*"
    )
    has_id = col("doc_id").isNotNull()
    signatures = materialize(
        signatures.withColumn("fingerprint", when(has_id, signatures.fingerprint))
    )
    exact_duplicates = materialize(
        _find_shared_keys(signatures.dropna(subset="fingerprint"), "fingerprint")
    )

    def with_canonical_id(column: str) -> DataFrame:
        df = signatures.select("doc_id", "fingerprint", column)
        df = lookup(df, exact_duplicates, ["fingerprint"], "left")
        return df.withColumn("first", coalesce("first", "doc_id"))

    deduplicated = with_canonical_id("buckets").filter("doc_id = first")
    bucketed = deduplicated.select("doc_id", explode("buckets").alias("group"))
    members = materialize(
        sparse_lookup(
            bucketed, materialize(_find_shared_keys(bucketed, "group")), "group"
        )
    )
    labels = _link_bucket_members(members, texts, config, block_docs).toDF(
        "first", "component"
    )
    component = coalesce("component", "first")
    return lookup(with_canonical_id("n_shingles"), labels, ["first"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows whose id :func:`find_near_duplicates` keeps for any of its texts."""
    keep_flags = (
        find_near_duplicates(docs, config)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
    )
    dropped_ids = materialize(keep_flags.filter("NOT kept").select("doc_id"))
    return unwrap_rows(
        selective_left_join(
            wrap_rows(docs, col("doc_id")), dropped_ids, ["doc_id"], "left_anti"
        )
    )


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys shared by multiple documents, with the minimum ``doc_id`` as ``first``."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return id_ranges.filter("first < last").drop("last")


def _link_bucket_members(
    members: DataFrame, texts: DataFrame, config: MinHashConfig, block_docs: int
) -> DataFrame:
    """Return ``node`` and ``component`` for each bucket member that matches another document."""
    ids = materialize(members.select("doc_id").distinct())
    sketch_udf = per_document_udf(
        lambda text: minhash.odd_sketch(config.shingles(text)), "array<bigint>"
    )
    weight = ceil(length("text") / BYTES_PER_POSITION)
    candidates = sparse_lookup(texts, ids, "doc_id").distinct()
    candidates = materialize(
        candidates.withColumns({"sketch": sketch_udf("text"), "places": weight})
    )

    # Materialize edges before contracting them so that no task needs two Python workers.
    hub_components = graph.connected_components(
        materialize(_find_hub_edges(members, candidates, config))
    )
    labelled = members.join(
        broadcast_if_small(hub_components.toDF("doc_id", "component")), "doc_id", "left"
    ).selectExpr(
        "group", "doc_id", "coalesce(component, doc_id) AS component", "1 AS weight"
    )
    labelled, groups, max_blocks = _assign_blocks(labelled, block_docs)
    if max_blocks > 1:
        hot_buckets = groups.filter("stray_blocks > 1").select("group")
        pruned = _prune_hot_buckets(labelled, hot_buckets, candidates, config)
        labelled, groups, _ = _assign_blocks(pruned, block_docs)
    screened = _in_tiles(
        labelled,
        groups,
        candidates.select("doc_id", "sketch", "places"),
        lambda tile: _screen_candidates(tile, config),
        "group bigint, doc_id bigint, component bigint, weight bigint",
    )
    edges = _in_tiles(
        *_assign_blocks(screened.distinct(), block_docs)[:2],
        candidates.select("doc_id", "sketch", "text"),
        lambda tile: _verify_candidates(tile, config),
        "node bigint, component bigint",
    )
    return graph.relabel_by_min_node(
        graph.connected_components(materialize(edges).union(hub_components))
    )


def _find_hub_edges(
    members: DataFrame, candidates: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return verified edges between documents and the hubs they share the most buckets with."""
    shared_counts = members.filter("doc_id != first").groupBy("doc_id", "first").count()
    top_hubs = top_n_per_group(
        shared_counts, ["doc_id"], [desc("count"), "first"], HUBS_PER_DOCUMENT
    )
    pairs = materialize(top_hubs.select("doc_id", "first"))
    docs = candidates.select("doc_id", "text", "sketch")
    hubs = docs.toDF("first", "hub_text", "hub_sketch")
    joined = salted_join(pairs.join(docs, "doc_id"), hubs, ["first"], probe=pairs)

    def is_near_duplicate(text: bytes, hub_text: bytes) -> bool:
        return config.are_alike(config.shingles(text), config.shingles(hub_text))

    return (
        joined.filter(_hamming_distance("sketch", "hub_sketch") <= config.max_distance)
        .filter(per_document_udf(is_near_duplicate, "boolean")("text", "hub_text"))
        .select("doc_id", "first")
    )


def _hamming_distance(sketch: str, other: str) -> Column:
    bit_counts = zip_with(
        sketch, other, lambda left, right: bit_count(left.bitwiseXOR(right))
    )
    return aggregate(bit_counts, lit(0), lambda acc, x: acc + x)


def _assign_blocks(
    members: DataFrame, block_docs: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the materialized members, the multi-component groups and the max ``stray_blocks``.

    A group's largest component is its ``lead``. ``lead_blocks`` and ``stray_blocks`` are the numbers
    of blocks needed for its lead and non-lead members, respectively.
    """
    members = materialize(members)
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("group").agg(
        min_by("component", struct(-col("weight"), "component")).alias("lead"),
        ceil(F.max("weight") / block_docs).alias("lead_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_docs).alias("stray_blocks"),
    )
    mixed_groups = groups.filter("stray_blocks > 0")
    groups, metrics = materialize_with_metrics(mixed_groups, most=F.max("stray_blocks"))
    return members, groups, metrics["most"] or 0


def _prune_hot_buckets(
    members: DataFrame,
    hot_buckets: DataFrame,
    candidates: DataFrame,
    config: MinHashConfig,
) -> DataFrame:
    """Drop members of hot buckets that cannot match any other component in their bucket."""
    flagged = lookup(
        members, hot_buckets.withColumn("is_crowded", lit(True)), ["group"], "left"
    )
    hot_members = flagged.filter("is_crowded")
    hashes = per_document_udf(
        lambda text: config.shingles(text).view(np.int64), "array<bigint>"
    )
    shingle_sets = materialize(
        lookup(
            candidates,
            materialize(hot_members.select("doc_id", "component").distinct()),
            ["doc_id"],
        )
        .repartition(task_count(members.sparkSession), "doc_id")
        .select(
            "doc_id",
            "component",
            md5("text").alias("digest"),
            hashes("text").alias("own"),
        )
    )
    exploded = shingle_sets.selectExpr(
        *shingle_sets.drop("own").columns, "size(own) AS size", "explode(own) AS hash"
    )
    shared_flags = exploded.groupBy("hash").agg(
        (F.min("component") < F.max("component")).alias("several")
    )
    size = col("size").cast("long")
    n_shared = col("count")
    shared_counts = materialize(
        lookup(exploded, materialize(shared_flags.filter("several")), ["hash"])
        .groupBy("doc_id", "digest", "size")
        .count()
    )
    # The smaller of two similar sets could also match a set of its own size.
    with_counts = hot_members.join(broadcast_if_small(shared_counts), "doc_id")
    partners = with_counts.filter(config.may_be_alike(size, n_shared, size))
    min_sizes = materialize(
        partners.groupBy("group").agg(F.min(size).alias("smallest"))
    )
    matchable = lookup(with_counts, min_sizes, ["group"])
    matchable = matchable.filter(config.may_be_alike(size, n_shared, col("smallest")))
    cold_members = flagged.filter("is_crowded IS NULL")
    return matchable.select(*members.columns).union(
        cold_members.select(*members.columns)
    )


def _in_tiles(
    members: DataFrame,
    groups: DataFrame,
    payload: DataFrame,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run ``compare`` on tiles that together cover every cross-component pair in each ``group``.

    Lead and non-lead members are hash-partitioned into separate blocks. A tile pairs a non-lead
    block with any other block, with the non-lead rows sorted first.
    """
    # Non-lead blocks are numbered from 0 upward, and lead blocks from -1 downward.
    is_non_lead = col("component") != col("lead")
    doc_hash = xxhash64("doc_id")
    block = when(is_non_lead, pmod(doc_hash, "stray_blocks")).otherwise(
        -1 - pmod(doc_hash, "lead_blocks")
    )
    min_block = when(is_non_lead, -col("lead_blocks")).otherwise(0)
    partner_blocks = array_remove(sequence(min_block, col("stray_blocks") - 1), block)
    tile_key = concat_ws(
        " ", "group", least(block, "partner"), greatest(block, "partner")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (
            pa.concat_batches(list(chunks))
            for _, chunks in group_sorted_batches(batches, "tile")
        )
        return filter(len, map(compare, tiles))

    return (
        lookup(members, groups, ["group"])
        .join(payload, "doc_id")
        .withColumn("partner", explode(partner_blocks))
        .select(tile_key.alias("tile"), "lead", "component", *payload.columns)
        .repartition(task_count(members.sparkSession), "tile")
        .sortWithinPartitions("tile", ~is_non_lead)
        .mapInArrow(compare_tiles, schema)
    )


def _find_candidate_rows(
    tile: pa.RecordBatch, max_distance: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-lead row with its later sketch neighbors in other components, nearest first."""
    sketches = tile["sketch"].flatten().to_numpy().reshape(len(tile), -1)
    components = tile["component"].to_numpy()
    for row in np.flatnonzero(components != tile["lead"].to_numpy()).tolist():
        later_rows = slice(row + 1, None)
        distances = minhash.distances(sketches[row], sketches[later_rows])
        neighbors = np.flatnonzero(
            (distances <= max_distance) & (components[later_rows] != components[row])
        )
        if neighbors.size:
            yield row, neighbors[distances[neighbors].argsort()] + later_rows.start


def _screen_candidates(tile: pa.RecordBatch, config: MinHashConfig) -> pa.RecordBatch:
    """Return documents whose sketch is close to another component, keyed by their bucket's lead.

    The buckets of one duplicate cluster usually share a lead, so its text is shuffled only once.
    """
    is_candidate = np.zeros(len(tile), bool)
    for row, neighbors in _find_candidate_rows(tile, config.max_distance):
        is_candidate[row] = is_candidate[neighbors] = True
    candidates = tile.select(["lead", "doc_id", "component", "places"]).filter(
        is_candidate
    )
    return candidates.rename_columns(["group", "doc_id", "component", "weight"])


def _verify_candidates(tile: pa.RecordBatch, config: MinHashConfig) -> pa.RecordBatch:
    """Return edges that merge components whose documents pass the exact similarity check."""
    shingles = [config.shingles(text.as_py()) for text in tile["text"]]
    components = tile["component"].to_numpy()
    sizes = np.array([len(shingle_set) for shingle_set in shingles])
    labels = components.copy()
    n_shared = _count_shared_shingles(np.concatenate(shingles), sizes, components)
    for row, neighbors in _find_candidate_rows(tile, config.max_distance):
        max_overlap = np.minimum(n_shared[row], n_shared[neighbors])
        neighbors = neighbors[
            config.may_be_alike(sizes[row], max_overlap, sizes[neighbors])
        ]
        for other in neighbors[labels[neighbors] != labels[row]].tolist():
            is_unmerged = labels[other] != labels[row]
            if is_unmerged and config.are_alike(shingles[row], shingles[other]):
                labels[labels == labels[row]] = labels[other]
    edges = pa.record_batch({"node": components, "component": labels})
    return edges.filter(components != labels)


def _count_shared_shingles(
    hashes: np.ndarray, sizes: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """For each set concatenated in ``hashes``, count its shingles that occur in another component."""
    order = hashes.argsort()
    hashes = hashes[order]
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    min_component, max_component = (
        ufunc.reduceat(components[rows], starts) for ufunc in (np.minimum, np.maximum)
    )
    is_shared = np.repeat(
        min_component < max_component, np.diff(starts, append=len(rows))
    )
    return np.bincount(rows[is_shared], minlength=len(sizes))
