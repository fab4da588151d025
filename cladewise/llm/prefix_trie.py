"""Build a trie of conversation prefixes and compute the tokens a prefix cache would save.

Texts are hashed to digests as they are read. The trie is then partitioned into connected pieces of
bounded size, split wherever the conversation count drops below a power of ``fan`` and after every
``band`` turns. This spreads skewed input over many tasks, whether it is a system prompt shared by
most conversations, a conversation with millions of duplicates or one with millions of turns.

A shard holds whole pieces. Its nodes are indexed by a minimal perfect hash, their counts are
scattered into flat arrays, and subtree sums are propagated bottom-up through an array of parent
slots. This completes the pieces that have no child pieces. The rest form a much smaller tree, whose
totals are computed by pointer doubling and then applied in a second pass over the shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    floor,
    isnotnull,
    length,
    lit,
    log,
    lpad,
    row_number,
    sha2,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cladewise.errors import require
from cladewise.functions.text import or_empty
from cladewise.llm.perfect_hash import ABSENT, PerfectHash
from cladewise.llm.subtrees import compute_subtree_sums
from cladewise.operators.skew import lookup, with_group_row_number
from cladewise.storage import materialize, materialize_with_metrics

FAN_IN = 256
BAND_TURNS = 4096
SHARD_ROWS = 1 << 17
# A conversation with more than 1 / HOT_NODE_DIVISOR of all turns is sorted across multiple tasks.
HOT_NODE_DIVISOR = 1000

# The 64-bit digest halves of a node, its parent and its piece's root. The trie root's digest is zero.
NODE_COLUMNS = ["high", "low"]
PARENT_COLUMNS = ["parent_high", "parent_low"]
SUBTREE_ROOT_COLUMNS = ["top_high", "top_low"]
# Columns that are constant within a node, all per-node values, and aggregates over descendants.
INVARIANT_COLUMNS = ["piece", "depth", *PARENT_COLUMNS, "n_tokens", "is_joint"]
NODE_VALUE_COLUMNS = [*INVARIANT_COLUMNS, "conv_id", "n_convs", "n_ends"]
SUM_COLUMNS = ["n_leaves", "saved_tokens"]
DESCENDANT_COLUMNS = ["n_children", *SUM_COLUMNS]


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has one row per distinct prefix; ``ends`` maps each ``conv_id`` to its last ``node``.

    ``node`` and ``parent`` are 16-byte digests. ``n_convs`` counts the conversations that start with
    the node's ``depth`` turns, and ``conv_id`` is their minimum id; ``parent_conv_id`` is the same
    for its parent. ``n_tokens`` counts the code points in the last turn's text. Over the node's
    subtree, itself included, ``n_leaves`` counts the nodes whose ``n_children`` is 0, and
    ``saved_tokens`` sums ``(n_convs - 1) * n_tokens``. The root has depth 0, no text and no parent.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    fan: int = FAN_IN,
    band: int = BAND_TURNS,
) -> PrefixTrie:
    """Build a trie from rows with an integer ``conv_id``, a sortable ``turn``, ``role`` and ``text``.

    Null turns sort first, and ties are broken by digest. A duplicate row counts as another turn.
    A null role or text is treated as empty, and rows with a null id are ignored. Ids found only in
    ``conversations`` have no turns and end at the root. If there are no conversations, there is no
    root. A piece has fewer than ``fan * band`` nodes; neither parameter affects the result.
    """
    require(fan >= 2 and band >= 1, "a piece needs room for two branches and one turn")
    prefixes = _build_prefixes(turns, conversations, band)
    boundary_nodes = _find_boundary_nodes(prefixes, fan, band)
    first_pass = _aggregate_pieces(
        _partition_prefixes(prefixes, boundary_nodes, fan, band), band
    )
    second_pass = _aggregate_pieces(_select_pending_pieces(first_pass), band)

    nodes = first_pass.union(second_pass).filter("n_convs > 0 AND piece IS NULL")
    has_parent = col("depth") > 0
    boundary_parents = boundary_nodes.select(*NODE_COLUMNS, "first").toDF(
        *PARENT_COLUMNS, "joint_conv_id"
    )
    nodes = lookup(nodes, boundary_parents, PARENT_COLUMNS, "left").select(
        _halves_to_digest(*NODE_COLUMNS).alias("node"),
        when(has_parent, _halves_to_digest(*PARENT_COLUMNS)).alias("parent"),
        "conv_id",
        "depth",
        when(has_parent, coalesce("parent_conv_id", "joint_conv_id")).alias(
            "parent_conv_id"
        ),
        "n_convs",
        "n_tokens",
        *DESCENDANT_COLUMNS,
    )
    ends = prefixes.filter("is_last").select(
        "conv_id", _halves_to_digest(*NODE_COLUMNS).alias("node")
    )
    return PrefixTrie(nodes, ends)


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, from the turns used to build the trie.

    Filter ``nodes`` first, for example to those that save the most tokens: only the texts of the
    conversations in their ``conv_id`` column are shuffled. The root gets nulls, and a null role or
    text is treated as empty here too.
    """
    join_keys = ["conv_id", "depth"]
    conv_ids = materialize(nodes.select("conv_id").distinct())
    selected_turns = materialize(lookup(_hash_turns(turns), conv_ids, ["conv_id"]))
    numbered = with_group_row_number(
        selected_turns, ["conv_id"], ["turn", "said"], "depth"
    )
    joined = nodes.join(numbered.select(*join_keys, "role", "text"), join_keys, "left")
    return joined.select(*nodes.columns, "role", "text")


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Drop turns with a null ``conv_id`` and add ``said``, the digest of the role and text."""
    role = or_empty("role")
    text = or_empty("text")
    conv_id = col("conv_id").cast("long")
    digest = unhex(sha2(concat_ws(":", length(role), role, text), 256)).substr(1, 16)
    hashed = turns.filter(conv_id.isNotNull()).select(
        conv_id, "turn", role, text, digest
    )
    return hashed.toDF("conv_id", "turn", "role", "text", "said")


def _halves_to_digest(*halves: str) -> Column:
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))


def _build_prefixes(
    turns: DataFrame, conversations: DataFrame | None, band: int
) -> DataFrame:
    """Materialize one row per conversation and ``depth`` from 0, with node and parent digests."""
    conv_id = col("conv_id").cast("long")
    hashed_turns, metrics = materialize_with_metrics(
        _hash_turns(turns).selectExpr(
            "conv_id", "turn", "said", "bigint(length(text)) AS n_tokens"
        ),
        n_turns=count("*"),
        longest=F.expr(f"approx_top_k(conv_id, {HOT_NODE_DIVISOR})"),
    )
    hot_threshold = max(band, metrics["n_turns"] / HOT_NODE_DIVISOR)
    hot_ids = [
        entry["item"] for entry in metrics["longest"] if entry["count"] > hot_threshold
    ]

    # A placeholder row with a null turn digest represents a conversation's root.
    cold_turns = hashed_turns.filter(~conv_id.isin(hot_ids))
    hot_ids_df = hashed_turns.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(hot_ids)).alias("conv_id")
    )
    for ids in [hot_ids_df] if conversations is None else [hot_ids_df, conversations]:
        cold_turns = cold_turns.unionByName(
            ids.select(conv_id).dropna(), allowMissingColumns=True
        )
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "said")
    depth = count("said").over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
    chained = _chain_hashes(cold_turns.withColumn("depth", depth), ["conv_id"])
    is_turn_flags = array(when(col("is_first"), False), when(col("depth") > 0, True))
    prefixes = chained.withColumn("is_turn", explode(array_compact(is_turn_flags)))
    if hot_ids:
        prefixes = prefixes.withColumn(
            "last_depth", when(~conv_id.isin(hot_ids), chained.last_depth)
        )
        hot_prefixes = _chain_hashes_in_bands(
            hashed_turns.filter(conv_id.isin(hot_ids)), band
        )
        prefixes = prefixes.unionByName(
            hot_prefixes.withColumn("is_turn", lit(True)), True
        )
    exprs = {name: name for name in ("depth", "n_tokens", *NODE_COLUMNS)}
    exprs |= {f"parent_{half}": f"{half} ^ own_{half}" for half in NODE_COLUMNS}
    return materialize(
        prefixes.selectExpr(
            "conv_id",
            "if(is_turn, depth = last_depth, last_depth = 0) AS is_last",
            *(f"if(is_turn, {expr}, 0L) AS {name}" for name, expr in exprs.items()),
        )
    )


def _chain_hashes(turns: DataFrame, keys: list[str]) -> DataFrame:
    """Add each turn's prefix digest: the running XOR of (depth, turn) hashes within its group."""
    window = Window.partitionBy(*keys)
    hashes = {
        f"own_{half}": xxhash64(lit(half), "depth", "said") for half in NODE_COLUMNS
    }
    turn_hashes = {
        name: when(col("depth") > 0, value) for name, value in hashes.items()
    }
    return (
        turns.withColumns(turn_hashes)
        .withColumns(
            {
                half: bit_xor(f"own_{half}").over(window.orderBy("depth"))
                for half in NODE_COLUMNS
            }
        )
        .withColumn("is_first", row_number().over(window.orderBy("depth")) == 1)
        .withColumn("last_depth", F.max("depth").over(window))
    )


def _chain_hashes_in_bands(turns: DataFrame, band: int) -> DataFrame:
    """Chain each band of a long conversation independently, then XOR in the preceding bands."""
    keys = ["conv_id", "band"]
    conv_window = Window.partitionBy("conv_id")
    numbered = with_group_row_number(turns, ["conv_id"], ["turn", "said"], "depth")
    banded = materialize(
        _chain_hashes(numbered.selectExpr("*", f"depth DIV {band} AS band"), keys)
    )
    preceding = conv_window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    carries = banded.filter("depth = last_depth").select(
        *keys,
        *(
            zeroifnull(bit_xor(half).over(preceding)).alias(f"earlier_{half}")
            for half in NODE_COLUMNS
        ),
        F.max("depth").over(conv_window).alias("last_depth"),
    )
    with_carries = lookup(banded.drop("last_depth"), materialize(carries), keys)
    return with_carries.withColumns(
        {half: F.expr(f"{half} ^ earlier_{half}") for half in NODE_COLUMNS}
    )


def _find_boundary_nodes(prefixes: DataFrame, fan: int, band: int) -> DataFrame:
    """Return nodes that may have children in another piece, with their counts and min ``conv_id``."""
    nodes = prefixes.groupBy(*NODE_COLUMNS, "depth").agg(
        count("*").alias("n_members"),
        count_if("is_last").alias("n_ends"),
        F.min("conv_id").alias("first"),
    )
    return materialize(
        nodes.filter(f"n_members >= {fan} OR (depth + 1) % {band} = 0").drop("depth")
    )


def _partition_prefixes(
    prefixes: DataFrame, boundary_nodes: DataFrame, fan: int, band: int
) -> DataFrame:
    """Assign each prefix to a ``piece``.

    A boundary node (``is_joint``) is reduced to one pre-aggregated row, that of its minimum
    ``conv_id``, so every node sends fewer than ``fan`` rows to its shard.
    """
    n_convs = coalesce("n_members", lit(1))
    band_index = F.expr(f"depth DIV {band}")
    level = when(n_convs < fan, 0).otherwise(floor(log(float(fan), n_convs + 0.5)))
    piece_id = first("high").over(
        Window.partitionBy("conv_id", band_index, level).orderBy("depth")
    )
    counts = {
        "n_convs": n_convs,
        "n_ends": coalesce("n_ends", col("is_last").cast("long")),
    }
    return (
        lookup(prefixes, boundary_nodes, NODE_COLUMNS, "left")
        .withColumns({"piece": piece_id, "is_joint": isnotnull("first"), **counts})
        .filter("NOT is_joint OR conv_id = first")
        .withColumns(dict.fromkeys(DESCENDANT_COLUMNS, lit(0)))
    )


def _select_pending_pieces(first_pass: DataFrame) -> DataFrame:
    """Return the nodes of pieces that contain boundary nodes, plus the totals of their child pieces.

    Totals are rows with no conversation count. They complete each piece, so ``is_joint`` is cleared.
    """
    pending = materialize(first_pass.filter("piece IS NOT NULL"))
    # The piece containing the trie root has no parent, so its total is not needed.
    piece_root = when(
        F.expr("top_high != 0 OR top_low != 0"),
        _halves_to_digest(*SUBTREE_ROOT_COLUMNS),
    ).alias("above")
    boundary_nodes = pending.filter("is_joint = 1").select(
        *NODE_COLUMNS, "piece", piece_root
    )
    roots = pending.filter("parent_conv_id IS NULL AND depth > 0")
    roots = roots.select(
        *PARENT_COLUMNS, lit(1), *SUM_COLUMNS, _halves_to_digest(*NODE_COLUMNS)
    ).toDF(*NODE_COLUMNS, *DESCENDANT_COLUMNS, "id")
    parent_totals = first_pass.filter("n_convs = 0").select(
        *NODE_COLUMNS, *DESCENDANT_COLUMNS
    )
    children = materialize(
        lookup(roots.unionByName(parent_totals, True), boundary_nodes, NODE_COLUMNS)
    )

    internal = children.filter("id IS NOT NULL")
    finished = children.filter("id IS NULL")
    contributions = finished.filter("above IS NOT NULL").selectExpr(
        "above AS id", *SUM_COLUMNS
    )
    totals = compute_subtree_sums(
        internal.unionByName(contributions, True), SUM_COLUMNS
    )
    child_totals = finished.unionByName(internal.drop(*SUM_COLUMNS).join(totals, "id"))
    return (
        pending.drop(*DESCENDANT_COLUMNS)
        .withColumn("is_joint", lit(0))
        .unionByName(child_totals, True)
    )


def _aggregate_pieces(df: DataFrame, band: int) -> DataFrame:
    """Aggregate whole pieces into node rows and materialize the result.

    Rows with ``n_convs = 0`` hold the totals that finished pieces add to their parent boundary nodes.
    Only nodes in a piece with a boundary node keep ``piece`` and SUBTREE_ROOT_COLUMNS, because their
    sums do not yet include child pieces. The root of a piece has no ``parent_conv_id`` yet.
    """
    input_columns = [*NODE_COLUMNS, *NODE_VALUE_COLUMNS, *DESCENDANT_COLUMNS]
    schema = ", ".join(
        f"{name} bigint"
        for name in (*input_columns, *SUBTREE_ROOT_COLUMNS, "parent_conv_id")
    )
    return materialize(
        df.select(
            *(zeroifnull(col(name).cast("long")).alias(name) for name in input_columns)
        )
        .repartition("piece")
        .sortWithinPartitions("piece")
        .mapInArrow(
            lambda batches: map(
                partial(_build_node_table, band), _split_into_shards(batches)
            ),
            schema,
        )
    )


def _split_into_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a partition sorted by ``piece`` into shards of about SHARD_ROWS, keeping pieces whole."""
    buffer = []
    for batch in batches:
        piece_ids = batch["piece"].to_numpy()
        split_index = piece_ids.searchsorted(piece_ids[-1])
        if split_index and sum(map(len, buffer)) + split_index >= SHARD_ROWS:
            yield pa.concat_batches([*buffer, batch[:split_index]])
            buffer, batch = [], batch[split_index:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _build_node_table(band: int, shard: pa.RecordBatch) -> pa.RecordBatch:
    index, nodes = _scatter_to_slots(shard)
    parents = index.slots(np.column_stack([nodes[half] for half in PARENT_COLUMNS]))
    depths = nodes["depth"] % band
    is_piece_root = (
        (parents == ABSENT)
        | (depths == 0)
        | (nodes["piece"][parents] != nodes["piece"])
    )
    non_roots = np.flatnonzero(~is_piece_root)
    non_roots = non_roots[depths[non_roots].argsort()]
    layers = np.split(non_roots, np.flatnonzero(np.diff(depths[non_roots])) + 1)

    np.add.at(nodes["n_children"], parents[non_roots], 1)
    nodes["n_leaves"] += nodes["n_ends"] == nodes["n_convs"]
    nodes["saved_tokens"] += (nodes["n_convs"] - 1) * nodes["n_tokens"]
    for layer in reversed(layers):
        for name in SUM_COLUMNS:
            np.add.at(nodes[name], parents[layer], nodes[name][layer])

    roots = np.arange(len(index))
    for layer in layers:
        roots[layer] = roots[parents[layer]]
    is_finished = ~np.isin(roots, roots[nodes["is_joint"] > 0])
    piece_columns = {
        "piece": nodes["piece"],
        **dict(zip(SUBTREE_ROOT_COLUMNS, index.keys[roots].T)),
    }
    nodes |= {
        name: pa.array(values, mask=is_finished)
        for name, values in piece_columns.items()
    }
    nodes["parent_conv_id"] = pa.array(nodes["conv_id"][parents], mask=is_piece_root)
    table = pa.record_batch(nodes)
    finished_roots = table.filter(is_piece_root & is_finished & (nodes["depth"] > 0))
    return pa.concat_batches([table, _aggregate_to_parents(finished_roots)])


def _scatter_to_slots(
    shard: pa.RecordBatch,
) -> tuple[PerfectHash, dict[str, np.ndarray]]:
    """Index a shard's distinct nodes and aggregate each column into an array indexed by slot."""
    columns = {name: shard[name].to_numpy() for name in shard.schema.names}
    digests = np.column_stack([columns[half] for half in NODE_COLUMNS])
    index = PerfectHash(digests)
    slots = index.slots(digests)
    is_node_row = columns["n_convs"] > 0

    nodes = dict(zip(NODE_COLUMNS, index.keys.T))
    nodes |= {
        name: np.zeros(len(index), np.int64)
        for name in (*NODE_VALUE_COLUMNS, *DESCENDANT_COLUMNS)
    }
    for name in INVARIANT_COLUMNS:
        nodes[name][slots[is_node_row]] = columns[name][is_node_row]
        if (nodes[name][slots] != columns[name])[is_node_row].any():
            raise ArithmeticError("two different prefixes have the same digest")
    nodes["conv_id"][:] = np.iinfo(np.int64).max
    np.minimum.at(nodes["conv_id"], slots[is_node_row], columns["conv_id"][is_node_row])
    for name in ("n_convs", "n_ends", *DESCENDANT_COLUMNS):
        np.add.at(nodes[name], slots, columns[name])
    return index, nodes


def _aggregate_to_parents(piece_roots: pa.RecordBatch) -> pa.RecordBatch:
    """Sum the totals of a shard's piece roots by parent node."""
    digests = np.column_stack([piece_roots[half].to_numpy() for half in PARENT_COLUMNS])
    index = PerfectHash(digests)
    totals = dict.fromkeys(piece_roots.schema.names, pa.nulls(len(index), pa.int64()))
    totals |= {
        name: np.zeros(len(index), np.int64)
        for name in ("n_convs", *DESCENDANT_COLUMNS)
    }
    increments = {name: piece_roots[name].to_numpy() for name in DESCENDANT_COLUMNS} | {
        "n_children": 1
    }
    slots = index.slots(digests)
    for name, values in increments.items():
        np.add.at(totals[name], slots, values)
    return pa.record_batch(totals | dict(zip(NODE_COLUMNS, index.keys.T)))
