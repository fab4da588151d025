"""Test the prefix trie against a dictionary-based reference. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cladewise.llm import digests, prefix_trie, subtrees
from cladewise.llm.perfect_hash import ABSENT, PerfectHash
from cladewise.llm.prefix_trie import build_trie, with_last_turns
from tests.comparison import rows_of

FIGURES = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)
DIGEST_HALVES = st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)
DIGESTS = st.lists(st.tuples(DIGEST_HALVES, DIGEST_HALVES), max_size=200)


def make_turns_df(spark, rows: list[tuple]):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        dict.fromkeys(["depth", "high", "said", "band"], lit("other"))
    )


def reference_trie_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    nodes = []
    for path, conv_ids in members.items():
        subtree = [prefix for prefix in members if prefix[: len(path)] == path]
        n_leaves = sum(not children[prefix] for prefix in subtree)
        saved_tokens = sum(
            (len(members[prefix]) - 1) * len(prefix[-1][1])
            for prefix in subtree
            if prefix
        )
        parent = min(members[path[:-1]]) if path else None
        nodes.append(
            (
                min(conv_ids),
                len(path),
                parent,
                len(conv_ids),
                len(children[path]),
                n_leaves,
                saved_tokens,
            )
        )
    return sorted(nodes)


@given(DIGESTS, DIGESTS)
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(keys, probes):
    index = PerfectHash(np.array(keys, np.int64).reshape(-1, 2))
    slots = dict(
        zip(
            keys + probes, index.slots(np.array(keys + probes, np.int64).reshape(-1, 2))
        )
    )
    assert sorted(slots[key] for key in set(keys)) == list(range(len(index)))
    assert all(slots[probe] == ABSENT for probe in set(probes) - set(keys))


def test_trie_matches_hand_computed_example(spark):
    rows = [
        (7, 0, "user", "hé🙂"),
        (7, 1, "bot", "yes"),
        (5, 9, "bot", "no"),
        (5, None, "user", "hé🙂"),
        (6, 4, "user", "hé🙂"),
        (8, 0, "userh", "é🙂"),
        (9, 0, None, None),
        (9, 0, None, None),
        (10, 0, "", ""),
        (None, 0, "user", "lost"),
    ]
    trie = build_trie(
        make_turns_df(spark, rows), spark.sql("VALUES 11, 11, 7, NULL AS t(conv_id)")
    )
    assert rows_of(trie.nodes, *FIGURES) == [
        (5, 0, None, 7, 3, 4, 6),
        (5, 1, 5, 3, 2, 2, 6),
        (5, 2, 5, 1, 0, 1, 0),
        (7, 2, 5, 1, 0, 1, 0),
        (8, 1, 5, 1, 0, 1, 0),
        (9, 1, 5, 2, 1, 1, 0),
        (9, 2, 9, 1, 0, 1, 0),
    ]
    nodes = {bytes(row.node): row for row in trie.nodes.collect()}
    end_nodes = {
        conv_id: nodes[bytes(node)][2:4] for conv_id, node in trie.ends.collect()
    }
    assert end_nodes == {
        5: (5, 2),
        6: (5, 1),
        7: (7, 2),
        8: (8, 1),
        9: (9, 2),
        10: (9, 1),
        11: (5, 0),
    }
    for row in nodes.values():
        assert (row.parent and nodes[bytes(row.parent)].conv_id) == row.parent_conv_id


@pytest.mark.parametrize(
    ("session_name", "fan", "band"),
    [("spark", 256, 4096), ("spark", 4, 4096), ("spark", 2, 1), ("cramped", 6, 4)],
)
def test_trie_matches_reference_for_any_partitioning(
    request, monkeypatch, session_name, fan, band
):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", 20)
    spark = request.getfixturevalue(session_name)
    rng = random.Random(1)
    messages = [("user", "a"), ("bot", "a"), ("user", "ßß"), ("bot", "")]
    conversations = {
        n: rng.choices(messages, [6, 2, 1, 1], k=rng.randint(1, 9))
        for n in range(-9, 90)
    }
    conversations |= {n: conversations[0] for n in range(100, 140)}
    conversations |= {
        n: [("user", "x" * 300_000 + suffix)]
        for n, suffix in zip((150, 151, 152), "aab")
    }
    rows = [
        (n, 2 * i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    trie = build_trie(make_turns_df(spark, rows), fan=fan, band=band)
    assert rows_of(trie.nodes, *FIGURES) == reference_trie_nodes(conversations)


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "bb"),
        (2, 5, "user", "bb"),
        (2, 5, "user", "a"),
    ]
    nodes_df = build_trie(make_turns_df(spark, rows)).nodes
    assert rows_of(nodes_df, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


@pytest.mark.parametrize("session_name", ["spark", "cramped"])
def test_conversations_can_be_reconstructed_from_node_turns(request, session_name):
    spark = request.getfixturevalue(session_name)
    rng = random.Random(2)
    choices = (
        [None, *range(30), *[7] * 15],
        [None, *range(4)],
        ["bot", None],
        ["é", "", None],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(150)] + [
        (3, 9, "bot", "x" * 300_000)
    ]
    turns_df = make_turns_df(spark, rows)
    trie = build_trie(turns_df)
    node_rows = with_last_turns(trie.nodes, turns_df).collect()
    nodes = {bytes(row.node): row for row in node_rows}
    assert len(node_rows) == len(nodes) == trie.nodes.count()
    for conv_id, end_node in trie.ends.collect():
        node, reconstructed = nodes[bytes(end_node)], []
        while node.parent:
            reconstructed.insert(0, (node.role, node.text))
            node = nodes[bytes(node.parent)]
        assert (node.role, node.text) == (None, None)
        conv_turns = [row[1:] for row in rows if row[0] == conv_id]
        expected = sorted(
            (-1 if n is None else n, role or "", text or "")
            for n, role, text in conv_turns
        )
        assert (
            sorted(
                (row[0], *message)
                for row, message in zip(expected, reconstructed, strict=True)
            )
            == expected
        )


def test_conversation_can_span_multiple_depth_bands(spark):
    turns_df = spark.range(20_000).selectExpr(
        "id % 2 AS conv_id",
        "id AS turn",
        "'user' AS role",
        "if(id = 18000, 'no', 'yes') AS text",
    )
    nodes_df = build_trie(turns_df).nodes
    assert nodes_df.count() == 1 + 9000 + 2 * 1000
    assert rows_of(nodes_df.filter("depth IN (0, 9000)"), *FIGURES) == [
        (0, 0, None, 2, 1, 2, 27_000),
        (0, 9000, 0, 2, 2, 2, 3),
    ]


def test_chain_of_subtries_takes_logarithmic_number_of_passes(spark, monkeypatch):
    original_lookup = subtrees.lookup
    lookup_calls = []
    monkeypatch.setattr(
        subtrees,
        "lookup",
        lambda *args: lookup_calls.append(1) or original_lookup(*args),
    )
    # Conversation n shares its first 50 * n turns with all later ones, then diverges for one turn.
    rows = [(n, turn, "user", "ab") for n in range(9) for turn in range(50 * n)]
    rows += [(n, 999, "user", "end") for n in range(9)]
    nodes_df = build_trie(make_turns_df(spark, rows), fan=4, band=3).nodes
    conv_counts = [9] + [9 - (depth + 49) // 50 for depth in range(1, 401)]
    assert rows_of(
        nodes_df.filter("n_tokens < 3"), "depth", "n_leaves", "saved_tokens"
    ) == [
        (depth, n, 2 * sum(count - 1 for count in conv_counts[max(depth, 1) :]))
        for depth, n in enumerate(conv_counts)
    ]
    assert len(lookup_calls) == 8


def test_subtree_sums_handle_forest_with_skewed_parent_key(cramped):
    rng = random.Random(3)
    parents = {0: None} | {
        n: rng.choice([None, 0, 0, n - 1, n // 2]) for n in range(1, 200)
    }
    rows = [(n, parent, n) for n, parent in parents.items()] + [
        (7, None, 1000),
        (7, None, 1000),
    ]
    expected = defaultdict(int)
    for node, _, value in rows:
        while node is not None:
            expected[node] += value
            node = parents[node]
    forest_df = cramped.createDataFrame(rows, "id long, above long, value long")
    assert rows_of(subtrees.compute_subtree_sums(forest_df, ["value"])) == sorted(
        expected.items()
    )


def test_empty_input_produces_empty_trie(spark):
    trie = build_trie(make_turns_df(spark, []))
    assert trie.nodes.isEmpty() and trie.ends.isEmpty()
    assert with_last_turns(trie.nodes, make_turns_df(spark, [])).isEmpty()


def test_digest_collision_raises():
    shard = dict.fromkeys(
        [
            *prefix_trie.NODE_COLUMNS,
            *prefix_trie.NODE_VALUE_COLUMNS,
            *prefix_trie.DESCENDANT_COLUMNS,
        ],
        [1, 1],
    )
    with pytest.raises(ArithmeticError, match="same digest"):
        prefix_trie._build_node_table(
            4, pa.record_batch(shard | {"parent_low": [1, 2]})
        )


def test_long_id_list_is_hashed_in_chunks(cramped, monkeypatch):
    monkeypatch.setattr(digests, "IDS_PER_PART", 4)
    ids_df = cramped.range(-300, 900).selectExpr(
        "binary(if(id % 7 = 0, 'a', 'b')) AS key", "id"
    )
    ids_by_key = {
        b"a": range(-294, 900, 7),
        b"b": [n for n in range(-300, 900) if n % 7],
    }
    assert rows_of(digests.compute_id_list_digests(ids_df, "key", "id")) == [
        (key, hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        for key, ids in ids_by_key.items()
    ]
