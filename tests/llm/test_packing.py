import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cladewise.llm import packing, packing_plan, queries
from cladewise.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from cladewise.llm.tokens import SEPARATOR, Encoder, Vocabulary
from cladewise.session import ARROW_BATCH_SETTING, small_arrow_batches
from cladewise.storage import materialize
from tests.llm.corpora import make_documents_df, edge_case_rows, random_text

FRAGMENTS = [
    *"a éЖ1.\n\t\x1c\x85\xa0漢😀",
    "  ",
    " the",
    "'s",
    "<|endoftext|>",
    SEPARATOR,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


def validated_sequence_lengths(pieces: list) -> list[int]:
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(tokenizer_file, name):
    path = str(Path(tokenizer_file).with_name(name))
    vocabulary = Vocabulary(path)
    tokenizer = Tokenizer.from_file(path)
    assert bool(vocabulary.ranks) == name.startswith("byte")
    encoder = Encoder(vocabulary)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=4))
    def assert_ids_match(texts):
        actual = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in actual] == expected

    assert_ids_match()


def test_slice_size_is_bounded_with_consecutive_long_texts():
    texts = (
        [b"long " * 20_000] * 150 + [b"short", b""] * 2000 + [b"huge " * 1_000_000, b""]
    )
    batch = pa.record_batch({"text": texts})
    slices = [
        rows["text"].to_pylist() for rows in packing._slice_batches([batch[:0], batch])
    ]
    assert [text for slice_texts in slices for text in slice_texts] == texts
    assert max(sum(map(len, slice_texts[:-1])) for slice_texts in slices) < 2 << 20


def test_small_arrow_batches_applies_only_inside_context(spark):
    def batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    def max_batch_bytes():
        df = spark.range(0, 4000, 1, 1).selectExpr("repeat('word ', 1000) AS text")
        return max(
            row.size for row in df.mapInArrow(batch_sizes, "size bigint").collect()
        )

    with small_arrow_batches(spark):
        assert max_batch_bytes() < 5 << 20
    assert max_batch_bytes() > 16 << 20


def test_explicit_arrow_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SETTING, "1000")
    with small_arrow_batches(session):
        assert session.conf.get(ARROW_BATCH_SETTING) == "1000"
    assert session.conf.get(ARROW_BATCH_SETTING) == "1000"


@pytest.mark.parametrize("seed", range(5))
def test_non_negative_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 40))
    target = rng.random(12)
    solution = packing_plan.non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-8
        and abs(neg_gradient @ solution) < 1e-8
    )


def test_solved_patterns_pack_tighter_than_first_fit_decreasing():
    histogram = np.zeros(101, np.int64)
    histogram[[44, 32, 24]] = 1000
    assert sum(n for _, n in packing_plan.first_fit_decreasing(histogram.copy())) > 1050
    assert list(packing_plan.solve_patterns(histogram, 3)) == [
        ({24: 1, 32: 1, 44: 1}, 1000)
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 30]), min_size=1, max_size=50),
    st.integers(0, 3),
)
def test_plan_places_every_piece_without_overlap(counts, max_padding):
    histogram = np.array([0, *counts])
    window = len(counts)
    positions, ranks = [], defaultdict(list)
    for placement in packing_plan.plan_placements(histogram, 3, max_padding):
        for i in range(placement.n_pieces):
            sequence, slot = divmod(i, placement.per_sequence)
            start = (
                placement.first_position + sequence * window + slot * placement.length
            )
            positions += range(start, start + placement.length)
            ranks[placement.length].append(placement.first_rank + i)
    assert all(ranks[length] == list(range(n)) for length, n in enumerate(histogram))
    assert len(set(positions)) == len(positions)
    assert all(
        np.bincount(np.array(positions, int) // window)[:-1] >= window - max_padding
    )


def test_query_packs_every_token_once_with_little_padding(
    spark, corpus, tokenizer_file
):
    pieces = queries.packed_pieces(spark, corpus).orderBy("doc_id", "start").collect()
    lengths = validated_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        docs["text"], False, False
    )
    ids_by_doc = {
        n: np.array([*encoding.ids, 1], ID_TYPE)
        for n, encoding in zip(docs["doc_id"], encodings)
    }
    next_start = dict.fromkeys(ids_by_doc, 0)
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            next_start[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        next_start[piece.doc_id] += piece.length
    assert next_start == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sum(piece.start % 2048 > 0 for piece in pieces) < 0.05 * len(ids_by_doc)


def test_assembles_sequences_with_edge_case_rows_and_skewed_lengths(
    spark, tokenizer_file
):
    rows = [(n, random_text(1, 100)) for n in range(60)] + edge_case_rows()
    pieces = materialize(
        pack_documents(make_documents_df(spark, rows), tokenizer_file, 7, window=500)
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(pieces, 500, pad_id=60_000).collect()
    }
    pieces = pieces.collect()
    lengths = validated_sequence_lengths(pieces)
    assert min(lengths[:-1]) >= 493
    assert all(
        sequences[n][size:] == [60_000] * (500 - size) for n, size in enumerate(lengths)
    )
    actual = [
        (
            piece.doc_id or 0,
            piece.start + n,
            sequences[piece.sequence_id][piece.offset + n],
        )
        for piece in pieces
        for n in range(piece.length)
    ]
    encode = Tokenizer.from_file(tokenizer_file).encode
    encoded_docs = [(row[0] or 0, [*encode(row[1] or "").ids, 7]) for row in rows]
    expected = [
        (doc_id, *indexed_token)
        for doc_id, token_ids in encoded_docs
        for indexed_token in enumerate(token_ids)
    ]
    assert sorted(actual) == sorted(expected)
