"""Tokenize documents and pack them into fixed-length training sequences.

Token ids are stored in the binary column ``ids`` as little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    struct,
)

from cladewise.errors import require
from cladewise.functions.text import or_empty
from cladewise.llm.packing_plan import Placement, plan_placements
from cladewise.llm.text import to_utf8_bytes
from cladewise.llm.tokens import Encoder, Vocabulary
from cladewise.operators.skew import with_group_row_number
from cladewise.session import small_arrow_batches
from cladewise.storage import materialize

ID_TYPE = np.dtype("<u4")
# Bytes of text to encode at a time. Encoding uses more than ten times this much memory.
SLICE_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = 2048,
    max_depth: int = 3,
    max_padding_ratio: float = 1 / 64,
) -> DataFrame:
    """Pack each row's token ids, followed by ``eos_id``, into sequences of at most ``window`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids``, ``doc_tokens``, ``sequence_id`` (consecutive from 0) and ``offset``. Each document is
    split into full windows and a remainder. Remainders are combined, up to ``max_depth`` at a time,
    using a plan computed from the length histogram. A remainder is split in two only if its
    sequence's padding would otherwise exceed ``max_padding_ratio``, so only the last sequence can
    exceed that ratio.

    A null or empty text produces only the EOS token. Duplicate rows are packed separately, and
    chunks of equal length are placed in ``doc_id`` order. Token ids are shuffled once.
    """
    require(
        window >= 1 and 1 <= max_depth <= 3,
        "the window must be positive and the depth 1, 2 or 3",
    )
    chunks = _tokenize_and_split(docs, Vocabulary(tokenizer_file), eos_id, window)
    with small_arrow_batches(docs.sparkSession):
        chunks = materialize(
            chunks.withColumn("piece", monotonically_increasing_id()), "zstd"
        )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in chunks.groupBy("length").count().collect():
        histogram[length] = count
    plan = plan_placements(histogram, max_depth, int(max_padding_ratio * window))

    position = col("position")
    length = col("length")
    head_length = least(length, window - position % window)

    def make_span(offset: Column, size: Column) -> Column:
        return struct(offset.cast("long").alias("skipped"), size.alias("taken"))

    return (
        chunks.join(_assign_positions(chunks, plan, window), "piece")
        .select(
            "*",
            inline(
                array(
                    make_span(lit(0), head_length),
                    make_span(head_length, length - head_length),
                )
            ),
        )
        .filter("taken > 0")
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substr(ids, skipped * {ID_TYPE.itemsize} + 1, taken * {ID_TYPE.itemsize}) AS ids",
            "doc_tokens",
            f"(position + skipped) DIV {window} AS sequence_id",
            f"(position + skipped) % {window} AS offset",
        )
    )


def assemble_sequences(chunks: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids``, padded to ``window``, and its chunk ``lengths``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        window * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.select(
        "sequence_id", padded.alias("ids"), expr("pieces.length AS lengths")
    )


def _tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, window: int
) -> DataFrame:
    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in _slice_batches(batches):
            encoder = encoder or Encoder(vocabulary)
            row_indices, chunks = [], []
            for row, ids in enumerate(encoder.encode(batch["text"].to_pylist())):
                ids = np.append(ids, np.uint32(eos_id)).astype(ID_TYPE, copy=False)
                for start in range(0, len(ids), window):
                    chunk_ids = ids[start : start + window]
                    row_indices.append(row)
                    chunks.append(
                        (start, len(chunk_ids), chunk_ids.tobytes(), len(ids))
                    )
            columns = dict(zip(("start", "length", "ids", "doc_tokens"), zip(*chunks)))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(row_indices), **columns}
            )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from generate_chunks(batches)
        # Workers are reused and would otherwise hold the encoder's freed memory during later jobs.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    text = to_utf8_bytes(make_valid_utf8(or_empty("text")))
    return docs.select(col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        tokenize_partition,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint",
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with less than SLICE_BYTES of text each, not counting their last row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy()
        _, slice_starts = np.unique(
            (sizes.cumsum() - sizes) // SLICE_BYTES, return_index=True
        )
        yield from (
            batch[start:end]
            for start, end in pairwise([*slice_starts.tolist(), len(batch)])
        )


def _assign_positions(
    chunks: DataFrame, plan: list[Placement], window: int
) -> DataFrame:
    """Map each chunk id (``piece``) to its planned ``position``, by length and rank within it."""
    columns = np.array(plan, np.int64).reshape(-1, len(Placement._fields)).T
    placements = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )
    order_by = ["doc_id", "start", "piece"]
    ranked = with_group_row_number(
        chunks.select("length", *order_by), ["length"], order_by, "number"
    )
    return (
        ranked.join(broadcast(placements), "length")
        .withColumn("nth", col("number") - 1 - col("first_rank"))
        .filter("nth >= 0 AND nth < n_pieces")
        .selectExpr(
            "piece",
            f"""first_position + nth DIV per_sequence * {window} + nth % per_sequence * length
            AS position""",
        )
    )
