"""Mask low-complexity sequence with symmetric DUST (Morgulis et al., J Comput Biol 13:1028)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from cladewise.functions.batches import slice_by_size
from cladewise.functions.kernels import (
    AMBIGUOUS,
    BASES_PER_SLICE,
    UPPER_CASE_CODES,
    sliding_reduce,
)
from cladewise.operators.genomes import (
    TILE_BASES,
    first_row_per_contig,
    split_into_tiles,
)

MAX_REPEAT_LENGTH = 64
MIN_REPEAT_SCORE = 2


def mask_simple_repeats(contigs: DataFrame, tile_bases: int = TILE_BASES) -> DataFrame:
    """Mask contigs like :func:`mask_contig_chunks`, but return one row per contig."""
    return concat_contig_chunks(mask_contig_chunks(contigs, tile_bases=tile_bases))


def concat_contig_chunks(chunks: DataFrame, *keep_cols: str) -> DataFrame:
    """Concatenate each contig's ``masked_seq`` chunks and sum their ``masked_bases``.

    The full sequence must fit in a single column value.
    """
    ordered_seqs = sort_array(collect_list(struct("piece_no", "masked_seq")))[
        "masked_seq"
    ]
    return chunks.groupBy(*keep_cols, "contig_id").agg(
        array_join(ordered_seqs, "").alias("masked_seq"),
        F.sum("masked_bases").alias("masked_bases"),
    )


def mask_contig_chunks(
    contigs: DataFrame, *keep_cols: str, tile_bases: int = TILE_BASES
) -> DataFrame:
    """Return the contigs as ``masked_seq`` chunks with low-complexity bases replaced by N.

    Each chunk has a ``length``, a ``masked_bases`` count and an ``is_last`` flag that marks the
    last non-empty chunk. Every contig, even an empty one, starts with an empty chunk.

    An interval of 4 to 64 unambiguous bases is scored as its number of identical triplet pairs
    divided by (length - 3). It is low-complexity if its score exceeds 2 and no subinterval scores
    higher. Tiles are masked independently, each with all the flanking bases that affect its result.
    """
    margin = MAX_REPEAT_LENGTH - 1

    @arrow_udf("struct<piece: string, n_masked: bigint>")
    def mask_tiles(tiles: pa.Array, offsets: pa.Array) -> pa.Array:
        results = []
        for (code_points, is_masked), offset in zip(
            _iter_repeat_masks(tiles), offsets.to_pylist()
        ):
            core_slice = slice(margin if offset else 0, tile_bases + margin)
            chunk = np.where(
                is_masked[core_slice], np.uint32(ord("N")), code_points[core_slice]
            )
            results.append(
                (
                    chunk.tobytes().decode("utf-32-le"),
                    np.count_nonzero(is_masked[core_slice]),
                )
            )
        return pa.array(
            results, pa.struct({"piece": pa.string(), "n_masked": pa.int64()})
        )

    uppercase_contigs = contigs.withColumn("masked_seq", col("seq"))
    tiles = split_into_tiles(
        uppercase_contigs, 2 * margin, *keep_cols, size=tile_bases, as_ascii=False
    )
    chunks = tiles.withColumn("found", mask_tiles("tile", "offset")).selectExpr(
        "contig_id",
        *keep_cols,
        f"offset DIV {tile_bases} + 1 AS piece_no",
        f"if(offset = 0, 0L, offset + {margin}) AS base_offset",
        "found.piece AS masked_seq",
        "bigint(length(found.piece)) AS length",
        "found.n_masked AS masked_bases",
        f"length(tile) <= {tile_bases + margin} AND found.piece != '' AS is_last",
    )
    contig_keys = first_row_per_contig(contigs).select("contig_id", *keep_cols)
    empty_chunk_values = map(lit, (0, 0, "", 0, 0, False))
    return chunks.union(contig_keys.select("*", *empty_chunk_values))


def _iter_repeat_masks(tiles: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's code points and a boolean mask of its low-complexity bases.

    Tiles are processed in batches, joined with an N separator. Only candidate regions are scored.
    """
    for row_slice in slice_by_size(pc.binary_length(tiles).to_numpy(), BASES_PER_SLICE):
        sequences = tiles[row_slice].to_pylist()
        code_points = np.frombuffer("N".join(sequences).encode("utf-32-le"), np.uint32)
        codes = UPPER_CASE_CODES.take(code_points, mode="clip")
        is_candidate = _find_candidate_bases(codes)
        is_scored = is_candidate | np.roll(is_candidate, 1)
        is_masked, start = np.zeros_like(is_scored), 0
        is_masked[is_scored] = _in_simple_stretch(
            np.where(is_candidate, codes, AMBIGUOUS)[is_scored]
        )
        for seq in sequences:
            yield code_points[start : start + len(seq)], is_masked[
                start : start + len(seq)
            ]
            start += len(seq) + 1


def _count_triplet_pairs(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each interval length with the number of identical triplet pairs at every start position.

    Counts are computed by dynamic programming from those of the previous two lengths.
    """
    triplets = codes[:-2] * 25 + codes[1:-1] * 5 + codes[2:]
    prev_counts = np.zeros(len(triplets) + 1, np.int16)
    pair_counts = np.zeros(len(triplets), np.int16)
    for length in range(4, min(MAX_REPEAT_LENGTH, len(codes)) + 1):
        ends_match = triplets[: 3 - length] == triplets[length - 3 :]
        prev_counts, pair_counts = (
            pair_counts,
            pair_counts[:-1] + pair_counts[1:] - prev_counts[1:-1] + ends_match,
        )
        yield length, pair_counts


def _find_candidate_bases(codes: np.ndarray) -> np.ndarray:
    """Flag the ``MAX_REPEAT_LENGTH`` bases from the start of each interval above the score threshold."""
    is_start = np.zeros(len(codes), bool)
    for length, pair_counts in _count_triplet_pairs(codes):
        is_start[: len(pair_counts)] |= pair_counts > MIN_REPEAT_SCORE * (length - 3)
    return sliding_reduce(
        np.maximum, np.pad(is_start, (MAX_REPEAT_LENGTH - 1, 0)), MAX_REPEAT_LENGTH
    )


def _in_simple_stretch(codes: np.ndarray) -> np.ndarray:
    """Flag the bases that lie in a low-complexity interval.

    Scoring is vectorized over start positions, and each interval is compared with its
    highest-scoring subinterval.
    """
    cumulative_ambiguous = np.append(0, np.cumsum(codes == AMBIGUOUS))
    starts = np.arange(len(codes))
    ends = starts.copy()
    max_scores = np.zeros(len(codes[2:]))
    for length, pair_counts in _count_triplet_pairs(codes):
        scores = pair_counts / (length - 3)
        max_scores = np.maximum(np.maximum(max_scores[:-1], max_scores[1:]), scores)
        is_unambiguous = cumulative_ambiguous[length:] == cumulative_ambiguous[:-length]
        repeat_starts = np.flatnonzero(
            (scores > MIN_REPEAT_SCORE) & (scores == max_scores) & is_unambiguous
        )
        ends[repeat_starts] = repeat_starts + length
    return np.maximum.accumulate(ends) > starts
