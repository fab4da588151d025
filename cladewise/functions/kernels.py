"""Vectorized NumPy sliding-window kernels for batches of sequences.

Each batch is concatenated into one array and processed as a whole; windows that would cross a
sequence boundary are never selected. Spark's array functions can express the same logic, but
they are interpreted element by element and are tens of times slower.
"""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cladewise.functions.batches import GOLDEN_GAMMA

AMBIGUOUS = 4
MAX_PACKED_BASES = 31
FLANK_BASES = 16
# Width of the count field in a super-k-mer's tail, which packs the bases after the first k-mer
# and their count into 63 bits.
COUNT_BITS = 5
BASES_PER_SLICE = 1 << 16


def _build_code_table(alphabet: bytes) -> np.ndarray:
    table = np.full(256, AMBIGUOUS, np.uint8)
    table[list(alphabet)] = np.arange(len(alphabet)) % 4
    return table


# Lookup tables from byte to base code: A=0, C=1, G=2, T=3, and AMBIGUOUS for everything else.
ANY_CASE_CODES = _build_code_table(b"ACGTacgt")
UPPER_CASE_CODES = _build_code_table(b"ACGT")


def apply_in_slices(
    kernel: Callable[..., pa.Array], sequences: pa.Array, *kernel_args
) -> pa.Array:
    """Apply a row-wise kernel to slices small enough for its arrays to stay in the CPU cache."""
    sequences = sequences.cast(pa.large_binary()).fill_null(b"")
    slice_ids = np.cumsum(pc.binary_length(sequences).to_numpy()) // BASES_PER_SLICE
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(sequences)]
    slices = (sequences[start:end] for start, end in itertools.pairwise(bounds))
    return pa.concat_arrays([kernel(chunk, *kernel_args) for chunk in slices])


def to_byte_buffer(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sequences, one byte per character, and their offsets."""
    sequences = sequences.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = sequences.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[sequences.offset :][
        : len(sequences) + 1
    ]
    chars = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    continuation_indices = np.flatnonzero(chars & 0xC0 == 0x80)
    if len(continuation_indices):
        return np.delete(chars, continuation_indices), offsets - np.searchsorted(
            continuation_indices, offsets
        )
    return chars, offsets


def sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` values in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def window_starts(offsets: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Return the ascending start indices of windows that fit within a single sequence."""
    counts = np.maximum((np.diff(offsets) - width) // stride + 1, 0)
    n_preceding = np.cumsum(counts) - counts
    return np.arange(counts.sum()) * stride + np.repeat(
        offsets[:-1] - n_preceding * stride, counts
    )


def _pack_windows(codes: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return codes
    half = _pack_windows(codes, width // 2).astype(
        np.min_scalar_type(4**width - 1), copy=False
    )
    packed = half[: -(width // 2)] << (width // 2 * 2) | half[width // 2 :]
    return packed[:-1] << 2 | codes[width - 1 :] if width % 2 else packed


def pack_both_strands(codes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """2-bit encode every window and its reverse complement, with the first base in the top bits."""
    codes = codes & 3
    return _pack_windows(codes, width), _pack_windows(codes[::-1] ^ 3, width)[::-1]


def _unambiguous_starts(
    codes: np.ndarray, offsets: np.ndarray, width: int, stride: int = 1
) -> np.ndarray:
    starts = window_starts(offsets, width, stride)
    return starts[sliding_reduce(np.maximum, codes, width)[starts] < AMBIGUOUS]


def _group_by_sequence(
    starts: np.ndarray, offsets: np.ndarray, values: pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), values
    )


def _relative_positions(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(np.searchsorted(starts, offsets))
    return (starts - np.repeat(offsets[:-1], counts)).astype(np.int32)


def minimizer_runs(
    sequences: pa.Array, k: int, width: int, mask: int, toggle: int
) -> pa.Array:
    """Return each sequence's maximal runs of k-mers sharing a minimizer (null if ambiguous)."""
    chars, offsets = to_byte_buffer(sequences)
    codes = ANY_CASE_CODES.take(chars)
    candidates = (
        np.minimum(*pack_both_strands(codes, width)).astype(np.int64) & mask ^ toggle
    )
    minimizers = sliding_reduce(np.minimum, candidates, k - width + 1)
    minimizers[sliding_reduce(np.maximum, codes, k) == AMBIGUOUS] = -1

    starts = window_starts(offsets, k)
    minimizers = minimizers[starts]
    is_run_start = np.ones(len(starts) + 1, bool)
    is_run_start[1:-1] = minimizers[1:] != minimizers[:-1]
    is_run_start[np.searchsorted(starts, offsets)] = True
    bounds = np.flatnonzero(is_run_start)
    starts = starts[bounds[:-1]]
    minimizers = minimizers[bounds[:-1]]
    runs = pa.StructArray.from_arrays(
        [
            pa.array(minimizers, mask=minimizers < 0),
            _relative_positions(starts, offsets),
            np.diff(bounds).astype(np.int32),
        ],
        ["minimizer", "first_kmer", "n_kmers"],
    )
    return _group_by_sequence(starts, offsets, runs)


def canonical_kmers(sequences: pa.Array, k: int) -> pa.Array:
    """Encode each sequence's unambiguous k-mers as strand-independent integers.

    For k up to 31 the value is the packed canonical k-mer; longer k-mers get a 64-bit hash.
    """
    chars, offsets = to_byte_buffer(sequences)
    codes = ANY_CASE_CODES.take(chars)
    starts = _unambiguous_starts(codes, offsets, k)
    forward, reverse = pack_both_strands(codes, min(k, MAX_PACKED_BASES))
    if (n_extra := k - MAX_PACKED_BASES) > 0:
        forward = forward[:-n_extra] * GOLDEN_GAMMA + forward[n_extra:]
        reverse = reverse[n_extra:] * GOLDEN_GAMMA + reverse[:-n_extra]
    kmers = np.minimum(forward, reverse)[starts].astype(np.int64)
    return _group_by_sequence(starts, offsets, pa.array(kmers))


def super_kmers(sequences: pa.Array, hot: np.ndarray, k: int, *scheme: int) -> pa.Array:
    """Pack each sequence's unambiguous k-mers into super-k-mers, each with a shuffle ``key``.

    ``head`` is a run's first k-mer. ``tail`` holds the remaining bases, with their count in the
    low bits. The key is the run's minimizer, unless that minimizer is in ``hot``: then each k-mer
    becomes a separate run keyed by itself, which avoids skew.
    """
    runs, (chars, offsets) = minimizer_runs(sequences, k, *scheme), to_byte_buffer(
        sequences
    )
    minimizers, run_starts, run_lengths = (
        field.fill_null(-1).to_numpy() for field in runs.values.flatten()
    )
    is_hot = np.isin(minimizers, hot)
    max_kmers = np.where(is_hot, 1, min(k, (63 - COUNT_BITS) // 2) + 1)
    n_chunks = np.where(minimizers < 0, 0, -(-run_lengths // max_kmers))
    run_ids = np.repeat(np.arange(len(run_lengths)), n_chunks)
    chunk_offsets = (
        np.arange(len(run_ids)) - (n_chunks.cumsum() - n_chunks)[run_ids]
    ) * max_kmers[run_ids]
    starts = (run_starts + np.repeat(offsets[:-1], runs.value_lengths()))[
        run_ids
    ] + chunk_offsets
    tail_lengths = (
        np.minimum(run_lengths[run_ids] - chunk_offsets, max_kmers[run_ids]) - 1
    )

    forward, reverse = (
        strand.astype(np.int64)
        for strand in pack_both_strands(ANY_CASE_CODES.take(chars), k)
    )
    is_forward = forward[starts] <= reverse[starts + tail_lengths]
    head = np.where(is_forward, forward[starts], reverse[starts + tail_lengths])
    last_kmer = np.where(is_forward, forward[starts + tail_lengths], reverse[starts])
    tail = (last_kmer & (1 << 2 * tail_lengths) - 1) << COUNT_BITS | tail_lengths
    key = np.where(is_hot[run_ids], head, minimizers[run_ids])
    packed = pa.StructArray.from_arrays([key, head, tail], ["key", "head", "tail"])
    return _group_by_sequence(starts, offsets, packed)


def seed_words(
    sequences: pa.Array,
    width: int,
    stride: int,
    upper_case_only: bool,
    with_flanks: bool = False,
) -> pa.Array:
    """Return each sequence's unambiguous words at the given stride, with position and strand."""
    chars, offsets = to_byte_buffer(sequences)
    codes = (UPPER_CASE_CODES if upper_case_only else ANY_CASE_CODES).take(chars)
    starts = _unambiguous_starts(codes, offsets, width, stride)
    forward, reverse = (
        strand[starts].astype(np.int64) for strand in pack_both_strands(codes, width)
    )
    seeds = {
        "word": np.minimum(forward, reverse),
        "position": _relative_positions(starts, offsets),
        "is_forward": forward < reverse,
    }
    if with_flanks:
        n_downstream = (
            offsets[np.searchsorted(offsets, starts, "right")] - starts - width
        )
        downstream = _pack_flanks(codes & 3, starts + width, n_downstream)
        revcomp_codes = np.where(codes == AMBIGUOUS, 0, codes ^ 3)[::-1]
        upstream = _pack_flanks(revcomp_codes, len(codes) - starts, seeds["position"])
        high, low = np.where(
            seeds["is_forward"], [upstream, downstream], [downstream, upstream]
        )
        seeds["flanks"] = high << 2 * FLANK_BASES | low
        max_adjacent_code = np.maximum(
            *(codes.take(starts + step, mode="clip") for step in (-1, width))
        )
        seeds["is_inner"] = (
            (seeds["position"] > 0)
            & (n_downstream > 0)
            & (max_adjacent_code < AMBIGUOUS)
        )
    return _group_by_sequence(
        starts, offsets, pa.StructArray.from_arrays([*seeds.values()], [*seeds])
    )


def _pack_flanks(
    codes: np.ndarray, starts: np.ndarray, n_bases: np.ndarray
) -> np.ndarray:
    """Pack FLANK_BASES bases from each start, padding with A past the end of a sequence."""
    packed = _pack_windows(np.pad(codes, (0, FLANK_BASES)), FLANK_BASES)[starts].astype(
        np.int64
    )
    padding_bits = 2 * np.maximum(FLANK_BASES - n_bases, 0)
    return packed >> padding_bits << padding_bits
