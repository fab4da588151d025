"""Plan which chunk lengths share a sequence, using only the length histogram.

This is histogram packing by non-negative least squares (Krell et al., 2021). Its cost and the size
of the plan depend on the window, not on the number of documents.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into this many classes before packing patterns are enumerated.
N_LENGTH_CLASSES = 256


class Placement(NamedTuple):
    """The location of a run of equal-length chunks within the concatenation of all sequences.

    The ``n_pieces`` chunks from ``first_rank`` onward start at ``first_position``. Each group of
    ``per_sequence`` chunks is contiguous, and the next group starts one window later.
    """

    length: int
    first_rank: int
    n_pieces: int
    per_sequence: int
    first_position: int


def plan_placements(
    histogram: np.ndarray, max_depth: int, max_padding: int
) -> list[Placement]:
    """Return placements for all chunks, given the count of each length from 0 to the window size.

    Chunks that neither the solver nor the greedy pass can pack with at most ``max_padding`` padding
    tokens are concatenated at the end, to be split at sequence boundaries.
    """
    window = len(histogram) - 1
    remaining = histogram.copy()
    placements = []
    ranks = Counter()
    unpacked = Counter()
    position = 0

    def add_placement(length: int, n_chunks: int, per_sequence: int, start: int) -> int:
        placements.append(
            Placement(length, ranks[length], n_chunks, per_sequence, start)
        )
        ranks[length] += n_chunks
        return start + length * per_sequence

    for pattern, repeats in [
        *solve_patterns(remaining, max_depth),
        *first_fit_decreasing(remaining),
    ]:
        if window - sum(pattern.elements()) > max_padding:
            unpacked.update({length: n * repeats for length, n in pattern.items()})
            continue
        start = position
        for length, n in pattern.items():
            start = add_placement(length, n * repeats, n, start)
        position += repeats * window
    for length, n in unpacked.items():
        position = add_placement(length, n, n, position)
    return placements


def integer_partitions(
    total: int, max_parts: int, min_part: int = 1
) -> Iterator[tuple[int, ...]]:
    """Yield every partition of ``total`` into at most ``max_parts`` non-decreasing parts."""
    yield (total,)
    if max_parts > 1:
        for first in range(min_part, total // 2 + 1):
            yield from (
                (first, *rest)
                for rest in integer_partitions(total - first, max_parts - 1, first)
            )


def solve_patterns(
    remaining: np.ndarray, max_depth: int
) -> Iterator[tuple[Counter, int]]:
    """Yield window-filling patterns with the repeat counts that best fit the histogram.

    Packed chunks are subtracted from ``remaining`` in place. The residual is measured in tokens, so
    leftover chunks are mostly short and easy to pack. Rounded repeat counts are capped by the
    chunks actually available.
    """
    window = len(remaining) - 1
    step = -(-window // N_LENGTH_CLASSES)
    sizes = np.arange(window // step + 1)
    counts = np.bincount(-(-np.arange(window + 1) // step), remaining)[: len(sizes)]
    candidates = list(integer_partitions(window // step, max_depth))
    packing_matrix = np.array(
        [np.bincount(candidate, minlength=len(sizes)) for candidate in candidates],
        float,
    )
    target_repeats = np.rint(
        non_negative_least_squares((packing_matrix * sizes).T, counts * sizes)
    ).astype(np.int64)
    for index in sorted(
        np.flatnonzero(target_repeats), key=lambda index: -candidates[index][-1]
    ):
        while target_repeats[index]:
            pattern, available = Counter(), remaining.copy()
            for size in candidates[index]:
                length = _longest_remaining(
                    available, size * step, (size - 1) * step + 1
                )
                pattern[length] += 1
                available[length] -= 1
            if 0 in pattern:
                break
            repeats = _take(remaining, pattern, target_repeats[index])
            target_repeats[index] -= repeats
            yield pattern, repeats


def first_fit_decreasing(remaining: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Consume ``remaining`` by first-fit decreasing, yielding each pattern and its repeat count."""
    while remaining.any():
        pattern = Counter()
        capacity = len(remaining) - 1
        length = len(remaining)
        while length := _longest_remaining(remaining, min(capacity, length - 1)):
            pattern[length] = min(int(remaining[length]), capacity // length)
            capacity -= length * pattern[length]
        yield pattern, _take(remaining, pattern, remaining.max())


def _longest_remaining(
    remaining: np.ndarray, max_length: int, min_length: int = 1
) -> int:
    """Return the largest length in ``[min_length, max_length]`` with a nonzero count, or 0."""
    present = np.flatnonzero(remaining[min_length : max_length + 1])
    return min_length + int(present[-1]) if present.size else 0


def _take(remaining: np.ndarray, pattern: Counter, max_repeats: int) -> int:
    """Subtract ``pattern`` from ``remaining`` up to ``max_repeats`` times and return the count."""
    repeats = int(
        min(max_repeats, *(remaining[length] // n for length, n in pattern.items()))
    )
    for length, n in pattern.items():
        remaining[length] -= n * repeats
    return repeats


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes the norm of ``matrix @ x - target`` (Lawson and Hanson, 1974).

    An active-set method uses no more columns than there are rows, so rounding adds little error.
    """
    norms = np.linalg.norm(matrix, axis=0)
    tolerance = 1e-9 * np.linalg.norm(target)
    support, coefs = np.empty(0, np.int64), np.empty(0)
    for _ in range(3 * matrix.shape[1]):
        gains = (target - matrix[:, support] @ coefs) @ matrix / norms
        gains[support] = 0
        if gains.max() <= tolerance:
            break
        support, coefs = np.append(support, gains.argmax()), np.append(coefs, 0)
        while True:
            columns = matrix[:, support]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            negative = np.flatnonzero(unconstrained < 0)
            if not negative.size:
                break
            step_sizes = coefs[negative] / (coefs[negative] - unconstrained[negative])
            coefs = np.maximum(coefs + step_sizes.min() * (unconstrained - coefs), 0)
            support, coefs = (
                np.delete(array, negative[step_sizes.argmin()])
                for array in (support, coefs)
            )
        coefs = unconstrained
    return np.bincount(support, coefs, matrix.shape[1])
