"""Helpers for code that runs on the Arrow batches of one task."""

import itertools
from collections.abc import Iterator
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd number whose multiples spread evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def group_sorted_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """For a partition sorted by ``column``, each value with its rows, batch by batch."""

    def pieces() -> Iterator[tuple[Any, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[column])
            cuts = itertools.pairwise([0, *runs.run_ends.to_pylist()])
            yield from zip(
                runs.values.to_pylist(), (batch[start:end] for start, end in cuts)
            )

    for value, group in itertools.groupby(pieces(), itemgetter(0)):
        yield value, map(itemgetter(1), group)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes, but for that of the first, add up to less than ``limit``."""
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1), len(sizes)]
    return itertools.starmap(slice, itertools.pairwise(cuts))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every member of some ranges of integers: its range's number, and the member itself."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + np.repeat(
        starts + sizes - np.cumsum(sizes), sizes
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over all unsigned ones, one to one (SplitMix64)."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31
