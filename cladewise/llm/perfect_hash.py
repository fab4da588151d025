"""A minimal perfect hash of 128-bit digests, with vectorized construction and lookup.

Each level hashes the digests into cells. Digests that do not collide are assigned the next slots,
and the rest are rehashed on a smaller level (Limasset et al., SEA 2017).
"""

import numpy as np

from cladewise.functions.batches import splitmix64

ABSENT = -1
CELLS_PER_KEY = 2


class PerfectHash:
    """Maps n distinct digests to slots 0 through n - 1, ignoring duplicates in the input.

    A digest is a row of two 64-bit integers. ``keys`` holds the digest of each slot. Every lookup
    is verified against it, so an unknown digest maps to ABSENT, never to another digest's slot.
    """

    def __init__(self, digests: np.ndarray):
        sorted_digests = digests[np.lexsort(digests.T)]
        is_first = np.ones(len(sorted_digests), bool)
        is_first[1:] = (sorted_digests[1:] != sorted_digests[:-1]).any(axis=1)
        pending = sorted_digests[is_first]
        self.keys = np.empty_like(pending)
        self._levels: list[np.ndarray] = []
        while len(pending):
            level = np.full(CELLS_PER_KEY * len(pending), ABSENT, np.int32)
            cells = _hash_to_cells(pending, len(self._levels), len(level))
            no_collision = np.bincount(cells)[cells] == 1
            slots = len(self.keys) - len(pending) + np.arange(no_collision.sum())
            level[cells[no_collision]], self.keys[slots] = slots, pending[no_collision]
            self._levels.append(level)
            pending = pending[~no_collision]

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest, or ABSENT if it is unknown."""
        result = np.full(len(digests), ABSENT)
        pending = np.arange(len(digests))
        for level_index, level in enumerate(self._levels):
            result[pending] = level[
                _hash_to_cells(digests[pending], level_index, len(level))
            ]
            pending = pending[result[pending] == ABSENT]
        hits = np.flatnonzero(result != ABSENT)
        result[hits[(self.keys[result[hits]] != digests[hits]).any(axis=1)]] = ABSENT
        return result


def _hash_to_cells(digests: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    hashes = splitmix64(
        splitmix64(digests[:, 0] ^ level) ^ digests[:, 1].astype(np.uint64)
    )
    return (hashes % np.uint64(n_cells)).astype(np.int64)
