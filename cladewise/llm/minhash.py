"""Shingling, MinHash sampling, LSH banding and odd sketches for near-duplicate detection."""

import math
from typing import Any

import numpy as np
import xxhash

from cladewise.errors import require
from cladewise.functions.batches import GOLDEN_GAMMA, splitmix64
from cladewise.llm.text import make_window_hasher

SAMPLE_BITS = 10
N_SAMPLES = 1 << SAMPLE_BITS
SKETCH_BITS = 2048
MAX_BAND_ROWS = 6
# Number of low bits of a sample that hold its hash. The high bits hold the hashing round.
HASH_BITS = 44
# Sketch distance margin in standard deviations. About 1 in 3 million pairs at the similarity
# threshold exceed it.
TOLERANCE = 5


class MinHashConfig:
    """Near-duplicate criteria: word-shingle Jaccard similarity of at least ``min_percent`` percent.

    The number of LSH bands is chosen so that a pair at the threshold shares no band with
    probability at most ``miss_rate``. More similar pairs are missed far less often.
    """

    def __init__(
        self, shingle_words: int = 5, min_percent: int = 75, miss_rate: float = 1e-6
    ):
        require(shingle_words >= 1, "a shingle needs at least one word")
        require(10 <= min_percent <= 99, "min_percent must be from 10 to 99")
        require(1e-12 <= miss_rate < 1, "miss_rate must be from 1e-12 to below 1")
        self.min_percent = min_percent
        self._window_hashes = make_window_hasher(shingle_words)
        for rows_per_band in range(MAX_BAND_ROWS, 0, -1):
            collision_prob = (min_percent / 100) ** rows_per_band
            self.n_bands = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
            if self.n_bands * rows_per_band <= N_SAMPLES // 2:
                break
        self._band_weights = splitmix64(
            np.arange(self.n_bands * rows_per_band)
        ) | np.uint64(1)
        self.max_distance = _max_hamming_distance(min_percent / 100)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles, after lowercasing A-Z."""
        hashes = np.sort(self._window_hashes(text.lower().split()))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle set's size, fingerprint and band keys, or (0, None, None) if empty."""
        shingles = self.shingles(text)
        if not shingles.size:
            return 0, None, None
        weighted_samples = (
            samples(shingles)[: len(self._band_weights)] * self._band_weights
        )
        band_keys = (
            weighted_samples.reshape(self.n_bands, -1).sum(axis=1).view(np.int64)
        )
        return len(shingles), xxhash.xxh3_128_digest(shingles), band_keys

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check the exact Jaccard similarity of two non-empty sets against the threshold."""
        n_shared = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return bool(
            100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)
        )

    def may_be_alike(self, size: Any, max_overlap: Any, other_size: Any) -> Any:
        """Check whether sets of the given sizes could meet the similarity threshold.

        ``max_overlap`` is the number of the first set's shingles that occur in any other set.
        Arguments may be arrays or columns. This filter has no false negatives.
        """
        return 100 * max_overlap >= self.min_percent * (size + other_size - max_overlap)


def samples(shingles: np.ndarray) -> np.ndarray:
    """Compute N_SAMPLES MinHash samples of a non-empty shingle set.

    Shingles are hashed into bins over repeated rounds until no bin is empty, and each bin keeps the
    minimum hash from its earliest round (Dahlgaard, Knudsen and Thorup, FOCS 2017). This is as
    accurate as one permutation per sample, at roughly the cost of a single permutation.
    """
    empty_sentinel = np.iinfo(np.uint64).max
    min_ranks = np.full(N_SAMPLES, empty_sentinel, np.uint64)
    rounds = np.arange(math.ceil(8 * N_SAMPLES / len(shingles)), dtype=np.uint64)[
        :, None
    ]
    while min_ranks.max() == empty_sentinel:
        hashes = splitmix64(shingles + rounds * GOLDEN_GAMMA)
        bins = (hashes >> 64 - SAMPLE_BITS).view(np.int64)
        ranks = rounds << HASH_BITS | hashes & (1 << HASH_BITS) - 1
        np.minimum.at(min_ranks, bins.ravel(), ranks.ravel())
        rounds += len(rounds)
    return min_ranks


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each MinHash sample flips one bit, packed into 64-bit words.

    Samples shared by two sets cancel out in the XOR of their sketches (Mitzenmacher, Pagh and Pham,
    WWW 2014). The result encodes only the symmetric difference, which suits high similarities.
    """
    bit_indices = (samples(shingles) % SKETCH_BITS).view(np.int64)
    return np.packbits(np.bincount(bit_indices, minlength=SKETCH_BITS) & 1).view(
        np.int64
    )


def distances(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from ``sketch`` to each of ``other_sketches``."""
    return np.bitwise_count((other_sketches ^ sketch).view(np.uint64)).sum(axis=-1)


def expected_distance(similarity: float) -> float:
    """Return the expected Hamming distance between sketches at the given Jaccard similarity."""
    return (
        SKETCH_BITS / 2 * -math.expm1(-4 * N_SAMPLES * (1 - similarity) / SKETCH_BITS)
    )


def _max_hamming_distance(similarity: float) -> int:
    """Return the largest Hamming distance consistent with the given Jaccard similarity."""
    n_unshared = 2 * N_SAMPLES * (1 - similarity)
    decay = math.exp(-4 * n_unshared / SKETCH_BITS)
    collision_variance = SKETCH_BITS / 4 * (1 - decay) - n_unshared * decay
    sampling_variance = 2 * n_unshared * similarity * decay
    stddev = math.sqrt(collision_variance + sampling_variance)
    return math.ceil(expected_distance(similarity) + TOLERANCE * stddev)
