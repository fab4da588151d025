"""Brute-force reference implementations of the sequence algorithms, on Python strings."""

import itertools
import random

_COMPLEMENT = str.maketrans("ACGTacgt", "TGCAtgca")
_UPPER = str.maketrans("acgt", "ACGT")
_DIGITS = str.maketrans("ACGT", "0123")


def random_bases(rng: random.Random, length: int) -> str:
    return "".join(rng.choices("ACGT", k=length))


def reverse_complement(sequence: str) -> str:
    return sequence.translate(_COMPLEMENT)[::-1]


def windows(sequence: str, width: int) -> list[str]:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def is_clear(word: str) -> bool:
    return set(word) <= set("ACGT")


def packed(word: str) -> int:
    return int(word.translate(_DIGITS), 4)


def run_length_encode(sequence: str, k: int) -> list[str]:
    unambiguous_kmers = filter(is_clear, windows(sequence.translate(_UPPER), k))
    return [min(kmer, reverse_complement(kmer)) for kmer in unambiguous_kmers]


def minimizers(
    sequence: str, k: int, width: int, mask: int, toggle: int
) -> list[int | None]:
    return [
        (
            min(packed(lmer) & mask ^ toggle for lmer in run_length_encode(kmer, width))
            if is_clear(kmer)
            else None
        )
        for kmer in windows(sequence.translate(_UPPER), k)
    ]


def runs(values: list) -> list[tuple]:
    return [(value, len(list(group))) for value, group in itertools.groupby(values)]


def connected_components(edges: list[tuple]) -> dict:
    """Map each node in the edge list to the smallest node in its connected component."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def best_local_score(
    read: str, subject: str, match: int, mismatch: int, gap: int
) -> int:
    """Compute the Smith-Waterman score over the full matrix."""
    best_score, prev_row = 0, [0] * (len(subject) + 1)
    for base in read:
        row = [0]
        for j, subject_base in enumerate(subject):
            pair_score = match if base == subject_base and is_clear(base) else mismatch
            row.append(
                max(0, prev_row[j] + pair_score, prev_row[j + 1] + gap, row[j] + gap)
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score
