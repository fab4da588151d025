"""Patience diff alignment of two word sequences."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return ascending index pairs at which ``text`` and ``template`` have the same word.

    Words that occur exactly once in both are anchors, and their longest increasing subsequence is
    kept. The gaps between anchors, within which more words are unique, are aligned the same way.
    In a gap with no anchors, the common prefix and suffix are matched.
    """
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        before, after = gaps.pop()
        text_range, template_range = (
            range(before[side] + 1, after[side]) for side in (0, 1)
        )
        if not text_range or not template_range:
            continue
        anchors = _unique_word_positions(template, template_range)
        matches = longest_increasing_subsequence(
            [
                (pos, anchors[w])
                for w, pos in _unique_word_positions(text, text_range).items()
                if w in anchors
            ]
        )
        if not matches:
            endpoints = [
                (text_range[0], template_range[0]),
                (text_range[-1], template_range[-1]),
            ]
            # Before the first anchor, only the end of the gap is adjacent to aligned words.
            endpoints = endpoints[::-1] if before == (-1, -1) else endpoints
            matches = [(i, j) for i, j in endpoints if text[i] == template[j]][:1]
        if matches:
            pairs += matches
            gaps += pairwise([before, *matches, after])
    return sorted(pairs)


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]
