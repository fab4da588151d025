"""Compare masking with a brute-force substring search on synthetic, repeat-rich sequences."""

import random
from collections import Counter
from fractions import Fraction
from functools import cache

from cladewise.operators.masking import mask_simple_repeats
from tests.brute_force import random_bases, reverse_complement, windows
from tests.comparison import rows_of


def score(stretch: str) -> Fraction:
    n_pairs = sum(n * (n - 1) // 2 for n in Counter(windows(stretch, 3)).values())
    return Fraction(n_pairs, len(stretch) - 3)


@cache
def best_within(stretch: str) -> Fraction:
    substring_scores = (
        [best_within(stretch[1:]), best_within(stretch[:-1])]
        if len(stretch) > 4
        else []
    )
    return max([score(stretch), *substring_scores])


def masked(seq: str) -> tuple[str, int]:
    masked_positions = set()
    for length in range(4, 65):
        for start, window in enumerate(windows(seq, length)):
            if set(window) <= set("ACGT") and 2 < best_within(window) == score(window):
                masked_positions.update(range(start, start + length))
    return "".join(
        "N" if i in masked_positions else base for i, base in enumerate(seq)
    ), len(masked_positions)


def test_tiled_masking_masks_exactly_the_low_complexity_regions(spark):
    rng = random.Random(8)
    repeat_units = ["A", "CA", "GAT", "ACGTT", "N", "é"]
    sequences = ["", "AC", "A" * 6, "A" * 7, "AAANAAAA", "T" * 300]
    for _ in range(4):
        parts = (
            random_bases(rng, 15) + rng.choice(repeat_units) * rng.randint(1, 14)
            for _ in range(9)
        )
        sequences.append("".join(parts))
    sequences.append(reverse_complement(sequences[-1]))
    contigs = spark.createDataFrame(
        [(n, seq, len(seq)) for n, seq in enumerate(sequences)],
        "contig_id long, seq string, length long",
    )
    actual = mask_simple_repeats(contigs, tile_bases=50)
    expected = [(n, *masked(seq)) for n, seq in enumerate(sequences)]
    assert expected[2:4] == [(2, "AAAAAA", 0), (3, "NNNNNNN", 7)]
    assert rows_of(actual, "contig_id", "masked_seq", "masked_bases") == expected
