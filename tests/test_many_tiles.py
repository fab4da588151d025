"""Masking and classifying short tiles in batches must match processing each tile individually."""

import random

import numpy as np
import pyarrow as pa

from cladewise.functions.kernels import UPPER_CASE_CODES
from cladewise.operators import masking, validation
from tests.brute_force import random_bases


def test_batched_masking_matches_per_tile_and_scores_only_candidate_regions(
    monkeypatch,
):
    rng = random.Random(1)
    original_mask = masking._in_simple_stretch
    scored_lengths = []
    tiles = ["", "AAAA", "AAAA", "A" * 7, "", "ACACACACACACNACACAC"]
    for _ in range(100):
        repeat = random_bases(rng, rng.randint(1, 5)) * rng.randint(0, 12)
        tiles += [repeat + random_bases(rng, 450), random_bases(rng, 50) + repeat]
    monkeypatch.setattr(
        masking,
        "_in_simple_stretch",
        lambda codes: scored_lengths.append(len(codes)) or original_mask(codes),
    )
    for tile, (_, is_masked) in zip(
        tiles, masking._iter_repeat_masks(pa.array(tiles)), strict=True
    ):
        assert np.array_equal(
            is_masked,
            original_mask(UPPER_CASE_CODES[np.frombuffer(tile.encode(), np.uint8)]),
        )
    assert len(scored_lengths) == 1 and 0 < scored_lengths[0] < sum(map(len, tiles)) / 2


def test_windows_do_not_cross_tile_boundaries():
    rng = random.Random(2)
    intervals = [(-1, -1), (0, 7), (1, 4), (2, 3), (5, 6)]

    def make_random_run() -> dict:
        return dict(
            zip(
                "abcdef",
                (0, rng.randint(1, 9), *rng.choice(intervals), *rng.choice(intervals)),
            )
        )

    tiles = pa.array(
        [[make_random_run() for _ in range(rng.randint(1, 12))] for _ in range(100)]
    )
    batched_calls = validation._classify_tiles(tiles, 21, 2).to_pylist()
    for i, (runs, calls) in enumerate(
        zip(tiles.to_pylist(), batched_calls, strict=True)
    ):
        assert [calls] == validation._classify_tiles(
            tiles[i : i + 1], 21, 2
        ).to_pylist()
        n_kmers = sum(run["b"] for run in runs)
        assert sum(call["n_windows"] for call in calls) == max(n_kmers - 20, 0)
