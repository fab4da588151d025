"""Property-based tests comparing the NumPy kernels with brute-force implementations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cladewise.errors import InputError
from cladewise.functions import kernels
from cladewise.functions.batches import splitmix64, group_sorted_batches
from cladewise.functions.sequences import MinimizerScheme
from tests import brute_force

sequence_fragments = (
    st.text("ACGT", max_size=70)
    | st.text("ACGTacgtN-é𝔸", max_size=4)
    | st.just("G" * 35)
)
batches = st.lists(
    st.none() | st.lists(sequence_fragments, max_size=5).map("".join), max_size=6
)
schemes = st.sampled_from(
    [
        MinimizerScheme(),
        MinimizerScheme(25),
        MinimizerScheme(35, 31, 7),
        MinimizerScheme(4, 4, 0),
    ]
)
fast_settings = settings(deadline=None, database=None, derandomize=True)


def apply(kernel, sequences, *parameters) -> list:
    offset_array = pa.array(["ACGT", *sequences], pa.string())[1:]
    return kernels.apply_in_slices(kernel, offset_array, *parameters).to_pylist()


def test_default_scheme_has_expected_mask_and_toggle():
    assert (MinimizerScheme().mask, MinimizerScheme().toggle) == (
        4398045672243,
        842469693997,
    )


@pytest.mark.parametrize(
    "values", [(20, 21, 5), (40, 32, 5), (30, 21, 11), (30, 21, -1)]
)
def test_rejects_invalid_schemes(values):
    with pytest.raises(InputError):
        MinimizerScheme(*values)


@fast_settings
@given(batches, schemes)
def test_minimizer_runs_match_brute_force(sequences, scheme):
    parameters = (scheme.k, scheme.length, scheme.mask, scheme.toggle)
    for sequence, runs in zip(
        sequences, apply(kernels.minimizer_runs, sequences, *parameters)
    ):
        expected = brute_force.runs(brute_force.minimizers(sequence or "", *parameters))
        assert [(run["minimizer"], run["n_kmers"]) for run in runs] == expected
        assert [run["first_kmer"] for run in runs] == [
            sum(n for _, n in expected[:run_index])
            for run_index in range(len(expected))
        ]


@fast_settings
@given(batches, st.sampled_from([1, 4, 16, 17, 30, 31]))
def test_short_kmers_are_encoded_exactly(sequences, k):
    assert apply(kernels.canonical_kmers, sequences, k) == [
        list(map(brute_force.packed, brute_force.run_length_encode(sequence or "", k)))
        for sequence in sequences
    ]


@fast_settings
@given(
    st.lists(sequence_fragments, max_size=6).map("".join), st.sampled_from([32, 35, 62])
)
def test_long_kmer_fingerprints_are_strand_independent(sequence, k):
    strands = [sequence, brute_force.reverse_complement(sequence)]
    forward, reverse = apply(kernels.canonical_kmers, strands, k)
    kmers = brute_force.run_length_encode(sequence, k)
    assert forward == reverse[::-1]
    assert (
        len(set(zip(forward, kmers, strict=True)))
        == len(set(kmers))
        == len(set(forward))
    )


@fast_settings
@given(batches, st.integers(1, 4))
def test_seeds_skip_soft_masked_bases_when_enabled(sequences, stride):
    for sequence, seeds in zip(
        sequences, apply(kernels.seed_words, sequences, 5, stride, True)
    ):
        kmers = list(enumerate(brute_force.windows(sequence or "", 5)))[::stride]
        assert [(seed["position"], seed["is_forward"]) for seed in seeds] == [
            (position, kmer < brute_force.reverse_complement(kmer))
            for position, kmer in kmers
            if brute_force.is_clear(kmer)
        ]


def test_slicing_does_not_change_the_result():
    sequences = ["ACGTTGCAAC" * length for length in (3, 9000, 0, 7000, 1)]
    expected = kernels.canonical_kmers(pa.array(sequences), 30).to_pylist()
    assert apply(kernels.canonical_kmers, sequences, 30) == expected


def test_sorted_groups_span_batch_boundaries():
    record_batches = (
        pa.record_batch({"key": keys}) for keys in (["a", "a", "b"], ["b"], ["b", "c"])
    )
    sizes = [
        (key, list(map(len, group)))
        for key, group in group_sorted_batches(record_batches, "key")
    ]
    assert sizes == [("a", [2]), ("b", [1, 1, 1]), ("c", [1])]


def test_splitmix64_distributes_consecutive_integers_uniformly():
    counts = np.bincount((splitmix64(np.arange(16_000)) >> 60).astype(int))
    assert len(counts) == 16 and counts.min() > 850
