"""Column expressions for DNA sequences: case, strands, k-mers and spaced minimizers."""

import itertools
import string
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    expr,
    get,
    least,
    lit,
    reverse,
    right,
    shiftright,
    split,
    translate,
    when,
)

from cladewise.errors import require
from cladewise.functions import kernels
from cladewise.functions.text import ColumnOrName, as_column

# XOR mask applied to each minimizer candidate, so that poly-A runs do not always sort first.
MINIMIZER_TOGGLE = 0xE37E28C4271B5A2D

_BASES_PER_DECODE_CHUNK = 5


@dataclass(frozen=True)
class MinimizerScheme:
    """Parameters for reducing k-mers to minimizers. A library and its reads must use the same ones.

    ``spaces`` bases of a minimizer are masked out, every second one from its end, so that a
    damaged read can still match its index entry.
    """

    k: int = 30
    length: int = 21
    spaces: int = 5

    def __post_init__(self):
        require(
            1 <= self.length <= min(self.k, kernels.MAX_PACKED_BASES),
            f"the minimizer length must be from 1 to k, and at most {kernels.MAX_PACKED_BASES}",
        )
        require(
            0 <= 2 * self.spaces <= self.length,
            "the spaces must be from 0 to half of the minimizer length",
        )

    @property
    def mask(self) -> int:
        return int("11" * (self.length - 2 * self.spaces) + "0011" * self.spaces, 2)

    @property
    def toggle(self) -> int:
        return MINIMIZER_TOGGLE % 4**self.length

    @property
    def density(self) -> float:
        """The expected fraction of k-mers in a random sequence that start a minimizer run."""
        return 2 / (self.k - self.length + 2)


def upper_ascii(sequence: ColumnOrName) -> Column:
    """Convert only ASCII letters to upper case, so that the string length never changes."""
    sequence = as_column(sequence)
    uppercased = translate(sequence, string.ascii_lowercase, string.ascii_uppercase)
    return when(sequence.rlike("[a-z]"), uppercased).otherwise(sequence)


def reverse_complement(sequence: ColumnOrName) -> Column:
    """Return the reverse complement, preserving case. Only A, C, G and T are complemented."""
    return reverse(translate(sequence, "ACGTacgt", "TGCAtgca"))


def canonical(sequence: ColumnOrName) -> Column:
    """Return the lexicographic minimum of an upper-case sequence and its reverse complement."""
    return least(as_column(sequence), reverse_complement(sequence))


def _apply_kernel_udf(
    kernel, return_type: str, sequence: ColumnOrName, *kernel_args
) -> Column:
    def apply(sequences: pa.Array) -> pa.Array:
        return kernels.apply_in_slices(kernel, sequences, *kernel_args)

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, return_type)(sequence)


def minimizer_runs(sequence: ColumnOrName, scheme: MinimizerScheme) -> Column:
    """Return the runs of consecutive k-mers that share a minimizer, in sequence order.

    ``first_kmer`` is 0-based. ``minimizer`` is null where the k-mers contain an ambiguous base.
    """
    return _apply_kernel_udf(
        kernels.minimizer_runs,
        "array<struct<minimizer: bigint, first_kmer: int, n_kmers: int>>",
        sequence,
        scheme.k,
        scheme.length,
        scheme.mask,
        scheme.toggle,
    )


def kmer_codes(sequence: ColumnOrName, k: int) -> Column:
    """Encode the unambiguous canonical k-mers as integers, far cheaper to shuffle than strings.

    Up to k = 31 the encoding is lossless and preserves sort order; longer k-mers are hashed.
    """
    max_k = 2 * kernels.MAX_PACKED_BASES
    require(1 <= k <= max_k, f"k must be from 1 to {max_k}")
    return _apply_kernel_udf(kernels.canonical_kmers, "array<bigint>", sequence, k)


def reverse_complement_code(col_name: str, k: int) -> Column:
    """Return the reverse complement of the packed k-mer in the named column."""
    base_exprs = (
        f"shiftleft(shiftright(~{col_name}, {2 * i}) & 3, {2 * (k - 1 - i)})"
        for i in range(k)
    )
    return expr(" | ".join(base_exprs))


def decode_kmer(code: ColumnOrName, k: int) -> Column:
    """Decode a lossless k-mer code from :func:`kmer_codes` into its bases."""
    require(
        k <= kernels.MAX_PACKED_BASES, f"k must be at most {kernels.MAX_PACKED_BASES}"
    )
    words = [
        "".join(bases)
        for bases in itertools.product("ACGT", repeat=_BASES_PER_DECODE_CHUNK)
    ]
    lookup_table = split(lit(" ".join(words)), " ")
    chunks = [
        get(
            lookup_table,
            shiftright(code, 2 * offset).bitwiseAND(len(words) - 1).cast("int"),
        )
        for offset in reversed(range(0, k, _BASES_PER_DECODE_CHUNK))
    ]
    decoded = concat(*chunks)
    return right(decoded, lit(k)) if k % _BASES_PER_DECODE_CHUNK else decoded


def seed_words(
    sequence: ColumnOrName,
    width: int,
    stride: int = 1,
    upper_case_only: bool = False,
    with_flanks: bool = False,
) -> Column:
    """Return canonical words for seeding alignments, with their 0-based position and strand.

    The width must be odd so that no word is its own reverse complement and the strand is always
    well defined. ``with_flanks`` adds two fields: ``flanks`` packs the bases around the canonical
    word and is strand-independent; ``is_inner`` is true if both adjacent bases exist and are
    unambiguous.
    """
    require(
        width % 2 == 1 and 0 < width <= kernels.MAX_PACKED_BASES,
        f"seed words need an odd width of at most {kernels.MAX_PACKED_BASES}",
    )
    flank_fields = ", flanks: bigint, is_inner: boolean" if with_flanks else ""
    return _apply_kernel_udf(
        kernels.seed_words,
        f"array<struct<word: bigint, position: int, is_forward: boolean{flank_fields}>>",
        sequence,
        width,
        stride,
        upper_case_only,
        with_flanks,
    )
