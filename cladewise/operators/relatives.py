"""Similarity join that finds near-duplicate samples without comparing all pairs.

Samples with identical sketches are deduplicated first, and the rest are bucketed by band with
locality-sensitive hashing (LSH). Unrelated samples with common content, such as host DNA, can
skew some buckets. These are split recursively on additional bins for as long as that saves
comparisons, as in the set similarity join of Christiani, Pagh and Sivertsen (ICDE 2018).
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    bit_xor,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    reverse,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cladewise.functions.batches import splitmix64
from cladewise.operators.sketches import SIMILARITY_SKETCH_SIZE
from cladewise.operators.skew import lookup, matrix_cells, tiled_join
from cladewise.storage import materialize, materialize_with_metrics

# Two samples are compared if they match on all BINS_PER_BAND bins of at least one band.
NUM_BINS = 1024
NUM_BANDS = 400
BINS_PER_BAND = 6
# A bucket over MAX_BUCKET_SIZE may be split into sub-bands that each add BINS_PER_SUB_BAND bins.
# A pair with Jaccard index 0.6 shares two sub-bands on average, so recall holds up at any depth.
MAX_BUCKET_SIZE = 256
NUM_SUB_BANDS = 16
BINS_PER_SUB_BAND = 4
# Prune pairs whose Hamming distance is more than this many standard deviations above expected.
BIT_TOLERANCE = 4


def find_related_samples(sketches: DataFrame, min_jaccard: float = 0.5) -> DataFrame:
    """Return sample pairs whose minimizer sets have an estimated ``jaccard`` >= ``min_jaccard``."""
    digest = struct(xxhash64("hashes"), xxhash64(reverse("hashes")))
    digests = materialize(sketches.select("sample_id", digest.alias("digest")))
    canonical_ids, metrics = materialize_with_metrics(
        digests.groupBy("digest").agg(
            F.min("sample_id").alias("first"), count("*").alias("n")
        ),
        most_twins=F.max("n"),
    )
    if (metrics["most_twins"] or 1) == 1:
        return _estimate_pair_similarity(sketches, min_jaccard)

    deduplicated = sketches.join(
        canonical_ids.selectExpr("first AS sample_id"), "sample_id", "left_semi"
    )
    id_mapping = materialize(
        lookup(digests, canonical_ids, ["digest"]).select("first", "sample_id")
    )
    similar_pairs = materialize(
        _estimate_pair_similarity(materialize(deduplicated), min_jaccard)
    )
    for side in "ab":
        similar_pairs = tiled_join(
            similar_pairs, id_mapping.toDF(f"sample_{side}", side), [f"sample_{side}"]
        )
    sides = (id_mapping.toDF("first", side) for side in "ab")
    duplicate_pairs = matrix_cells(*sides, ["first"], upper=col("a") < col("b"))
    pairs = similar_pairs.select("a", "b", "jaccard").union(
        duplicate_pairs.select("a", "b", lit(1.0))
    )
    return pairs.select(*_ordered_pair_columns("a", "b"), "jaccard")


def _estimate_pair_similarity(sketches: DataFrame, min_jaccard: float) -> DataFrame:
    k = SIMILARITY_SKETCH_SIZE // 4
    bottom_k = sketches.select("sample_id", F.slice("hashes", 1, k))
    union_bottom_k = F.slice(sort_array(array_union("least_a", "least_b")), 1, k)
    intersection = array_intersect(array_intersect("of_union", "least_a"), "least_b")
    return (
        candidate_pairs(sketches, min_jaccard)
        .join(bottom_k.toDF("sample_a", "least_a"), "sample_a")
        .join(bottom_k.toDF("sample_b", "least_b"), "sample_b")
        .withColumn("of_union", union_bottom_k)
        .withColumn("jaccard", array_size(intersection) / array_size("of_union"))
        .filter(col("jaccard") >= min_jaccard)
        .select("sample_a", "sample_b", "jaccard")
    )


def candidate_pairs(
    sketches: DataFrame, min_jaccard: float, crowd: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return the distinct LSH candidate pairs, with ``sample_a`` < ``sample_b``.

    A pair with a true Jaccard index of 0.6 shares no band with a probability of about 1e-6. Within
    a bucket's tiles, samples are compared on one bit per bin, so only close pairs are shuffled.
    """
    minhashes = signatures(sketches)
    members = assign_lsh_buckets(minhashes, crowd).join(
        minhashes.select("sample_id", "bits"), "sample_id"
    )
    members = materialize(members.select("band", "sample_id", "bits"))
    # Bins with different hashes still have the same bit half of the time.
    p_mismatch = (1 - min_jaccard) / 2
    max_hamming = NUM_BINS * p_mismatch + BIT_TOLERANCE * math.sqrt(
        NUM_BINS * p_mismatch * (1 - p_mismatch)
    )
    hamming = sum(
        expr(f"bit_count(bits_a[{n}] ^ bits_b[{n}])") for n in range(NUM_BINS // 64)
    )
    sides = (members.toDF("band", side, f"bits_{side}") for side in "ab")
    pairs = matrix_cells(*sides, ["band"], upper=col("a") < col("b"))
    return (
        pairs.filter(hamming <= max_hamming)
        .select(*_ordered_pair_columns("a", "b"))
        .distinct()
    )


def assign_lsh_buckets(minhashes: DataFrame, crowd: int = MAX_BUCKET_SIZE) -> DataFrame:
    """Assign samples to LSH buckets for comparison, one row per ``band`` key and ``sample_id``.

    A bucket with more than ``crowd`` samples is split into sub-bands if that at least halves its
    pair count. A bucket that stays large has samples so similar that many of its pairs are matches.
    """
    members = minhashes.select(explode("bands").alias("band"), "sample_id")
    bin_bytes = minhashes.select("sample_id", "marks")
    n_pairs = "size * (size - 1) / 2"
    finalized = []
    while True:
        buckets, metrics = materialize_with_metrics(
            _deduplicate_buckets(members), most=F.max("size")
        )
        if (metrics["most"] or 0) <= crowd:
            return reduce(
                DataFrame.union, finalized, members.join(buckets, "band", "left_semi")
            )
        oversized = buckets.filter(col("size") > crowd).selectExpr(
            "band", f"{n_pairs} AS before"
        )
        sub_bands = materialize(
            members.join(oversized, "band", "left_semi")
            .join(bin_bytes, "sample_id")
            .withColumn("branch", explode(sequence(lit(1), lit(NUM_SUB_BANDS))))
            .select("band", _sub_band_key().alias("branch"), "sample_id")
        )
        sub_band_sizes = sub_bands.groupBy("band", "branch").agg(
            count("*").alias("size")
        )
        pair_counts = sub_band_sizes.groupBy("band").agg(
            expr(f"sum({n_pairs}) AS after")
        )
        to_split = materialize(
            oversized.join(pair_counts, "band")
            .filter("2 * after <= before")
            .select("band")
        )
        finalized.append(
            members.join(
                buckets.join(to_split, "band", "left_anti"), "band", "left_semi"
            )
        )
        members = sub_bands.join(to_split, "band").selectExpr(
            "branch AS band", "sample_id"
        )


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Return the ``band`` and ``size`` of multi-sample buckets, deduplicated by membership."""
    return (
        members.groupBy("band")
        .agg(count("*").alias("size"), bit_xor(xxhash64("sample_id")).alias("members"))
        .filter(col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("band").alias("band"))
    )


def _sub_band_key() -> Column:
    """Hash the band key, the sub-band index and a sample's bytes in the bins those two select."""
    bin_exprs = (
        f"int(pmod(xxhash64(band, branch, {n}), {NUM_BINS}))"
        for n in range(BINS_PER_SUB_BAND)
    )
    return xxhash64(
        "band", "branch", *(expr(f"substr(marks, {n} + 1, 1)") for n in bin_exprs)
    )


def _ordered_pair_columns(column: str, other: str) -> list[Column]:
    return [
        least(column, other).alias("sample_a"),
        greatest(column, other).alias("sample_b"),
    ]


def signatures(sketches: DataFrame) -> DataFrame:
    """Compute and materialize each sample's one-permutation MinHash (the minimum hash per bin).

    It is stored as LSH keys in ``bands``, one byte per bin in ``marks``, and packed ``bits``. Empty
    bins are densified from the first non-empty bin in a per-bin order that all samples share.
    """

    @arrow_udf("bands array<bigint>, marks binary, bits array<bigint>")
    def compute_signature(sorted_hashes: pa.Array) -> pa.Array:
        random_values = splitmix64(
            np.arange(NUM_BINS * NUM_BINS + NUM_BANDS * BINS_PER_BAND)
        )
        fill_priority = random_values[: NUM_BINS * NUM_BINS].reshape(NUM_BINS, NUM_BINS)
        band_bins = (
            random_values[NUM_BINS * NUM_BINS :].reshape(BINS_PER_BAND, NUM_BANDS)
            % NUM_BINS
        )
        results = []
        for hashes in (
            sketch.values.to_numpy().view(np.uint64) for sketch in sorted_hashes
        ):
            filled_bins, first_idx = np.unique(hashes % NUM_BINS, return_index=True)
            empty_bins = np.setdiff1d(np.arange(NUM_BINS), filled_bins)
            minhash = np.zeros(NUM_BINS, np.uint64)
            minhash[filled_bins] = hashes[first_idx]
            minhash[empty_bins] = hashes[
                first_idx[fill_priority[np.ix_(empty_bins, filled_bins)].argmin(axis=1)]
            ]
            band_keys = np.arange(NUM_BANDS, dtype=np.uint64)
            for bins in band_bins:
                band_keys = splitmix64(band_keys ^ minhash[bins])
            bin_bytes = splitmix64(minhash ^ random_values[:NUM_BINS]).astype(np.uint8)
            bits = np.packbits(bin_bytes & 1)
            results.append(
                (band_keys.view(np.int64), bin_bytes.tobytes(), bits.view(np.int64))
            )
        int64_list = pa.list_(pa.int64())
        return pa.array(
            results,
            pa.struct({"bands": int64_list, "marks": pa.binary(), "bits": int64_list}),
        )

    minhashes = sketches.select("sample_id", compute_signature("hashes").alias("own"))
    return materialize(minhashes.select("sample_id", "own.*"))
