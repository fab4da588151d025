"""The minimizer index: an exact mapping from minimizer to lowest common ancestor (LCA) taxid."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from cladewise.errors import require
from cladewise.functions.kernels import sliding_reduce
from cladewise.functions.lineages import lowest_common_ancestor
from cladewise.functions.sequences import MinimizerScheme, minimizer_runs
from cladewise.operators.genomes import split_into_tiles
from cladewise.operators.membership import BloomFilter
from cladewise.operators.skew import (
    PROBE_SAMPLE_FRACTION,
    get_broadcast_limit,
    bucketed_lookup,
    fits_broadcast,
    lookup,
    matrix_cells,
    with_group_row_number,
)
from cladewise.operators.taxonomy import select_lineages, with_lowest_common_ancestor
from cladewise.storage import materialize
from cladewise.vocabulary import UNCLASSIFIED_TAXID

GENOMES_PER_MASK = 64


@dataclass(frozen=True)
class Library:
    """Classification inputs: a stored index, its stored ancestor subtree and its minimizer scheme."""

    index: DataFrame
    taxonomy: DataFrame
    scheme: MinimizerScheme
    stored_prefilter: BloomFilter | None = None

    @cached_property
    def is_large(self) -> bool:
        """Whether the index exceeds the broadcast limit."""
        return not fits_broadcast(self.index)

    @cached_property
    def prefilter(self) -> BloomFilter | None:
        """The stored Bloom filter or, for a large index, one sharded to fit the broadcast limit."""
        if self.stored_prefilter or not self.is_large:
            return self.stored_prefilter
        broadcast_limit = get_broadcast_limit(self.index.sparkSession)
        return BloomFilter.of(self.index, "minimizer", broadcast_limit, in_shards=True)


def genome_minimizers(
    contigs: DataFrame, scheme: MinimizerScheme, *keep_cols: str
) -> DataFrame:
    """Return ``minimizer`` and ``n_kmers`` for each unambiguous run, counting each k-mer once."""
    tiles = split_into_tiles(contigs, scheme.k - 1, *keep_cols)
    runs = tiles.select(*keep_cols, inline(minimizer_runs("tile", scheme)))
    return runs.filter(col("minimizer").isNotNull()).drop("first_kmer")


def build_index(
    contigs: DataFrame, taxonomy: DataFrame, scheme: MinimizerScheme
) -> DataFrame:
    """Map each minimizer to the lowest common ancestor of the contigs that contain it.

    ``taxonomy`` is the stored output of
    :func:`~cladewise.operators.taxonomy.build_ancestor_subtree`. Each task shuffles only two
    integers per minimizer, regardless of how many genomes or repeats contain it.
    """
    contigs_with_preorder = lookup(
        contigs, taxonomy.select("taxid", "enter"), ["taxid"]
    )
    preorder_ranges = (
        genome_minimizers(contigs_with_preorder, scheme, "enter")
        .groupBy("minimizer")
        .agg(F.min("enter").alias("first"), F.max("enter").alias("last"))
    )
    return with_lowest_common_ancestor(preorder_ranges, taxonomy)


def index_changes(
    stored_index: DataFrame, added_index: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Compute the inserts and updates that merge the index of added genomes into a stored index."""
    joined = (
        added_index.withColumnRenamed("taxid", "added_taxid")
        .join(
            stored_index.withColumnRenamed("taxid", "old_taxid").hint("merge"),
            "minimizer",
            "left",
        )
        .withColumn("other_taxid", coalesce("old_taxid", "added_taxid"))
    )
    for side in ("added", "other"):
        lineages = select_lineages(taxonomy, f"{side}_taxid", f"{side}_lineage")
        joined = lookup(joined, lineages, [f"{side}_taxid"])
    return joined.select(
        "minimizer",
        when(col("old_taxid").isNull(), "insert").otherwise("update").alias("action"),
        "old_taxid",
        lowest_common_ancestor("added_lineage", "other_lineage").alias("new_taxid"),
    ).filter(~col("new_taxid").eqNullSafe(col("old_taxid")))


def apply_changes(stored_index: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the index. Only the changes are shuffled; each task merges one bucket."""
    merged = stored_index.hint("merge").join(changes, "minimizer", "full")
    return merged.select("minimizer", coalesce("new_taxid", "taxid").alias("taxid"))


def read_distribution(contigs: DataFrame, library: Library, read_len: int) -> DataFrame:
    """Count each library genome's windows of ``read_len`` bases by the taxon they classify to.

    The contigs must be in the library. All hits in a window then lie on its genome's own lineage,
    so the window is assigned to its deepest hit. Each tile is therefore looked up only once, and a
    sliding maximum over hit depths replaces classifying every window separately.
    """
    require(
        read_len >= library.scheme.k,
        f"the read length must be at least {library.scheme.k}",
    )
    tile_keys = ["genome_taxid", "genome", "contig_id", "offset"]
    library_contigs = contigs.join(library.taxonomy, "taxid", "left_semi")
    tiles = split_into_tiles(
        library_contigs.withColumnRenamed("taxid", "genome_taxid"),
        read_len - 1,
        *tile_keys[:2],
    )
    runs, sampled_runs = (
        df.select(*tile_keys, inline(minimizer_runs("tile", library.scheme)))
        for df in (tiles, tiles.sample(PROBE_SAMPLE_FRACTION, seed=0))
    )
    hits = bucketed_lookup(runs, library.index, "minimizer", "left", sampled_runs)
    hits = lookup(hits, library.taxonomy.select("taxid", "depth"), ["taxid"], "left")

    # Level 0 means no hit; level n is the n-th node of the genome's lineage.
    run = struct(
        "first_kmer", "n_kmers", coalesce(col("depth") + 1, lit(0)).alias("level")
    )
    count_windows = _make_window_counter(read_len - library.scheme.k + 1)
    window_counts = posexplode(count_windows("runs.level", "runs.n_kmers")).alias(
        "level", "windows"
    )
    level_counts = (
        hits.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(sort_array(collect_list(run)).alias("runs"))
        .select("genome_taxid", window_counts)
        .filter(col("windows") > 0)
        .groupBy("genome_taxid", "level")
        .agg(F.sum("windows").alias("n_mapped"))
        .join(
            select_lineages(library.taxonomy, "genome_taxid", "lineage"), "genome_taxid"
        )
    )
    mapped_taxid = coalesce(get("lineage", col("level") - 1), lit(UNCLASSIFIED_TAXID))
    return level_counts.select(
        lit(read_len).alias("read_len"),
        "genome_taxid",
        mapped_taxid.alias("mapped_taxid"),
        "n_mapped",
        F.sum("n_mapped").over(Window.partitionBy("genome_taxid")).alias("n_total"),
    )


def _make_window_counter(kmers_per_window: int):
    @arrow_udf("array<bigint>")
    def count_windows_per_level(levels: pa.Array, run_lengths: pa.Array) -> pa.Array:
        kmer_levels = (
            np.repeat(tile_levels.values.to_numpy(), tile_run_lengths.values.to_numpy())
            for tile_levels, tile_run_lengths in zip(levels, run_lengths)
        )
        counts = [
            np.bincount(sliding_reduce(np.maximum, values, kmers_per_window))
            for values in kmer_levels
        ]
        return pa.array(counts, pa.list_(pa.int64()))

    return count_windows_per_level


def genome_resolution(contigs: DataFrame, library: Library) -> DataFrame:
    """Measure how much of each library genome is assigned to its own taxon and to each ancestor."""
    depths = library.taxonomy.select("taxid", col("depth").alias("own_depth"))
    contigs_with_depth = lookup(contigs, depths, ["taxid"])
    minimizers = (
        genome_minimizers(contigs_with_depth, library.scheme, "genome", "own_depth")
        .groupBy("genome", "own_depth", "minimizer")
        .agg(F.sum("n_kmers").alias("n_kmers"))
    )
    total_kmers = F.sum("n_kmers").over(Window.partitionBy("genome"))
    return (
        bucketed_lookup(minimizers, library.index, "minimizer")
        .groupBy("genome", "own_depth", "taxid")
        .agg(count("*").alias("n_minimizers"), F.sum("n_kmers").alias("n_kmers"))
        .join(library.taxonomy, "taxid")
        .select(
            "genome",
            "taxid",
            "taxon_rank",
            (col("own_depth") - col("depth")).alias("steps_up"),
            "n_minimizers",
            "n_kmers",
            (col("n_kmers") / total_kmers).alias("kmer_fraction"),
        )
    )


def genome_similarity(contigs: DataFrame, scheme: MinimizerScheme) -> DataFrame:
    """Compute shared minimizer counts and Jaccard indexes for each genome pair (upper triangle).

    To avoid a self-join on minimizers, the genomes containing each minimizer are encoded as one
    bitmask per block of genomes. Counts are aggregated by pairs of blocks, and the bitmasks are
    then exploded one side at a time.
    """
    genome_names = contigs.select("genome", lit(0).alias("all")).distinct()
    genome_ids = materialize(
        with_group_row_number(genome_names, ["all"], ["genome"], "number").drop("all")
    )
    block = expr(f"number DIV {GENOMES_PER_MASK} * {GENOMES_PER_MASK} AS block")
    bitmask = expr(f"bit_or(shiftleft(1L, int(number % {GENOMES_PER_MASK}))) AS mask")

    def explode_bitmask(side: str) -> Column:
        set_bits = f"filter(sequence(0, {GENOMES_PER_MASK - 1}), bit -> getbit({side}.mask, bit) = 1)"
        return expr(f"explode(transform({set_bits}, bit -> {side}.block + bit))")

    def sum_pair_counts(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a", "b").agg(F.sum("count").alias("count"))

    block_pair_counts = sum_pair_counts(
        genome_minimizers(contigs.join(genome_ids, "genome"), scheme, "number")
        .groupBy("minimizer", block)
        .agg(bitmask)
        .groupBy("minimizer")
        .agg(sort_array(collect_list(struct("block", "mask"))).alias("holders"))
        .groupBy("holders")
        .count()
        .select("*", posexplode("holders").alias("place", "a"))
        .withColumn("b", expr("explode(slice(holders, place + 1, size(holders)))"))
    )
    left_exploded = sum_pair_counts(
        block_pair_counts.withColumn("a", explode_bitmask("a"))
    )
    shared_counts = materialize(
        sum_pair_counts(
            left_exploded.withColumn("b", explode_bitmask("b")).filter("a <= b")
        )
    )
    set_sizes = materialize(
        shared_counts.filter("a = b")
        .join(genome_ids.toDF("genome", "a"), "a")
        .drop("b")
    )
    sides = (set_sizes.select(struct("*").alias(side)) for side in ("one", "other"))
    genome_pairs = matrix_cells(*sides, upper=col("one") < col("other"))
    return (
        genome_pairs.select(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
        .select("low.*", "high.*")
        .toDF("a", "n_a", "genome_a", "b", "n_b", "genome_b")
        .join(shared_counts, ["a", "b"], "left")
        .select(
            "genome_a", "genome_b", "n_a", "n_b", zeroifnull("count").alias("n_shared")
        )
        .withColumn("jaccard", expr("n_shared / (n_a + n_b - n_shared)"))
    )
