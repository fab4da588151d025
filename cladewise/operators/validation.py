"""Leave-one-out validation: classify a taxon's reads as if the library did not contain it.

No reduced index is built. An index entry is the lowest common ancestor (LCA) of the first and last
taxa containing the minimizer in depth-first search (DFS) order. Holding out a taxon changes the
entry only if it is one of those two, in which case the adjacent taxon replaces it. Four boundary
taxa per minimizer are therefore enough to derive every reduced index.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from cladewise.errors import require
from cladewise.functions.batches import slice_by_size
from cladewise.functions.kernels import sliding_reduce, window_starts
from cladewise.functions.sequences import minimizer_runs
from cladewise.operators.classify import CallRules
from cladewise.operators.genomes import split_into_tiles
from cladewise.operators.index import Library, genome_minimizers
from cladewise.operators.skew import PROBE_SAMPLE_FRACTION, lookup
from cladewise.operators.taxonomy import select_lineages, with_lowest_common_ancestor
from cladewise.session import task_count
from cladewise.storage import materialize
from cladewise.vocabulary import UNCLASSIFIED_TAXID

# Sentinel DFS position for a k-mer with no hit or an unclassified window.
NO_HIT = -1
RUNS_PER_BATCH = 1 << 12

_SPAN_COLUMNS = ("full_first", "full_last", "reduced_first", "reduced_last")


def leave_one_out(
    sequences: DataFrame,
    indexed_contigs: DataFrame,
    library: Library,
    read_len: int,
    min_hit_groups: int = CallRules.min_hit_groups,
) -> DataFrame:
    """Count each taxon's ``read_len`` windows by their calls with and without its genomes.

    ``indexed_contigs`` are the contigs the library was built from. Windows are taken from
    ``sequences``, for example the same contigs before masking. ``full_taxid`` and ``reduced_taxid``
    are the two calls; ``mistaken`` flags a reduced call outside the lineage of ``held_taxid``.
    """
    require(
        read_len >= library.scheme.k,
        f"the read length must be at least {library.scheme.k}",
    )
    tree = library.taxonomy
    tile_keys = ["held_taxid", "own", "contig_id", "offset"]
    held_out = lookup(sequences, tree.selectExpr("taxid", "enter AS own"), ["taxid"])
    tiles = split_into_tiles(
        held_out.withColumnRenamed("taxid", "held_taxid"), read_len - 1, *tile_keys[:2]
    )
    runs, probe = (
        tile_df.select(*tile_keys, inline(minimizer_runs("tile", library.scheme)))
        for tile_df in (tiles, tiles.sample(PROBE_SAMPLE_FRACTION, seed=0))
    )
    bounds = {
        end: expr(f"if({end} = own, next_{end}, {end})") for end in ("first", "last")
    }
    hits = lookup(
        runs,
        _boundary_taxa_per_minimizer(indexed_contigs, library),
        ["minimizer"],
        "left",
        probe,
    )
    hits = with_lowest_common_ancestor(hits.withColumns(bounds), tree)
    hits = lookup(hits, tree.select("taxid", "enter", "leave"), ["taxid"], "left")

    fields = ["first_kmer", "n_kmers", "full_enter", "full_leave", "enter", "leave"]
    counts = (
        hits.fillna(NO_HIT, fields)
        .repartition(task_count(tree.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(sort_array(collect_list(struct(*fields))).alias("runs"))
        .select(
            "held_taxid", _window_calls(read_len - library.scheme.k + 1, min_hit_groups)
        )
        .groupBy("held_taxid", *_SPAN_COLUMNS)
        .agg(F.sum("n_windows").alias("n_windows"))
    )
    for prefix in ("full", "reduced"):
        spans = counts.withColumnsRenamed({f"{prefix}_{end}": end for end in bounds})
        counts = with_lowest_common_ancestor(spans, tree).withColumnRenamed(
            "taxid", f"{prefix}_taxid"
        )
    totals = (
        counts.fillna(UNCLASSIFIED_TAXID)
        .groupBy("held_taxid", "full_taxid", "reduced_taxid")
        .agg(F.sum("n_windows").alias("n_windows"))
    )
    allowed_taxids = array_append("lineage", lit(UNCLASSIFIED_TAXID).cast("long"))
    return lookup(
        totals, select_lineages(tree, "held_taxid", "lineage"), ["held_taxid"]
    ).select(
        *totals.columns,
        (~array_contains(allowed_taxids, col("reduced_taxid"))).alias("mistaken"),
    )


def _boundary_taxa_per_minimizer(
    indexed_contigs: DataFrame, library: Library
) -> DataFrame:
    """Return each minimizer's LCA interval and the DFS positions of its first and last two taxa."""
    intervals = library.taxonomy.select("taxid", "enter", "leave")
    positions = {"first": 1, "next_first": 2, "last": -1, "next_last": -2}
    boundary_taxa = (
        genome_minimizers(
            lookup(indexed_contigs, intervals, ["taxid"]), library.scheme, "enter"
        )
        .groupBy("minimizer")
        .agg(sort_array(collect_set("enter")).alias("holders"))
        .withColumns(
            {name: try_element_at("holders", lit(n)) for name, n in positions.items()}
        )
    )
    entries = lookup(
        library.index, intervals.toDF("taxid", "full_enter", "full_leave"), ["taxid"]
    )
    return materialize(
        boundary_taxa.join(entries, "minimizer").drop("holders", "taxid")
    )


def _window_calls(width: int, min_hit_groups: int) -> Column:
    """Expand a tile's ``runs`` to one row per range of consecutive windows with identical calls."""
    field_names = [*_SPAN_COLUMNS, "n_windows"]

    @arrow_udf(f"array<struct<{', '.join(f'{name}: bigint' for name in field_names)}>>")
    def classify_windows(tiles: pa.Array) -> pa.Array:
        batches = slice_by_size(tiles.value_lengths().to_numpy(), RUNS_PER_BATCH)
        return pa.concat_arrays(
            [_classify_tiles(tiles[batch], width, min_hit_groups) for batch in batches]
        )

    return inline(classify_windows("runs"))


def _classify_tiles(tiles: pa.Array, width: int, min_hit_groups: int) -> pa.Array:
    """Classify the windows of the concatenated tiles, excluding any that cross a tile boundary."""
    _, n_kmers, *dfs_positions = (
        field.to_numpy() for field in tiles.flatten().flatten()
    )
    run_offsets = np.append(0, np.cumsum(tiles.value_lengths().to_numpy()))
    kmer_offsets = np.append(0, np.cumsum(n_kmers))[run_offsets]
    windows = window_starts(kmer_offsets, width)
    intervals = (dfs_positions[:2], dfs_positions[2:])
    spans = np.vstack(
        [
            _best_spans(n_kmers, *interval, width, min_hit_groups)
            for interval in intervals
        ]
    )
    spans = spans[:, windows]
    window_offsets = np.searchsorted(windows, kmer_offsets)
    bounds = np.union1d(window_offsets, np.flatnonzero(np.diff(spans).any(axis=0)) + 1)
    fields = [*spans[:, bounds[:-1]].astype(np.int64), np.diff(bounds)]
    rows = pa.StructArray.from_arrays(fields, [*_SPAN_COLUMNS, "n_windows"])
    return pa.ListArray.from_arrays(
        np.searchsorted(bounds, window_offsets).astype(np.int32), rows
    )


def _best_spans(
    n_kmers: np.ndarray,
    enter: np.ndarray,
    leave: np.ndarray,
    width: int,
    min_hit_groups: int,
) -> np.ndarray:
    """Return the min and max ``enter`` of the top-scoring hits in each window of ``width`` k-mers.

    If all hits in a window lie on one lineage, the deepest scores highest, so only windows with
    hits on multiple lineages are scored.
    """
    run_ids = np.repeat(np.arange(len(n_kmers)), n_kmers)
    if len(run_ids) < width:
        return np.empty((2, 0), np.int64)
    cum_hit_runs = np.append(0, np.cumsum(enter != NO_HIT))
    n_groups = (
        cum_hit_runs[run_ids[width - 1 :] + 1]
        - cum_hit_runs[run_ids[: len(run_ids) - width + 1]]
    )
    enter, leave, int_max = enter[run_ids], leave[run_ids], np.iinfo(np.int64).max
    max_enter = sliding_reduce(np.maximum, enter, width)
    min_leave = sliding_reduce(
        np.minimum, np.where(enter == NO_HIT, int_max, leave), width
    )
    spans = np.stack([max_enter, max_enter])
    ambiguous = np.flatnonzero(max_enter > min_leave)

    enters, leaves = (
        sliding_window_view(values, width)[ambiguous].T for values in (enter, leave)
    )
    scores = sum(
        (start <= enters) & (enters < end) for start, end in zip(enters, leaves)
    )
    is_best = scores == scores.max(axis=0)
    spans[0, ambiguous] = np.where(is_best, enters, int_max).min(axis=0)
    spans[1, ambiguous] = np.where(is_best, enters, NO_HIT).max(axis=0)
    return np.where(n_groups >= min_hit_groups, spans, NO_HIT)
