"""Column expressions for lineages, which are arrays of taxids from the root down to a taxon."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_size,
    coalesce,
    create_map,
    get,
    lit,
    reverse,
    try_element_at,
)

from cladewise.functions.text import ColumnOrName, as_column
from cladewise.vocabulary import RANK_CODES, UNCLASSIFIED_TAXID


def rank_to_code(rank: ColumnOrName, codes: Mapping[str, str] = RANK_CODES) -> Column:
    """Return the one-letter code for a rank, or null if it has none."""
    code_map = create_map(*(lit(item) for pair in codes.items() for item in pair))
    return try_element_at(code_map, as_column(rank))


def common_prefix_length(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the number of nodes that two lineages have in common."""
    return array_size(array_intersect(left, right))


def lowest_common_ancestor(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the deepest taxid present in both lineages."""
    return try_element_at(array_intersect(left, right), lit(-1))


def ancestor_at_rank(rank: Column) -> Column:
    """Return the nearest taxid of ``rank`` at or above a taxonomy row, or null if there is none."""
    position_from_end = array_position(reverse("lineage_ranks"), rank).cast("int")
    return get("lineage", array_size("lineage") - position_from_end)


def confident_ancestor(lineage: Column, support: Column, min_kmers: Column) -> Column:
    """Return the deepest taxid in ``lineage`` whose clade has at least ``min_kmers`` k-mers.

    Falls back to the unclassified taxid. ``support`` is an array with one struct per hit taxon,
    with fields ``shared`` (its :func:`common_prefix_length` with the lineage) and ``kmers``.
    Clade support only changes at those prefix lengths.
    """

    def count_clade_kmers(depth: Column) -> Column:
        clade_hits = F.filter(support, lambda hit: hit["shared"] >= depth)
        return aggregate(
            clade_hits, lit(0).cast("long"), lambda acc, hit: acc + hit["kmers"]
        )

    depths = array_append(array_distinct(support["shared"]), array_size(lineage))
    max_depth = array_max(
        F.filter(depths, lambda depth: count_clade_kmers(depth) >= min_kmers)
    )
    return coalesce(get(lineage, max_depth - 1), lit(UNCLASSIFIED_TAXID))
