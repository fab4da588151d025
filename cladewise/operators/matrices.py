"""Standardized abundances and taxon-by-sample matrices.

Matrices are stored in long format, one row per cell, so their schema does not depend on the
samples and merging any number of samples is a single aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    isnan,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from cladewise.functions.text import strip
from cladewise.operators.skew import TILE_ROWS, matrix_cells
from cladewise.vocabulary import CLASSIFIER_LABEL, MIN_ABUNDANCE

TAXON_KEYS = ("classifier", "clade", "tax_id")


def threshold_abundance(
    fraction_col: str, min_abundance: float = MIN_ABUNDANCE
) -> Column:
    """Return the fraction, or 0 if it is below ``min_abundance``, null or NaN."""
    # Spark orders NaN above every number.
    meets_threshold = (col(fraction_col) >= min_abundance) & ~isnan(fraction_col)
    return when(meets_threshold, col(fraction_col)).otherwise(0.0)


def standardize(
    estimates: DataFrame, keys: Sequence[str], min_abundance: float = MIN_ABUNDANCE
) -> DataFrame:
    """Map estimates to the common schema, zeroing small fractions. No row is dropped or rescaled."""
    return estimates.select(
        *keys,
        lit(CLASSIFIER_LABEL).alias("classifier"),
        col("taxon_name").alias("clade"),
        col("taxonomy_id").alias("tax_id"),
        threshold_abundance("fraction_total_reads", min_abundance).alias("abundance"),
    )


def sum_by_taxon(standardized: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sum abundance per sample and taxon, comparing taxon keys as trimmed strings."""
    trimmed_keys = {name: strip(col(name).cast("string")) for name in TAXON_KEYS}
    return (
        standardized.withColumns(trimmed_keys)
        .groupBy(*group_keys, *TAXON_KEYS, "sample_id")
        .agg(F.sum("abundance").alias("abundance"))
    )


def merge_samples(
    standardized: DataFrame,
    samples: DataFrame,
    group_keys: Sequence[str],
    *extra_cols: str
) -> DataFrame:
    """Build each group's dense taxon-by-sample matrix, filling missing abundances with 0.

    ``samples`` defines the columns of each matrix, including samples with no taxa, and its
    ``extra_cols`` are copied to the cells. Samples are hashed into bands and each taxon row carries
    its abundances for one band, so the cells are generated complete and are never shuffled.
    """
    group_keys = list(group_keys)
    # Wrapping the taxon keys in a struct makes the join null-safe for unnamed taxa.
    abundances = sum_by_taxon(standardized, group_keys).select(
        *group_keys, struct(*TAXON_KEYS).alias("taxon"), "sample_id", "abundance"
    )
    band_counts = samples.groupBy(*group_keys).agg(
        ceil(count("*") / TILE_ROWS).alias("n_bands")
    )
    band = pmod(xxhash64("sample_id"), col("n_bands")).alias("band")
    all_bands = explode(sequence(lit(0), col("n_bands") - 1)).alias("band")
    map_entry = when(col("sample_id").isNotNull(), struct("sample_id", "abundance"))
    abundances = abundances.join(band_counts, group_keys)
    abundance_maps = abundances.groupBy(*group_keys, "taxon", band).agg(
        map_from_entries(collect_list(map_entry)).alias("by_sample")
    )
    taxa = (
        abundances.select(*group_keys, "taxon", "n_bands")
        .distinct()
        .select(*group_keys, "taxon", all_bands)
    )
    matrix_rows = taxa.join(abundance_maps, [*group_keys, "taxon", "band"], "left")
    matrix_cols = samples.join(band_counts, group_keys).select(
        *group_keys, band, "sample_id", *extra_cols
    )
    abundance = zeroifnull(try_element_at("by_sample", "sample_id")).alias("abundance")
    cells = matrix_cells(matrix_rows, matrix_cols, [*group_keys, "band"])
    return cells.select(*group_keys, "taxon.*", "sample_id", *extra_cols, abundance)
