"""Versioning of estimates for samples that were processed more than once.

A publication is the set of rows one run wrote for a sample and rank at one timestamp. Publications
are ordered by timestamp, then by run id. Only their distinct keys are ranked, not their full rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when, zeroifnull

from cladewise.operators.skew import top_n_per_group

SAMPLE_RANK_KEYS = ("sample_id", "taxon_rank")
PUBLICATION_KEYS = (*SAMPLE_RANK_KEYS, "run_id", "published_at")


def sum_reads_by_publication_taxon(estimates: DataFrame) -> DataFrame:
    """Sum ``est_reads`` per publication and taxon. Null taxa are kept so no publication is lost."""
    return estimates.groupBy(
        *SAMPLE_RANK_KEYS, "taxonomy_id", "run_id", "published_at"
    ).agg(zeroifnull(F.sum("new_est_reads")).alias("est_reads"))


def get_latest_publications(df: DataFrame, n: int = 1) -> DataFrame:
    """Return the ``n`` latest publication keys per sample and rank; ``place`` 1 is the latest."""
    latest_first = [desc("published_at"), desc("run_id")]
    return top_n_per_group(
        df.select(*PUBLICATION_KEYS).distinct(), SAMPLE_RANK_KEYS, latest_first, n
    )


def upsert_latest_publications(
    existing: DataFrame | None, incoming: DataFrame
) -> DataFrame:
    """Upsert publications into a table that holds only the latest one per sample and rank.

    A newer publication replaces all rows of the existing one and is flagged ``replaced``. Older or
    already stored publications are ignored, so the load is idempotent.
    """
    incoming_keys = get_latest_publications(incoming).drop("place")
    if existing is None:
        inserts = incoming.join(incoming_keys, list(PUBLICATION_KEYS), "left_semi")
        return inserts.select(*incoming.columns, lit(False).alias("replaced"))

    version = struct("published_at", "run_id")
    existing_versions = existing.select(
        *SAMPLE_RANK_KEYS, version.alias("held")
    ).distinct()
    upsert_keys = (
        incoming_keys.join(existing_versions, list(SAMPLE_RANK_KEYS), "left")
        .filter(col("held").isNull() | (version > col("held")))
        .select(*PUBLICATION_KEYS, col("held").isNotNull().alias("replaced"))
    )
    unchanged = existing.join(upsert_keys, list(SAMPLE_RANK_KEYS), "left_anti")
    return unchanged.unionByName(incoming.join(upsert_keys, list(PUBLICATION_KEYS)))


def compare_reruns(estimates: DataFrame) -> DataFrame:
    """Compare the latest estimates of each rerun sample and rank with the previous ones."""
    latest_two = get_latest_publications(estimates, 2)

    def value_at(position: int, col_name: str) -> Column:
        return F.max(when(col("place") == position, col(col_name)))

    run_pairs = (
        latest_two.groupBy(*SAMPLE_RANK_KEYS)
        .agg(
            value_at(2, "run_id").alias("old_run_id"),
            value_at(1, "run_id").alias("new_run_id"),
        )
        .filter(col("old_run_id").isNotNull())
    )
    presence = (
        when(col("old").isNull(), "new_only")
        .when(col("new").isNull(), "old_only")
        .otherwise("both")
    )
    return (
        sum_reads_by_publication_taxon(estimates.filter(col("taxonomy_id").isNotNull()))
        .join(latest_two, list(PUBLICATION_KEYS))
        .groupBy(*SAMPLE_RANK_KEYS, "taxonomy_id")
        .agg(
            value_at(2, "est_reads").alias("old"), value_at(1, "est_reads").alias("new")
        )
        .join(run_pairs, list(SAMPLE_RANK_KEYS))
        .select(
            *SAMPLE_RANK_KEYS,
            "taxonomy_id",
            "old_run_id",
            "new_run_id",
            zeroifnull("old").alias("old_reads"),
            zeroifnull("new").alias("new_reads"),
            presence.alias("presence"),
        )
    )
