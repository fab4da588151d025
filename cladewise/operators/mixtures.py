"""Expectation maximization (EM) of genome shares, to cross-check the single-pass redistribution."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from cladewise.errors import require
from cladewise.operators.reports import REPORT_KEYS
from cladewise.session import task_count
from cladewise.storage import materialize, materialize_with_metrics
from cladewise.vocabulary import UNCLASSIFIED_TAXID

MAX_LINKS_PER_TASK = 1_000_000


def genome_shares(
    reports: DataFrame,
    distribution: DataFrame,
    iterations: int = 20,
    max_links_per_task: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Estimate each library genome's ``share`` of a report's reads and its ``est_reads``.

    Starting from uniform shares, each iteration distributes a taxon's direct reads among the
    genomes whose reads can map to it, weighted by share times mapping probability.

    A link pairs a taxon that has reads with a genome that can map to it. A report with at most
    ``max_links_per_task`` links runs all its iterations in one task, which needs a single shuffle.
    Larger reports use iterative joins.
    """
    require(iterations > 0, "at least one iteration is needed")
    has_classified_reads = (col("taxid") != UNCLASSIFIED_TAXID) & (
        col("direct_reads") > 0
    )
    mapping_probs = distribution.filter(col("n_mapped") > 0).select(
        "run_id",
        col("mapped_taxid").alias("taxid"),
        "genome_taxid",
        (col("n_mapped") / col("n_total")).alias("chance"),
    )
    links = reports.filter(has_classified_reads).select(
        *REPORT_KEYS, "taxid", "direct_reads"
    )
    links = links.join(mapping_probs, ["run_id", "taxid"])
    is_large = col("count") > max_links_per_task
    links, metrics = materialize_with_metrics(
        links.join(links.groupBy(*REPORT_KEYS).count(), list(REPORT_KEYS)),
        large=count_if(is_large),
    )
    shares = _run_em_in_tasks(links.filter(~is_large), iterations)
    if metrics["large"]:
        shares = shares.unionByName(
            _run_em_with_joins(links.filter(is_large), iterations)
        )
    return shares


def _run_em_in_tasks(links: DataFrame, iterations: int) -> DataFrame:
    def run_em(report: pa.Table) -> pa.Table:
        _, first_indices, genome_idx = np.unique(
            report["genome_taxid"].to_numpy(), return_index=True, return_inverse=True
        )
        _, taxon_idx = np.unique(report["taxid"].to_numpy(), return_inverse=True)
        probs = report["chance"].to_numpy()
        reads = report["direct_reads"].to_numpy()
        est_reads = np.ones(len(first_indices))
        for _ in range(iterations):
            weights = est_reads[genome_idx] * probs
            est_reads = np.bincount(
                genome_idx, reads * weights / np.bincount(taxon_idx, weights)[taxon_idx]
            )
        genomes = report.select([*REPORT_KEYS, "genome_taxid"]).take(first_indices)
        genomes = genomes.append_column("share", pa.array(est_reads / est_reads.sum()))
        return genomes.append_column("est_reads", pa.array(est_reads))

    schema = "run_id string, sample_id string, genome_taxid bigint, share double, est_reads double"
    partitioned = links.repartition(task_count(links.sparkSession), *REPORT_KEYS)
    return partitioned.groupBy(*REPORT_KEYS).applyInArrow(run_em, schema)


def _run_em_with_joins(links: DataFrame, iterations: int) -> DataFrame:
    genome_keys = [*REPORT_KEYS, "genome_taxid"]
    taxon_keys = [*REPORT_KEYS, "taxid"]
    estimates = links.select(*genome_keys, lit(1.0).alias("est_reads")).distinct()
    for _ in range(iterations):
        weighted = links.join(estimates, genome_keys).withColumn(
            "claim", expr("est_reads * chance")
        )
        totals = weighted.groupBy(*taxon_keys).agg(F.sum("claim").alias("all_claims"))
        by_genome = weighted.join(totals, taxon_keys).groupBy(*genome_keys)
        estimates = materialize(
            by_genome.agg(expr("sum(direct_reads * claim / all_claims) AS est_reads"))
        )
    totals = estimates.groupBy(*REPORT_KEYS).agg(F.sum("est_reads").alias("all_reads"))
    return estimates.join(totals, list(REPORT_KEYS)).selectExpr(
        *genome_keys, "est_reads / all_reads AS share", "est_reads"
    )
