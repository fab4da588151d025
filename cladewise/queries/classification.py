"""Queries that classify the study's reads against its library and evaluate the calls."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cladewise.operators import abundance, classify, evidence, kmers, reports
from cladewise.operators.classify import CallRules
from cladewise.operators.index import read_distribution
from cladewise.plans import analyses
from cladewise.queries.study import (
    EXTENDED_BUILD,
    SCHEME,
    STANDARD_BUILD,
    TARGET_GENOME,
    Study,
)
from cladewise.session import run_concurrently
from cladewise.storage import materialize
from cladewise.vocabulary import WORKFLOW_READ_LEN


def taxon_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the taxa each read hits, with k-mer counts for the taxon and its whole lineage."""
    study = Study(spark, folder)
    library = study.library()
    hit_runs = classify.look_up_runs(study.reads, library, "sample_id")
    return classify.score_taxa(hit_runs, library.taxonomy, "sample_id")


def read_calls(
    spark: SparkSession, folder: str, confidence: float = 0.0, min_hit_groups: int = 2
) -> DataFrame:
    """Assign each read to the taxon whose lineage best matches its k-mers, and write the calls."""
    study = Study(spark, folder)
    thresholds = CallRules(confidence, min_hit_groups)
    return analyses.publish_calls(
        study.reads, study.library(), study.scratch("calls"), thresholds
    )


def confident_calls(
    spark: SparkSession, folder: str, confidence: float = 0.5
) -> DataFrame:
    """Classify reads, by default requiring a clade to contain half of a read's k-mers.

    This yields fewer calls, at higher ranks, but they are more reliable.
    """
    return read_calls(spark, folder, confidence)


def hit_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each read's k-mer hits in position order, in the compact call file format."""
    study = Study(spark, folder)
    calls = classify.classify(study.reads, study.library(), hit_lists=True)
    return calls.select("record_id", "sample_id", "hit_list")


def clade_report(spark: SparkSession, folder: str) -> DataFrame:
    """Roll each sample's calls up the taxonomy and write its ordered clade report."""
    study = Study(spark, folder)
    library = study.library(named=True)
    clades = reports.clade_report_from_counts(
        evidence.call_counts(study.reads, library), library.taxonomy
    )
    return analyses.publish_reports(clades, study.scratch("reports"))


def estimated_abundance(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sample's abundances at four ranks, redistributing reads from higher ranks."""
    study = Study(spark, folder)
    library = study.library(named=True)
    clades = reports.clade_report_from_counts(
        evidence.call_counts(study.reads, library), library.taxonomy
    )
    distribution = read_distribution(study.build_contigs(), library, WORKFLOW_READ_LEN)
    inputs = run_concurrently(
        spark, lambda: materialize(clades), lambda: materialize(distribution)
    )
    estimates = abundance.estimate_abundance(*inputs, library.taxonomy)
    return abundance.with_taxon_labels(estimates, library.taxonomy)


def taxon_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct molecules and coverage per taxon, to distinguish presence from repeats."""
    study = Study(spark, folder)
    return evidence.taxon_evidence(study.reads, study.library())


def fragment_lengths(
    spark: SparkSession, folder: str, rank: str = "species"
) -> DataFrame:
    """Summarize read lengths per sample and taxon at ``rank``; long reads suggest modern DNA."""
    study = Study(spark, folder)
    library = study.library()
    calls = evidence.classified_calls(
        study.reads, library, CallRules(), "sample_id", "length"
    )
    return evidence.fragment_lengths(calls, library.taxonomy, rank)


def call_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the calls of labelled reads against ground truth, by organism and read length."""
    study = Study(spark, folder)
    labelled_reads = study.reads.join(study["read_labels"], "record_id", "left_semi")
    calls = classify.classify(labelled_reads, study.library())
    return evidence.accuracy(calls, study["read_labels"], study.tree)


def call_movements(
    spark: SparkSession,
    folder: str,
    old: str = STANDARD_BUILD,
    new: str = EXTENDED_BUILD,
) -> DataFrame:
    """Compare each sample's calls between the ``old`` and ``new`` library builds."""
    study = Study(spark, folder)
    return evidence.call_movements(
        study.reads, *study.libraries((old, SCHEME), (new, SCHEME))
    )


def yield_by_kmer_size(
    spark: SparkSession, folder: str, sizes: Sequence[int] = (25, 27, 30)
) -> DataFrame:
    """Count each sample's classified reads using a library built with each k-mer size."""
    study = Study(spark, folder)
    libraries = study.libraries(
        *((STANDARD_BUILD, replace(SCHEME, k=k)) for k in sizes)
    )
    return evidence.yield_by_kmer_size(study.reads, libraries)


def top_unclassified_kmers(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent k-mers in unclassified reads.

    These point to adapters, artefacts or genomes missing from the library.
    """
    study = Study(spark, folder)
    classified = evidence.classified_calls(study.reads, study.library())
    unclassified = study.reads.join(classified, "record_id", "left_anti")
    return kmers.most_frequent_kmers(unclassified, SCHEME.k, n)


def clade_reads(
    spark: SparkSession, folder: str, target: int | None = None
) -> DataFrame:
    """Extract the reads assigned within a clade, by default the family of the target organism."""
    study = Study(spark, folder)
    if target is None:
        target = evidence.ancestor_of_genome(
            study["genomes"], study.tree, TARGET_GENOME, "family"
        )
    return analyses.extract_clade(
        study.reads, study.library(), target, study.scratch("clade")
    )
