"""Profiling queries for raw reads: files, lengths, k-mers and molecules. No library is required."""

from pyspark.sql import DataFrame, SparkSession

from cladewise.operators import components, kmers, lengths, reads
from cladewise.operators.classify import extract_minimizer_runs
from cladewise.operators.lengths import KmerSizes
from cladewise.plans import ingest, stages
from cladewise.plans.workflow import Workflow
from cladewise.queries.study import SCHEME, Study


def ingested_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the gzip FASTQ files and ingest them into a table of validated reads."""
    study = Study(spark, folder)
    valid_reads = ingest.ingest_fastq(
        spark, study.restore_fastq(), study.scratch("reads")
    )
    return valid_reads.select(
        "sample_id", "file_path", "read_name", "seq", "qual", "length"
    )


def sample_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw files with their sample IDs, ID collisions and malformed records."""
    return reads.file_manifest(Study(spark, folder)["fastq_records"])


def read_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each read's name and length, as written to the read-length files."""
    return lengths.read_lengths(Study(spark, folder).reads)


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count reads by sample and length, with the cumulative fraction of reads."""
    return lengths.with_cumulative_fraction(
        lengths.length_histogram(Study(spark, folder).reads)
    )


def length_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-sample length statistics, used to choose the read length for estimation."""
    return lengths.summarize_lengths(
        lengths.length_histogram(Study(spark, folder).reads), SCHEME.k
    )


def read_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the FASTQ files and return k-mer counts per k and their slope, used to choose k."""
    study = Study(spark, folder)
    workflow = Workflow(spark, study.restore_fastq(), study.scratch("profile"))
    return workflow.run(up_to=["kmer_curve"]).table("kmer_curve")


def usable_kmer_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Count unambiguous k-mers per k, alongside the counts expected from read lengths."""
    return lengths.usable_kmer_curve(Study(spark, folder).reads)


def kmer_matrices(
    spark: SparkSession, folder: str, sizes: KmerSizes = KmerSizes()
) -> DataFrame:
    """Count k-mers by read length and k for each archived read-length file."""
    study = Study(spark, folder)
    lengths_dir = study.restore_files("lengths")
    return stages.write_kmer_matrices(
        spark, lengths_dir, study.scratch("matrices"), sizes
    )


def kmer_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the totals per k and their slope for each archived wide k-mer matrix."""
    study = Study(spark, folder)
    return stages.write_kmer_curves(
        spark, study.restore_files("kmer_matrix"), study.scratch("curves")
    )


def minimizer_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Split each read into runs of k-mers that share a minimizer, the unit of library lookup."""
    runs = extract_minimizer_runs(
        Study(spark, folder).reads, SCHEME, "record_id", "sample_id"
    )
    return runs.drop("first_kmer")


def kmer_spectrum(spark: SparkSession, folder: str, k: int = SCHEME.k) -> DataFrame:
    """Count the occurrences of each canonical k-mer per sample."""
    return kmers.kmer_spectrum(Study(spark, folder).reads, k)


def kmer_multiplicities(
    spark: SparkSession, folder: str, k: int = SCHEME.k
) -> DataFrame:
    """Compute each sample's k-mer multiplicity histogram, a measure of complexity and coverage."""
    return kmers.multiplicity_histogram(kmer_spectrum(spark, folder, k))


def molecule_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sample's read duplication histogram; high duplication indicates saturation."""
    return kmers.copy_histogram(Study(spark, folder).reads)


def overlap_clusters(spark: SparkSession, folder: str, k: int = SCHEME.k) -> DataFrame:
    """Cluster each sample's reads by shared k-mers to identify covered regions and repeats."""
    return components.cluster_by_overlap(Study(spark, folder).reads, k)


def subsampled_reads(
    spark: SparkSession, folder: str, depth: int = 100, seed: int = 0
) -> DataFrame:
    """Randomly subsample each sample to ``depth`` reads, to compare samples of unequal depth."""
    candidates = Study(spark, folder).reads.select("record_id", "sample_id", "seq")
    return reads.subsample(candidates, depth, seed)
