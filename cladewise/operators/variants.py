"""Find variants in aligned reads, excluding PCR duplicates, low-quality bases and DNA damage."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count_if,
    explode,
    floor,
    length,
    lit,
    sequence,
    split,
    struct,
    substr,
    translate,
    when,
)

from cladewise.errors import require
from cladewise.functions.alignments import mismatch_places
from cladewise.functions.sequences import upper_ascii
from cladewise.operators.skew import sparse_lookup
from cladewise.storage import materialize

BASES = ("A", "C", "G", "T")
# Phred+33 encoding: a base's quality is its character's code point minus this offset.
PHRED_OFFSET = 33
# Bin size, in bases, for the range join between reads and the sites they overlap.
BLOCK_BASES = 64


@dataclass(frozen=True)
class EvidenceRules:
    """Base filters and the minimum number of observations of an alternate allele at a site.

    Ancient DNA shows C-to-T damage near the start of a read and G-to-A damage near its end, so T
    and A calls within ``damaged_bases`` of the respective end are ignored.
    """

    min_quality: int = 20
    damaged_bases: int = 3
    min_sightings: int = 2

    def __post_init__(self):
        require(self.min_quality >= 0, "the least quality must not be negative")
        require(self.damaged_bases >= 0, "the damaged end length must not be negative")
        require(self.min_sightings >= 1, "a variant must be seen at least once")


def variant_counts(
    alignments: DataFrame, thresholds: EvidenceRules = EvidenceRules()
) -> DataFrame:
    """Return per-sample base counts at each site where the pooled samples show a variant.

    ``alignments`` come from :func:`~cladewise.operators.alignment.place_reads` and must include
    ``qual``. The first pass finds sites from mismatches alone, which are few per read. The second
    pass extracts the bases at those sites, so reads are never exploded to one row per base.
    """
    molecules = materialize(deduplicate_molecules(alignments))
    pos, start = col("pos"), col("start_pos")
    end = start + length("seq") - 1
    block_key = struct("contig_id", "block_no").alias("block")
    mismatched_reads = molecules.filter(col("seq") != col("stretch"))
    mismatches = mismatched_reads.withColumn(
        "place", explode(mismatch_places("seq", "stretch"))
    )
    sites = (
        _extract_base_evidence(mismatches, thresholds)
        .filter(col("ref_base").isin(*BASES))
        .groupBy("contig_id", "pos", "base")
        .count()
        .filter(col("count") >= thresholds.min_sightings)
        .withColumn("block_no", floor(pos / BLOCK_BASES))
        .groupBy(block_key)
        .agg(collect_set(pos).alias("sites"))
    )
    covered_blocks = sequence(floor(start / BLOCK_BASES), floor(end / BLOCK_BASES))
    binned_reads = molecules.withColumn("block_no", explode(covered_blocks)).select(
        "*", block_key
    )
    read_offset = when(col("strand") == "+", pos - start).otherwise(end - pos)
    reads_at_sites = (
        sparse_lookup(binned_reads, materialize(sites), "block")
        .withColumn("pos", explode("sites"))
        .filter(pos.between(start, end))
        .withColumn("place", read_offset.cast("int"))
    )
    counts = (
        count_if(col("base") == base).alias(f"n_{base.lower()}") for base in BASES
    )
    per_site = _extract_base_evidence(reads_at_sites, thresholds).groupBy(
        "contig_id", "pos", "ref_base", "sample_id"
    )
    return per_site.agg(*counts)


def deduplicate_molecules(alignments: DataFrame) -> DataFrame:
    """Remove PCR duplicates, keeping one read per sample, position, length and strand.

    The read with the highest total quality is kept; ties go to the smallest ``seq``, then ``qual``.
    """
    total_quality = aggregate(
        split("qual", ""), lit(0).cast("long"), lambda acc, char: acc + F.ascii(char)
    )
    dedup_keys = ["sample_id", "contig_id", "start_pos", "strand"]
    return (
        alignments.groupBy(*dedup_keys, length("seq"))
        .agg(F.min(struct(-total_quality, "seq", "qual", "stretch")).alias("best"))
        .select(
            *dedup_keys,
            "best.seq",
            "best.qual",
            upper_ascii("best.stretch").alias("stretch"),
        )
    )


def _extract_base_evidence(
    molecules: DataFrame, thresholds: EvidenceRules
) -> DataFrame:
    """Return ``base``, ``pos`` and ``ref_base`` for each ``place`` that passes the base filters.

    ``place`` is a 0-based offset into the read; the output columns refer to the forward strand.
    """
    is_forward = col("strand") == "+"
    n_before = col("place")
    n_after = length("seq") - 1 - col("place")
    read_base, qual_char, ref_base = (
        substr(c, n_before + 1, lit(1)) for c in ("seq", "qual", "stretch")
    )

    def to_forward_strand(base: Column) -> Column:
        return when(is_forward, base).otherwise(translate(base, "ACGT", "TGCA"))

    damaged_end_distance = when(read_base == "T", n_before).when(
        read_base == "A", n_after
    )
    pos = col("start_pos") + when(is_forward, n_before).otherwise(n_after)
    return (
        molecules.filter(read_base.isin(*BASES))
        .filter(F.ascii(qual_char) >= PHRED_OFFSET + thresholds.min_quality)
        .filter(
            damaged_end_distance.isNull()
            | (damaged_end_distance >= thresholds.damaged_bases)
        )
        .select(
            "sample_id",
            "contig_id",
            pos.alias("pos"),
            to_forward_strand(ref_base).alias("ref_base"),
            to_forward_strand(read_base).alias("base"),
        )
    )
