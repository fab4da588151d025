"""Discovery jobs: variant calling against a target genome and assembly of unclassified reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, format_string, lit, md5

from cladewise.operators.alignment import place_reads
from cladewise.operators.assembly import assemble
from cladewise.operators.evidence import classified_calls
from cladewise.operators.genomes import first_row_per_contig
from cladewise.operators.variants import EvidenceRules, variant_counts
from cladewise.plans.ingest import ingest_fastq
from cladewise.sources import fasta
from cladewise.sources.library import LibraryFolder
from cladewise.storage import OutputFolder, write_table

ASSEMBLY_FILE = "assembled.fasta"


def find_variants(
    fastq_files: str,
    target: DataFrame,
    output: str,
    thresholds: EvidenceRules = EvidenceRules(),
) -> DataFrame:
    """Align FASTQ reads to the ``target`` contigs and count the bases at variant sites.

    Writes the stages ``reads``, ``contigs`` (which maps each ``contig_id`` to its name) and
    ``sites`` under ``output``, and returns the ``sites`` table.
    """
    spark = target.sparkSession
    contig_names = first_row_per_contig(target).select(
        "contig_id", "seq_id", "file_path"
    )
    OutputFolder(spark, f"{output}/contigs").publish_table(contig_names)
    alignments = place_reads(
        ingest_fastq(spark, fastq_files, f"{output}/reads"), target, "qual"
    )
    return OutputFolder(spark, f"{output}/sites").publish_table(
        variant_counts(alignments, thresholds)
    )


def assemble_unclassified(
    spark: SparkSession,
    fastq_files: str,
    library_path: str,
    output: str,
    min_support: int = 2,
) -> DataFrame:
    """Pool the unclassified reads of all samples and assemble them into unitigs.

    Writes the stages ``reads`` and ``assembly`` under ``output``. The assembly table is returned
    and also exported as FASTA. ``seq_id`` is a hash of the sequence, so it is stable across runs.
    """
    library = LibraryFolder(spark, library_path).open()
    reads = ingest_fastq(spark, fastq_files, f"{output}/reads")
    unclassified = reads.join(
        classified_calls(reads, library), "record_id", "left_anti"
    )
    unitigs = assemble(unclassified, min_support=min_support)
    seq_id = concat(lit("unitig_"), md5("seq")).alias("seq_id")
    folder = OutputFolder(spark, f"{output}/assembly")
    with folder.publish() as staging:
        records = write_table(unitigs.select(seq_id, "*"), staging / "table").select(
            "seq_id",
            format_string(
                "%s length=%d support=%.2f", "seq_id", "length", "mean_support"
            ),
            fasta.wrap_sequence_lines("seq", lit(0), lit(True)),
        )
        records = records.toDF("seq_id", "header_line", "seq_lines")
        fasta.write_fasta(records, staging / "files", ASSEMBLY_FILE, order="seq_id")
    return folder.table()
