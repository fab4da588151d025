"""Access to a study's input tables and the derived datasets shared by most queries."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cladewise.functions.sequences import MinimizerScheme
from cladewise.operators import genomes, reads, taxonomy
from cladewise.operators.index import Library
from cladewise.session import run_concurrently, configure
from cladewise.sources import classifier_files, fasta, fastq, taxdump, textfiles
from cladewise.sources.library import LibraryFolder
from cladewise.sources.tables import read_input_table
from cladewise.storage import new_scratch_path

# A study's default library build, its extended build, and the genome of its target organism.
STANDARD_BUILD = "standard"
EXTENDED_BUILD = "extended"
TARGET_GENOME = "fowl_ref"

SCHEME = MinimizerScheme()


class Study:
    """The input tables in one folder. ``restore_*`` methods recreate files from archived records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        return read_input_table(self.spark, self.folder, table)

    def scratch(self, purpose: str) -> str:
        return new_scratch_path(self.spark, purpose)

    @cached_property
    def reads(self) -> DataFrame:
        return reads.valid_reads(reads.validate_records(self["fastq_records"]))

    @cached_property
    def contigs(self) -> DataFrame:
        return genomes.parse_contigs(self["fasta_records"])

    @cached_property
    def tree(self) -> DataFrame:
        return taxonomy.build_tree(self["taxon_nodes"])

    @cached_property
    def named_tree(self) -> DataFrame:
        return taxonomy.with_names(self.tree, self["taxon_names"])

    @cached_property
    def stored_distributions(self) -> DataFrame:
        entries = classifier_files.parse_distribution_entries(
            self.lines("distribution")
        )
        return classifier_files.deduplicate_entries(entries)

    def lines(self, file_kind: str) -> DataFrame:
        """Return the archived lines of published files of the given kind."""
        return (
            self["stage_lines"].filter(col("file_kind") == file_kind).drop("file_kind")
        )

    def contigs_of(self, genome: str) -> DataFrame:
        return self.contigs.filter(col("genome") == genome)

    def build_genomes(self, build: str) -> DataFrame:
        """Return the ``genome`` and ``taxid`` of a build's catalogued genomes."""
        selected_build = self["library_builds"].filter(col("build_name") == build)
        return genomes.select_required_genomes(selected_build, self["genomes"])

    def build_contigs(self, build: str = STANDARD_BUILD) -> DataFrame:
        return self.contigs.join(self.build_genomes(build), "genome")

    def library(self, build: str = STANDARD_BUILD, named: bool = False) -> Library:
        """Index a build's usable genomes into a scratch library. Reports require ``named=True``."""
        return self._index(self.named_tree if named else self.tree, build, SCHEME)

    def libraries(self, *variants: tuple[str, MinimizerScheme]) -> list[Library]:
        """Build scratch libraries concurrently, one per ``(build, scheme)`` pair."""
        builders = [partial(self._index, self.tree, *variant) for variant in variants]
        return run_concurrently(self.spark, *builders)

    def _index(self, tree: DataFrame, build: str, scheme: MinimizerScheme) -> Library:
        folder = LibraryFolder(self.spark, self.scratch("library"))
        return folder.publish_index(self.build_contigs(build), tree, scheme)

    def library_folder(
        self, read_len: int, build: str = STANDARD_BUILD
    ) -> LibraryFolder:
        """Build a scratch library, including its read distribution for ``read_len``."""
        folder = LibraryFolder(self.spark, f"{self.scratch('library')}/{build}")
        contigs = self.build_contigs(build)
        folder.publish_index(contigs, self.named_tree, SCHEME)
        folder.publish_distribution(contigs, read_len)
        return folder

    def restore_fastq(self) -> str:
        folder = self.scratch("raw")
        fastq.write_fastq(self["fastq_records"], folder)
        return folder

    def restore_fasta(self) -> str:
        folder = self.scratch("genomes")
        fasta.write_fasta(self["fasta_records"], folder)
        return folder

    def restore_taxonomy_dump(self) -> str:
        folder = self.scratch("dump")
        taxdump.write_dump(self["taxon_nodes"], self["taxon_names"], folder)
        return folder

    def restore_files(self, file_kind: str, path_template: str = "{file_path}") -> str:
        folder = self.scratch(file_kind)
        textfiles.restore_lines(self.lines(file_kind), folder, path_template)
        return folder
