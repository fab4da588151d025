"""Restartable jobs that build reference libraries from genome files and a taxonomy dump.

The output folder contains the shared ``taxonomy`` and ``tagged`` genomes, the latest ``plan``, and
one library per ready build under ``builds``.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cladewise.errors import require
from cladewise.functions.sequences import MinimizerScheme
from cladewise.operators import genomes, masking
from cladewise.operators.validation import leave_one_out
from cladewise.plans.findings import log, write_findings
from cladewise.plans.ingest import prepare_taxonomy
from cladewise.plans.progress import ProgressTracker
from cladewise.session import run_concurrently
from cladewise.sources import fasta
from cladewise.sources.library import LibraryFolder
from cladewise.storage import OutputFolder, VersionedFolder, write_table
from cladewise.vocabulary import WORKFLOW_READ_LEN

TAGGED_FILE_TEMPLATE = "{genome}_tagged.fna"
# Each masked genome gets its own folder, so the output can be used as input to a library build.
MASKED_FILE_TEMPLATE = "{genome}/{genome}_masked.fna"
CONTIGS_TABLE_PATH = "contigs/table"
BUILD_LEVEL_KEY = "-"

CONTENT_SCHEMA = """build_name string, taxid bigint, taxon_name string, n_contigs bigint,
    n_minimizers bigint, n_windows bigint"""
STEPS_SCHEMA = (
    "build_name string, step string, genome string, done_in int, n_rows bigint"
)
VALIDATION_SCHEMA = """build_name string, held_taxid bigint, full_taxid bigint,
    reduced_taxid bigint, n_windows bigint, mistaken boolean"""


def tag_genomes(
    records: DataFrame, files: DataFrame, required_genomes: DataFrame, output: str
) -> DataFrame:
    """Write one FASTA per required genome with its taxid appended to each header.

    Returns the tagged records. ``files`` lists the ``genome`` and ``file_path`` of the source files
    of ``records``, so a rerun with no pending work reads no sequence data. Genomes already tagged
    with the same taxid are skipped.
    """
    spark = records.sparkSession
    available_genomes = genomes.filter_fasta_records(files).select("genome").distinct()
    matched_genomes = required_genomes.join(available_genomes, "genome", "left_semi")

    def tag_pending() -> DataFrame:
        units = matched_genomes.withColumnRenamed("taxid", "fingerprint")
        table_stage = "genomes/table"
        files_stage = "genomes/files"
        record_format = "pieces" if genomes.is_chunked(records) else ""
        progress = ProgressTracker(
            output, units, "genome", {table_stage: record_format, files_stage: ""}
        )
        if progress.has_work(table_stage):
            taxids = progress.ledger.filter(col("stage") == table_stage)
            taxids = progress.pending(
                table_stage, taxids.withColumnRenamed("fingerprint", "taxid")
            )
            progress.store(table_stage, genomes.tag_records(records, taxids))
        tagged_records = progress.read(table_stage)
        if progress.has_work(files_stage):
            _write_tagged_genomes(tagged_records, progress, files_stage)
        return tagged_records

    def report_missing() -> None:
        missing_genomes = required_genomes.join(
            available_genomes, "genome", "left_anti"
        )
        with OutputFolder(spark, f"{output}/errors").publish() as staging:
            errors = missing_genomes.withColumn("error", lit("no FASTA file"))
            write_findings(
                errors, staging / "table", "needed genomes without a FASTA file"
            )

    return run_concurrently(spark, tag_pending, report_missing)[0]


def _write_tagged_genomes(
    tagged_records: DataFrame, progress: ProgressTracker, stage: str
) -> None:
    def write_counts() -> None:
        counts = genomes.first_row_per_contig(tagged_records).groupBy("genome").count()
        with progress.stage("genomes/counts").publish() as counts_staging:
            write_table(counts.toDF("genome", "n_tagged"), counts_staging / "counts")

    with progress.publish(stage, files=TAGGED_FILE_TEMPLATE) as staging:
        pending = progress.pending(stage, tagged_records)
        fasta_args = (TAGGED_FILE_TEMPLATE, "tagged_header", "seq_no")
        write_files = partial(
            fasta.write_fasta, pending, staging / "files", *fasta_args
        )
        run_concurrently(tagged_records.sparkSession, write_files, write_counts)
    log.info(
        "the sequences tagged per genome are counted in %s/genomes/counts",
        progress.folder,
    )


def select_builds(
    builds: DataFrame, names: Sequence[str] | None
) -> tuple[DataFrame, list[str]]:
    """Return the builds matching ``names`` (all if ``None``) and the names that match no build."""
    if names is None:
        return builds, []
    selected = builds.filter(col("build_name").isin(list(names)))
    unknown_names = sorted(
        set(names) - {row[0] for row in selected.select("build_name").collect()}
    )
    for name in unknown_names:
        log.warning("there is no build named %s", name)
    return selected, unknown_names


def mask_genomes(
    records: DataFrame,
    builds: DataFrame,
    catalogue: DataFrame,
    output: str,
    build_names: Sequence[str] | None = None,
) -> DataFrame:
    """Mask simple repeats in the genomes required by the builds and return the masked chunks.

    Writes one tagged FASTA per genome to ``files``, and its masked and total base counts to
    ``counts``. Unknown build names and required genomes with no FASTA file are listed in ``errors``.
    """
    spark = records.sparkSession
    builds, unknown_names = select_builds(builds, build_names)
    required_genomes = genomes.select_required_genomes(builds, catalogue)
    contigs = genomes.parse_contigs(genomes.tag_records(records, required_genomes))
    chunks = masking.mask_contig_chunks(contigs, "genome", "seq_no", "tagged_header")
    missing_genomes = required_genomes.join(
        genomes.filter_fasta_records(records), "genome", "left_anti"
    )
    errors = spark.createDataFrame(
        [(name, "no such build") for name in unknown_names], "name string, error string"
    ).union(missing_genomes.select("genome", lit("no FASTA file")))
    folder = OutputFolder(spark, output)
    with folder.publish() as staging:
        masked_chunks = write_table(chunks, staging / "table")
        wrapped_seq = fasta.wrap_sequence_lines(
            "masked_seq", col("base_offset"), col("is_last")
        )
        lines = masked_chunks.withColumn("seq_lines", wrapped_seq)
        fasta_cols = ("tagged_header", "seq_no")
        counts = masked_chunks.groupBy("genome").agg(
            F.sum("masked_bases").alias("masked_bases"),
            F.sum("length").alias("total_bases"),
        )
        run_concurrently(
            spark,
            lambda: fasta.write_fasta(
                lines, staging / "files", MASKED_FILE_TEMPLATE, *fasta_cols
            ),
            lambda: write_table(counts, staging / "counts"),
            lambda: write_findings(
                errors, staging / "errors", "unknown builds and genomes without a file"
            ),
        )
    log.info("the masked and total bases per genome are counted in %s/counts", output)
    return folder.table()


@dataclass(frozen=True)
class BuildSettings:
    """Library build parameters. ``builds`` names the builds to run and defaults to all of them.

    If ``masked`` is set, simple repeats in the contigs are replaced with N before indexing.
    """

    scheme: MinimizerScheme = MinimizerScheme()
    read_len: int = WORKFLOW_READ_LEN
    builds: Sequence[str] | None = None
    with_distribution: bool = True
    masked: bool = False

    def __post_init__(self):
        require(self.read_len >= self.scheme.k, "the read length must be at least k")


@dataclass(frozen=True)
class Build:
    """A completed, persisted build. ``sequences`` holds the unmasked contigs of its genomes."""

    name: str
    folder: LibraryFolder
    added: ProgressTracker
    read_len: int
    sequences: DataFrame

    def contigs(self) -> DataFrame:
        """Return the ``genome``, ``taxid`` and ``contig_id`` of each contig added to the build."""
        first_chunks = genomes.first_row_per_contig(self.added.read(CONTIGS_TABLE_PATH))
        return first_chunks.select("genome", "taxid", "contig_id")

    def content(self) -> DataFrame:
        """Count the contigs, index entries and windows at each taxon, excluding descendants."""
        library = self.folder.open()
        windows = self.folder.distribution(self.read_len).withColumnRenamed(
            "mapped_taxid", "taxid"
        )
        nodes = library.taxonomy.select("taxid", "taxon_name")
        for counts in (
            self.contigs().groupBy("taxid").agg(count("*").alias("n_contigs")),
            library.index.groupBy("taxid").agg(count("*").alias("n_minimizers")),
            windows.groupBy("taxid").agg(F.sum("n_mapped").alias("n_windows")),
        ):
            nodes = nodes.join(counts, "taxid", "left")
        return nodes.fillna(0).select(lit(self.name).alias("build_name"), "*")

    def steps(self) -> DataFrame:
        """Return each build step with the job attempt that completed it and its row count."""
        contig_counts = self.contigs().groupBy("genome").count()
        steps = self.added.ledger.join(contig_counts, "genome").select(
            lit("add").alias("step"), "genome", "done_in", col("count").alias("n_rows")
        )
        for step, folder in (
            ("index", self.folder.indexes),
            ("distribution", self.folder.distributions(self.read_len)),
        ):
            literal_cols = map(lit, (step, BUILD_LEVEL_KEY, folder.facts()["start"]))
            steps = steps.union(folder.table().select(*literal_cols, count("*")))
        return steps.select(lit(self.name).alias("build_name"), "*")


def build_libraries(
    builds: DataFrame,
    catalogue: DataFrame,
    genome_folder: str,
    dump_folder: str,
    output: str,
    settings: BuildSettings = BuildSettings(),
) -> list[Build]:
    """Build every selected library whose inputs are complete, and report the others.

    A restart reuses completed genomes, indexes and distributions. If genomes were only added to a
    build, its index is updated incrementally; any other change rebuilds the index. Genomes are
    read, stored, masked and indexed in chunks, so there is no limit on chromosome size.
    """
    spark = builds.sparkSession
    builds, unknown_names = select_builds(builds, settings.builds)
    files = fasta.list_fasta(spark, genome_folder)
    required_genomes = genomes.select_required_genomes(builds, catalogue)
    records = fasta.read_pieces(
        spark, genome_folder, files.join(required_genomes, "genome", "left_semi")
    )
    taxonomy, tagged_records = run_concurrently(
        spark,
        lambda: prepare_taxonomy(spark, dump_folder, f"{output}/taxonomy"),
        lambda: tag_genomes(records, files, required_genomes, f"{output}/tagged"),
    )
    with VersionedFolder(spark, f"{output}/plan").publish() as version:
        plan = write_table(
            genomes.plan_builds(builds, catalogue, files, taxonomy), version / "table"
        )
        missing_inputs = _find_missing_inputs(builds, plan, unknown_names)
        write_findings(
            missing_inputs, version / "missing_inputs", "missing build inputs"
        )

    def build_library(name: str) -> Build:
        build_genomes = plan.filter(col("build_name") == name).select("genome", "taxid")
        folder = LibraryFolder(spark, library_path(output, name))
        sequences = genomes.parse_contigs(
            tagged_records.join(build_genomes, "genome", "left_semi")
        )
        progress = _add_genomes(
            build_genomes, sequences, folder, version.number, settings.masked
        )
        _update_library(progress, taxonomy, folder, settings)
        return Build(name, folder, progress, settings.read_len, sequences)

    ready_builds = plan.filter("build_ready").select("build_name").distinct().collect()
    return run_concurrently(
        spark, *(partial(build_library, row.build_name) for row in sorted(ready_builds))
    )


def validate_libraries(
    builds: DataFrame,
    catalogue: DataFrame,
    genome_folder: str,
    dump_folder: str,
    output: str,
    settings: BuildSettings = BuildSettings(),
) -> DataFrame:
    """Build masked libraries and run leave-one-out validation on each.

    Each organism's reads are classified with that organism held out. Writes a ``validation`` table
    per library and returns their union. Builds with missing inputs are reported as in
    :func:`build_libraries`, and a library previously built without masking is rebuilt.
    """
    spark, settings = builds.sparkSession, replace(settings, masked=True)

    def validate_build(build: Build) -> DataFrame:
        contig_tables = (build.sequences, build.added.read(CONTIGS_TABLE_PATH))
        calls = leave_one_out(*contig_tables, build.folder.open(), settings.read_len)
        folder = OutputFolder(spark, f"{build.folder.path}/validation")
        with folder.publish(
            index_id=build.folder.index_id(), read_len=settings.read_len
        ) as staging:
            write_table(
                calls.select(lit(build.name).alias("build_name"), "*"),
                staging / "table",
            )
        return folder.table()

    completed_builds = build_libraries(
        builds, catalogue, genome_folder, dump_folder, output, settings
    )
    tables = run_concurrently(
        spark, *(partial(validate_build, build) for build in completed_builds)
    )
    return reduce(
        DataFrame.union, tables or [spark.createDataFrame([], VALIDATION_SCHEMA)]
    )


def load_missing_inputs(spark: SparkSession, output: str) -> DataFrame:
    """Load the missing inputs that blocked builds in the latest :func:`build_libraries` call."""
    return VersionedFolder(spark, f"{output}/plan").table("missing_inputs")


def library_path(output: str, build_name: str) -> str:
    """Return the path where :func:`build_libraries` writes a build's library."""
    return f"{output}/builds/{quote(build_name, safe='').replace('.', '%2E') or '%00'}"


def _find_missing_inputs(
    builds: DataFrame, plan: DataFrame, unknown_names: list[str]
) -> DataFrame:
    missing_inputs = plan.filter(col("status") != "ok").select(
        "build_name", "genome", "status"
    )
    empty_builds = builds.join(plan, "build_name", "left_anti")
    if unknown_names:
        unknown_builds = builds.sparkSession.createDataFrame(unknown_names, "string")
        missing_inputs = missing_inputs.union(
            unknown_builds.select("value", lit(None), lit("no_such_build"))
        )
    return missing_inputs.union(
        empty_builds.select("build_name", lit(None), lit("no_genomes"))
    )


def _add_genomes(
    build_genomes: DataFrame,
    sequences: DataFrame,
    folder: LibraryFolder,
    attempt: int,
    masked: bool,
) -> ProgressTracker:
    units = build_genomes.withColumnRenamed("taxid", "fingerprint")
    record_format = "masked pieces" if masked else "pieces"
    progress = ProgressTracker(
        folder.path, units, "genome", {CONTIGS_TABLE_PATH: record_format}, start=attempt
    )
    if progress.has_work(CONTIGS_TABLE_PATH):
        chunks = progress.pending(CONTIGS_TABLE_PATH, sequences)
        chunks = (
            masking.mask_contig_chunks(chunks, "genome", "taxid") if masked else chunks
        )
        position_cols = ("genome", "taxid", "contig_id", "piece_no", "base_offset")
        progress.store(
            CONTIGS_TABLE_PATH, chunks.select(*position_cols, "masked_seq", "length")
        )
    return progress


def _update_library(
    progress: ProgressTracker,
    taxonomy: DataFrame,
    folder: LibraryFolder,
    settings: BuildSettings,
) -> None:
    contigs = progress.read(CONTIGS_TABLE_PATH)
    index_metadata = folder.indexes.facts()
    new_metadata = {
        "start": progress.start,
        "genomes": progress.signature,
        "masked": settings.masked,
    }
    if (
        index_metadata.get("scheme") != asdict(settings.scheme)
        or folder.is_masked() != settings.masked
    ):
        folder.publish_index(contigs, taxonomy, settings.scheme, **new_metadata)
    elif index_metadata["genomes"] != progress.signature:
        indexed_genomes = progress.units_of(index_metadata["start"])
        if indexed_genomes.subtract(progress.units_of(progress.start)).isEmpty():
            folder.extend_index(
                contigs.join(indexed_genomes, "genome", "left_anti"),
                taxonomy,
                **new_metadata,
            )
        else:
            folder.publish_index(contigs, taxonomy, settings.scheme, **new_metadata)
    if settings.with_distribution and not folder.has_distribution(settings.read_len):
        folder.publish_distribution(contigs, settings.read_len, start=progress.start)
