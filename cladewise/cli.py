"""Command-line interface. Exit codes: 0 for success, 1 for invalid input, 2 if any part failed."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from cladewise import queries, vocabulary
from cladewise.errors import InputError, require
from cladewise.operators import genomes, notes
from cladewise.operators.alignment import Search
from cladewise.operators.classify import CallRules
from cladewise.operators.lengths import KmerSizes
from cladewise.operators.variants import EvidenceRules
from cladewise.plans import (
    batch,
    confirmation,
    discovery,
    estimation,
    ingest,
    library,
    merging,
    stages,
    workflow,
)
from cladewise.plans.findings import log
from cladewise.session import supports_utf8_file_names, start_session
from cladewise.sources import classifier_files, fasta, status_log, taxdump, textfiles
from cladewise.sources.build_config import read_build_config
from cladewise.sources.library import LibraryFolder
from cladewise.sources.tables import SCHEMAS
from cladewise.storage import OutputFolder, materialize, cleanup_scratch, write_table
from cladewise.streaming import jobs, tables
from cladewise.streaming.replay import read_parquet_stream

EXIT_INVALID_INPUT = 1

# Maps each streaming job name to its job class and source table.
STREAMS = {
    "land-reads": (jobs.ReadLanding, "fastq_records"),
    "profile": (jobs.LiveProfile, "fastq_records"),
    "classify": (jobs.LiveClassification, "fastq_records"),
    "abundance": (jobs.LiveAbundance, "abundance_estimates"),
    "outcomes": (jobs.HourlyOutcomes, "run_notes"),
    "durations": (jobs.StageDurations, "run_notes"),
}

OPTIONS = {
    "input": {"help": "the folder with the input files, at any depth"},
    "output": {"help": "the folder to publish in"},
    "raw": {
        "help": "the folder with the *.fq.gz files at any depth, or a glob of them"
    },
    "estimation_library": {
        "help": "the library whose read distribution the estimates use"
    },
    "file": {"help": "the input file"},
    "files": {"nargs": "+", "help": "the input files"},
    "sample": {"help": "the sample's name"},
    "output_file": {"help": "the file to write"},
    "max_evalue": {
        "type": float,
        "help": "the most chance alignments expected for a reported one",
    },
    "word": {"type": int, "help": "the odd number of bases in an alignment's seed"},
    "stride": {"type": int, "help": "the distance between a read's seeds"},
    "band": {
        "type": int,
        "help": "how many bases an alignment may stray from its seed",
    },
    "min_gain": {
        "type": int,
        "help": "the points that a seed's flanks must add for an alignment",
    },
    "library": {"help": "a library made by build-library: <its output>/builds/<build>"},
    "config": {
        "help": "the YAML or JSON file with the genome catalogue and the builds"
    },
    "genomes": {"help": "the folder with a folder of FASTA files per genome"},
    "dump": {"help": "the folder with the unpacked taxonomy dump"},
    "taxonomy": {"help": "the output folder of prepare-taxonomy"},
    "accessions": {"help": "the output folder of load-accessions"},
    "tables": {"help": "the folder with a study's Parquet tables"},
    "target": {"help": "the name of the genome to place the reads on"},
    "min_quality": {"type": int, "help": "the least quality of a base that counts"},
    "damaged_bases": {
        "type": int,
        "help": "how far from a read's ends damage is expected",
    },
    "min_sightings": {"type": int, "help": "how often a site must show one other base"},
    "min_support": {
        "type": int,
        "help": "the least molecules behind an assembled k-mer",
    },
    "builds": {"nargs": "+", "help": "the builds to make, if not all"},
    "k": {"type": int, "help": "the k-mer length"},
    "minimizer_length": {"type": int, "help": "the minimizer length"},
    "spaces": {"type": int, "help": "the ignored bases of a minimizer"},
    "read_length": {
        "type": int,
        "help": "the read length of the expected-read distribution",
    },
    "ranks": {
        "nargs": "+",
        "choices": vocabulary.RANK_CODES,
        "help": "the ranks to estimate",
    },
    "threshold": {"type": int, "help": "the least reads of a taxon that is estimated"},
    "min_abundance": {"type": float, "help": "fractions below this become 0"},
    "confidence": {
        "type": float,
        "help": "the share of a read's k-mers that its clade must hold",
    },
    "min_hit_groups": {
        "type": int,
        "help": "the least minimizer runs with a hit for a call",
    },
    "percentages": {
        "type": int,
        "nargs": "+",
        "help": "the confidences to apply, in percent",
    },
    "least_k": {"type": int, "help": "the first k of the k-mer profile"},
    "k_step": {"type": int, "help": "the step between its values of k"},
    "up_to": {
        "nargs": "+",
        "choices": workflow.STAGES,
        "help": "the last stages to run",
    },
    "mask": {
        "action": "store_true",
        "help": "mask the genomes' simple repeats before indexing",
    },
    "in_pieces": {
        "action": "store_true",
        "help": "store contigs of any size in rows of 1 MB",
    },
    "resume": {"action": "store_true", "help": "keep what earlier runs have finished"},
    "continue_on_error": {
        "action": "store_true",
        "help": "go on after a file has failed",
    },
    "name": {
        "choices": queries.get_available_queries(),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "job": {"choices": STREAMS, "help": "the streaming job"},
    "appended": {"help": "a stream's reads/, quarantine/, calls/ or notes/ folder"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
}

Command = Callable[[SparkSession, Namespace], int | None]
_COMMANDS: list[tuple[Command, Sequence[str], dict]] = []


def register_command(*required: str, **defaults) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given required and optional OPTIONS."""

    def decorator(command: Command) -> Command:
        _COMMANDS.append((command, required, defaults))
        return command

    return decorator


_CALL_DEFAULTS = {
    "confidence": CallRules.confidence,
    "min_hit_groups": CallRules.min_hit_groups,
}
_KMER_SIZE_DEFAULTS = {"least_k": KmerSizes.least, "k_step": KmerSizes.step}


@register_command(
    "raw",
    "output",
    library=None,
    estimation_library=None,
    genomes=None,
    config=None,
    up_to=workflow.LAST_STAGES,
    resume=False,
    read_length=vocabulary.WORKFLOW_READ_LEN,
    ranks=vocabulary.WORKFLOW_RANKS,
    threshold=vocabulary.WORKFLOW_MIN_READS,
    min_abundance=vocabulary.MIN_ABUNDANCE,
    **_CALL_DEFAULTS,
    **_KMER_SIZE_DEFAULTS,
)
def run_workflow(spark: SparkSession, args: Namespace) -> None:
    """Profile, classify, estimate and merge all samples; with --genomes, also catalogue genomes."""
    settings = workflow.WorkflowSettings(
        sizes=KmerSizes(args.least_k, args.k_step),
        rules=CallRules(args.confidence, args.min_hit_groups),
        read_len=args.read_length,
        ranks=args.ranks,
        min_reads=args.threshold,
        min_abundance=args.min_abundance,
    )
    reference_genomes = None
    if args.genomes:
        require(args.config is not None, "--genomes needs --config")
        catalogue = read_build_config(spark, args.config).genomes
        reference_genomes = workflow.Genomes(
            fasta.read_pieces(spark, args.genomes), catalogue
        )
    paths = (args.raw, args.output, args.library)
    pipeline = workflow.Workflow(spark, *paths, settings, args.estimation_library)
    pipeline.run(args.up_to, reference_genomes, args.resume)


@register_command(
    "raw",
    "library",
    "output",
    estimation_library=None,
    read_length=vocabulary.BATCH_READ_LEN,
    ranks=vocabulary.BATCH_RANKS,
    threshold=vocabulary.BATCH_MIN_READS,
    continue_on_error=False,
    **_CALL_DEFAULTS,
)
def run_batch(spark: SparkSession, args: Namespace) -> int:
    """Classify each FASTQ file as a separate sample, estimate abundance and write a status log."""
    settings = batch.BatchSettings(
        read_len=args.read_length,
        min_reads=args.threshold,
        ranks=args.ranks,
        rules=CallRules(args.confidence, args.min_hit_groups),
        continue_on_error=args.continue_on_error,
    )
    paths = (args.raw, args.library, args.output)
    return batch.classify_folder(
        spark, *paths, settings, args.estimation_library
    ).exit_status


@register_command(
    "raw", "library", "config", "genomes", "taxonomy", "output", **asdict(Search())
)
def confirm_calls(spark: SparkSession, args: Namespace) -> None:
    """Check every read's call against its best alignments in all catalogued genomes."""
    catalogue = read_build_config(spark, args.config).genomes
    reference_genomes = workflow.Genomes(
        fasta.read_pieces(spark, args.genomes), catalogue
    )
    inputs = (
        args.raw,
        args.library,
        reference_genomes,
        OutputFolder(spark, args.taxonomy).table(),
    )
    search = Search(args.max_evalue, args.word, args.stride, args.band, args.min_gain)
    confirmation.confirm_by_alignment(spark, *inputs, args.output, search)


@register_command("raw", "genomes", "target", "output", **asdict(EvidenceRules()))
def find_variants(spark: SparkSession, args: Namespace) -> None:
    """Count every sample's bases at the sites where the reads differ from the target genome."""
    files_df = fasta.list_fasta(spark, args.genomes)
    files_df = files_df.filter(files_df.genome == args.target)
    require(
        not files_df.isEmpty(),
        f"there is no FASTA file of {args.target} in {args.genomes}",
    )
    target_df = genomes.parse_contigs(fasta.read_pieces(spark, args.genomes, files_df))
    thresholds = EvidenceRules(args.min_quality, args.damaged_bases, args.min_sightings)
    discovery.find_variants(args.raw, target_df, args.output, thresholds)


@register_command("raw", "library", "output", min_support=2)
def assemble_unclassified(spark: SparkSession, args: Namespace) -> None:
    """Assemble the reads that a library leaves unclassified, and write the sequences as FASTA."""
    discovery.assemble_unclassified(
        spark, args.raw, args.library, args.output, args.min_support
    )


@register_command("input", "output", ranks=vocabulary.BATCH_RANKS)
def batch_status(spark: SparkSession, args: Namespace) -> None:
    """Write each sample's latest status and daily status counts from the batch job's log folder."""
    status_df = status_log.read_status_log(spark, args.input)
    with OutputFolder(spark, args.output).publish() as staging_dir:
        write_table(notes.latest_status(status_df, args.ranks), staging_dir / "table")
        write_table(
            notes.daily_status_counts(status_df, args.ranks), staging_dir / "days"
        )


@register_command(
    "config",
    "genomes",
    "dump",
    "output",
    builds=None,
    k=None,
    minimizer_length=None,
    spaces=None,
    read_length=None,
    mask=False,
)
def build_library(spark: SparkSession, args: Namespace) -> int:
    """Build the configured libraries or resume their builds. Options override the configuration."""
    config = read_build_config(spark, args.config)
    overrides = {"k": args.k, "length": args.minimizer_length, "spaces": args.spaces}
    scheme = replace(
        config.scheme,
        **{key: value for key, value in overrides.items() if value is not None},
    )
    read_len = args.read_length or config.read_len
    settings = library.BuildSettings(scheme, read_len, args.builds, masked=args.mask)
    library.build_libraries(
        config.builds, config.genomes, args.genomes, args.dump, args.output, settings
    )
    return _get_exit_code(library.load_missing_inputs(spark, args.output))


@register_command("config", "genomes", "dump", "output", builds=None, read_length=None)
def validate_library(spark: SparkSession, args: Namespace) -> int:
    """Build masked libraries and report leave-one-out misclassifications for each organism."""
    config = read_build_config(spark, args.config)
    read_len = args.read_length or config.read_len
    settings = library.BuildSettings(config.scheme, read_len, args.builds)
    library.validate_libraries(
        config.builds, config.genomes, args.genomes, args.dump, args.output, settings
    )
    return _get_exit_code(library.load_missing_inputs(spark, args.output))


@register_command("config", "genomes", "output")
def tag_genomes(spark: SparkSession, args: Namespace) -> int:
    """Write one FASTA file per required genome, with its taxid in the headers."""
    config = read_build_config(spark, args.config)
    required_df = genomes.select_required_genomes(config.builds, config.genomes)
    files_df = fasta.list_fasta(spark, args.genomes)
    library.tag_genomes(
        fasta.read_pieces(spark, args.genomes, files_df),
        files_df,
        required_df,
        args.output,
    )
    return _get_exit_code(OutputFolder(spark, f"{args.output}/errors").table())


@register_command("config", "genomes", "output", builds=None)
def mask_genomes(spark: SparkSession, args: Namespace) -> int:
    """Write one tagged FASTA file per required genome, with its simple repeats masked."""
    config = read_build_config(spark, args.config)
    records_df = fasta.read_pieces(spark, args.genomes)
    library.mask_genomes(
        records_df, config.builds, config.genomes, args.output, args.builds
    )
    return _get_exit_code(OutputFolder(spark, args.output).table("errors"))


def _get_exit_code(errors_df: DataFrame) -> int:
    return 0 if errors_df.isEmpty() else batch.FAILURE_EXIT_CODE


@register_command("config", "genomes", "output")
def catalogue_sequences(spark: SparkSession, args: Namespace) -> None:
    """Store each genome's sequences by id, along with the seed tables used to search them."""
    catalogue = read_build_config(spark, args.config).genomes
    ingest.catalogue_sequences(
        fasta.read_pieces(spark, args.genomes), catalogue, args.output
    )


@register_command("dump", "output")
def prepare_taxonomy(spark: SparkSession, args: Namespace) -> None:
    """Convert the taxonomy dump into a validated tree with taxon names."""
    ingest.prepare_taxonomy(spark, args.dump, args.output)


@register_command("dump", "output")
def load_accessions(spark: SparkSession, args: Namespace) -> None:
    """Merge the dump's accession maps into one lookup table."""
    ingest.load_accession_map(
        args.dump, taxdump.read_nodes(spark, args.dump), args.output
    )


@register_command("config", "genomes", "accessions", "output")
def resolve_taxids(spark: SparkSession, args: Namespace) -> None:
    """Look up each contig's taxid by its tag or accession, and check it against the catalogue."""
    catalogue = read_build_config(spark, args.config).genomes
    accessions_df = OutputFolder(spark, args.accessions).table()
    ingest.resolve_taxids(args.genomes, accessions_df, catalogue, args.output)


@register_command("raw", "output")
def ingest_fastq(spark: SparkSession, args: Namespace) -> None:
    """Read gzip FASTQ files into a validated table of reads."""
    ingest.ingest_fastq(spark, args.raw, args.output)


@register_command("genomes", "output", in_pieces=False)
def ingest_fasta(spark: SparkSession, args: Namespace) -> None:
    """Read FASTA files into a table of contigs."""
    ingest.ingest_fasta(spark, args.genomes, args.output, args.in_pieces)


@register_command("genomes", "output")
def measure_genomes(spark: SparkSession, args: Namespace) -> None:
    """Measure each genome's size, fragmentation, ambiguous bases and GC content."""
    ingest.measure_genomes(spark, args.genomes, args.output)


@register_command("input", "output", **_KMER_SIZE_DEFAULTS)
def kmer_matrix(spark: SparkSession, args: Namespace) -> None:
    """Convert read-length files into wide k-mer matrices."""
    stages.write_kmer_matrices(
        spark, args.input, args.output, KmerSizes(args.least_k, args.k_step)
    )


@register_command("input", "output")
def kmer_curve(spark: SparkSession, args: Namespace) -> None:
    """Aggregate wide k-mer matrices into totals per k and their slope."""
    stages.write_kmer_curves(spark, args.input, args.output)


@register_command("input", "output")
def parse_reports(spark: SparkSession, args: Namespace) -> None:
    """Parse <run>/<sample>/*report.tsv files into a table with depths and parents."""
    stages.parse_reports(spark, args.input, args.output)


@register_command(
    "input", "taxonomy", "output", percentages=stages.CONFIDENCE_PERCENTAGES
)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Apply stricter confidence thresholds to *calls.tsv files."""
    lines_df = textfiles.read_numbered_lines(spark, args.input, "*calls.tsv")
    lines_df = lines_df.withColumnRenamed("path", "file_path")
    taxonomy_df = OutputFolder(spark, args.taxonomy).table()
    stages.rescore_calls(lines_df, taxonomy_df, args.output, args.percentages)


@register_command(
    "input",
    "taxonomy",
    "output",
    read_length=vocabulary.WORKFLOW_READ_LEN,
    ranks=vocabulary.WORKFLOW_RANKS,
    threshold=vocabulary.WORKFLOW_MIN_READS,
)
def reestimate(spark: SparkSession, args: Namespace) -> None:
    """Estimate abundance from each run folder's reports and its *.kmer_distrib file."""
    lines_df = textfiles.read_run_lines(spark, args.input, "*.kmer_distrib")
    stages.reestimate(
        classifier_files.read_report_lines(spark, args.input),
        stages.parse_distributions(lines_df, f"{args.output}/distributions"),
        OutputFolder(spark, args.taxonomy).table(),
        f"{args.output}/estimates",
        args.read_length,
        args.ranks,
        args.threshold,
    )


@register_command(
    "input",
    "taxonomy",
    "output",
    estimation_library=None,
    read_length=vocabulary.WORKFLOW_READ_LEN,
    ranks=vocabulary.WORKFLOW_RANKS,
    threshold=vocabulary.WORKFLOW_MIN_READS,
    continue_on_error=False,
)
def estimate_reports(spark: SparkSession, args: Namespace) -> int:
    """Like reestimate, but log the outcome per sample and rank; optionally use another library."""
    if args.estimation_library:
        distributions_df = LibraryFolder(spark, args.estimation_library).distribution(
            args.read_length
        )
    else:
        lines_df = textfiles.read_run_lines(spark, args.input, "*.kmer_distrib")
        distributions_df = classifier_files.deduplicate_entries(
            classifier_files.parse_distribution_entries(lines_df)
        )
    estimation_params = (args.read_length, args.threshold, args.ranks)
    return estimation.estimate_reports(
        materialize(classifier_files.read_report_lines(spark, args.input)),
        distributions_df,
        OutputFolder(spark, args.taxonomy).table(),
        args.output,
        batch.BatchSettings(
            *estimation_params, continue_on_error=args.continue_on_error
        ),
    ).exit_status


@register_command(
    "file", "sample", "output_file", min_abundance=vocabulary.MIN_ABUNDANCE
)
def standardize_file(spark: SparkSession, args: Namespace) -> None:
    """Convert one estimate file to the standard schema, using the given sample name."""
    merging.standardize_file(
        spark, args.file, args.sample, args.output_file, args.min_abundance
    )


@register_command("files", "output_file")
def merge_files(spark: SparkSession, args: Namespace) -> None:
    """Merge the given standardized files into one matrix."""
    merging.merge_files(spark, args.files, args.output_file)


@register_command("input", "output", min_abundance=vocabulary.MIN_ABUNDANCE)
def standardize(spark: SparkSession, args: Namespace) -> None:
    """Convert <run>/<sample>/<rank>.tsv files to the standard schema."""
    stages.standardize_estimates(spark, args.input, args.output, args.min_abundance)


@register_command("input", "output")
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge each run folder's standardized files into one matrix per rank."""
    stages.merge_standardized(spark, args.input, args.output)


@register_command("name", "tables", output=None)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a study's tables and save the result or show its first rows."""
    result_df = queries.get_available_queries()[args.name](spark, args.tables)
    if args.output is None:
        result_df.show(truncate=False)
    else:
        OutputFolder(spark, args.output).publish_table(result_df)


@register_command("job", "input", "output", library=None, every=None)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on a folder of incoming Parquet files."""
    job_class, table_name = STREAMS[args.job]
    job_args = []
    if job_class is jobs.LiveClassification:
        require(args.library is not None, "classification needs --library")
        job_args.append(LibraryFolder(spark, args.library).open())
    trigger = {"processingTime": args.every} if args.every else {}
    stream_df = read_parquet_stream(spark, args.input, SCHEMAS[table_name])
    job_class(spark, args.output, *job_args).start(
        stream_df, **trigger
    ).awaitTermination()


@register_command("appended")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files appended by a stream. Stop the stream and its readers first."""
    tables.compact(spark, args.appended)


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        """Exit with code 1 on usage errors, since argparse's default of 2 means failed samples."""
        self.exit(
            EXIT_INVALID_INPUT, f"{self.format_usage()}{self.prog}: error: {message}\n"
        )


def build_parser() -> argparse.ArgumentParser:
    parser = _Parser("cladewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, required, defaults in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in (*required, *defaults):
            option_kwargs = {**OPTIONS[option], "required": option in required}
            if defaults.get(option) is not None:
                option_kwargs["help"] += " (default: %(default)s)"
            subparser.add_argument(f"--{option.replace('_', '-')}", **option_kwargs)
        subparser.set_defaults(run=command, **defaults)
    return parser


def execute(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command in the given Spark session and return its exit code."""
    try:
        require(
            supports_utf8_file_names(spark),
            "Java cannot open files with names beyond ASCII in this locale; set LC_ALL=C.UTF-8",
        )
        return args.run(spark, args) or 0
    except InputError as error:
        log.error("%s", error)
        return EXIT_INVALID_INPUT


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    with start_session(f"cladewise {args.run.__name__}") as spark:
        try:
            return execute(spark, args)
        finally:
            cleanup_scratch(spark)
