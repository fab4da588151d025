"""End-to-end CLI tests that chain commands, each reading the output of an earlier one."""

import json
import random
import shutil

import pytest

from cladewise.cli import build_parser, execute
from cladewise.sources.taxdump import ACCESSION_HEADER
from cladewise.storage import OutputFolder
from cladewise.streaming.jobs import HourlyOutcomes
from cladewise.streaming.tables import AppendTable
from tests.brute_force import random_bases
from tests.comparison import rows_of
from tests.files import fastq_text, read_files, write_files


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    """Create a synthetic project directory with two samples and two species of one genus."""
    folder = tmp_path_factory.mktemp("project")
    rng = random.Random(5)
    seq_a, seq_b, shared_seq = (random_bases(rng, 200) for _ in range(3))
    nodes = [(1, 1, "no rank"), (2, 1, "genus"), (3, 2, "species"), (4, 2, "species")]
    config = {
        "genomes": {"a": {"taxid": 3}, "b": {"taxid": 4}},
        "db_builds": {"both": {"includes": ["a", "b"]}, "other": {"includes": ["a"]}},
    }
    files = {
        "config.json": json.dumps(config),
        "dump/nodes.dmp": "".join(
            f"{n}\t|\t{parent}\t|\t{rank}\t|\n" for n, parent, rank in nodes
        ),
        "dump/names.dmp": "".join(
            f"{n}\t|\tT{n}\t|\t\t|\tscientific name\t|\n" for n, *_ in nodes
        ),
        "dump/nucl_gb.accession2taxid": ACCESSION_HEADER + "A\tA.1\t3\t1\n",
        "dump/nucl_wgs.accession2taxid": ACCESSION_HEADER,
        "genomes/a/a.fna": f">A.1 a\n{seq_a}\n{shared_seq}\n",
        "genomes/b/data/b.fasta": f">B.1 b\n{seq_b}\n{shared_seq}\n",
        "raw/qc_S1.fq.gz": fastq_text(
            *[seq_a[:60]] * 12, *[seq_b[:60]] * 10, shared_seq[50:110]
        ),
        "raw/qc_S2.fq.gz": fastq_text(*[seq_b[:60]] * 11),
    }
    write_files(folder, files)
    return folder


@pytest.fixture(scope="module")
def run(spark, home):
    def run(command: str) -> int:
        return execute(
            spark, build_parser().parse_args(command.replace("~", str(home)).split())
        )

    sources = "--config ~/config.json --genomes ~/genomes"
    assert (
        run(f"build-library {sources} --dump ~/dump --output ~/db --builds both --k 27")
        == 0
    )
    assert (
        run(
            f"run-workflow {sources} --raw ~/raw --library ~/db/builds/both --output ~/out"
        )
        == 0
    )
    return run


def read_output_files(home, folder: str) -> dict[str, str]:
    return read_files(home / folder / "files")


def test_individual_stages_reproduce_workflow_profiles(run, home):
    assert run("kmer-matrix --input ~/out/lengths/files --output ~/matrices") == 0
    assert run("kmer-curve --input ~/matrices/files --output ~/curves") == 0
    workflow_csvs, stage_csvs = (
        [
            text
            for name, text in read_output_files(home, folder).items()
            if name.endswith(".csv")
        ]
        for folder in ("out/kmer_curve", "curves")
    )
    assert stage_csvs == workflow_csvs and len(workflow_csvs) == 2


def test_individual_stages_reproduce_workflow_matrices(run, home):
    shutil.copytree(home / "out/report/files", home / "runs/old")
    shutil.copytree(
        home / "db/builds/both/distribution/50/version=1/files", home / "runs/old/db"
    )
    assert (
        run("reestimate --input ~/runs --taxonomy ~/db/taxonomy --output ~/again") == 0
    )
    assert run("standardize --input ~/again/estimates/files --output ~/standard") == 0
    assert run("merge --input ~/standard/files --output ~/merged") == 0
    matrices = read_output_files(home, "out/merged")
    assert read_output_files(home, "merged") == {
        f"old/{name}": text for name, text in matrices.items()
    }
    assert "kraken_bracken,T2,2,1.0,1.0" in matrices["genus_merged.csv"]


@pytest.mark.parametrize(
    ("line", "table", "n_rows"),
    [
        ("ingest-fastq --raw ~/raw", "", 34),
        ("ingest-fasta --genomes ~/genomes", "", 2),
        ("ingest-fasta --genomes ~/genomes --in-pieces", "", 2),
        ("measure-genomes --genomes ~/genomes", "", 2),
        ("prepare-taxonomy --dump ~/dump", "", 4),
        ("load-accessions --dump ~/dump", "", 1),
        ("tag-genomes --config ~/config.json --genomes ~/genomes", "genomes", 2),
        ("catalogue-sequences --config ~/config.json --genomes ~/genomes", "", 2),
        ("parse-reports --input ~/out/report/files", "", 7),
        (
            "rescore --input ~/out/calls --taxonomy ~/db/taxonomy --percentages 5 95",
            "",
            68,
        ),
    ],
)
def test_command_publishes_output_table(spark, run, tmp_path, line, table, n_rows):
    assert run(f"{line} --output {tmp_path}") == 0
    assert OutputFolder(spark, f"{tmp_path}/{table}").table().count() == n_rows


def test_exit_code_distinguishes_invalid_input_from_processing_failure(
    spark, run, tmp_path
):
    batch_cmd = f"run-batch --library ~/db/builds/both --output {tmp_path}/out"
    malformed_dir = write_files(
        tmp_path / "broken", {"x.fq.gz": "no header\nA\n+\nI\n"}
    )
    assert run(f"{batch_cmd} --raw ~/raw --read-length 50 --threshold -1") == 1
    assert run(f"{batch_cmd} --raw ~/nowhere --read-length 50") == 1
    assert run(f"{batch_cmd} --raw ~/raw") == 1
    assert run(f"{batch_cmd} --raw ~/raw --read-length 50") == 0
    assert run(f"{batch_cmd} --raw {malformed_dir} --read-length 50") == 2
    assert (
        run(f"batch-status --input {tmp_path}/out/log --output {tmp_path}/status") == 0
    )
    states = rows_of(
        OutputFolder(spark, f"{tmp_path}/status").table(), "sample_id", "state"
    )
    assert states == [("qc_S1", "done"), ("qc_S2", "done"), ("x", "failed")]


def test_query_and_stream_commands(spark, run, awkward, tmp_path, capsys):
    assert run(f"query --name contig_stats --tables {awkward.folder}") == 0
    assert "quail/east" in capsys.readouterr().out
    (tmp_path / "in").mkdir()
    shutil.copy(f"{awkward.folder}/run_notes.parquet", tmp_path / "in")
    assert (
        run(f"stream --job outcomes --input {tmp_path}/in --output {tmp_path}/out") == 0
    )
    hourly_df = HourlyOutcomes(spark, f"{tmp_path}/out").result()
    assert hourly_df.count() == len(awkward.expected("hourly_outcomes"))


@pytest.mark.parametrize(
    "line",
    [
        "build-library --genomes ~/genomes --dump ~/dump --builds bothh",
        "validate-library --genomes ~/genomes --dump ~/dump --builds bothh",
        "tag-genomes --genomes ~/genomes/b",
        "mask-genomes --genomes ~/genomes --builds other bothh",
    ],
)
def test_missing_build_or_genome_returns_failure_exit_code(run, tmp_path, line):
    assert run(f"{line} --config ~/config.json --output {tmp_path}") == 2


def test_standardizes_files_with_custom_sample_names_and_merges_them(run, tmp_path):
    for sample, name in (("S1", "first"), ("S2", "another")):
        options = f"--file ~/out/estimates/files/{sample}/genus.tsv --sample {name}"
        assert (
            run(f"standardize-file {options} --output-file {tmp_path}/{sample}/any.csv")
            == 0
        )
    first, second = (f"{tmp_path}/{sample}/any.csv" for sample in ("S1", "S2"))
    assert (
        run(f"merge-files --files {first} {second} --output-file {tmp_path}/both.csv")
        == 0
    )
    assert run(f"merge-files --files {first} --output-file {tmp_path}/one.csv") == 0
    assert (
        run(f"merge-files --files {first} {first} --output-file {tmp_path}/twice.csv")
        == 1
    )
    files = read_files(tmp_path)
    assert files["one.csv"] == files["S1/any.csv"]
    assert (
        files["one.csv"] == "classifier,clade,tax_id,first\nkraken_bracken,T2,2,1.0\n"
    )
    assert files["both.csv"].splitlines() == [
        "classifier,clade,tax_id,another,first",
        "kraken_bracken,T2,2,1.0,1.0",
    ]


def test_subset_library_supports_alignment_confirmation_and_estimation(
    spark, run, tmp_path
):
    sources = "--config ~/config.json --genomes ~/genomes"
    assert (
        run(f"build-library {sources} --dump ~/dump --output ~/narrow --builds other")
        == 0
    )
    subset_library = "~/narrow/builds/other"
    s1_args = f"--raw ~/raw/*S1.fq.gz --output {tmp_path}"
    reference_args = f"{sources} --library {subset_library} --taxonomy ~/db/taxonomy"
    assert run(f"confirm-calls {s1_args} {reference_args}") == 0
    assert rows_of(spark.read.parquet(f"{tmp_path}/counts/table")) == [
        ("S1", 0, 4, "rescued", 10),
        ("S1", 3, 2, "broader", 1),
        ("S1", 3, 3, "confirmed", 12),
    ]

    # Unlike the full library, the subset expects no genus-level reads, so it redistributes none.
    estimation_args = (
        f"--estimation-library {subset_library} --ranks species --read-length 50"
    )
    assert run(f"run-batch {s1_args} --library ~/db/builds/both {estimation_args}") == 0
    estimates_df = spark.read.parquet(f"{tmp_path}/table")
    assert rows_of(estimates_df, "taxonomy_id", "new_est_reads") == [(3, 12), (4, 10)]
    report_args = (
        f"--input ~/out/report --taxonomy ~/db/taxonomy --output {tmp_path}/again"
    )
    assert run(f"estimate-reports {report_args}") == 2
    assert spark.read.parquet(f"{tmp_path}/again/table").count() == 1
    full_library_args = "--estimation-library ~/db/builds/both --ranks species"
    assert run(f"estimate-reports {report_args} {full_library_args}") == 0
    outcomes_df = spark.read.parquet(f"{tmp_path}/again/table")
    assert rows_of(outcomes_df, "sample_id", "moved_reads") == [("S1", 1), ("S2", 0)]


def test_variant_assembly_and_taxid_commands(spark, run, home, tmp_path):
    ref_seq = read_files(home / "genomes/a")["a.fna"].split()[2]
    mutated_seq = ref_seq[:40] + {"A": "C"}.get(ref_seq[40], "A") + ref_seq[41:]
    unknown_seq = random_bases(random.Random(6), 60)
    reads = fastq_text(
        mutated_seq[:70], mutated_seq[5:80], unknown_seq, unknown_seq[:50]
    )
    write_files(tmp_path, {"raw/S.fq.gz": reads})

    def run_and_read(command: str, table: str):
        assert run(f"{command} --output {tmp_path}/out") == 0
        return spark.read.parquet(f"{tmp_path}/out/{table}")

    variants_cmd = f"find-variants --raw {tmp_path}/raw --genomes ~/genomes --target"
    assert rows_of(
        run_and_read(f"{variants_cmd} a", "sites/table"), "pos", "ref_base"
    ) == [(41, ref_seq[40])]
    assert run(f"{variants_cmd} nobody --output {tmp_path}/out") == 1
    assembly_cmd = (
        f"assemble-unclassified --raw {tmp_path}/raw --library ~/db/builds/both"
    )
    assert rows_of(run_and_read(assembly_cmd, "assembly/table"), "length") == [(50,)]
    assert run(f"load-accessions --dump ~/dump --output {tmp_path}/map") == 0
    taxids_cmd = "resolve-taxids --config ~/config.json --genomes ~/genomes"
    taxids_cmd += f" --accessions {tmp_path}/map"
    assert rows_of(run_and_read(taxids_cmd, "table"), "seq_id", "agrees") == [
        ("A.1", True),
        ("B.1", None),
    ]


def test_compact_requires_append_table_and_merges_its_files(spark, tmp_path):
    args = build_parser().parse_args(["compact", "--appended", str(tmp_path)])
    assert execute(spark, args) == 1
    table = AppendTable(spark, str(tmp_path))
    for batch_id in range(3):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert execute(spark, args) == 0
    assert (
        rows_of(table.read()) == [(0,), (1,), (2,)]
        and len(table.read().inputFiles()) == 1
    )
