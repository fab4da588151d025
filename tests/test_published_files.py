"""Check output files and logs of the masking, study-matrix and estimation jobs on synthetic data."""

from datetime import timedelta

from cladewise.plans.batch import BatchSettings
from cladewise.plans.estimation import estimate_reports
from cladewise.plans.library import mask_genomes
from cladewise.plans.merging import publish_study_matrices
from cladewise.queries.study import Study
from cladewise.sources.abundance_files import ESTIMATE_HEADER
from cladewise.sources.status_log import read_status_log
from cladewise.storage import OutputFolder
from tests.comparison import rows_of
from tests.files import read_files
from tests.studies import write_study
from tests.test_by_hand import NOON, TABLES


def test_masked_genomes_are_tagged_counted_and_validated(spark, tmp_path):
    records = [
        (1, "other", "b.fna", ">x", "cgtcaaaa\naaacg\n"),
        (2, "other", "b.fna", ">y", None),
    ]
    study = Study(spark, write_study(tmp_path, TABLES | {"fasta_records": records}))
    output = OutputFolder(spark, f"{tmp_path}/out")
    inputs = (study["fasta_records"], study["library_builds"], study["genomes"])
    mask_genomes(*inputs, output.path, ["standard", "nameless"])
    assert read_files(tmp_path / "out/files") == {
        "other/other_masked.fna": ">x|kraken:taxid|4\nCGTCNNNNNNNCG\n>y|kraken:taxid|4\n"
    }
    assert rows_of(output.table("counts")) == [("other", 7, 13)]
    errors = rows_of(output.table("errors"))
    assert errors == [("fowl_ref", "no FASTA file"), ("nameless", "no such build")]


def test_study_matrix_uses_latest_files_and_copies_single_input(spark, tmp_path):
    next_day = NOON + timedelta(days=1)
    rerun_rows = [
        ("s", "X", rank, next_day, " T3", 3, "S", 9, 0, 9, 1.0)
        for rank in ("species", "genus")
    ]
    tables = {"abundance_estimates": TABLES["abundance_estimates"] + rerun_rows}
    estimates = Study(spark, write_study(tmp_path, tables))["abundance_estimates"]
    publish_study_matrices(estimates, f"{tmp_path}/out")
    merged, standardized = (
        read_files(tmp_path / "out" / subdir) for subdir in ("files", "standardized")
    )
    assert merged["genus_merged.csv"] == standardized["X/X_genus.csv"]
    assert merged["species_merged.csv"].splitlines() == [
        "classifier,clade,tax_id,BLANK,X",
        "kraken_bracken,T3,3,0.0,1.0",
        "kraken_bracken,T4,4,1.0,0.0",
    ]


def test_estimation_logs_steps_and_stops_at_first_failure(spark, tmp_path):
    study = Study(spark, write_study(tmp_path, TABLES))
    report_lines = study["clade_reports"].filter("run_id = 'r'")
    inputs = (
        report_lines,
        study.stored_distributions,
        study.named_tree,
        f"{tmp_path}/out",
    )
    result = estimate_reports(*inputs, BatchSettings(50, 10, ["family", "species"]))
    assert (result.processed, result.failed, result.exit_status) == (1, 1, 2)
    files = read_files(tmp_path / "out/files")
    assert files.pop("r/X/species.tsv").endswith("T3\t3\tS\t15\t20.0\t35.0\t1.0\n")
    assert files == dict.fromkeys(
        ["r/X/family.tsv", "r/Y/family.tsv"], ESTIMATE_HEADER + "\n"
    )
    log_entries = rows_of(
        read_status_log(spark, f"{tmp_path}/out/log"), "note_id", "sample_id", "status"
    )
    steps = [f"{sample} {status}" for _, sample, status in log_entries]
    assert steps == ["X START", "X START", "Y START", "Y FAIL", "X SKIP", "X OK"]
