"""Tests for wide, sparse abundance matrices with far more cells than input values."""

from cladewise.operators.matrices import merge_samples
from cladewise.sources import abundance_files
from cladewise.storage import materialize
from tests.comparison import sum_plan_metric
from tests.conftest import session_with_settings

SAMPLES = [f"S{n:03}" for n in range(600)]
TAXA = range(100, 300)
SCHEMA = (
    "taxon_rank string, classifier string, clade string, tax_id int, sample_id string, "
    "abundance double"
)


def test_cells_are_not_shuffled_or_written_individually(spark, tmp_path, monkeypatch):
    session = session_with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    abundances = {
        (TAXA[n % len(TAXA)], sample): n / 8 for n, sample in enumerate(SAMPLES)
    }
    rows = [
        ("genus", "c", "t", *key, abundance) for key, abundance in abundances.items()
    ]
    abundance_df = session.createDataFrame(rows, SCHEMA)
    samples = abundance_df.select("taxon_rank", "sample_id")
    n_cells = len(TAXA) * len(SAMPLES)
    cells = merge_samples(abundance_df, samples, ["taxon_rank"])
    assert sum_plan_metric(cells, "Exchange", "shuffleRecordsWritten") < n_cells / 10

    original_write_files = abundance_files.write_files

    def check_count_and_write(fragments, *args, **kwargs):
        assert fragments.count() < n_cells / 10
        original_write_files(fragments, *args, **kwargs)

    monkeypatch.setattr(abundance_files, "write_files", check_count_and_write)
    abundance_files.write_matrices(materialize(cells), samples, str(tmp_path))
    lines = [["classifier", "clade", "tax_id", *SAMPLES]]
    lines += (
        ["c", "t", n, *(abundances.get((n, sample), 0.0) for sample in SAMPLES)]
        for n in TAXA
    )
    expected = "".join(",".join(map(str, line)) + "\n" for line in lines)
    assert (tmp_path / "genus_merged.csv").read_text() == expected
