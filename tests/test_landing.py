"""Read ingestion uses a single shuffle, which spreads a deeply sequenced sample across tasks."""

from pyspark.sql import DataFrameWriter

from cladewise.sources.tables import SCHEMAS
from cladewise.streaming import jobs
from tests.comparison import sum_plan_metric, rows_of


def test_ingested_reads_are_shuffled_once(spark, tmp_path, monkeypatch):
    job = jobs.ReadLanding(spark, str(tmp_path))
    shuffle_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        if path.startswith(f"{tmp_path}/reads/"):
            shuffle_counts.append(
                sum_plan_metric(writer._df, "Exchange", "shuffleRecordsWritten")
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(jobs, "READS_PER_PART", 50, raising=False)
    for batch_id, record_ids in enumerate([[*range(300), 7, 7], range(250, 400)]):
        rows = [(n, "A.fq.gz", f"@r{n}", "AC", "II", None) for n in record_ids]
        job.store(
            job.transform(spark.createDataFrame(rows, SCHEMAS["fastq_records"])),
            batch_id,
        )
    assert rows_of(job.reads.read(), "record_id") == [(n,) for n in range(400)]
    assert shuffle_counts == [302, 150 + 300]
    assert len(job.reads.read().inputFiles()) > 2
