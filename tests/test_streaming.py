"""Streaming jobs must not lose or duplicate records when they fail between a write and its commit."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from cladewise.sources.tables import SCHEMAS
from cladewise.streaming import jobs
from cladewise.streaming.replay import replay
from tests.comparison import assert_same_table, rows_of


def with_failure_before_commit(
    job_type: type[jobs.StreamingJob],
) -> type[jobs.StreamingJob]:
    """Return a subclass that fails once, after writing its second batch but before the commit."""

    class FailOnceJob(job_type):
        stops = 0

        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            if batch_id == 1 and not self.stops:
                self.stops += 1
                raise ConnectionError("a made-up stop")

        def start(self, stream, **trigger):
            try:
                super().start(stream).awaitTermination()
            except StreamingQueryException as error:
                assert "a made-up stop" in str(error)
            return super().start(stream)

    return FailOnceJob


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (jobs.ReadLanding, "fastq_records", "landed_reads"),
        (jobs.LiveProfile, "fastq_records", "live_kmer_curves"),
        (jobs.LiveAbundance, "abundance_estimates", "live_abundance_cells"),
        (jobs.HourlyOutcomes, "run_notes", "hourly_outcomes"),
        (jobs.StageDurations, "run_notes", "stage_durations"),
    ],
)
def test_batch_retry_is_idempotent(
    study, awkward, tmp_path, job_type, table, statement
):
    job = with_failure_before_commit(job_type)(study.spark, str(tmp_path))
    assert_same_table(replay(study[table], job).toArrow(), awkward.expected(statement))
    assert job.stops == 1


def test_each_read_is_classified_exactly_once(study, awkward, library_folder, tmp_path):
    job = with_failure_before_commit(jobs.LiveClassification)(
        study.spark, str(tmp_path), library_folder.open()
    )
    clade_counts = replay(study["fastq_records"], job, deliveries=4)
    assert_same_table(clade_counts.toArrow(), awkward.expected("live_clade_counts"))
    calls = job.calls.read().drop("sequenced_at")
    assert_same_table(calls.toArrow(), awkward.expected("read_calls"))


def test_malformed_records_are_quarantined(study, tmp_path):
    job = jobs.ReadLanding(study.spark, str(tmp_path))
    replay(study["fastq_records"], job, deliveries=1)
    assert sorted(row.sample_id for row in job.quarantine.read().collect()) == [
        "S6",
        "S8",
        "S8",
    ]


def test_late_record_deduplication_scans_only_matching_partitions(spark, tmp_path):
    job = jobs.ReadLanding(spark, str(tmp_path))
    records = [
        (day, f"{sample}.fq.gz", "@r", "A", "I", datetime(2025, 3, day, tzinfo=UTC))
        for sample in "AB"
        for day in range(1, 6)
    ]
    history, batch = (
        job.transform(spark.createDataFrame(rows, SCHEMAS["fastq_records"]))
        for rows in (records, [records[0], records[4]])
    )
    job.store(history, 0)
    partitions = {
        tuple(file.split("/")[-3:-1]) for file in job.reads.read(batch).inputFiles()
    }
    assert partitions == {
        ("sample_id=A", f"sequenced_on=2025-03-0{day}") for day in (1, 5)
    }
    job.store(batch, 1)
    assert spark.read.parquet(f"{tmp_path}/reads/table").count() == len(records)


def test_batches_clean_up_temporary_tables(spark, awkward, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", f"{tmp_path}/scratch")
    log_entries = session.read.parquet(f"{awkward.folder}/run_notes.parquet")
    replay(log_entries, jobs.StageDurations(session, f"{tmp_path}/out"), deliveries=2)
    assert [path.name.split("-")[1] for path in (tmp_path / "scratch").iterdir()] == [
        "replay"
    ]


def test_stored_log_entries_are_read_only_for_late_arrivals(
    spark, tmp_path, monkeypatch
):
    job = jobs.StageDurations(spark, str(tmp_path))
    row_counts = []
    original_read = job.notes.read

    def read_spy(touched_by):
        row_counts.append(original_read(touched_by).count())
        return original_read(touched_by)

    def process_batch(batch_id: int, *entries: tuple) -> list[tuple]:
        batch = spark.createDataFrame(
            list(entries), "note_id long, status string"
        ).selectExpr(
            "*",
            "timestamp(note_id) noted_at",
            "'S' sample_id",
            "'x' stage",
            "'-' taxon_rank",
        )
        job.store(batch, batch_id)
        return rows_of(job.result(), "note_id", "outcome", "elapsed_seconds")

    monkeypatch.setattr(job.notes, "read", read_spy)
    assert process_batch(0, (1, "START")) == [(1, "OPEN", None)]
    assert process_batch(1, (5, "OK"), (6, "START")) == [
        (1, "OK", 4.0),
        (6, "OPEN", None),
    ]
    for _ in range(2):
        assert process_batch(2, (3, "FAIL"), (8, "SKIP")) == [
            (1, "FAIL", 2.0),
            (6, "SKIP", 2.0),
        ]
    assert row_counts == [0, 5, 5]
