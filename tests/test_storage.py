import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, xxhash64

from cladewise.errors import InputError
from cladewise.storage import (
    DONE_MARKER,
    Location,
    OutputFolder,
    VersionedFolder,
    materialize,
    read_table,
    write_table,
)
from cladewise.streaming import tables
from cladewise.streaming.tables import AppendTable, UpsertTable, compact
from tests.comparison import rows_of


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file for file in materialize(session.range(3)).inputFiles()
    )


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(InputError, match="no finished output"):
        folder.table()
    with folder.publish(size=1) as version:
        write_table(spark.range(1), version / "table")
    with pytest.raises(KeyboardInterrupt), folder.publish(size=2) as version:
        write_table(spark.range(2), version / "table")
        raise KeyboardInterrupt
    assert (folder.table().count(), folder.facts()) == (1, {"size": 1})

    with folder.publish(size=3) as version:
        write_table(spark.range(3), version / "table")
    assert [version.number for version in folder.finished()] == [1, 3]
    assert folder.table().count() == 3


def test_version_history_is_listed_once_and_new_versions_are_detected(
    spark, tmp_path, monkeypatch
):
    for number in (70, 71):
        Location(spark, f"{tmp_path}/version={number}/{DONE_MARKER}").write_json(
            {"n": number}
        )
    reader, writer = (VersionedFolder(spark, str(tmp_path)) for _ in range(2))
    assert reader.facts() == writer.facts() == {"n": 71}

    monkeypatch.setattr(
        Location, "glob", lambda *_: pytest.fail("the history is listed again")
    )
    for number in (72, 73):
        with writer.publish(n=number) as version:
            assert version.number == number
    assert reader.facts() == {"n": 73}
    assert [version.number for version in reader.finished(since=71)] == [71, 72, 73]


@pytest.mark.parametrize("moves_before_stop", range(4))
def test_direct_parquet_read_returns_current_rows_without_duplicates(
    spark, tmp_path, monkeypatch, moves_before_stop
):
    folder = OutputFolder(spark, str(tmp_path))
    original_move = Location.move_to
    completed_moves = []
    (tmp_path / "notes.txt").write_text("not the job's")
    folder.publish_table(spark.range(1))
    with pytest.raises(KeyboardInterrupt), folder.publish() as staging_dir:
        write_table(spark.range(2), staging_dir / "table")
        raise KeyboardInterrupt
    assert spark.read.parquet(f"{tmp_path}/table").count() == 1

    def move_or_fail(source, target):
        if len(completed_moves) == moves_before_stop:
            raise ConnectionError("a made-up stop")
        completed_moves.append(original_move(source, target))

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Location, "move_to", move_or_fail)
        folder.publish_table(spark.range(3))
    assert folder.is_finished() and spark.read.parquet(f"{tmp_path}/table").count() == 3
    assert (tmp_path / "notes.txt").exists() and len(
        [*tmp_path.glob("_superseded/*/table")]
    ) == 1


@pytest.mark.parametrize("rows", [[], [("", 1), ("007", 2), ("a/b=ö", 3)]])
def test_partitioned_table_preserves_keys_and_schema(spark, tmp_path, rows):
    write_table(
        spark.createDataFrame(rows, "key string, n int"), f"{tmp_path}/t", "key"
    )
    stored_df = read_table(spark, f"{tmp_path}/t")
    assert (stored_df.dtypes, rows_of(stored_df)) == (
        [("key", "string"), ("n", "int")],
        rows,
    )


def test_replayed_batch_is_appended_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        assert rows_of(table.append(spark.range(batch_id, batch_id + 1), batch_id)) == [
            (batch_id,)
        ]
    assert rows_of(table.read()) == [(0,), (1,)]


@pytest.mark.parametrize("divided_by", [(), ("day",)])
def test_compaction_preserves_all_rows_and_latest_batch(spark, tmp_path, divided_by):
    def make_batch(batch_id: int):
        return spark.range(4 * batch_id, 4 * batch_id + 4, 1, 2).selectExpr(
            "id", "string(id % 2) day"
        )

    table = AppendTable(spark, str(tmp_path), *divided_by)
    for batch_id in range(4):
        table.append(make_batch(batch_id), batch_id)
    for _ in range(2):
        compact(spark, str(tmp_path))
        assert len(table.read().inputFiles()) == 1 + len(divided_by)
    for batch_id in (3, 4):
        assert rows_of(table.append(make_batch(batch_id), batch_id)) == rows_of(
            make_batch(batch_id)
        )
    assert rows_of(table.read()) == [(n, str(n % 2)) for n in range(20)]


def test_upsert_table_is_readable_as_parquet_after_replays_and_failures(
    spark, tmp_path
):
    def read_stored_rows() -> list[tuple]:
        return rows_of(spark.read.parquet(f"{tmp_path}/table"), "key", "n")

    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("b", None), (None, 2)],
        [],
        [("a", 5), ("c", 3)],
    ]
    expected = {}
    for batch_id, rows in enumerate(batches):
        table = UpsertTable(spark, str(tmp_path), ["key"], shelved_by="key")
        batch_df = spark.createDataFrame(rows, "key string, n int")
        for _ in range(2):
            table.upsert(batch_df, batch_id)
        expected |= dict(rows)
        assert read_stored_rows() == sorted(
            expected.items(), key=lambda row: row[0] or ""
        )
    rows_before = read_stored_rows()
    with pytest.raises(PySparkException, match="a made-up stop"):
        table.accumulate(
            batch_df, 9, n=lambda _: F.max(raise_error("a made-up stop").cast("int"))
        )
    assert read_stored_rows() == rows_of(table.read()) == rows_before


def test_batch_rewrites_only_affected_partitions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], shelved_by="id")
    table.accumulate(spark.range(100).withColumn("n", col("id")), 0, n=F.sum)
    files_before = set(table.read().inputFiles())
    table.accumulate(spark.sql("SELECT 7L AS id, 10L AS n"), 1, n=F.sum)
    assert len(set(table.read().inputFiles()) - files_before) == 1 < len(files_before)
    assert rows_of(table.read()) == [(n, 17 if n == 7 else n) for n in range(100)]


def test_partition_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SHELF_BYTES", 20_000)
    monkeypatch.setattr(tables, "task_count", lambda _: 4)
    writer, reader = (
        UpsertTable(spark, str(tmp_path), ["id"], shelved_by="id") for _ in range(2)
    )
    single_row_df = spark.sql("SELECT 7L AS id, 0L AS n")
    partition_counts = []
    for batch_id, batch_df in enumerate(
        [spark.range(20_000).withColumn("n", xxhash64("id")), single_row_df]
    ):
        writer.upsert(batch_df, batch_id)
        partition_counts.append(len([*tmp_path.glob("table/shelf=*")]))
    parquet_df = spark.read.parquet(f"{tmp_path}/table")
    assert partition_counts == [4, 16]
    assert parquet_df.count() == parquet_df.select("id").distinct().count() == 20_000
    assert rows_of(reader.read(touched_by=single_row_df).filter("id = 7")) == [(7, 0)]
