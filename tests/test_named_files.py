"""Tests for the named-files data source. All failures here are simulated."""

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from cladewise.session import run_concurrently
from cladewise.sources.named_files import (
    NamedFiles,
    NamedFileWriter,
    concatenate_files,
    save_files,
)
from tests.conftest import session_with_settings
from tests.files import read_files, write_files

ROWS = pa.record_batch(
    {"file": ["a.txt", "a.txt", "in/b.gz"], "content": [b"1", b"2", b"3"]}
)
FILES = {"a.txt": "12", "in/b.gz": "3"}


@pytest.fixture
def writer(tmp_path) -> NamedFileWriter:
    return NamedFiles({"folder": f"file:{tmp_path}"}).writer(
        StructType(), overwrite=False
    )


def failing_batches() -> Iterator[pa.RecordBatch]:
    yield ROWS
    raise ConnectionError("a made-up stop")


def test_failed_attempt_publishes_nothing_and_commit_removes_staged_files(
    writer, tmp_path
):
    with pytest.raises(ConnectionError):
        writer.write(failing_batches())
    assert [path.name for path in tmp_path.iterdir()] == [writer.drafts]
    writer.commit([writer.write(iter([ROWS])) for _ in range(2)])
    assert read_files(tmp_path) == FILES
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a.txt", "in"]


def test_attempt_running_after_job_abort_leaves_no_files(writer, tmp_path):
    def batches_then_abort() -> Iterator[pa.RecordBatch]:
        yield ROWS
        writer.abort([None])

    with pytest.raises(FileNotFoundError):
        writer.write(batches_then_abort())
    assert not list(tmp_path.iterdir())


def test_failed_job_leaves_output_folder_unchanged(cramped, tmp_path):
    write_files(tmp_path, {"0": "earlier"})
    content_expr = "if(id < 900, 'x', raise_error('a made-up fault')) AS content"
    df = cramped.range(0, 1000, 1, 1).selectExpr(
        "string(id DIV 100) AS file", content_expr
    )
    with pytest.raises(Exception, match="a made-up fault"):
        save_files(df, str(tmp_path))
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("0", "earlier")
    ]


def test_new_session_supports_concurrent_writes_to_one_folder(spark, tmp_path):
    session = session_with_settings(spark, {})

    def make_save_task(file_no: int):
        df = session.sql(
            f"SELECT '{file_no}.txt' AS file, nullif('{file_no}', '0') AS content"
        )
        return lambda: save_files(df, str(tmp_path))

    run_concurrently(session, *map(make_save_task, range(4)))
    assert read_files(tmp_path) == {
        "0.txt": "",
        "1.txt": "1",
        "2.txt": "2",
        "3.txt": "3",
    }


def test_per_row_gzip_members_are_concatenated_without_recompression(spark, tmp_path):
    ids_df = spark.range(0, 4, 1, 1)
    content_df = ids_df.selectExpr(
        "(id DIV 2) || '.gz' AS file", "'é' || id AS content"
    )
    save_files(content_df, f"{tmp_path}/parts", member_per_row=True)
    parts_df = ids_df.filter("id < 2").selectExpr(
        "'all.gz' AS file", "id || '.gz' AS part"
    )
    concatenate_files(parts_df, f"{tmp_path}/joined", f"{tmp_path}/parts")
    compressed = (tmp_path / "joined/all.gz").read_bytes()
    assert gzip.decompress(compressed).decode() == "é0é1é2é3"
    assert zlib.decompressobj(31).decompress(compressed).decode() == "é0"
