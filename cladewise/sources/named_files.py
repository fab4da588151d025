"""A Spark data source that writes files named by a column, such as ``S1/species.tsv``.

Spark's built-in writers cannot set file names. Here each task writes to the job's hidden staging
folder and commits by moving its files to their final paths after consuming its last row. An attempt
that fails or is lost before then leaves no visible output, and a retry replaces whole files. When
Spark commits or aborts the job, the staging folder is deleted along with any leftover files.
"""

import gzip
import posixpath
import threading
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from cladewise.functions.batches import group_sorted_batches
from cladewise.sources.file_systems import resolve_shared_folder
from cladewise.storage import Location

COPY_BUFFER_BYTES = 8 << 20

# A session's Python data source registry is initialized lazily, which is not thread-safe.
_registration_lock = threading.Lock()


def save_files(df: DataFrame, folder: str, member_per_row: bool = False) -> None:
    """Write each row's ``content`` (string or binary) to its ``file`` under ``folder``.

    A file's rows must be contiguous and sorted within one partition. Files ending in ``.gz`` are
    compressed with one gzip member per Arrow batch, or per row, so they can be read by byte range.
    """
    content = coalesce(col("content").cast("binary"), lit(b"")).alias("content")
    _save(
        df.select("file", content), folder, member="row" if member_per_row else "batch"
    )


def concatenate_files(df: DataFrame, folder: str, parts_folder: str) -> None:
    """Write files like :func:`save_files`, copying the bytes of each row's ``part`` file."""
    parts_path = Location(df.sparkSession, parts_folder).qualified()
    _save(df.select("file", "part"), folder, parts=parts_path)


def _save(df: DataFrame, folder: str, **options: str) -> None:
    target = Location(df.sparkSession, folder)
    target.make_folder()
    with _with_registered_format(df.sparkSession):
        df.write.save(
            None, NamedFiles.name(), "append", folder=target.qualified(), **options
        )


@contextmanager
def _with_registered_format(spark: SparkSession) -> Iterator[None]:
    """Temporarily make ``spark`` the active session, registering the data source if needed.

    Spark looks up Python data sources in the thread's active session, not the DataFrame's session.
    """
    session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        registry = spark._jsparkSession.sessionState().dataSourceManager()
        with _registration_lock:
            if not registry.dataSourceExists(NamedFiles.name()):
                spark.dataSource.register(NamedFiles)
        yield
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


class NamedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "cladewise_files"

    def writer(self, schema: StructType, overwrite: bool) -> "NamedFileWriter":
        folder = self.options["folder"]
        staging_folder = f".{uuid.uuid4().hex}.drafts"
        file_system, base_path = resolve_shared_folder(folder)
        file_system.create_dir(f"{base_path}/{staging_folder}")
        member_per_row = self.options.get("member") == "row"
        return NamedFileWriter(
            folder, staging_folder, self.options.get("parts"), member_per_row
        )


@dataclass(frozen=True)
class NamedFileWriter(DataSourceArrowWriter):
    """Writer for one job. Tasks commit their own files, so no file names are sent to the driver."""

    folder: str
    drafts: str
    parts: str | None
    member_per_row: bool

    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        file_system, base_path = resolve_shared_folder(self.folder)
        attempt_prefix = f"{base_path}/{self.drafts}/{uuid.uuid4().hex}"
        names = []
        for name, file_batches in group_sorted_batches(batches, "file"):
            with file_system.open_output_stream(
                f"{attempt_prefix}-{len(names)}"
            ) as stream:
                stream.writelines(
                    self._copied(file_batches)
                    if self.parts
                    else self._encoded(name, file_batches)
                )
            names.append(name)
        for i, name in enumerate(names):
            file_system.create_dir(posixpath.dirname(f"{base_path}/{name}"))
            file_system.move(f"{attempt_prefix}-{i}", f"{base_path}/{name}")
        return WriterCommitMessage()

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        self._discard_drafts()

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        self._discard_drafts()

    def _discard_drafts(self) -> None:
        file_system, base_path = resolve_shared_folder(self.folder)
        # A superseded task attempt may still be writing here, which must not fail a completed job.
        with suppress(OSError):
            file_system.delete_dir(f"{base_path}/{self.drafts}")

    def _encoded(
        self, name: str, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.Buffer | bytes]:
        for contents in (batch["content"] for batch in batches):
            if not self.member_per_row:
                content_list = pa.ListArray.from_arrays(
                    [0, len(contents)], contents.cast(pa.binary())
                )
                contents = pc.binary_join(content_list, b"")
            for block in (content.as_buffer() for content in contents):
                yield (
                    gzip.compress(block, 1, mtime=0) if name.endswith(".gz") else block
                )

    def _copied(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Buffer]:
        file_system, base_path = resolve_shared_folder(self.parts)
        for part in (part for batch in batches for part in batch["part"].to_pylist()):
            with file_system.open_input_stream(
                f"{base_path}/{part}", compression=None
            ) as stream:
                while block := stream.read_buffer(COPY_BUFFER_BYTES):
                    yield block
