"""Distributed reader and writer for WARC 1.1 (ISO 28500) files with one gzip member per record."""

import math
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    length,
    lit,
    md5,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cladewise.errors import require
from cladewise.functions.text import or_empty
from cladewise.llm.text import to_utf8_bytes
from cladewise.llm.warc_ranges import Record, read_records_in_range
from cladewise.operators.skew import lookup
from cladewise.session import get_size_setting, task_count
from cladewise.sources.file_systems import require_existing_path, resolve_file_system
from cladewise.sources.named_files import save_files
from cladewise.storage import Location, materialize, estimate_size_bytes

# The standard profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PAGE_ID_FIELD = "WARC-Page-ID"
BATCH_BYTES = 8 << 20
# Small inputs are split into this many byte ranges per task, subject to a minimum range size.
RANGES_PER_TASK = 4
MIN_RANGE_BYTES = 1 << 20

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame, folder: str, crawled_at: datetime, min_revisit_bytes: int = 1000
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to archives in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is
    written as the response, and the others as revisits that reference it and store no payload.
    Null IDs sort lowest, and rows tied for the highest ID are all written as responses. A null
    ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and line breaks in a
    URL are percent-encoded. Empty input produces an empty folder.

    Each task writes one file named after its partition, so a retry overwrites the earlier attempt.
    """
    require(
        not Location(pages.sparkSession, folder).glob("*"), f"{folder} is not empty"
    )
    pages = pages.select("page_id", "url", to_utf8_bytes("html").alias("payload"))
    pages = pages.withColumn("content", sha2("payload", 256))
    originals = (
        pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    file_name = format_string("part-%06d.warc.gz", spark_partition_id()).alias("file")
    pages = lookup(pages, materialize(originals), ["content"], "left")
    records = pages.select(file_name, _serialise_record(crawled_at).alias("content"))
    save_files(records, folder, member_per_row=True)


def _serialise_record(crawled_at: datetime) -> Column:
    """Return a binary column holding each page's serialised WARC record."""

    def build_record_id(id_col: str) -> Column:
        digest = md5(concat(or_empty(id_col), "content"))
        return regexp_replace(
            digest, "(.{8})(.{4})(.{4})(.{4})(.+)", "<urn:uuid:$1-$2-$3-$4-$5>"
        )

    is_revisit = col("original").isNotNull() & ~col("page_id").eqNullSafe(
        col("original")
    )
    http_header = to_utf8_bytes(format_string(HTTP_HEADER_TEMPLATE, length("payload")))
    block = when(is_revisit, http_header).otherwise(concat(http_header, "payload"))
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(f"{crawled_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        PAGE_ID_FIELD: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(block).cast("string"),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    warc_header = to_utf8_bytes(concat_ws("\r\n", lit("WARC/1.1"), *header_lines))
    return concat(warc_header, lit(b"\r\n\r\n"), block, lit(b"\r\n\r\n"))


def read_warc(
    spark: SparkSession, folder: str, range_bytes: int | None = None
) -> DataFrame:
    """Read all ``*.warc.gz`` files under ``folder``, splitting them into byte ranges.

    A range is at most one file split unless ``range_bytes`` overrides it; the range size never
    affects the result. Each row has the ``path`` and ``offset`` of its gzip member, ``headers``
    with lowercase names, ``record_type``, ``record_id``, ``refers_to``, ``target_uri`` and
    ``payload``, which for an HTTP message is the raw body. Each corrupt region produces one row of
    type ``damaged``, and reading resumes after it. An archive gzipped as a whole is not
    splittable, so a single task streams its records.
    """
    files = spark.read.load(
        require_existing_path(spark, folder).qualified(),
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    max_split_bytes = get_size_setting(
        spark, "spark.sql.files.maxPartitionBytes", "128m"
    )
    target_bytes = estimate_size_bytes(files) // (RANGES_PER_TASK * task_count(spark))
    range_bytes = range_bytes or min(
        max_split_bytes, max(target_bytes, MIN_RANGE_BYTES)
    )
    starts = when(
        col("length") > 0, sequence(lit(0), files.length - 1, lit(range_bytes))
    )
    ranges = files.select("path", explode(starts).alias("start"))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*batch.to_pydict().values()):
                file_system, fs_path = resolve_file_system(path)
                with file_system.open_input_file(fs_path) as file:
                    yield from _to_record_batches(
                        path, read_records_in_range(file, start, start + range_bytes)
                    )

    n_tasks = max(
        task_count(spark), math.ceil(estimate_size_bytes(files) / range_bytes)
    )
    records = ranges.repartition(n_tasks).mapInArrow(
        read_ranges, from_arrow_schema(RECORD_SCHEMA)
    )
    headers = col("headers")
    return records.withColumns(
        {
            "record_type": coalesce(headers["warc-type"], lit("damaged")),
            "record_id": headers["warc-record-id"],
            "refers_to": headers["warc-refers-to"],
            "target_uri": headers["warc-target-uri"],
        }
    )


def _to_record_batches(
    path: str, records: Iterable[Record]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append({"path": path, **record._asdict()})
        buffered_bytes += len(record.payload) + sum(map(len, record.headers.values()))
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given ``columns`` of the response a revisit refers to.

    The struct is null for other record types, and for revisits whose response is missing from the
    input. The input is materialized, so select only the required columns first.
    """
    records = materialize(records)
    referenced_ids = (
        records.where(col("record_type") == "revisit").select("refers_to").distinct()
    )
    originals = (
        records.where(col("record_type") == "response")
        .select(col("record_id").alias("refers_to"), struct(*columns).alias("original"))
        .join(referenced_ids, "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    return lookup(records, materialize(originals), ["refers_to"], "left")
