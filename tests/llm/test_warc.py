import gzip
import random
import tracemalloc
import zlib
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from cladewise.errors import InputError
from cladewise.llm import queries, statements, warc
from cladewise.llm.warc_ranges import GZIP_MAGIC, read_records_in_range
from tests.comparison import assert_same_table, rows_of
from tests.llm.corpora import random_text, run_sql, make_arrow_table, write_tables

PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "content": pa.int32(),
    }
)
CRAWLED_AT = datetime(2025, 3, 1, tzinfo=UTC)


def make_gzip_member(payload: bytes, level: int = 6, copies: int = 1) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress((header + payload + b"\r\n\r\n") * copies, level)


def read_in_ranges(content: bytes, range_size: int) -> list[tuple[int, bool, bytes]]:
    return [
        (record.offset, bool(record.headers), record.payload)
        for start in range(0, len(content), range_size)
        for record in read_records_in_range(
            pa.BufferReader(content), start, start + range_size
        )
    ]


@pytest.mark.parametrize("size", [1, 2, 50, 10_000])
def test_each_record_belongs_to_exactly_one_range(size):
    payloads = [
        b"",
        GZIP_MAGIC * 9,
        make_gzip_member(b"an archive within a payload"),
        b"last",
    ]
    content = b"".join(
        make_gzip_member(payload, level=0) for payload in payloads
    ) + make_gzip_member(b"two", copies=2)
    assert [record[2] for record in read_in_ranges(content, size)] == [
        *payloads,
        b"two",
        b"two",
    ]


@pytest.mark.parametrize("size", [9_000, 70_000])
def test_large_nested_archive_is_read_as_single_payload(size):
    rng = random.Random(1)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(900)) for _ in range(300))
    payloads = [*(rng.randbytes(30_000) for _ in range(4)), nested_archive, b"after"]
    content = b"".join(make_gzip_member(payload, level=0) for payload in payloads)
    assert [record[2] for record in read_in_ranges(content, size)] == payloads


@pytest.mark.parametrize("size", [1, 7, 100, 10_000])
def test_corruption_is_reported_once_and_reading_continues(size):
    # Synthetic corruption: leading junk, a bad checksum, a non-WARC member and a truncated member.
    bad_checksum_member = make_gzip_member(b"lost")[:-8] + bytes(8)
    parts = [
        b"junk",
        make_gzip_member(b"a"),
        bad_checksum_member,
        make_gzip_member(b"b"),
        gzip.compress(b"no record"),
    ]
    parts += [make_gzip_member(b"c"), make_gzip_member(b"torn")[:-5]]
    offsets = [len(b"".join(parts[:n])) for n in range(len(parts))]
    payloads = [b"", b"a", b"", b"b", b"", b"c", b""]
    expected = [
        (offset, bool(payload), payload) for offset, payload in zip(offsets, payloads)
    ]
    assert read_in_ranges(b"".join(parts), size) == expected


def test_multi_record_gzip_member_is_streamed_with_bounded_memory():
    payload = random.Random(2).randbytes(50_000)
    content = make_gzip_member(payload, level=1, copies=300) + make_gzip_member(
        b"after"
    )
    tracemalloc.start()
    try:
        sizes = [
            len(record.payload)
            for record in read_records_in_range(pa.BufferReader(content), 0, 1000)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == [len(payload)] * 300 and peak_bytes < 20 * len(payload)
    assert [record[2] for record in read_in_ranges(content, 4 << 20)] == [
        payload
    ] * 300 + [b"after"]


@pytest.mark.parametrize(
    "ending",
    # Synthetic malformed records: non-WARC text, a truncated header, a missing WARC-Type, and a
    # block shorter than its Content-Length.
    [
        b"other",
        b"WARC/1.0\r\nWARC-Ty",
        b"WARC/1.0\r\nContent-Length: 0\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 9\r\n\r\nshort",
    ],
)
def test_member_ending_in_malformed_record_is_reported_as_corrupt(ending):
    corrupt_member = gzip.compress(gzip.decompress(make_gzip_member(b"sound")) + ending)
    actual = read_in_ranges(corrupt_member + make_gzip_member(b"after"), 10)
    assert actual == [(0, False, b""), (len(corrupt_member), True, b"after")]


def test_pages_round_trip_through_warc(cramped, tmp_path):
    large_html = "é" * 500
    # A synthetic page and URL that attempt WARC record and header injection.
    injection_html = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
    )
    rows = [
        (1, "http://a.example/\r\nWARC-Type: x", injection_html, 7),
        (2, None, None),
        (3, "u", random_text(3, 200_000)),
        (None, "u", large_html),
        (4, "u", large_html),
        (5, "u", large_html),
        (5, "u", large_html),
    ]
    warc.write_warc(
        cramped.createDataFrame(make_arrow_table(rows, PAGE_SCHEMA)),
        str(tmp_path),
        CRAWLED_AT,
    )
    records_df = warc.resolve_revisits(
        warc.read_warc(cramped, str(tmp_path), 50_000), "payload"
    )
    result_df = records_df.selectExpr(
        "bigint(headers['warc-page-id']) AS id",
        "record_type",
        "target_uri",
        "string(coalesce(original.payload, payload)) AS html",
    )
    assert rows_of(result_df) == [
        (None, "revisit", "u", large_html),
        (1, "response", "http://a.example/%0D%0AWARC-Type: x", injection_html),
        (2, "response", "about:blank", ""),
        (3, "response", "u", rows[2][2]),
        (4, "revisit", "u", large_html),
        (5, "response", "u", large_html),
        (5, "response", "u", large_html),
    ]
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(large_html.encode()) == 2
    with pytest.raises(InputError, match="not empty"):
        warc.write_warc(
            cramped.createDataFrame(make_arrow_table([], PAGE_SCHEMA)),
            str(tmp_path),
            CRAWLED_AT,
        )


@pytest.mark.parametrize("n_pages", [0, 240])
def test_query_matches_reference_sql(spark, tmp_path, n_pages):
    htmls = ["é" * 500, "é" * 500, "x" * 999, None, ""]
    rows = [
        (n, f"u{n}", htmls[n % 6] if n % 6 < 5 else random_text(n % 60, 300))
        for n in range(n_pages)
    ]
    data_dir = write_tables(tmp_path, pages=make_arrow_table(rows, PAGE_SCHEMA))
    actual = queries.archived_pages(spark, data_dir).toArrow()
    assert_same_table(actual, run_sql(data_dir, statements.ARCHIVED_PAGES))


def read_sequentially(content: bytes) -> list[tuple[int, bytes]]:
    """Decompress the gzip members in order and return each one's offset and content block."""
    records, remaining = [], content
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ") for line in header.split(b"\r\n")[1:])
        records.append(
            (len(content) - len(remaining), body[: int(fields[b"Content-Length"])])
        )
        remaining = decompressor.unused_data
    return records


@pytest.mark.parametrize("split_bytes", [211, 5_000])
def test_parallel_read_matches_sequential_read(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)

    def random_payload() -> bytes:
        # Synthetic false member boundaries: gzip magic bytes, and nested members stored uncompressed.
        fragments = [
            GZIP_MAGIC,
            make_gzip_member(b"within"),
            rng.randbytes(rng.randrange(900)),
        ]
        return b"".join(rng.choices(fragments, k=rng.randrange(5)))

    content = b"".join(
        make_gzip_member(random_payload(), rng.choice([0, 6])) for _ in range(150)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(content)
    records_df = warc.read_warc(spark, str(tmp_path), split_bytes)
    assert rows_of(records_df, "offset", "payload") == read_sequentially(content)
