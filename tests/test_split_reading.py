"""Tests for parallel file reads and directory listing. The corrupt files are synthetic."""

import gzip
import itertools
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from cladewise.operators import skew
from cladewise.sources import fastq, listing
from tests.brute_force import random_bases
from tests.comparison import get_executed_plan, rows_of
from tests.conftest import session_with_settings
from tests.files import write_files


def session_with_split_size(spark, n_bytes: int):
    return session_with_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(n_bytes)}
    )


def make_ambiguous_fastq(
    rng: random.Random, n_records: int, line_end: str = "\n"
) -> bytes:
    """Generate FASTQ records whose quality lines look like header and separator lines."""
    sequences = [
        random_bases(rng, rng.choice([0, 30, 60, 700])) for _ in range(n_records)
    ]
    records = (
        (f"@é{n}", s, "+", rng.choice("@+") * len(s)) for n, s in enumerate(sequences)
    )
    return "".join(line + line_end for record in records for line in record).encode()


def split_into_gzip_members(
    rng: random.Random, text: bytes, n_members: int
) -> list[bytes]:
    offsets = [0, *sorted(rng.choices(range(len(text)), k=n_members - 1)), len(text)]
    return [
        gzip.compress(text[start:end]) for start, end in itertools.pairwise(offsets)
    ]


@pytest.fixture(scope="module")
def awkward_files(tmp_path_factory) -> str:
    rng = random.Random(5)
    text = make_ambiguous_fastq(rng, 60)
    members = split_into_gzip_members(rng, text, 50)
    line_members = [gzip.compress(line) for line in text.splitlines(keepends=True)[:60]]
    embedded_gzip_record = (
        b"@decoy\n" + gzip.compress(b"@x\nAC\n+\nII\n" * 3) * 30 + b"\n+\nI\n"
    )
    files = {
        "anywhere": members,
        "windows": split_into_gzip_members(
            rng, make_ambiguous_fastq(rng, 30, "\r\n"), 40
        ),
        "by_line": line_members,
        "padded": [member + bytes(70) + gzip.compress(b"") for member in members],
        "lanes": [gzip.compress(text)] * 3,
        "unended": split_into_gzip_members(rng, text[:-1], 20),
        "blank_end": [*members, *[gzip.compress(b"\n")] * 11],
        "cut": members[:30],
        "torn": [*members[:-1], members[-1][:-11]],
        "decoy": [
            *members,
            gzip.compress(embedded_gzip_record, compresslevel=0),
            *members,
        ],
    }
    for i in range(20, 25):
        files[f"junk{i}"] = [*line_members[:i], b"no gzip", *line_members[i:]]
        files[f"checksum{i}"] = [
            *members[:i],
            members[i][:-8] + b"\1" * 8,
            *members[i + 1 :],
        ]
    contents_by_name = {
        f"{name}.fq.gz": b"".join(parts) for name, parts in files.items()
    }
    return write_files(tmp_path_factory.mktemp("members"), contents_by_name)


@pytest.mark.parametrize(("glob", "split"), [("junk*", 100), ("*", 800), ("*", 2500)])
def test_rows_ids_and_errors_are_independent_of_split_size(
    spark, awkward_files, glob, split
):
    path_pattern = f"{awkward_files}/{glob}"
    unsplit_rows = rows_of(fastq.read_fastq(spark, path_pattern))
    assert {row[-1] for row in unsplit_rows} >= {None, "damaged gzip data"}
    assert (
        rows_of(fastq.read_fastq(session_with_split_size(spark, split), path_pattern))
        == unsplit_rows
    )


def test_file_is_decompressed_in_parallel_without_shuffling_text(spark, tmp_path):
    rng = random.Random(6)
    session = session_with_split_size(spark, 2000)
    text = make_ambiguous_fastq(rng, 400)
    folder = write_files(
        tmp_path, {"a.fq.gz": b"".join(split_into_gzip_members(rng, text, 300))}
    )
    records = fastq.read_fastq(session, folder)
    assert get_executed_plan(records).count("MapInArrow") == 1
    assert records.select(spark_partition_id()).distinct().count() > 4
    assert rows_of(records, "record_id", "seq") == list(
        enumerate(text.decode().split("\n")[1::4])
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_breadth_first_listing_assigns_same_file_numbers(
    spark, tmp_path, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(listing, "FURTHER_FOLDERS", 0)
        monkeypatch.setattr(skew, "ONE_TASK_BYTES", 0)
    folders = map("".join, itertools.product(["", "a/", "a-b/", "_ö.x/"], repeat=3))
    names = sorted(
        {f"{folder}{name}" for folder in folders for name in ("Z.x", "b.x", "c.y")}
    )
    write_files(tmp_path, {name: name for name in names})
    (tmp_path / "empty").mkdir()
    actual = rows_of(
        listing.list_files(spark, str(tmp_path), (".x",)), "file_no", "path", "bytes"
    )
    expected_names = [name for name in names if name.endswith(".x")]
    assert actual == [
        (n, name, len(name.encode())) for n, name in enumerate(expected_names)
    ]
