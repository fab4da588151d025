"""Read and write reference genomes as FASTA files, nested at any depth in one folder per genome."""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    last,
    least,
    length,
    lit,
    ltrim,
    regexp_replace,
    repeat,
    shiftleft,
    substr,
    substring_index,
    when,
)

from cladewise.functions.text import WHITE_SPACE, or_empty
from cladewise.operators.genomes import is_chunked
from cladewise.session import get_size_setting
from cladewise.sources.filenames import strip_top_level_folder, top_level_folder
from cladewise.sources.listing import list_files
from cladewise.sources.ranges import byte_ranges, describe_ranges, opened, spread_ranges
from cladewise.sources.textfiles import (
    build_file_fragments,
    read_numbered_lines,
    write_files,
)
from cladewise.vocabulary import FASTA_SUFFIXES

# A contig ID holds the file number in its high bits and the record number in this many low bits.
CONTIG_BITS = 36
CHUNK_BYTES = 1 << 20
HEADER_READ_BYTES = 4096
BASES_PER_LINE = 80

_STRIP_WHITESPACE = str.maketrans("", "", WHITE_SPACE)


def list_fasta(spark: SparkSession, folder: str) -> DataFrame:
    """List FASTA files with their ``genome`` and a ``file_path`` relative to the genome folder."""
    return list_files(spark, folder, FASTA_SUFFIXES).withColumns(
        {
            "genome": top_level_folder("path"),
            "file_path": strip_top_level_folder("path"),
        }
    )


def read_fasta(
    spark: SparkSession, folder: str, listing: DataFrame | None = None
) -> DataFrame:
    """Read one row per FASTA record, with a ``contig_id`` that increases within each file.

    Spark's text source splits files at each ``>`` that starts a line, so large files are read in
    parallel. Text before a file's first header is skipped. Pass ``listing`` to reuse an existing
    file listing. Each record must fit in a single value; :func:`read_pieces` has no such limit.
    """
    pattern = f"*{{{','.join(FASTA_SUFFIXES)}}}"
    records = read_numbered_lines(spark, folder, pattern, separator="\n>")
    files = list_fasta(spark, folder) if listing is None else listing
    text = col("line_text")
    header_line = substring_index(text, "\n", 1)
    return (
        records.filter((col("line_no") > 1) | text.startswith(">"))
        .join(files, "path")
        .select(
            (shiftleft("file_no", CONTIG_BITS) + col("line_no")).alias("contig_id"),
            "genome",
            "file_path",
            concat(expr("if(line_no = 1, '', '>')"), header_line).alias("header_line"),
            substr(text, length(header_line) + 2).alias("seq_lines"),
        )
    )


def read_pieces(
    spark: SparkSession, folder: str, listing: DataFrame | None = None
) -> DataFrame:
    """Read records like :func:`read_fasta`, but split them into chunks at byte range boundaries.

    This keeps a task from loading a whole chromosome, even one stored on a single line. Each chunk
    has its record's ID and header, a ``piece_no`` that increases from 0, and a ``base_offset``
    counting the preceding bases. A first pass summarizes every range except the last in each file,
    and window functions carry the running totals forward to the next range.
    """
    files = list_fasta(spark, folder) if listing is None else listing
    range_size = min(
        CHUNK_BYTES,
        get_size_setting(spark, "spark.sql.files.maxPartitionBytes", "128m"),
    )
    ranges = byte_ranges(
        files.select("file_no", "uri", "genome", "file_path", "bytes"), range_size
    )
    summary_schema = (
        "n_records bigint, header_line string, body_at bigint, base_offset bigint"
    )
    file_window = Window.partitionBy("uri").orderBy("start")
    record_window = Window.partitionBy("uri", "n_records").orderBy("start")
    next_ranges = (
        describe_ranges(
            spread_ranges(ranges.filter("end < bytes")),
            _summarize_range,
            summary_schema,
        )
        .withColumns(
            {
                name: last(name, True).over(file_window)
                for name in ("header_line", "body_at")
            }
        )
        .withColumn("n_records", F.sum("n_records").over(file_window))
        .withColumn("base_offset", F.sum("base_offset").over(record_window))
        .withColumns(
            {"start": col("end"), "end": least(col("end") + range_size, "bytes")}
        )
    )
    enriched_ranges = next_ranges.unionByName(
        ranges.filter("start = 0"), allowMissingColumns=True
    )
    return spread_ranges(enriched_ranges.fillna(0)).mapInArrow(
        _read_sequence_chunks,
        """contig_id bigint, genome string, file_path string, header_line string,
        seq_lines string, piece_no bigint, base_offset bigint""",
    )


def _summarize_range(
    file: pa.NativeFile, start: int, end: int
) -> tuple[int, str | None, int | None, int]:
    """Return a range's record count and its last record's header, body byte offset and base count.

    Only records preceded by a newline are counted. If the last header extends into later ranges,
    they will count its remainder as bases, so that amount is subtracted here to compensate.
    """
    leading_text, records, end = _parse_range(file, start, end)
    if not records:
        return 0, None, None, _count_bases(leading_text)
    header_line, newline, seq_lines = records[-1].partition("\n")
    tail_bytes = bytearray()
    file.seek(end)
    while not newline and (data := file.read(HEADER_READ_BYTES)):
        header_part, newline, _ = data.partition(b"\n")
        tail_bytes += header_part + newline
    header_tail = tail_bytes.decode(errors="replace").removesuffix("\n")
    n_records = len(records) - (start == 0 and not leading_text)
    return (
        n_records,
        header_line + header_tail,
        end + len(tail_bytes),
        _count_bases(seq_lines) - _count_bases(header_tail),
    )


def _read_sequence_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row, file in opened(batches):
        start = max(row["start"], row["body_at"])
        end = row["end"]
        leading_text, records, _ = _parse_range(file, start, max(start, end))
        record_no = row["n_records"] + (start > 0 or bool(leading_text))
        chunks = []
        if leading_text and row["header_line"] is not None:
            chunks.append(
                (
                    record_no,
                    row["header_line"],
                    leading_text,
                    start,
                    max(row["base_offset"], 0),
                )
            )
        for record_no, record in enumerate(records, record_no + 1):
            header_line, newline, seq_lines = record.partition("\n")
            header_line = (
                header_line if newline else _summarize_range(file, start, end)[1]
            )
            chunks.append((record_no, header_line, seq_lines, 0, 0))
        if chunks:
            record_nos, *columns = map(list, zip(*chunks))
            yield pa.record_batch(
                {
                    "contig_id": [
                        (row["file_no"] << CONTIG_BITS) + record_no
                        for record_no in record_nos
                    ],
                    **{
                        name: [row[name]] * len(chunks)
                        for name in ("genome", "file_path")
                    },
                    **dict(
                        zip(
                            ("header_line", "seq_lines", "piece_no", "base_offset"),
                            columns,
                        )
                    ),
                }
            )


def _parse_range(
    file: pa.NativeFile, start: int, end: int
) -> tuple[str, list[str], int]:
    """Return the text before a range's first header, its records, and their end byte offset.

    A multi-byte character belongs to the range that contains its first byte. A trailing newline is
    added to the file's last line if missing.
    """
    read_offset = max(start - 1, 0)
    file.seek(read_offset)
    data = file.read(end + 3 - read_offset)

    def align_to_char_boundary(pos: int) -> int:
        return pos + len(
            list(takewhile(lambda byte: byte >> 6 == 2, data[pos : pos + 3]))
        )

    start_pos = align_to_char_boundary(start - read_offset)
    end_pos = align_to_char_boundary(end - read_offset)
    content = (
        data[start_pos:end_pos] if start else data[:end_pos].removeprefix(BOM_UTF8)
    )
    if content and read_offset + end_pos == file.size():
        content = content.removesuffix(b"\n") + b"\n"
    prefix = "\n" if not start or data[:start_pos].endswith(b"\n") else " "
    text = prefix + content.decode(errors="replace")
    boundaries = [
        1,
        *(match.start() + 1 for match in re.finditer("\n>", text)),
        len(text),
    ]
    leading_text, *records = (text[left:right] for left, right in pairwise(boundaries))
    return leading_text, records, read_offset + end_pos


def _count_bases(seq_lines: str) -> int:
    return len(seq_lines.translate(_STRIP_WHITESPACE))


def write_fasta(
    records: DataFrame,
    folder: str,
    template: str = "{genome}/{file_path}",
    header: str = "header_line",
    order: str = "contig_id",
) -> None:
    """Write records, or chunks with their own newlines. ``header`` and ``order`` are column names."""
    header_line = regexp_replace(header, rf"\A[{WHITE_SPACE}]*>?", ">")
    record = concat(header_line, lit("\n"), or_empty("seq_lines"))
    sort_cols = [order]
    if is_chunked(records):
        text = when(col("piece_no") == 0, record).otherwise(col("seq_lines"))
        sort_cols.append("piece_no")
    else:
        text = when(record.endswith("\n"), record).otherwise(concat(record, lit("\n")))
    write_files(
        build_file_fragments(records, template, text, *sort_cols),
        folder,
        sort_cols,
        divisible=True,
    )


def wrap_sequence_lines(bases: str, base_offset: Column, is_last: Column) -> Column:
    """Wrap a chunk at every ``BASES_PER_LINE`` bases of its contig; end the last with a newline."""
    padded = concat(repeat(lit(" "), (base_offset % BASES_PER_LINE).cast("int")), bases)
    lines = ltrim(regexp_replace(padded, f"(?s).{{{BASES_PER_LINE}}}", "$0\n"))
    return when(is_last & ~lines.endswith("\n"), concat(lines, lit("\n"))).otherwise(
        lines
    )
