"""Read the records that start within a byte range of a gzip-compressed WARC file."""

import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

# Start of a gzip member: the two magic bytes, then the ID of its only compression method, deflate.
GZIP_MAGIC = b"\x1f\x8b\x08"
# Maximum size of a stored (uncompressed) deflate block, after which a new block header is written.
STORED_BLOCK_BYTES = 65535
READ_BYTES = 16 << 10

_HEADER = re.compile(rb"WARC/\d+\.\d+\r\n((?:[^\r\n]++\r\n)++)\r\n")
_FIELD = re.compile(r"([^:\s]+):((?:[^\r]|\r\n[ \t])*+)")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_LINE_ENDS = re.compile(rb"[\r\n]*")


class Record(NamedTuple):
    """A WARC record and the offset of its gzip member. Empty headers mark a corrupt region."""

    offset: int
    headers: dict[str, str]
    payload: bytes


class _GzipMember(NamedTuple):
    start: int
    end: int
    records: Iterable[Record]


def read_records_in_range(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[Record]:
    """Yield the records whose gzip members start in ``[start, end)``, even if they extend past it.

    A corrupt region is reported by the range that owns the preceding member, or by the first range
    if the region is at the start of the file.
    """
    expected_offset = 0 if start == 0 else None
    for member in _iter_gzip_members(file, _find_safe_start(file, start, end), end):
        if member.start >= start:
            if expected_offset not in (None, member.start):
                yield Record(expected_offset, {}, b"")
            yield from member.records
            expected_offset = member.end
    if expected_offset not in (None, file.size()) and not _decode_gzip_member(
        file, expected_offset
    ):
        yield Record(expected_offset, {}, b"")


def _find_safe_start(file: pa.NativeFile, start: int, end: int) -> int:
    """Return a start offset that yields the same members in the range as a full-file scan.

    A payload may itself be an archive whose members deflate stores verbatim, but a contiguous run
    of such nested members cannot be longer than a stored block. On finding a shorter run, the
    search backtracks until it reaches the enclosing record or passes the corruption that ended
    the run.
    """
    scan_start, step = start, STORED_BLOCK_BYTES
    while scan_start > 0:
        first = member = next(_iter_gzip_members(file, scan_start, end), None)
        if not first:
            return end
        while member and member.end < min(
            first.start + STORED_BLOCK_BYTES + 1, file.size()
        ):
            member = _decode_gzip_member(file, member.end)
        if member:
            return first.start
        scan_start, step = scan_start - step, 2 * step
    return 0


def _iter_gzip_members(
    file: pa.NativeFile, position: int, end: int
) -> Iterator[_GzipMember]:
    """Yield valid members that start before ``end``, resyncing on the magic bytes after a gap."""
    while position < min(end, file.size()):
        if member := _decode_gzip_member(file, position):
            yield member
            position = member.end
        else:
            magic_offset = file.read_at(READ_BYTES + len(GZIP_MAGIC), position).find(
                GZIP_MAGIC, 1
            )
            position += magic_offset if magic_offset > 0 else READ_BYTES


def _decode_gzip_member(file: pa.NativeFile, start: int) -> _GzipMember | None:
    """Decode the member at ``start``, or return None on bad data, checksum or partial records.

    A member usually holds one record, but an archive gzipped as a whole is a single member. Such a
    member is only validated here, and is decompressed again when its records are iterated.
    """
    reader = _GzipMemberReader(file, start)
    try:
        records = reader.records()
        first = next(records)
        n_remaining = sum(1 for _ in records)
    except (_MalformedMemberError, zlib.error):
        return None
    return _GzipMember(
        start,
        reader.end,
        _GzipMemberReader(file, start).records() if n_remaining else [first],
    )


class _MalformedMemberError(Exception):
    """Raised when the input is not a complete gzip member containing complete WARC records."""


class _GzipMemberReader:
    """Decompresses one gzip member record by record. ``end`` is the first unconsumed offset."""

    def __init__(self, file: pa.NativeFile, start: int):
        self._file = file
        self._start = start
        self.end = start
        self._inflater = zlib.decompressobj(wbits=31)
        self._content = bytearray()

    def records(self) -> Iterator[Record]:
        yield self._take_record()
        while self._content or self._inflate_more():
            del self._content[: _LINE_ENDS.match(self._content).end()]
            if self._content:
                yield self._take_record()

    def _take_record(self) -> Record:
        headers = self._take_headers()
        length = headers.get("content-length", "")
        if "warc-type" not in headers or not re.fullmatch("[0-9]{1,18}", length):
            raise _MalformedMemberError
        block = self._take(int(length))
        if headers.get("content-type", "").startswith("application/http"):
            block = b"".join(_BLANK_LINE.split(block, maxsplit=1)[1:])
        return Record(self._start, headers, block)

    def _take_headers(self) -> dict[str, str]:
        while not (header := _HEADER.match(self._content)):
            is_partial = (
                b"WARC/".startswith(self._content[:5])
                and b"\r\n\r\n" not in self._content
            )
            if not (is_partial and self._inflate_more()):
                raise _MalformedMemberError
        lines = self._take(header.end())[slice(*header.span(1))]
        fields = _FIELD.findall(lines.decode(errors="replace"))
        return {
            name.lower(): value.replace("\r\n", "").strip(" \t")
            for name, value in fields
        }

    def _take(self, size: int) -> bytes:
        while len(self._content) < size:
            if not self._inflate_more():
                raise _MalformedMemberError
        data = bytes(self._content[:size])
        del self._content[:size]
        return data

    def _inflate_more(self) -> bool:
        """Decompress the next chunk into the buffer. Return False if the member has ended."""
        if self._inflater.eof:
            return False
        if not (chunk := self._file.read_at(READ_BYTES, self.end)):
            raise _MalformedMemberError
        self._content += self._inflater.decompress(chunk)
        self.end += len(chunk) - len(self._inflater.unused_data)
        return True
