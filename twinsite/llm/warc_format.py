"""Validate the records of a WARC file, resuming at the next valid record after corruption.

A file may contain gzip members, uncompressed records, or both. Only a read buffer and one member are in memory at once.
A valid member is scanned like an uncompressed file, so one corrupt record does not invalidate its other records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

HEADER_TERMINATOR = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_MAX_START_MARKER_BYTES = 10
_END_OF_HEADER = re.compile(HEADER_TERMINATOR)
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_NUMBER = re.compile(r"[0-9]{1,18}")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BUFFER_BYTES = 1 << 22
_CHUNK_BYTES = 1 << 13


class Record(NamedTuple):
    """A valid record. ``offset`` and ``length`` locate its gzip member, or the record itself if uncompressed."""

    offset: int
    length: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the first validation error in that range.

    If the gap is in a gzip member that also has valid records, ``offset`` and ``length`` locate the member, while
    ``inner_offset`` and ``inner_length`` locate the gap in the decompressed content.
    """

    offset: int
    length: int
    reason: str
    inner_offset: int | None = None
    inner_length: int | None = None


class _CorruptRecordError(Exception):
    """Raised when validation fails. The message is the reason code."""


def recover_records(
    file: BinaryIO, size: int, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield the file's records and the gaps between them, in order. Together they cover every byte."""
    return _scan(_BufferedReader(file, size), _read_member_or_record, max_record_bytes)


class _BufferedReader:
    """Random-access reader that buffers reads and searches to minimize I/O requests."""

    def __init__(self, file: BinaryIO, size: int) -> None:
        self.size = size
        self._file, self._start, self._held = file, 0, b""

    def read(self, offset: int, length: int) -> bytes:
        length = max(0, min(length, self.size - offset))
        if (
            length
            and not self._start <= offset <= self._start + len(self._held) - length
        ):
            self._file.seek(offset)
            self._start, self._held = offset, self._file.read(
                min(max(length, _BUFFER_BYTES), self.size - offset)
            )
        return self._held[offset - self._start : offset - self._start + length]

    def find(self, pattern: re.Pattern, start: int, stop: int) -> int:
        """Return the offset of the first match of a short pattern in the range, or ``stop`` if there is none."""
        for offset in range(start, stop, _CHUNK_BYTES):
            if match := pattern.search(
                self.read(offset, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return min(offset + match.start(), stop)
        return stop


_ParseResult = tuple[list[Record | Gap], int]


def _scan(
    window: _BufferedReader,
    parse: Callable[[_BufferedReader, int, int], _ParseResult],
    limit: int,
) -> Iterator[Record | Gap]:
    """Parse the input sequentially, resuming at the next member or record start marker after a validation error."""
    offset, pending_gap = 0, None
    while offset < window.size:
        try:
            entries, end = parse(window, offset, limit)
        except _CorruptRecordError as error:
            pending_gap = pending_gap or Gap(offset, 0, str(error))
            offset = window.find(_START_MARKER, offset + 1, window.size)
            continue
        if pending_gap:
            yield pending_gap._replace(length=offset - pending_gap.offset)
        yield from entries
        offset, pending_gap = end, None
    if pending_gap:
        yield pending_gap._replace(length=window.size - pending_gap.offset)


def _read_member_or_record(
    window: _BufferedReader, offset: int, limit: int
) -> _ParseResult:
    parse = (
        _read_member
        if window.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC
        else _read_uncompressed_record
    )
    return parse(window, offset, limit)


def _read_member(window: _BufferedReader, offset: int, limit: int) -> _ParseResult:
    """Return the records and gaps in the gzip member at ``offset``, and the member's end offset."""
    content, end = _inflate(window, offset, limit)

    def with_file_offsets(entry: Record | Gap) -> Record | Gap:
        if isinstance(entry, Gap):
            return Gap(offset, end - offset, entry.reason, entry.offset, entry.length)
        return Record(offset, end - offset, entry.fields, entry.payload)

    entries = list(_scan(content, _read_uncompressed_record, limit))
    if len(entries) == 1 and isinstance(entries[0], Gap):
        raise _CorruptRecordError(entries[0].reason)
    return list(map(with_file_offsets, entries)), end


def _inflate(
    window: _BufferedReader, offset: int, limit: int
) -> tuple[_BufferedReader, int]:
    """Decompress the gzip member at ``offset``, verify its checksum, and return its content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    content = io.BytesIO()
    while not decompressor.eof:
        if not (compressed := window.read(offset, _CHUNK_BYTES)):
            raise _CorruptRecordError("truncated")
        try:
            content.write(decompressor.decompress(compressed))
        except zlib.error:
            raise _CorruptRecordError("bad_gzip") from None
        if content.tell() > limit:
            raise _CorruptRecordError("oversized")
        offset += len(compressed) - len(decompressor.unused_data)
    return _BufferedReader(content, content.tell()), offset


def _read_uncompressed_record(
    window: _BufferedReader, offset: int, limit: int
) -> _ParseResult:
    """Parse and validate the uncompressed record at ``offset``, and return it with its end offset."""
    if not _VERSION_LINE.match(window.read(offset, _MAX_START_MARKER_BYTES)):
        raise _CorruptRecordError("no_version_line")
    stop = min(window.size, offset + limit)
    if (header_end := window.find(_END_OF_HEADER, offset, stop)) == stop:
        raise _CorruptRecordError("truncated")
    fields = _fields(window.read(offset, header_end - offset))
    start = header_end + len(HEADER_TERMINATOR)
    length = int(fields["content-length"])
    if (end := start + length + len(HEADER_TERMINATOR)) > window.size:
        raise _CorruptRecordError("truncated")
    if length > limit:
        raise _CorruptRecordError("oversized")
    if window.read(start + length, len(HEADER_TERMINATOR)) != HEADER_TERMINATOR:
        raise _CorruptRecordError("bad_length")

    payload = block = window.read(start, length)
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(HEADER_TERMINATOR)[2]
    if "warc-block-digest" in fields:
        _verify_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields and fields["warc-type"] != "revisit":
        _verify_digest(fields["warc-payload-digest"], payload)
    return [Record(offset, end - offset, fields, payload)], end


def _fields(header: bytes) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name, joining the values of repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]:
        name, colon, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        # A truncated header runs into the next record's header, which duplicates required fields.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise _CorruptRecordError("bad_header")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not _REQUIRED_FIELDS <= fields.keys() or not _NUMBER.fullmatch(
        fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return fields


def _verify_digest(expected_digest: str, content: bytes) -> None:
    """Verify content against a hex or Base32 digest. Skip verification if the algorithm is unsupported."""
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if value != digest.hex() and value.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise _CorruptRecordError("bad_digest")
