"""Encode and decode WARC records (ISO 28500), parsing headers first and reading blocks lazily.

Each record is written as a separate gzip member. The member header stores its length in the
conventional ``sl`` extra field, which lets a reader skip it without decompressing it.

Any file with one member per record is splittable, regardless of the writer. Readers of adjacent
splits search for the same record boundary: the first record at or after the split offset. A false
boundary would end the earlier split mid-record, raising an error rather than returning wrong data.
"""

from __future__ import annotations

import gzip
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_RECORD_START = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
# FEXTRA flag; no mtime; unknown OS; 12-byte extra field with 8 bytes of "sl" data.
_MEMBER_START = _GZIP_MAGIC + b"\x04" + b"\0\0\0\0\0\xff" + b"\x0c\0sl\x08\0"
_MEMBER_LENGTHS_FORMAT = "<II"
_MEMBER_HEAD_BYTES = len(_MEMBER_START) + 8

# Chunk size, in compressed bytes, when scanning for headers.
_PEEK_BYTES = 512

# Chunk size, in bytes, when scanning for record boundaries.
_SEARCH_BYTES = 1 << 16

# Maximum size of a stored (uncompressed) deflate block before another block header is required.
_MAX_STORED_BLOCK_BYTES = 65_535

# Headers keyed by lowercase name, and a function that reads the content block.
Record = tuple[dict[str, str], Callable[[], bytes]]


def encode_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Encode one record as a gzip member, percent-encoding control characters in header values."""
    lines = ["WARC/1.1"]
    for name, value in {**headers, "Content-Length": str(len(block))}.items():
        if not value.isprintable():
            value = re.sub(
                r"[\x00-\x1f\x7f]", lambda match: f"%{ord(match[0]):02X}", value
            )
        lines.append(f"{name}: {value}")
    record = b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])
    compressor = zlib.compressobj(level, wbits=-zlib.MAX_WBITS)
    body = compressor.compress(record) + compressor.flush()
    trailer = struct.pack(_MEMBER_LENGTHS_FORMAT, zlib.crc32(record), len(record))
    lengths = struct.pack(
        _MEMBER_LENGTHS_FORMAT,
        _MEMBER_HEAD_BYTES + len(body) + len(trailer),
        len(record),
    )
    return b"".join([_MEMBER_START, lengths, body, trailer])


def read_records(
    file: BinaryIO, start: int = 0, stop: int | None = None
) -> Iterator[Record]:
    """Yield records from a seekable file, either uncompressed or gzipped.

    Read a record's block before advancing to the next record. Unread blocks are skipped; in gzip
    members without a length field, they are decompressed and discarded. Truncated or malformed
    input raises an error.

    Byte ranges ``start:stop`` that partition the file yield each record exactly once. If the file
    is uncompressed or a single gzip member, the first split yields all records.
    """
    file_size = file.seek(0, 2)
    stop = file_size if stop is None else min(stop, file_size)
    if start:
        start = _find_record_boundary(file, start, stop, file_size)
    if start < stop:
        stop = _find_record_boundary(file, stop, file_size, file_size)
    while start < stop:
        header = _peek(file, start, _MEMBER_HEAD_BYTES)
        if header[:4] + header[10:-8] != _MEMBER_START[:4] + _MEMBER_START[10:]:
            is_uncompressed = not header.startswith(_GZIP_MAGIC)
            yield from _read_sequentially(
                file
                if is_uncompressed
                else gzip.GzipFile(fileobj=_BoundedReader(file, stop))
            )
            return
        length, _ = struct.unpack(_MEMBER_LENGTHS_FORMAT, header[-8:])
        start += length
        if length <= len(header) or start > stop:
            raise ValueError("a record is cut off")
        yield _read_gzip_member(file, start)


class _BoundedReader(NamedTuple):
    """A file wrapper that reports EOF at offset ``stop``."""

    file: BinaryIO
    stop: int

    def read(self, size: int) -> bytes:
        return self.file.read(min(size, self.stop - self.file.tell()))


def _peek(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    data = file.read(size)
    file.seek(offset)
    return data


def _find_record_boundary(file: BinaryIO, start: int, stop: int, file_size: int) -> int:
    """Return the first offset in ``start:stop`` where a gzip member starts a record, or ``stop``."""
    if _peek(file, 0, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return stop
    for offset in range(start, stop, _SEARCH_BYTES):
        data = _peek(
            file, offset, min(_SEARCH_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1
        )
        for match in re.finditer(_GZIP_MAGIC, data):
            if _is_record_boundary(file, offset + match.start(), file_size):
                return offset + match.start()
    return stop


def _is_record_boundary(file: BinaryIO, start: int, file_size: int) -> bool:
    """Return whether valid gzip members begin at ``start`` with a WARC record.

    Members must stay valid until EOF or beyond the maximum stored block size. A nested archive has
    members that look like top-level ones, but the outer deflate block headers interrupt them.
    """
    offset, prefix = start, b""
    while offset < min(file_size, start + _MAX_STORED_BLOCK_BYTES + 1):
        file.seek(offset)
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        while not decompressor.eof:
            data = file.read(_PEEK_BYTES)
            try:
                prefix = (prefix + decompressor.decompress(data))[: len(_RECORD_START)]
            except zlib.error:
                return False
            if not data or not _RECORD_START.startswith(prefix):
                return False
        offset = file.tell() - len(decompressor.unused_data)
    return prefix == _RECORD_START


def _read_gzip_member(file: BinaryIO, end: int) -> Record:
    decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
    buffer = b""
    while BLANK_LINE not in buffer and file.tell() < end:
        buffer += decompressor.decompress(
            file.read(min(_PEEK_BYTES, end - file.tell()))
        )
    raw_headers, _, block_prefix = buffer.partition(BLANK_LINE)
    headers, length = _parse_headers(raw_headers)

    def read_block() -> bytes:
        return _require_bytes(
            length, block_prefix + decompressor.decompress(file.read(end - file.tell()))
        )

    return headers, read_block


def _read_sequentially(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline():
        lines = []
        while line.strip():
            lines.append(line)
            line = stream.readline()
        if not lines:
            continue
        headers, length = _parse_headers(b"".join(lines).rstrip())
        end = stream.tell() + length
        yield headers, lambda length=length: _require_bytes(length, stream.read(length))
        stream.seek(end)
        if stream.readline(2) not in (b"\r\n", b"\n"):
            raise ValueError("a record is cut off, or longer than it says")


def _require_bytes(length: int, data: bytes) -> bytes:
    if len(data) < length:
        raise ValueError("a record is cut off")
    return data[:length]


def _parse_headers(raw_headers: bytes) -> tuple[dict[str, str], int]:
    version, *lines = re.sub(
        r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    headers = {name.lower(): value.strip(" \t\r") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not the head of a WARC record: {raw_headers[:60]!r}")
    return headers, int(headers["content-length"])
