"""Serialize WARC 1.1 records, one per gzip member, and read them from any file offset."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
# An archive nested in a payload can appear verbatim in the outer gzip member, but only within
# deflate stored blocks. A run of consecutive members longer than one such block must be top-level.
_STORED_BLOCK = 1 << 16
_READ_AHEAD_BYTES = 1 << 20
_DECOMPRESS_CHUNK_BYTES = 1 << 13


class WarcRecord(NamedTuple):
    """A WARC record with lowercase header names. Its gzip member spans bytes [offset, end)."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def compress_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize one record as a standalone gzip member."""
    record = build_message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
    return zlib.compress(record + _BLANK_LINE, compression_level, _GZIP)


class WarcReader:
    """A buffered reader for a .warc.gz file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self.size = file, file.size()
        self._buffer, self._buffer_at = b"", 0

    def _read(self, offset: int, count: int) -> bytes:
        count = min(count, self.size - offset)
        if not self._buffer_at <= offset <= self._buffer_at + len(self._buffer) - count:
            self._buffer = self._file.read_at(
                min(_READ_AHEAD_BYTES, self.size - offset), offset
            )
            self._buffer_at = offset
        return self._buffer[offset - self._buffer_at : offset - self._buffer_at + count]

    def record_at(self, offset: int) -> WarcRecord | None:
        """Return the record at `offset`, or None on a bad gzip/WARC header, checksum or length."""
        decompressor = zlib.decompressobj(_GZIP)
        content = bytearray()
        position = offset
        while not decompressor.eof:
            compressed = self._read(position, _DECOMPRESS_CHUNK_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not _VERSION.startswith(content[: len(_VERSION)]):
                return None
        headers, body = split_headers(bytes(content))
        block = body.removesuffix(_BLANK_LINE)
        if headers.get("content-length") != str(len(block)):
            return None
        return WarcRecord(
            offset, position - len(decompressor.unused_data), headers, block
        )

    def _first_record(self, start: int, end: int) -> WarcRecord | None:
        """Scan for gzip magic bytes and return the first valid record starting in [start, end)."""
        while start < min(end, self.size):
            magic_index = self._read(
                start, _DECOMPRESS_CHUNK_BYTES + len(GZIP_MAGIC) - 1
            ).find(GZIP_MAGIC)
            if 0 <= magic_index < end - start and (
                record := self.record_at(start + magic_index)
            ):
                return record
            start += _DECOMPRESS_CHUNK_BYTES if magic_index < 0 else magic_index + 1
        return None

    def _is_outermost(self, record: WarcRecord) -> bool:
        current: WarcRecord | None = record
        while current and current.end < min(record.offset + _STORED_BLOCK, self.size):
            current = self.record_at(current.end)
        return current is not None

    def _anchor(self, start: int, end: int) -> int:
        """Find a sync offset from which a scan reads all the range's records but no nested ones."""
        lookback = 0
        while start - lookback > 0:
            record = self._first_record(start - lookback, end)
            if record is None or self._is_outermost(record):
                return record.offset if record else end
            lookback = 2 * max(lookback, _STORED_BLOCK)
        return 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord | range]:
        """Yield the records that start in [start, end), even if they extend past `end`.

        Corrupt bytes are yielded as a `range` by the split that owns the preceding record, so each
        record and corrupt range is reported exactly once regardless of how the file is split.
        """
        position = self._anchor(start, end)
        in_split = start == 0
        while position < self.size and (in_split or position < end):
            record = self._first_record(position, self.size if in_split else end)
            next_offset = record.offset if record else self.size
            if in_split and next_offset > position:
                yield range(position, next_offset)
            if record is None or record.offset >= end:
                return
            position = record.end
            in_split = record.offset >= start
            if in_split:
                yield record
