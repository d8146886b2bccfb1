"""Read individual WARC records (ISO 28500) by offset from files that are uncompressed or gzipped per record."""

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem

BLANK_LINE = b"\r\n\r\n"

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_LINES = re.compile(rb"WARC/1\.[01]\r\n(?:(?:[!-9;-~]+:|[ \t])[^\r\n]*\r\n)*+")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_INITIAL_READ_BYTES = 2**11
_READ_AHEAD_BYTES = 2**16


class ArchiveRange:
    """A byte range of an archive, buffered in memory. Bytes beyond the buffer are read on demand."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._start = start
        self._end = end
        self._size = file.size()
        self._is_gzipped = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
        self._held = file.read_at(end - start + _READ_AHEAD_BYTES, start)

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        buffer_pos = offset - self._start
        is_buffered = buffer_pos + length <= len(self._held)
        return (
            self._held[buffer_pos : buffer_pos + length]
            if is_buffered
            else self._file.read_at(length, offset)
        )

    def _plain_end(self, offset: int) -> int | None:
        read_size = _INITIAL_READ_BYTES
        while header := _HEADER_LINES.match(chunk := self._read(offset, read_size)):
            if chunk.startswith(b"\r\n", header.end()) and (
                length_match := _CONTENT_LENGTH.search(header[0])
            ):
                block_end = offset + header.end() + 2 + int(length_match[1])
                return (
                    block_end + len(BLANK_LINE)
                    if self._read(block_end, len(BLANK_LINE)) == BLANK_LINE
                    else None
                )
            if len(chunk) < read_size or b"\n" in chunk[header.end() :]:
                break
            read_size *= 8
        return None

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        record = bytearray()
        while not decompressor.eof and (chunk := self._read(offset, _READ_AHEAD_BYTES)):
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                break
            offset += len(chunk) - len(decompressor.unused_data)
            if not _PLAIN_MAGIC.startswith(record[: len(_PLAIN_MAGIC)]):
                break
        return bytes(record), (
            offset if decompressor.eof and record.startswith(_PLAIN_MAGIC) else None
        )

    def candidates(self) -> dict[int, int]:
        """Map start to end offset for each well-formed record starting in the range, including any inside payloads."""
        magic = _GZIP_MAGIC if self._is_gzipped else _PLAIN_MAGIC
        matches = re.compile(re.escape(magic)).finditer(
            self._held, 0, self._end - self._start + len(magic) - 1
        )
        offsets = (self._start + match.start() for match in matches)
        end_offsets = {
            pos: self._inflate(pos)[1] if self._is_gzipped else self._plain_end(pos)
            for pos in offsets
        }
        return {offset: end for offset, end in end_offsets.items() if end is not None}

    def records(self) -> Iterator[tuple[int, bytes]]:
        """Yield the offset and uncompressed bytes of each record. The range must contain only valid records."""
        offset = self._start
        while offset < self._end:
            if self._is_gzipped:
                record, end = self._inflate(offset)
            else:
                end = self._plain_end(offset)
                record = self._read(offset, end - offset)
            yield offset, record
            offset = end


@contextmanager
def open_range(uri: str, start: int, end: int) -> Iterator[ArchiveRange]:
    """Open a byte range of a file listed by Spark, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    with filesystem.open_input_file(path) as file:
        yield ArchiveRange(file, start, end)


def _fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Parse a record into WARC headers, HTTP headers (empty if not HTTP) and payload. Header names are lowercased."""
    header, _, block = record.partition(BLANK_LINE)
    fields = _fields(header)
    block = block.removesuffix(BLANK_LINE)
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return fields, {}, block
    http_header, _, payload = block.partition(BLANK_LINE)
    return fields, _fields(http_header), payload
