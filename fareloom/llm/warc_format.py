"""Encode and decode WARC records (ISO 28500), uncompressed or with one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_LINE_END = b"\r\n"
_RECORD_END = 2 * _LINE_END
_HEADER_RE = re.compile(
    rb"WARC/1\.[01]\r\n((?:(?:[^\s:]++:|[ \t])[^\r\n]*+\r\n)++)\r\n"
)
_CONTENT_LENGTH_RE = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})[ \t]*\r$", re.I | re.M
)
_MAX_HEADER_BYTES = 2**20
_GZIP_WBITS = 31


class Record(NamedTuple):
    """A WARC record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP header stripped if it is an HTTP message."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_RECORD_END)[2] if is_http else self.block


def encode(fields: Mapping[str, str | None], block: bytes, compressed: bool) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"".join([header, _RECORD_END, block, _RECORD_END])
    return zlib.compress(record, 1, _GZIP_WBITS) if compressed else record


def _parse_header(
    data: bytes | memoryview, offset: int = 0
) -> tuple[bytes, int, int] | None:
    """Parse the header at ``offset`` into (field lines, block start, block stop), or None."""
    if (header := _HEADER_RE.match(data, offset)) and (
        length := _CONTENT_LENGTH_RE.search(header[1])
    ):
        return header[1], header.end(), header.end() + int(length[1])
    return None


def decode(unit: bytes) -> Iterator[Record]:
    """Yield the records in a unit. A gzip member usually contains one, but may contain more."""
    offset = 0
    while header := _parse_header(unit, offset):
        lines, start, stop = header
        unfolded = re.sub(r"\r\n[ \t]+", " ", lines.decode(errors="replace"))
        pairs = (line.partition(":") for line in unfolded.split("\r\n")[:-1])
        fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
        yield Record(fields, unit[start:stop])
        offset = stop + len(_RECORD_END)


class ArchiveRange:
    """Reader that buffers bytes ``start`` to ``stop`` of an archive and reads further on demand.

    A *unit* starts at a record boundary and is an uncompressed record or a gzip member of records.
    """

    def __init__(
        self, file: pa.NativeFile, start: int, stop: int, compressed: bool, limit: int
    ):
        self._file = file
        self._size = file.size()
        self._start = start
        self._stop = stop
        self._compressed, self._limit = compressed, limit
        self._bytes = file.read_at(
            min(stop + _MAX_HEADER_BYTES, self._size) - start, start
        )

    def candidates(self) -> Iterator[int]:
        """Yield every offset that matches a unit's magic bytes, including false positives."""
        magic = b"\x1f\x8b\x08" if self._compressed else b"WARC/1."
        pos = -1
        end = self._stop - self._start + len(magic) - 1
        while (pos := self._bytes.find(magic, pos + 1, end)) >= 0:
            yield self._start + pos

    def successor(self, offset: int) -> int | None:
        """Return the next unit's offset, or None if no well-formed unit starts at ``offset``."""
        return (
            self._inflate(offset)[1] if self._compressed else self._record_end(offset)
        )

    def unit(self, offset: int) -> tuple[bytes, int]:
        """Return the uncompressed bytes and end offset of the well-formed unit at ``offset``."""
        if self._compressed:
            return self._inflate(offset)
        end = self._record_end(offset)
        return bytes(self._read(offset, end - offset)), end

    def _read(self, offset: int, length: int) -> bytes | memoryview:
        length = max(min(length, self._size - offset), 0)
        if length and offset + length > self._start + len(self._bytes):
            return self._file.read_at(length, offset)
        return memoryview(self._bytes)[
            offset - self._start : offset - self._start + length
        ]

    def _record_end(self, offset: int) -> int | None:
        header = _parse_header(self._read(offset, _MAX_HEADER_BYTES))
        if header is None or header[2] > self._limit:
            return None
        stop = offset + header[2]
        trailer_len = len(_RECORD_END)
        return (
            stop + trailer_len if self._read(stop, trailer_len) == _RECORD_END else None
        )

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        inflater = zlib.decompressobj(_GZIP_WBITS)
        unit = b""
        read_size = 2**13
        while (
            not inflater.eof
            and len(unit) < self._limit
            and (chunk := self._read(offset, read_size))
        ):
            try:
                unit += inflater.decompress(chunk, self._limit - len(unit))
            except zlib.error:
                break
            offset += len(chunk) - len(inflater.unused_data)
            read_size *= 2
        return unit, offset if inflater.eof and _parse_header(unit) else None
