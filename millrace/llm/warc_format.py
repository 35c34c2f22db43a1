"""Encoding and lazy parsing of WARC records (ISO 28500)."""

import io
import re
import struct
import sys
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from functools import cached_property
from typing import BinaryIO

import pyarrow as pa

_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_OR_ZLIB_WBITS = zlib.MAX_WBITS | 32
_HEADER_READ_BYTES = 512
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
# Gzip header with the "sl" extra field, where crawlers store compressed and uncompressed sizes.
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_MEMBER_MAGIC = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or contains invalid WARC data."""


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, percent-encoding control characters in header values."""
    lines = (
        f"{name}: {_CONTROL_CHARS.sub(lambda match: f'%{ord(match[0]):02X}', value)}\r\n"
        for name, value in headers.items()
    )
    header_block = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header_block.encode() + block + _RECORD_END


def encode_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, which readers can skip without decompressing."""
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _MEMBER_HEADER_BYTES + len(compressed) + len(trailer)
    header = struct.pack(
        _MEMBER_HEADER_FORMAT, _MEMBER_MAGIC, _SKIP_LENGTHS, size, len(record)
    )
    return header + compressed + trailer


class Record:
    """A WARC record with parsed headers and lazily read content.

    The content must be accessed before the reader advances to the next record.
    """

    def __init__(self, file_name: str, headers: dict[str, str], stream: "_Stream"):
        if not headers.get("content-length", "").isdecimal():
            raise DamagedArchiveError("a record has no length")
        self.file_name = file_name
        self.headers = headers
        self.content_length = self.n_unread = int(headers["content-length"])
        self._stream = stream

    @cached_property
    def http(self) -> tuple[int | None, dict[str, str]]:
        """The HTTP status code and headers, or ``(None, {})`` for a non-HTTP record."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, {}
        header_block = self._stream.read_head(self.n_unread)
        self.n_unread -= len(header_block)
        status_match = re.match(rb"HTTP/\S+ +(\d{3})", header_block)
        return int(status_match[1]) if status_match else None, _parse_headers(
            header_block
        )

    @cached_property
    def payload(self) -> bytes:
        """The decoded body without HTTP headers. Corrupt or unknown encodings are left as is."""
        _, http_headers = self.http
        body, self.n_unread = self._stream.read(self.n_unread), 0
        self._stream.verify()
        try:
            if "chunked" in http_headers.get("transfer-encoding", "").lower():
                body = _decode_chunked(body)
            for encoding in reversed(
                http_headers.get("content-encoding", "").lower().split(",")
            ):
                body = _decode_content(body, encoding.strip())
        except (OSError, ValueError, zlib.error):
            pass
        return body


def read_records(
    file: BinaryIO, file_name: str, start: int, end: int
) -> Iterator[Record]:
    """Yield the records in a record-aligned byte range of an uncompressed or gzipped file."""
    file.seek(start)
    is_gzipped = file.read(2) == _MEMBER_MAGIC[:2]
    file.seek(start)
    stream = (_GzipStream if is_gzipped else _Stream)(file, end)
    while stream.skip_line_ends():
        if stream.read(5) != b"WARC/":
            raise DamagedArchiveError("a record does not begin with its version")
        record = Record(file_name, _parse_headers(stream.read_head()), stream)
        yield record
        stream.skip(record.n_unread)


class _Stream:
    """Buffered reader over a file, from its current position up to the ``end`` offset."""

    def __init__(self, file: BinaryIO, end: int):
        self._file, self._end = file, end
        self._buffer = b""

    def skip_line_ends(self) -> bool:
        """Skip line endings and return whether another record follows."""
        while not (remaining := self._buffer.lstrip(b"\r\n")):
            self._buffer = self._more(_HEADER_READ_BYTES)
            if not self._buffer:
                return False
        self._buffer = remaining
        return True

    def read_head(self, max_bytes: int = sys.maxsize) -> bytes:
        """Read through the next blank line, up to a limit of ``max_bytes``."""
        while not (blank_line := _BLANK_LINE.search(self._buffer, 0, max_bytes)):
            if len(self._buffer) >= max_bytes:
                return self.read(max_bytes)
            self._buffer += self._needed(max(len(self._buffer), _HEADER_READ_BYTES))
        return self.read(blank_line.end())

    def read(self, n_bytes: int) -> bytes:
        chunks, self._buffer = [self._buffer[:n_bytes]], self._buffer[n_bytes:]
        while n_bytes := n_bytes - len(chunks[-1]):
            chunks.append(self._needed(n_bytes))
        return b"".join(chunks)

    def skip(self, n_bytes: int) -> None:
        n_unbuffered, self._buffer = n_bytes - len(self._buffer), self._buffer[n_bytes:]
        if n_unbuffered > 0:
            self._pass_over(n_unbuffered)

    def verify(self) -> None:
        """Raise if the record just read has a checksum that does not match."""

    def _needed(self, max_bytes: int) -> bytes:
        if not (data := self._more(max_bytes)):
            raise DamagedArchiveError("the file ends inside a record")
        return data

    def _more(self, max_bytes: int) -> bytes:
        return self._file.read(min(max_bytes, self._end - self._file.tell()))

    def _pass_over(self, n_bytes: int) -> None:
        self._seek(self._file.tell() + n_bytes)

    def _seek(self, position: int) -> None:
        if position > self._end:
            raise DamagedArchiveError("the file ends inside a record")
        self._file.seek(position)


class _GzipStream(_Stream):
    """Buffered reader that decompresses gzip members, each containing one or more records."""

    def __init__(self, file: BinaryIO, end: int):
        super().__init__(file, end)
        self._inflater = None
        self._member_end = self._n_left = None

    def _more(self, max_bytes: int) -> bytes:
        while self._inflater or self._open_member():
            if data := self._inflate(max_bytes):
                return data
        return b""

    def _inflate(self, max_bytes: int) -> bytes:
        compressed = self._inflater.unconsumed_tail or super()._more(
            max(max_bytes, 4096)
        )
        try:
            data = self._inflater.decompress(compressed, max_bytes)
        except zlib.error as error:
            raise DamagedArchiveError(str(error)) from error
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            self._inflater = None
        elif not compressed and not data:
            raise DamagedArchiveError("the file ends inside a gzip member")
        self._n_left -= len(data)
        return data

    def verify(self) -> None:
        while self._inflater and len(self._buffer) <= len(_RECORD_END):
            self._buffer += self._inflate(_HEADER_READ_BYTES)

    def _open_member(self) -> bool:
        start = self._file.tell()
        if start >= self._end:
            return False
        header = self._file.read(_MEMBER_HEADER_BYTES).ljust(_MEMBER_HEADER_BYTES)
        magic, extra, size, self._n_left = struct.unpack(_MEMBER_HEADER_FORMAT, header)
        has_skip_lengths = (magic, extra) == (
            _MEMBER_MAGIC,
            _SKIP_LENGTHS,
        ) and size > len(header)
        self._member_end = start + size if has_skip_lengths else None
        self._file.seek(start)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        return True

    def _pass_over(self, n_bytes: int) -> None:
        if self._member_end and self._n_left == n_bytes + len(_RECORD_END):
            self._seek(self._member_end)
            self._inflater = None
            return
        while n_bytes:
            n_bytes -= len(self._needed(min(n_bytes, 2**20)))


def _parse_headers(header_block: bytes) -> dict[str, str]:
    """Parse the header fields after the start line into a dict keyed by lowercase name."""
    lines = _HEADER_CONTINUATION.sub(" ", header_block.decode(errors="replace")).split(
        "\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def _decode_content(body: bytes, encoding: str) -> bytes:
    match encoding:
        case "" | "identity":
            return body
        case "gzip" | "x-gzip":
            return zlib.decompress(body, _GZIP_OR_ZLIB_WBITS)
        case "deflate":
            # Some servers send raw deflate data without the required zlib wrapper.
            with suppress(zlib.error):
                return zlib.decompress(body, _GZIP_OR_ZLIB_WBITS)
            return zlib.decompress(body, -zlib.MAX_WBITS)
        case "br":
            return pa.CompressedInputStream(pa.BufferReader(body), "brotli").read()
        case "zstd":
            return pa.CompressedInputStream(pa.BufferReader(body), "zstd").read()
    raise ValueError(f"unknown content coding {encoding}")


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(min(size, len(body))))
        stream.readline()
    return b"".join(chunks)
