"""Serialization and parsing of WARC 1.1 records (ISO 28500) and their HTTP messages."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from http.client import responses
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with an "sl" (skip lengths) extra field. The member's compressed and uncompressed
# sizes follow this prefix, so a reader can skip a record without decompressing it.
_SIZED_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_HEAD_BYTES = len(_SIZED_MEMBER_PREFIX) + 8
_MEMBER_TAIL_BYTES = 8
_HEADER_READ_BYTES = 512


class Record(NamedTuple):
    """A WARC record with headers keyed by lowercase name and a lazily read content block.

    ``block`` is only valid until the scan advances to the next record.
    """

    headers: dict[str, str]
    block: Callable[[], bytes]


class HttpMessage(NamedTuple):
    """A parsed HTTP request or response with its raw, undecoded body."""

    status: int | None
    headers: dict[str, str]
    body: bytes

    def payload(self) -> bytes:
        """Decode chunked, gzip and deflate encodings, falling back to the raw body on failure."""
        try:
            is_chunked = "chunked" in self.headers.get("transfer-encoding", "").lower()
            body = _decode_chunked(self.body) if is_chunked else self.body
            is_compressed = self.headers.get("content-encoding", "").lower() in (
                "gzip",
                "deflate",
            )
            return zlib.decompress(body, zlib.MAX_WBITS | 32) if is_compressed else body
        except (ValueError, zlib.error):
            return self.body


def compress_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member with its size in the header."""
    fields = {**headers, "Content-Length": len(block)}
    record = _serialize_headers("WARC/1.1", fields.items()) + block + _BLANK_LINE
    compressed = zlib.compress(record, level, -zlib.MAX_WBITS)
    sizes = struct.pack(
        "<II", _MEMBER_HEAD_BYTES + len(compressed) + _MEMBER_TAIL_BYTES, len(record)
    )
    return (
        _SIZED_MEMBER_PREFIX
        + sizes
        + compressed
        + struct.pack("<II", zlib.crc32(record), len(record))
    )


def build_http_response(
    status: int, headers: Iterable[tuple[str, object]], body: bytes
) -> bytes:
    """Build the content block of a response or revisit record."""
    return (
        _serialize_headers(f"HTTP/1.1 {status} {responses.get(status, '')}", headers)
        + body
    )


def parse_http(block: bytes) -> HttpMessage:
    """Parse the HTTP message in the content block of an ``application/http`` record."""
    stream = io.BytesIO(block)
    status_match = re.match(rb"HTTP/\S+ +(\d{3})", stream.readline())
    return HttpMessage(
        status_match and int(status_match[1]), _read_fields(stream), stream.read()
    )


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped archive, skipping unread content blocks.

    Skipping is a seek for uncompressed files and for gzip members that declare their size. Any
    other gzip stream must be decompressed to find the next record.

    Raises:
        ValueError: the file is not a WARC archive or is truncated mid-record.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset = file.seek(0)
    while (header := file.read(_MEMBER_HEAD_BYTES)).startswith(_SIZED_MEMBER_PREFIX):
        size = int.from_bytes(header[len(_SIZED_MEMBER_PREFIX) :][:4], "little")
        if not _MEMBER_HEAD_BYTES < size <= file_size - offset:
            raise ValueError("the archive ends within a record")
        file.seek(offset)
        yield _read_sized_record(file, size)
        offset = file.seek(offset + size)
    file.seek(offset)
    yield from _stream_records(
        gzip.GzipFile(fileobj=file) if header[:2] == _GZIP_MAGIC else file
    )


def _serialize_headers(first_line: str, fields: Iterable[tuple[str, object]]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return "\r\n".join(escaped_lines).encode() + _BLANK_LINE


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to a blank line, merging folded lines and the values of repeated names."""
    fields, name = {}, ""
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and name in fields:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _read_headers(stream: BinaryIO, first_line: bytes) -> tuple[dict[str, str], int]:
    headers = _read_fields(stream) if first_line.startswith(b"WARC/") else {}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"expected a WARC record with a length at {first_line[:40]!r}")
    return headers, int(headers["content-length"])


def _read_sized_record(file: BinaryIO, size: int) -> Record:
    decompressor, buffer, remaining = zlib.decompressobj(zlib.MAX_WBITS | 16), b"", size
    while remaining and _BLANK_LINE not in buffer:
        read_size = min(remaining, _HEADER_READ_BYTES + len(buffer))
        buffer += decompressor.decompress(file.read(read_size))
        remaining -= read_size
    stream = io.BytesIO(buffer)
    headers, length = _read_headers(stream, stream.readline())

    def read_block() -> bytes:
        content = stream.read() + decompressor.decompress(file.read(remaining))
        if not decompressor.eof:
            raise ValueError("a gzip member ends early")
        return content[:length]

    return Record(headers, read_block)


def _stream_records(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline(_HEADER_READ_BYTES):
        if line.strip():
            headers, length = _read_headers(stream, line)
            block_end = stream.tell() + length
            yield Record(headers, lambda length=length: stream.read(length))
            stream.seek(block_end)
            if not stream.read(1):
                raise ValueError("the archive ends within a record")


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().split(b";")[0], 16):
        chunks.append(stream.read(min(abs(size), len(body))))
        stream.readline()
    return b"".join(chunks)
