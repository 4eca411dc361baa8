"""Parse, serialize and index WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from tickstrata.llm.zip_directory import GZIP_WINDOW, inflate

PAGE_ID_HEADER = "WARC-Page-ID"

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE_PATTERN = re.compile(r"HTTP/\S+ +([0-9]{3})\b")
# Read size for scans. A record's WARC and HTTP headers must fall within this many bytes of its start.
_SCAN_BYTES = 64 << 10

# Exceptions raised when reading a corrupt record.
CORRUPT_RECORD_ERRORS = (ValueError, EOFError, zlib.error)


class Record(NamedTuple):
    """A parsed record with lowercase header names and the raw payload."""

    headers: dict[str, str]
    http_status: int | None
    http_headers: dict[str, str]
    payload: bytes


class IndexEntry(NamedTuple):
    """The URL, MIME type and byte range of an indexed record."""

    url: str | None
    mime: str | None
    offset: int
    length: int


def digest(payload: bytes) -> str:
    """Return the uppercase base32 SHA-1 digest that web archives use to identify payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, omitting headers whose value is ``None``."""
    lines = [
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    ]
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def parse_record(raw: bytes) -> Record:
    """Parse the first record in ``raw``, which may be gzipped. Raise an error if it is truncated."""
    data = b"".join(inflate([raw], GZIP_WINDOW)) if raw.startswith(_GZIP_MAGIC) else raw
    headers, size, rest = _parse_record_headers(data)
    if len(rest) < size:
        raise EOFError("a WARC record is cut off")
    return _build_record(headers, rest[:size])


def scan_entries(stream: BinaryIO, start: int, size: int) -> Iterator[IndexEntry]:
    """Index the plain or individually gzipped records in the ``size`` bytes at ``start``, using bounded memory."""
    offset, end = start, start + size
    while offset < end:
        stream.seek(offset)
        buffer = stream.read(min(_SCAN_BYTES, end - offset))
        if newline_bytes := len(buffer) - len(buffer.lstrip(b"\r\n")):
            offset += newline_bytes
            continue
        is_compressed = buffer.startswith(_GZIP_MAGIC)
        prefix, available_bytes, member_end = (
            _scan_gzip_member(stream, buffer, end)
            if is_compressed
            else (buffer, end - offset, None)
        )
        headers, block_bytes, rest = _parse_record_headers(prefix)
        record_bytes = len(prefix) - len(rest) + block_bytes
        if available_bytes < record_bytes:
            raise EOFError("a WARC record is cut off")
        if is_compressed and available_bytes > record_bytes + len(b"\r\n\r\n"):
            raise ValueError(
                "records that are compressed together cannot be read by range"
            )
        record = _build_record(headers, rest[:block_bytes])
        length = member_end - offset if is_compressed else record_bytes
        yield IndexEntry(
            headers.get("warc-target-uri"),
            _get_media_type(record),
            offset - start,
            length,
        )
        offset += length


def _scan_gzip_member(
    stream: BinaryIO, buffer: bytes, end: int
) -> tuple[bytes, int, int]:
    """Return the decompressed prefix, decompressed size and end offset of the gzip member starting in ``buffer``."""
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    prefix = b""
    size = 0
    while not decompressor.eof:
        buffer = buffer or stream.read(min(_SCAN_BYTES, end - stream.tell()))
        content = decompressor.decompress(buffer, _SCAN_BYTES)
        if not buffer and not content:
            raise EOFError("a compressed stream is cut off")
        prefix += content[: _SCAN_BYTES - len(prefix)]
        size = size + len(content)
        buffer = decompressor.unconsumed_tail
    return prefix, size, stream.tell() - len(decompressor.unused_data)


def _parse_record_headers(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Return a record's headers, its content length and the remaining bytes."""
    version, headers, rest = _parse_message(data)
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError("no WARC record starts here")
    return headers, int(headers["content-length"]), rest


def _build_record(headers: dict[str, str], block: bytes) -> Record:
    if not headers.get("content-type", "").startswith("application/http"):
        return Record(headers, None, {}, block)
    first_line, http_headers, payload = _parse_message(block)
    status_match = _STATUS_LINE_PATTERN.match(first_line)
    return Record(headers, status_match and int(status_match[1]), http_headers, payload)


def _get_media_type(record: Record) -> str | None:
    if record.headers.get("warc-type") == "revisit":
        return "warc/revisit"
    return (record.http_headers or record.headers).get("content-type", "").partition(
        ";"
    )[0].strip() or None


def _parse_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    head, *body = _BLANK_LINE.split(message, maxsplit=1)
    first_line, *lines = _HEADER_FOLD_PATTERN.sub(
        " ", head.decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.lower(): value.strip(" \t\r") for name, colon, value in fields if colon},
        b"".join(body),
    )
