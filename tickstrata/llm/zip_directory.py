"""Locate the members of a ZIP file using only range reads. Record layouts follow PKWARE's APPNOTE."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

from tickstrata.llm.storage import read_range

STORED, DEFLATED = 0, 8
GZIP_WINDOW, RAW_WINDOW = 31, -15

# Each record's signature and the struct format of the fields we need.
_END_RECORD = b"PK\x05\x06", "<4xH4xHIIH"
_ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
_ZIP64_END_RECORD = b"PK\x06\x06", "<16xI12xQQQ"
_CENTRAL_HEADER = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
_LOCAL_HEADER = b"PK\x03\x04", "<26xHH"

_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 20


class Member(NamedTuple):
    """An archive entry: ``stored_bytes`` at ``data_offset`` that decompress to ``size`` bytes using ``method``."""

    name: str
    method: int
    data_offset: int
    stored_bytes: int
    size: int


def members(archive: pa.NativeFile) -> Iterator[Member]:
    """Yield all members in the central directory. Raise an error for truncated, encrypted or multi-part archives."""
    count, size, start = _locate_central_directory(archive)
    directory = read_range(archive, start, size)
    pos = 0
    for _ in range(count):
        fields, pos = _unpack_record(_CENTRAL_HEADER, directory, pos)
        (
            flags,
            method,
            stored_bytes,
            size,
            name_bytes,
            extra_bytes,
            comment_bytes,
            header_offset,
        ) = fields
        name = directory[pos : pos + name_bytes].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        extra = directory[pos + name_bytes : pos + name_bytes + extra_bytes]
        pos += name_bytes + extra_bytes + comment_bytes
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        size, stored_bytes, header_offset = _apply_zip64_extra(
            [size, stored_bytes, header_offset], extra
        )
        yield Member(
            name, method, _read_data_offset(archive, header_offset), stored_bytes, size
        )


def read_member(archive: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream a member's uncompressed bytes in chunks of bounded size."""
    end = member.data_offset + member.stored_bytes
    starts = range(member.data_offset, end, _CHUNK_BYTES)
    chunks = (
        read_range(archive, start, min(_CHUNK_BYTES, end - start)) for start in starts
    )
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} uses compression method {member.method}")
    return chunks if member.method == STORED else inflate(chunks, RAW_WINDOW)


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams in chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise EOFError("a compressed stream is cut off")


def _unpack_record(
    record_spec: tuple[bytes, str], data: bytes, pos: int = 0
) -> tuple[tuple[int, ...], int]:
    """Return a record's fields and the end offset of its fixed-size part."""
    signature, layout = record_spec
    if not data.startswith(signature, pos):
        raise ValueError(f"the ZIP record {signature!r} is not where it should be")
    return struct.unpack_from(layout, data, pos), pos + struct.calcsize(layout)


def _size(record_spec: tuple[bytes, str]) -> int:
    return struct.calcsize(record_spec[1])


def _locate_central_directory(archive: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset.

    The end record's signature can occur more than once; the valid record is the one whose comment ends at EOF.
    """
    tail_bytes = min(
        archive.size(), _size(_ZIP64_LOCATOR) + _size(_END_RECORD) + _MAX_COMMENT_BYTES
    )
    tail = read_range(archive, archive.size() - tail_bytes, tail_bytes)
    pos = tail.rfind(
        _END_RECORD[0], 0, max(len(tail) - _size(_END_RECORD) + len(_END_RECORD[0]), 0)
    )
    while pos >= 0 and pos + _size(_END_RECORD) + _unpack_record(
        _END_RECORD, tail, pos
    )[0][-1] != len(tail):
        pos = tail.rfind(_END_RECORD[0], 0, pos)
    if pos < 0:
        raise ValueError("not a complete ZIP file")
    (disk_number, *directory, _), _ = _unpack_record(_END_RECORD, tail, pos)
    locator_pos = pos - _size(_ZIP64_LOCATOR)
    if locator_pos >= 0 and tail.startswith(_ZIP64_LOCATOR[0], locator_pos):
        (offset,), _ = _unpack_record(_ZIP64_LOCATOR, tail, locator_pos)
        (disk_number, *directory), _ = _unpack_record(
            _ZIP64_END_RECORD, read_range(archive, offset, _size(_ZIP64_END_RECORD))
        )
    if disk_number:
        raise ValueError("the ZIP file is one of several parts")
    return directory


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace any overflowed size, stored size or offset with the next 64-bit value in the ZIP64 extra field."""
    pos = 0
    overflow_count = values.count(_IN_ZIP64_EXTRA)
    while overflow_count and pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _IN_ZIP64_EXTRA else value
                for value in values
            ]
        pos += 4 + size
    return values


def _read_data_offset(archive: pa.NativeFile, header_offset: int) -> int:
    """Compute the data offset from the local header, whose extra field may differ from the central directory's."""
    lengths, fixed_bytes = _unpack_record(
        _LOCAL_HEADER, read_range(archive, header_offset, _size(_LOCAL_HEADER))
    )
    return header_offset + fixed_bytes + sum(lengths)
