"""Locate ZIP members with a few range reads, without extracting the archive."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

# (signature, struct format) for each ZIP record type. Unused fields are skipped.
EOCD_RECORD = b"PK\x05\x06", "<4s8xIIH"
ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<4s4xQ4x"
ZIP64_EOCD_RECORD = b"PK\x06\x06", "<4s36xQQ"
CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", "<4s4xHH8xIIHHH8xI"
LOCAL_FILE_HEADER = b"PK\x03\x04", "<4s22xHH"

MAX_COMMENT_BYTES = 0xFFFF
ZIP64_FIELD, SEE_ZIP64 = 0x0001, 0xFFFFFFFF
ENCRYPTED_FLAG, UTF8_NAME_FLAG = 0x0001, 0x0800
STORED, DEFLATED = 0, 8


class InvalidArchiveError(ValueError):
    """An archive is truncated, malformed, or packed in a way that prevents range reads."""


class ZipMember(NamedTuple):
    """A central directory entry. ``size`` is the member's compressed size in bytes."""

    name: str
    method: int
    header_offset: int
    size: int


def _record_size(spec: tuple[bytes, str]) -> int:
    return struct.calcsize(spec[1])


def _fields(spec: tuple[bytes, str], data: bytes, offset: int = 0) -> tuple:
    signature, layout = spec
    if not data.startswith(signature, offset) or len(data) < offset + _record_size(
        spec
    ):
        raise InvalidArchiveError(
            f"the ZIP record {signature!r} isn't where it should be"
        )
    return struct.unpack_from(layout, data, offset)[1:]


def _read(file: pa.NativeFile, spec: tuple[bytes, str], offset: int) -> tuple:
    return _fields(spec, file.read_at(_record_size(spec), min(offset, file.size())))


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    eocd_size = _record_size(EOCD_RECORD)
    locator_size = _record_size(ZIP64_EOCD_LOCATOR)
    tail_size = min(file.size(), locator_size + eocd_size + MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the comment. The real EOCD record's comment ends at EOF.
    pos = len(tail)
    while (pos := tail.rfind(EOCD_RECORD[0], 0, pos)) >= 0:
        if pos + eocd_size <= len(tail) and pos + eocd_size + _fields(
            EOCD_RECORD, tail, pos
        )[2] == len(tail):
            break
    else:
        raise InvalidArchiveError("there is no ZIP directory")
    if pos >= locator_size and tail.startswith(
        ZIP64_EOCD_LOCATOR[0], pos - locator_size
    ):
        return _read(
            file,
            ZIP64_EOCD_RECORD,
            *_fields(ZIP64_EOCD_LOCATOR, tail, pos - locator_size),
        )
    return _fields(EOCD_RECORD, tail, pos)[:2]


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace each 32-bit overflow sentinel with the next value from the ZIP64 extra field."""
    pos, zip64_values = 0, []
    while pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == ZIP64_FIELD:
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, pos + 4))
        pos += 4 + size
    return [
        zip64_values.pop(0) if value == SEE_ZIP64 and zip64_values else value
        for value in values
    ]


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory. Supports ZIP64."""
    size, offset = _locate_central_directory(file)
    if offset + size > file.size():
        raise InvalidArchiveError("the ZIP directory lies beyond the end of the file")
    directory, pos = file.read_at(size, offset), 0
    while pos < size:
        flags, method, compressed_size, raw_size, *lengths, header_offset = _fields(
            CENTRAL_DIRECTORY_HEADER, directory, pos
        )
        name_pos = pos + _record_size(CENTRAL_DIRECTORY_HEADER)
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & UTF8_NAME_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise InvalidArchiveError(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            (raw_size, compressed_size, header_offset), extra
        )
        yield ZipMember(name, method, header_offset, compressed_size)
        pos = name_pos + sum(lengths)


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Local header field lengths can differ from the directory's."""
    lengths = _read(file, LOCAL_FILE_HEADER, member.header_offset)
    return member.header_offset + _record_size(LOCAL_FILE_HEADER) + sum(lengths)
