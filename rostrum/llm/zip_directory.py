"""Locate the members of a ZIP or ZIP64 file using range reads, without extracting the archive."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa


class RecordLayout(NamedTuple):
    """A ZIP record layout: its signature and a `struct` format that skips unused fields."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(
                f"damaged ZIP file: no {self.signature!r} record where one should be"
            )
        return struct.unpack_from(self.fields, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple[int, ...]:
        return self.unpack(file.read_at(self.size, offset))


END_OF_CENTRAL_DIR = RecordLayout(
    b"PK\x05\x06", "<10xHIIH"
)  # entry count, directory size and offset, comment length
ZIP64_LOCATOR = RecordLayout(b"PK\x06\x07", "<8xQ4x")  # offset of the ZIP64 end record
ZIP64_END_OF_CENTRAL_DIR = RecordLayout(
    b"PK\x06\x06", "<32xQQQ"
)  # entry count, directory size and offset
# Flags, method, compressed and uncompressed size, name/extra/comment lengths, local header offset.
DIRECTORY_ENTRY = RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
LOCAL_HEADER = RecordLayout(b"PK\x03\x04", "<26xHH")  # lengths of name and extra fields
EXTRA_HEADER = RecordLayout(b"", "<HH")  # header ID and data length
ZIP64_VALUE = RecordLayout(b"", "<Q")

MAX_COMMENT = 0xFFFF
SEE_ZIP64 = 0xFFFFFFFF
ZIP64_EXTRA = 1
ENCRYPTED, UTF8_NAME = 0x1, 0x800
STORED, DEFLATED = 0, 8
RAW_DEFLATE = -zlib.MAX_WBITS
GZIP = 16 + zlib.MAX_WBITS
READ_BYTES = 2**20


class ZipMember(NamedTuple):
    """A member's name, compression method and the byte range of its data in the ZIP file."""

    name: str
    method: int
    start: int
    size: int


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset."""
    length = min(
        file.size(), ZIP64_LOCATOR.size + END_OF_CENTRAL_DIR.size + MAX_COMMENT
    )
    tail = file.read_at(length, file.size() - length)
    # The signature can also appear in the comment, so find the record whose comment ends at EOF.
    offset = tail.rfind(
        END_OF_CENTRAL_DIR.signature,
        0,
        max(0, length - END_OF_CENTRAL_DIR.size + len(END_OF_CENTRAL_DIR.signature)),
    )
    while (
        offset >= 0
        and offset
        + END_OF_CENTRAL_DIR.size
        + END_OF_CENTRAL_DIR.unpack(tail, offset)[-1]
        != length
    ):
        offset = tail.rfind(END_OF_CENTRAL_DIR.signature, 0, offset)
    if offset < 0:
        raise ValueError("not a complete ZIP file")
    locator_offset = offset - ZIP64_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(ZIP64_LOCATOR.signature, locator_offset):
        return ZIP64_END_OF_CENTRAL_DIR.read(
            file, *ZIP64_LOCATOR.unpack(tail, locator_offset)
        )
    return END_OF_CENTRAL_DIR.unpack(tail, offset)[:-1]


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field, in order."""
    zip64_values, offset = [], 0
    while offset + EXTRA_HEADER.size <= len(extra):
        header_id, length = EXTRA_HEADER.unpack(extra, offset)
        offset += EXTRA_HEADER.size + length
        if header_id == ZIP64_EXTRA:
            value_offsets = range(
                offset - length, offset - ZIP64_VALUE.size + 1, ZIP64_VALUE.size
            )
            zip64_values = [ZIP64_VALUE.unpack(extra, pos)[0] for pos in value_offsets]
    if len(zip64_values) < values.count(SEE_ZIP64):
        raise ValueError("damaged ZIP file: a ZIP64 field is missing")
    return [zip64_values.pop(0) if value == SEE_ZIP64 else value for value in values]


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    num_entries, directory_size, directory_offset = _locate_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    offset = 0
    for _ in range(num_entries):
        flags, method, size, uncompressed_size, *lengths, header_offset = (
            DIRECTORY_ENTRY.unpack(directory, offset)
        )
        name_offset = offset + DIRECTORY_ENTRY.size
        extra_offset = name_offset + lengths[0]
        offset = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & UTF8_NAME else "cp437"
        )
        if flags & ENCRYPTED:
            raise ValueError(f"member {name} is encrypted")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        _, size, header_offset = _resolve_zip64_values(
            (uncompressed_size, size, header_offset), extra
        )
        # The local header has its own extra fields, so it must be read to find the data offset.
        start = (
            header_offset
            + LOCAL_HEADER.size
            + sum(LOCAL_HEADER.read(file, header_offset))
        )
        yield ZipMember(name, method, start, size)


def _inflate(blocks: Iterator[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for block in blocks:
        while block:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(block)
            block = decompressor.unused_data
    if decompressor is not None and not decompressor.eof:
        raise ValueError("compressed data is cut short")


def read_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the non-empty lines of a stored or deflated member, which may also be a gzip file."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"member {member.name} has unknown compression method {member.method}"
        )
    end = member.start + member.size
    offsets = range(member.start, end, READ_BYTES)
    blocks = (file.read_at(min(READ_BYTES, end - offset), offset) for offset in offsets)
    if member.method == DEFLATED:
        blocks = _inflate(blocks, RAW_DEFLATE)
    if member.name.endswith(".gz"):
        blocks = _inflate(blocks, GZIP)
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from filter(bytes.strip, lines)
    yield from filter(bytes.strip, [partial_line])
