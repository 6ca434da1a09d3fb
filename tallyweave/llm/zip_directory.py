"""Read the central directory of a ZIP file of any size using a few range reads.

Record layouts and signatures follow PKWARE's APPNOTE, sections 4.3 and 4.5.3.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from tallyweave.errors import JobError

STORED, DEFLATED = 0, 8

_END = b"PK\x05\x06", struct.Struct("<4xH4xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_END = b"PK\x06\x06", struct.Struct("<16xI12xQQQ")
_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_ZIP64_EXTRA, _IN_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_CHUNK_BYTES = 1 << 20


class CorruptArchive(JobError):
    """Raised when an archive is truncated, is corrupt or does not support range reads."""


@dataclass(frozen=True)
class Member:
    """A file in the archive; ``stored_size`` is its compressed size in bytes."""

    name: str
    method: int
    crc: int
    stored_size: int
    header_offset: int

    def data_offset(self, archive: pa.NativeFile) -> int:
        """Return the data offset, which requires reading the variable-length local header."""
        header_size = _LOCAL_HEADER[1].size
        lengths = _unpack_fields(
            _LOCAL_HEADER, archive.read_at(header_size, self.header_offset)
        )
        return self.header_offset + header_size + sum(lengths)

    def chunks(self, archive: pa.NativeFile) -> Iterator[bytes]:
        """Yield the content in chunks, decompressing if needed and verifying the CRC at the end."""
        if self.method not in (STORED, DEFLATED):
            raise CorruptArchive(
                f"{self.name} is packed by the unknown method {self.method}"
            )
        stream = archive.get_stream(self.data_offset(archive), self.stored_size)
        chunks = iter(lambda: stream.read(_CHUNK_BYTES), b"")
        crc = 0
        for chunk in (
            chunks if self.method == STORED else inflate_chunks(chunks, -zlib.MAX_WBITS)
        ):
            crc = zlib.crc32(chunk, crc)
            yield chunk
        if crc != self.crc:
            raise CorruptArchive(f"{self.name} does not match its checksum")


def inflate_chunks(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk, _CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def _unpack_fields(record_format: tuple[bytes, struct.Struct], data: bytes) -> tuple:
    signature, layout = record_format
    if len(data) < layout.size or not data.startswith(signature):
        raise CorruptArchive(f"the ZIP record {signature.hex()} is missing or cut")
    return layout.unpack_from(data)


def _directory_extent(archive: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    end_size = _END[1].size
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(archive.size(), locator_size + end_size + _MAX_COMMENT_BYTES)
    tail = archive.read_at(tail_size, archive.size() - tail_size)
    # The signature may also occur in the comment, so find the record whose comment ends at EOF.
    pos = max(0, len(tail) - end_size + len(_END[0]))
    while (pos := tail.rfind(_END[0], 0, pos)) >= 0:
        disk_number, *extent, comment_length = _unpack_fields(
            _END, tail[pos : pos + end_size]
        )
        if pos + end_size + comment_length == len(tail):
            break
    else:
        raise CorruptArchive("there is no ZIP directory at the end of the file")
    locator = tail[max(0, pos - locator_size) : pos]
    if locator.startswith(_ZIP64_LOCATOR[0]):
        (offset,) = _unpack_fields(_ZIP64_LOCATOR, locator)
        disk_number, *extent = _unpack_fields(
            _ZIP64_END, archive.read_at(_ZIP64_END[1].size, offset)
        )
    if disk_number:
        raise CorruptArchive("the archive is split over several files")
    return tuple(extent)


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace each value that overflowed 32 bits with the next value in the ZIP64 extra field."""
    zip64_values: list[int] = []
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_values = list(
                struct.unpack_from(f"<{min(length, len(extra) - 4) // 8}Q", extra, 4)
            )
        extra = extra[4 + length :]
    if len(zip64_values) < values.count(_IN_ZIP64):
        raise CorruptArchive("a member lacks its ZIP64 sizes")
    return [zip64_values.pop(0) if value == _IN_ZIP64 else value for value in values]


def iter_members(archive: pa.NativeFile) -> Iterator[Member]:
    """Yield the central directory entries in order."""
    n_entries, size, offset = _directory_extent(archive)
    directory = pa.BufferedInputStream(archive.get_stream(offset, size), _CHUNK_BYTES)
    for _ in range(n_entries):
        fields = _unpack_fields(_ENTRY, directory.read(_ENTRY[1].size))
        flags, method, crc, stored_size, uncompressed_size, *lengths, header_offset = (
            fields
        )
        name, extra, _ = map(directory.read, lengths)
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if flags & _ENCRYPTED:
            raise CorruptArchive(f"{name} is encrypted")
        _, stored_size, header_offset = _resolve_zip64_values(
            (uncompressed_size, stored_size, header_offset), extra
        )
        yield Member(name, method, crc, stored_size, header_offset)
