"""Locate the gzip members of an archive, starting from an arbitrary byte offset."""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

from dialworth.llm.warc.records import VERSION_PREFIX, parse_record
from dialworth.session import register_module_by_value

register_module_by_value(__name__)

GZIP_MAGIC = b"\x1f\x8b\x08"

_PAGE_BYTES = 2**20
_INFLATE_CHUNK_BYTES = 2**13
# Maximum size of a stored (uncompressed) DEFLATE block.
_MAX_STORED_BLOCK_BYTES = 65_535


@dataclass(frozen=True)
class Member:
    """An archive byte range that holds one record, or corrupt data if ``fields`` is None."""

    start: int
    end: int
    fields: dict[str, str] | None = None
    block: bytes = b""


class Archive:
    """Buffered reader for a file of concatenated gzip members."""

    def __init__(self, file: pa.NativeFile, size: int) -> None:
        self._file, self._size = file, size
        self._page, self._page_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield the members that start in a byte range. Adjacent ranges yield each exactly once."""
        position = self._border(start, end)
        if position >= end:
            return
        stop = self._border(end, self._size)
        while position < stop:
            member = self._member_at(position)
            if member is None:
                next_member = next(self._candidates(position + 1, stop), None)
                member = Member(position, next_member.start if next_member else stop)
            yield member
            position = member.end

    def _border(self, start: int, end: int) -> int:
        """Return the offset of the first record in ``[start, end)``, or ``end`` if none exists."""
        if start == 0:
            return 0
        valid = (
            member
            for member in self._candidates(start, end)
            if self._is_outermost(member)
        )
        return next((member.start for member in valid), end)

    def _is_outermost(self, candidate: Member) -> bool:
        """Return whether a record is top-level, not from an archive nested in a payload.

        Nested records are visible when the payload is stored uncompressed, but they are
        contiguous only up to the end of a stored block.
        """
        member = candidate
        while (
            member.end < self._size
            and member.end - candidate.start <= _MAX_STORED_BLOCK_BYTES
        ):
            member = self._member_at(member.end)
            if member is None:
                return False
        return True

    def _candidates(self, position: int, end: int) -> Iterator[Member]:
        """Scan for gzip magic bytes before ``end`` and yield each record that decodes."""
        while position < end:
            magic_offset = self._read(
                position, _INFLATE_CHUNK_BYTES + len(GZIP_MAGIC) - 1
            ).find(GZIP_MAGIC)
            if magic_offset < 0:
                position += _INFLATE_CHUNK_BYTES
                continue
            position += magic_offset
            if position < end and (member := self._member_at(position)):
                yield member
            position += 1

    def _member_at(self, start: int) -> Member | None:
        """Decode the member at ``start``, validating its gzip header, checksum and WARC header."""
        decompressor = zlib.decompressobj(wbits=31)
        record = bytearray()
        position = start
        while not decompressor.eof:
            compressed = self._read(position, _INFLATE_CHUNK_BYTES)
            position += len(compressed)
            try:
                record += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not VERSION_PREFIX.startswith(
                record[: len(VERSION_PREFIX)]
            ):
                return None
        parsed = parse_record(bytes(record))
        return parsed and Member(
            start, position - len(decompressor.unused_data), *parsed
        )

    def _read(self, position: int, length: int) -> bytes:
        length = min(length, self._size - position)
        if not 0 <= position - self._page_start <= len(self._page) - length:
            self._page, self._page_start = (
                self._file.read_at(_PAGE_BYTES, position),
                position,
            )
        offset = position - self._page_start
        return self._page[offset : offset + length]
