"""Find the WARC records that start within a byte range of an archive.

An archive is an unindexed chain of gzip members, each holding one record. A task that starts
mid-file scans for the gzip magic bytes and accepts a candidate only if it decompresses to a
complete record. It then reads sequentially, since members are contiguous.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

from tarnflow.errors import LakeError

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_RECORD_START = b"WARC/"
_READ_BYTES = 2**13
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")

# Deflate stores incompressible data, such as an archive embedded in a payload, verbatim in blocks
# of at most this size. A longer chain of members therefore cannot be nested in another member.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(LakeError):
    """An archive contains data that is not a gzip member with exactly one complete record."""


@dataclass(frozen=True)
class WarcRecord:
    """A record parsed from the gzip member between `offset` and `end`. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def read_records_in_range(
    archive: BinaryIO, size: int, start: int, end: int, skip_damaged: bool = False
) -> Iterator[WarcRecord]:
    """Yield the records whose gzip members start in `[start, end)`, even if they extend past `end`.

    Corrupt data raises `CorruptArchiveError` in at least one of the ranges covering the archive.
    With `skip_damaged`, reading resumes at the next valid record instead, which may be one
    embedded in another record's payload.
    """
    offset = (
        start
        if start == 0
        else _find_next_member(archive, size, start, end, skip_damaged)
    )
    if offset >= end:
        return
    while offset < end:
        if record := _read_record_at(archive, offset):
            yield record
            offset = record.end
        elif skip_damaged:
            offset = _find_next_member(archive, size, offset + 1, end, skip_damaged)
        else:
            raise CorruptArchiveError(f"no whole record at byte {offset}")
    # The next range would mistake a chain that breaks early for an embedded archive and skip it.
    if not skip_damaged and not _is_valid_member_chain(archive, size, offset):
        raise CorruptArchiveError(f"no whole record at or soon after byte {offset}")


def _find_next_member(
    archive: BinaryIO, size: int, start: int, end: int, skip_damaged: bool
) -> int:
    """Return the offset of the first valid gzip member in the range, or `end` if there is none."""
    for position in range(start, end, _READ_BYTES):
        archive.seek(position)
        chunk = archive.read(min(_READ_BYTES, end - position) + len(_GZIP_MAGIC) - 1)
        for match in re.finditer(_GZIP_MAGIC, chunk):
            offset = position + match.start()
            if (
                _read_record_at(archive, offset)
                if skip_damaged
                else _is_valid_member_chain(archive, size, offset)
            ):
                return offset
    return end


def _is_valid_member_chain(archive: BinaryIO, size: int, offset: int) -> bool:
    min_chain_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, size)
    while offset < min_chain_end and (record := _read_record_at(archive, offset)):
        offset = record.end
    return offset >= min_chain_end


def _read_record_at(archive: BinaryIO, offset: int) -> WarcRecord | None:
    """Return the record at `offset`, or `None` if its checksum, headers or length are invalid."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    content = bytearray()
    end = offset
    headers, block_start, record_length = None, 0, 0
    try:
        while not decompressor.eof and (chunk := archive.read(_READ_BYTES)):
            content += decompressor.decompress(chunk)
            end += len(chunk) - len(decompressor.unused_data)
            if not _RECORD_START.startswith(content[: len(_RECORD_START)]):
                return None
            if headers is None and (head_end := content.find(BLANK_LINE)) >= 0:
                headers, block_start = _parse_headers(
                    content[:head_end]
                ), head_end + len(BLANK_LINE)
                record_length = (
                    block_start + int(headers["content-length"]) + len(BLANK_LINE)
                )
            if headers and len(content) > record_length:
                return None
    except (zlib.error, KeyError, ValueError):
        return None
    if not (decompressor.eof and headers and len(content) == record_length):
        return None
    return WarcRecord(
        offset, end, headers, bytes(content[block_start : -len(BLANK_LINE)])
    )


def _parse_headers(head: bytes) -> dict[str, str]:
    _, *lines = _FOLDED_LINE_PATTERN.sub(" ", head.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.split(":", 1) for line in lines)
    return {name.strip().lower(): value.strip() for name, value in fields}
