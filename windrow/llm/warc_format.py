"""Encode WARC 1.1 records as one gzip member each, and locate and read them from any byte offset."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 12
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing one WARC record."""


class Record(NamedTuple):
    """A WARC record with lower-cased field names and the byte range of its gzip member."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP headers."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS)


def read_record(source: BinaryIO, offset: int) -> Record:
    """Read the record at ``offset``, validating its gzip checksum and declared length."""
    source.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    end = offset
    try:
        while not decompressor.eof and (chunk := source.read(_CHUNK_BYTES)):
            parts.append(decompressor.decompress(chunk))
            end += len(chunk)
    except zlib.error as error:
        raise CorruptArchiveError(f"no gzip member at byte {offset}") from error

    header, _, body = b"".join(parts).partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    length = fields.get("content-length", "")
    is_complete = (
        decompressor.eof and length.isdecimal() and body[int(length) :] == _BLANK_LINE
    )
    if not (is_complete and version.startswith("WARC/")):
        raise CorruptArchiveError(f"no whole record at byte {offset}")
    return Record(
        offset, end - len(decompressor.unused_data), fields, body[: int(length)]
    )


def _iter_records(source: BinaryIO, offset: int, stop: int) -> Iterator[Record]:
    while offset < stop:
        yield (record := read_record(source, offset))
        offset = record.end


def _validate_record_boundary(source: BinaryIO, offset: int, file_size: int) -> None:
    """Raise unless contiguous records from ``offset`` span more than a stored block or reach EOF.

    An archive nested in a record's payload may be stored uncompressed, so its gzip members look
    like valid records. Such false positives stop parsing at the end of the deflate block.
    """
    for _ in _iter_records(
        source, offset, min(file_size, offset + _MAX_STORED_BLOCK_BYTES + 1)
    ):
        pass


def _find_first_record_offset(
    source: BinaryIO, start: int, stop: int, file_size: int
) -> int | None:
    for chunk_offset in range(start, stop, _CHUNK_BYTES):
        source.seek(chunk_offset)
        chunk = source.read(
            min(_CHUNK_BYTES, stop - chunk_offset) + len(_GZIP_MAGIC) - 1
        )
        for match in re.finditer(_GZIP_MAGIC, chunk):
            try:
                _validate_record_boundary(
                    source, chunk_offset + match.start(), file_size
                )
            except CorruptArchiveError:
                continue
            return chunk_offset + match.start()
    return None


def read_records_in_range(
    source: BinaryIO, start: int, stop: int, file_size: int
) -> Iterator[Record]:
    """Yield every record that starts in ``[start, stop)``, even if it ends past ``stop``.

    Raises :class:`CorruptArchiveError` on corrupt data. The records just after the range are also
    validated: this reader knows their offsets, whereas the next range's reader would skip them as
    false positives if corruption follows closely.
    """
    offset = _find_first_record_offset(source, start, stop, file_size) if start else 0
    if offset is None:
        return
    for record in _iter_records(source, offset, stop):
        yield record
        offset = record.end
    _validate_record_boundary(source, offset, file_size)
