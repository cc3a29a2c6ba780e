"""Reading and writing of WARC 1.1 (ISO 28500) records, uncompressed or as one gzip member each.

The reader parses a record's headers first and skips its content block unless it is requested. In an
uncompressed file it seeks past the block. A gzip member is skipped using the length in its ``sl``
extra field, which this module and several crawlers write. Members without that field must be fully
decompressed.
"""

import gzip
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"

# A gzip header with a single extra field that holds the member's compressed and uncompressed sizes.
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_WITH_EXTRA_FIELD = b"\x1f\x8b\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"

_HEADER_STEP = 512


@dataclass(frozen=True)
class WarcRecord:
    """A record with headers keyed by lower-case name and a lazily read content block.

    Call ``block`` at most once, before advancing to the next record.
    """

    headers: dict[str, str]
    block: Callable[[], bytes]


def serialize(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, percent-encoding line breaks in headers so they cannot end a field."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    lines = [line.replace("\r", "%0D").replace("\n", "%0A") for line in lines]
    raw_headers = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return b"".join([raw_headers, _BLANK_LINE, block, _BLANK_LINE])


def compressed(record: bytes) -> bytes:
    """Compress a record into a gzip member that stores its own length in the header."""
    body = zlib.compress(record, zlib.Z_BEST_SPEED, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _SIZED_HEADER_BYTES + len(body) + len(trailer)
    header = struct.pack(
        _SIZED_HEADER, _WITH_EXTRA_FIELD, _SKIP_LENGTHS, size, len(record)
    )
    return header + body + trailer


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a seekable archive, raising on corruption instead of dropping any."""
    file_size, offset = file.seek(0, 2), 0
    while offset < file_size:
        file.seek(offset)
        header = file.read(_SIZED_HEADER_BYTES).ljust(_SIZED_HEADER_BYTES)
        magic, extra_field, size, _ = struct.unpack(_SIZED_HEADER, header)
        if (magic, extra_field) != (
            _WITH_EXTRA_FIELD,
            _SKIP_LENGTHS,
        ) or not _is_member_boundary(file, offset + size, file_size):
            file.seek(offset)
            is_gzip = header.startswith(_GZIP_MAGIC)
            yield from _read_sequential_records(
                gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else file
            )
            return
        yield _read_sized_member(file, offset, size)
        offset += size


def http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if it is used."""
    raw_headers, _, body = block.partition(_BLANK_LINE)
    if (
        "chunked"
        not in _parse_header_fields(raw_headers).get("transfer-encoding", "").lower()
    ):
        return body
    chunks, offset = [], 0
    try:
        while True:
            line_end = body.index(b"\r\n", offset)
            if (chunk_size := int(body[offset:line_end].split(b";")[0], 16)) <= 0:
                return b"".join(chunks)
            chunks.append(body[line_end + 2 : line_end + 2 + chunk_size])
            offset = line_end + 4 + chunk_size
    except ValueError:
        # Some crawlers store the decoded body but keep the Transfer-Encoding header.
        return body


def _is_member_boundary(file: BinaryIO, offset: int, file_size: int) -> bool:
    """Return whether ``offset`` points ahead to the end of the file or to another gzip member."""
    if not file.tell() < offset <= file_size:
        return False
    file.seek(offset)
    return file.read(len(_GZIP_MAGIC)) in (b"", _GZIP_MAGIC)


def _read_sized_member(file: BinaryIO, offset: int, size: int) -> WarcRecord:
    file.seek(offset)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    buffer = b""
    while _BLANK_LINE not in buffer and file.tell() < offset + size:
        buffer += decompressor.decompress(
            file.read(min(_HEADER_STEP, offset + size - file.tell()))
        )
    raw_headers, _, block_prefix = buffer.partition(_BLANK_LINE)
    headers, content_length = _parse_record_header(raw_headers)

    def read_block() -> bytes:
        data = block_prefix + decompressor.decompress(
            file.read(offset + size - file.tell())
        )
        _expect_record_end(data[content_length:])
        return data[:content_length]

    return WarcRecord(headers, read_block)


def _read_sequential_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    for first_line in stream:
        if not first_line.strip():
            continue
        lines = [first_line]
        while (line := stream.readline()).rstrip(b"\r\n"):
            lines.append(line)
        headers, content_length = _parse_record_header(b"".join(lines))
        block_end = stream.tell() + content_length
        yield WarcRecord(headers, lambda size=content_length: stream.read(size))
        stream.seek(block_end)
        _expect_record_end(stream.read(len(_BLANK_LINE)))


def _expect_record_end(terminator: bytes) -> None:
    if terminator != _BLANK_LINE:
        raise ValueError("A WARC record does not end where its Content-Length says")


def _parse_record_header(raw_headers: bytes) -> tuple[dict[str, str], int]:
    headers = _parse_header_fields(raw_headers)
    if (
        not raw_headers.startswith(b"WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"Not the start of a WARC record: {raw_headers[:40]!r}")
    return headers, int(headers["content-length"])


def _parse_header_fields(raw_headers: bytes) -> dict[str, str]:
    """Parse the ``Name: value`` fields after the start line, unfolding continuation lines."""
    text = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in text.split("\r\n")[1:] if line)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
