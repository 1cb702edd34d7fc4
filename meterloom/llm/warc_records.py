"""Serialize and parse WARC/1.1 records, each in its own gzip member to allow random access."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 16


class Record(NamedTuple):
    """A record's byte range in its file, header fields by lowercase name, and content block."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


def base32_sha1(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used by WARC archives and their indexes."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_head(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header and its terminating blank line, omitting null fields."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def split_head(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a WARC or HTTP message into start line, header fields by lowercase name, and body."""
    header, _, body = message.partition(_BLANK_LINE)
    start_line, *lines = header.decode(errors="replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip(" \t") for name, _, value in pairs},
        body,
    )


def format_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize and compress a record, adding the block's length and digest to its header."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    record = format_head(_VERSION, {**fields, **integrity_fields}) + block + _BLANK_LINE
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records one at a time, raising an error on corrupt or truncated data."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        parts = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends within the record at byte {offset}."
                )
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        version, fields, body = split_head(b"".join(parts))
        content_length = int(fields.get("content-length", -1))
        if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
            raise ValueError(f"The record at byte {offset} is malformed.")
        yield Record(offset, length - len(buffer), fields, body[:content_length])
        offset += length - len(buffer)
