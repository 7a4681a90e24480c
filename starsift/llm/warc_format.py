"""Serialize WARC 1.1 records as gzip members and read them from files by byte range."""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import groupby
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Ranges separated by at most this many bytes are coalesced into one read request.
MAX_GAP_BYTES = 64 << 10
# Stop adding ranges to a request once it reaches this size.
MAX_REQUEST_BYTES = 16 << 20

_HEADER_TERMINATOR = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3


class RecordLocation(NamedTuple):
    """The file and byte range of a record."""

    file: str
    offset: int
    length: int


class WarcRecord(NamedTuple):
    """A record's WARC headers and HTTP response body."""

    headers: dict[str, str]
    payload: bytes


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def to_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, defaulting to ``about:blank`` if it is missing."""
    return quote(url or "about:blank", safe=punctuation)


def pack_record(
    headers: dict[str, object], payload: bytes, payload_bytes: int
) -> bytes:
    """Serialize an HTTP response record as one gzip member, skipping null headers. Revisits have an empty body."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}"
    block = http_header.encode() + _HEADER_TERMINATOR + payload
    headers = headers | {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        warc_header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def unpack_record(member: bytes) -> WarcRecord:
    """Deserialize a record written by ``pack_record``. Raises an error if the record is corrupt."""
    warc_header, _, rest = gzip.decompress(member).partition(_HEADER_TERMINATOR)
    version, *lines = warc_header.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    content_length = int(headers["Content-Length"])
    if not version.startswith("WARC/") or rest[content_length:] != _HEADER_TERMINATOR:
        raise ValueError("not one whole WARC record")
    return WarcRecord(headers, rest[:content_length].partition(_HEADER_TERMINATOR)[2])


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark directory URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def coalesce(locations: Iterable[RecordLocation]) -> Iterator[list[RecordLocation]]:
    """Deduplicate and sort locations, then group them into requests that each cover one byte range of one file."""
    request = []
    for location in sorted(set(locations)):
        if request:
            end = request[-1].offset + request[-1].length
            is_out_of_range = (
                location.file != request[0].file
                or location.offset - end > MAX_GAP_BYTES
            )
            if is_out_of_range or end - request[0].offset >= MAX_REQUEST_BYTES:
                yield request
                request = []
        request.append(location)
    if request:
        yield request


def read_ranges(
    uri: str, locations: Iterable[RecordLocation]
) -> dict[RecordLocation, WarcRecord]:
    """Read the records at the given locations, opening each file once."""
    fs, records_dir = resolve_filesystem(uri)
    records = {}
    for file_name, requests in groupby(
        coalesce(locations), lambda request: request[0].file
    ):
        with fs.open_input_file(f"{records_dir}/{file_name}") as source:
            for request in requests:
                start = request[0].offset
                data = source.read_at(
                    request[-1].offset + request[-1].length - start, start
                )
                for loc in request:
                    records[loc] = unpack_record(
                        data[loc.offset - start : loc.offset - start + loc.length]
                    )
    return records
