"""Encode and decode WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import gzip
import hashlib
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

WARC_VERSION_LINE = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COMPRESSION_LEVEL = 4
GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def escape_header_url(url: str) -> str:
    """Percent-encode characters not allowed in a URI, notably line breaks, which would terminate the header."""
    return quote(url, safe=string.punctuation)


def build_http_header(payload: bytes) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member with no timestamp.

    Headers set to None are omitted, and the content length and block digest headers are added.
    """
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=GZIP_WBITS)
    return (
        compressor.compress(
            b"".join(
                (WARC_VERSION_LINE, header_text.encode(), BLANK_LINE, block, BLANK_LINE)
            )
        )
        + compressor.flush()
    )


def decode_records(compressed: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record, validating its length and digest."""
    with gzip.open(compressed) as stream:
        while version := stream.readline():
            if version != WARC_VERSION_LINE:
                raise CorruptArchiveError(f"a record starts with {version[:40]!r}")
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(len(BLANK_LINE)) != BLANK_LINE
                or digest(block) != headers["WARC-Block-Digest"]
            ):
                raise CorruptArchiveError(
                    f"record {headers['WARC-Record-ID']} does not match its digest"
                )
            yield headers, block
