"""Serialize and parse WARC records (ISO 28500) and the HTTP messages they contain."""

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

# Special characters allowed unescaped in a header URI. Unsafe characters are percent-encoded.
URI_CHARACTERS = "!#$%&'()*+,/:;=?@[]~"
# Content type of the block for each record type.
CONTENT_TYPES = {
    "warcinfo": "application/warc-fields",
    "request": "application/http; msgtype=request",
    "response": "application/http; msgtype=response",
    "revisit": "application/http; msgtype=response",
    "metadata": "application/warc-fields",
}
GZIP_LEVEL = 1


def serialize_record(
    record_type: str, record_id: str, headers: Mapping[str, str], block: bytes
) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to any record."""
    base_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "Content-Type": CONTENT_TYPES[record_type],
    }
    record = (
        head("WARC/1.1", {**base_headers, **headers}, len(block)) + block + b"\r\n\r\n"
    )
    return gzip.compress(record, GZIP_LEVEL, mtime=0)


def head(first_line: str, headers: Mapping[str, str], content_length: int) -> bytes:
    """Serialize the first line and headers of a WARC record or HTTP message."""
    lines = [
        first_line,
        *map(": ".join, headers.items()),
        f"Content-Length: {content_length}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def header_uri(url: str | None) -> str:
    return quote(url or "", URI_CHARACTERS)


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    return base32(hashlib.sha1(payload).digest())


def records(stream: BinaryIO) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield the headers and block of each record. Raise `ValueError` on a malformed record."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:20]!r}")
        headers = _read_headers(stream)
        content_length = dict(headers).get("content-length", "")
        if not content_length.isdecimal():
            raise ValueError("a record has no length")
        block = stream.read(int(content_length))
        if len(block) < int(content_length):
            raise ValueError("the last record is cut off")
        yield headers, block


def parse_http(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Parse an HTTP message into its first line, headers and body, decoding chunked bodies."""
    stream = io.BytesIO(block)
    first_line = stream.readline().strip().decode(errors="replace")
    headers = dict(_read_headers(stream))
    body = stream.read()
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    return first_line, headers, body


def parse_fields(block: bytes) -> dict[str, str]:
    return dict(_read_headers(io.BytesIO(block)))


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Read header fields up to the next empty line, lowercasing names and joining folded lines."""
    fields = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields.append((name.lower(), value.strip()))
    return fields


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if it cannot be parsed.

    Some crawlers strip the chunk framing but keep the Transfer-Encoding header.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while chunk_size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(chunk_size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)
