"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

RESPONSE, REVISIT = "response", "revisit"

# The standard profile URI for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# WARC-Target-URI is required, so pages without a URL use this placeholder.
_PLACEHOLDER_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14


class Capture(NamedTuple):
    """A parsed page capture. A revisit omits the `payload` but includes its size and digest."""

    page_id: int | None
    url: str | None
    captured_at: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def compute_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest, as is conventional in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def write_record(
    page_id: int | None,
    url: str | None,
    captured_at: str,
    refers_to: int | None,
    payload: bytes,
    compression_level: int,
) -> bytes:
    """Serialize a response, or a revisit if `refers_to` identifies a page with the same payload."""
    digest = compute_digest(payload)
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_headers}Content-Length: {len(payload)}".encode() + _BLANK_LINE
    block += payload if refers_to is None else b""
    target_uri = (
        _PLACEHOLDER_URL
        if url is None
        else re.sub(r"[\0- \x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    )
    headers = {
        "WARC-Type": RESPONSE if refers_to is None else REVISIT,
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is not None:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(refers_to, digest)
        headers["Refers-To-Page-ID"] = refers_to
    headers["Content-Type"] = "application/http;msgtype=response"
    headers["Content-Length"] = len(block)
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_headers = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        raw_headers + _BLANK_LINE + block + _BLANK_LINE, compression_level, _GZIP_WBITS
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in raw_headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def read_record(record: bytes) -> Capture | None:
    """Parse a response or revisit record into a `Capture`. Return None for other record types."""
    headers, body = _split_headers_and_body(record)
    record_type = headers.get("warc-type")
    if record_type not in (RESPONSE, REVISIT):
        return None
    http_headers, payload = _split_headers_and_body(
        body[: int(headers["content-length"])]
    )
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if record_type == REVISIT:
        size = int(http_headers.get("content-length", 0))
        digest = declared_digest
        payload = None
    else:
        size = len(payload)
        digest = compute_digest(payload)
        if algorithm == "sha1" and digest != declared_digest:
            raise ValueError(
                f"The payload of {headers['warc-record-id']} does not match its digest"
            )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    url = (
        None
        if headers["warc-target-uri"] == _PLACEHOLDER_URL
        else headers["warc-target-uri"]
    )
    return Capture(
        page_id,
        url,
        headers["warc-date"],
        record_type,
        refers_to,
        size,
        digest,
        payload,
    )


def iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, data = 0, b""
    while data := data or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(data)
        chunks = [decompressor.decompress(data)]
        while not decompressor.eof:
            if not (data := stream.read(_READ_BYTES)):
                raise EOFError(f"The archive ends inside the record at offset {offset}")
            chunks.append(decompressor.decompress(data))
            length += len(data)
        data = decompressor.unused_data
        yield offset, length - len(data), b"".join(chunks)
        offset += length - len(data)
