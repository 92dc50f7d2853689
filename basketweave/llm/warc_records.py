"""Build and parse WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_END_OF_HEADERS = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_BYTES = 1 << 14
_PLACEHOLDER_URL = "about:invalid"


def build_capture_record(
    page: Mapping, payload: bytes, original: Mapping | None = None
) -> bytes:
    """Build a gzipped response record for ``page``, or a revisit record if ``original`` is given.

    Both mappings have ``page_id, url, date``. A revisit omits the payload but keeps the HTTP
    headers, including the payload length.
    """
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _make_record_id(original, digest),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    record = _format_headers("WARC/1.1", fields) + block + _END_OF_HEADERS
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def parse_capture(record: bytes) -> dict | None:
    """Parse a response or revisit record, raising if it is corrupt. Return None for other types."""
    fields, body = _parse_message(record)
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    length = int(fields["content-length"])
    if body[length:] != _END_OF_HEADERS:
        raise ValueError(
            f"record {fields['warc-record-id']} does not end where it says"
        )
    http_headers, payload = _parse_message(body[:length])
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        n_bytes = _parse_int(http_headers.get("content-length"))
        digest = declared_digest
    else:
        n_bytes = len(payload)
        digest = payload_digest(payload)
        if (
            algorithm == "sha1"
            and len(declared_digest) == len(digest)
            and declared_digest != digest
        ):
            raise ValueError(
                f"record {fields['warc-record-id']} does not match its digest"
            )
    return {
        "page_id": _parse_int(fields.get("warc-page-id")),
        "url": fields["warc-target-uri"].removeprefix("<").removesuffix(">"),
        "date": fields["warc-date"],
        "record_type": fields["warc-type"],
        "payload_digest": digest,
        "payload_bytes": n_bytes,
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "payload": payload,
    }


def members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(pending)
        parts = [decompressor.decompress(pending)]
        while not decompressor.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise ValueError(f"the archive ends within the record at {offset}")
            length += len(chunk)
            parts.append(decompressor.decompress(chunk))
        pending = decompressor.unused_data
        length -= len(pending)
        yield offset, length, b"".join(parts)
        offset += length


def payload_digest(payload: bytes) -> str:
    """Return the payload's base32-encoded SHA-1 digest, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _make_record_id(page: Mapping, digest: str) -> str:
    name = f"{page['page_id']} {page['url']} {page['date']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_uri(url: str | None) -> str:
    return (
        quote(url, safe=string.punctuation.replace("<=>", "="))
        if url
        else _PLACEHOLDER_URL
    )


def _format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _END_OF_HEADERS


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(_END_OF_HEADERS)
    lines = (
        line.partition(":")
        for line in headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
