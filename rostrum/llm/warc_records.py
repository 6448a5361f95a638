"""Serialize and parse individual WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

from rostrum.llm.zip_directory import GZIP

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_LEVEL = 1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
# Extension headers that link records to their source table rows.
PAGE_ID = "WARC-Page-ID"
ORIGINAL_PAGE_ID = "WARC-Refers-To-Page-ID"


class WarcRecord(NamedTuple):
    """A parsed WARC record. Revisit records carry only the original payload's length and digest."""

    record_type: str | None
    url: str | None
    payload_bytes: int | None
    payload_digest: str | None
    headers: dict[str, str]
    payload: bytes | None


RECORD_SCHEMA = (
    "record_type string, url string, payload_bytes long, payload_digest string, "
    "headers map<string, string>, payload binary"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(page_id: int | None, url: str | None) -> str:
    """Percent-encode the URL for use in a header, or return a placeholder URN if it is missing."""
    return quote(url, safe=URI_SAFE_CHARS) if url else f"urn:page:{page_id}"


def _record_id(page_id: int | None, uri: str, date: str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {uri} {date} {digest}').urn}>"


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def build_page_record(
    page_id: int | None,
    uri: str,
    payload: bytes,
    digest: str,
    date: str,
    original: Mapping | None,
) -> bytes:
    """Build a gzipped response record, or a revisit if `original` (`page_id`, `url`) is given."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, uri, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        original_uri = target_uri(**original)
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original_uri, date, digest
            ),
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
            ORIGINAL_PAGE_ID: original["page_id"],
        }
    compressor = zlib.compressobj(GZIP_LEVEL, wbits=GZIP)
    return (
        compressor.compress(
            _serialize_headers("WARC/1.1", headers) + block + BLANK_LINE
        )
        + compressor.flush()
    )


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers after the start line, keyed by lowercase name, and the remaining bytes."""
    header_block, _, body = data.partition(BLANK_LINE)
    unfolded = (
        header_block.replace(b"\r\n ", b" ")
        .replace(b"\r\n\t", b" ")
        .decode(errors="replace")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def parse_record(data: bytes) -> WarcRecord:
    """Parse an optionally gzipped record. Raise on an invalid length or base32 SHA-1 mismatch."""
    if data.startswith(GZIP_MAGIC):
        data = zlib.decompress(data, GZIP)
    headers, body = _parse_headers(data)
    length = int(headers.get("content-length", -1))
    if not data.startswith(b"WARC/") or not 0 <= length <= len(body):
        raise ValueError("not a complete WARC record")
    http_headers, payload = {}, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_headers(payload)

    record_type = headers.get("warc-type")
    url = headers.get("warc-target-uri")
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    expected_digest = (
        expected_digest.upper()
        if algorithm == "sha1" and len(expected_digest) == 32
        else None
    )
    if record_type == "revisit":
        size = http_headers.get("content-length", "")
        return WarcRecord(
            record_type,
            url,
            int(size) if size.isdecimal() else None,
            expected_digest,
            headers,
            None,
        )
    digest = payload_digest(payload)
    if expected_digest not in (None, digest):
        raise ValueError(f"the payload of {url} does not have its stated digest")
    return WarcRecord(record_type, url, len(payload), digest, headers, payload)
