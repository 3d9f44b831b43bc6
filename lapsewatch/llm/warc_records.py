"""Build and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member.

Headers are derived from the page and the archive date, never from the clock or a random number,
so the same page always serializes to the same bytes.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
# The profile URI that the standard defines for revisits of an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Capture(NamedTuple):
    """Identifies the source row of a record. ``copy_no`` distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    copy_no: int = 1

    def record_id(self, payload_digest: str) -> str:
        return _make_record_id(repr((*self, payload_digest)))

    @property
    def uri(self) -> str:
        """The URL with whitespace, control characters and non-ASCII characters percent-encoded."""
        return quote(self.url, safe=punctuation) if self.url else "about:blank"


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{date}/{file_name}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: lapsewatch\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture
) -> bytes:
    """Build a response record if ``capture`` is the ``original``, otherwise a revisit of it."""
    payload_digest = digest(payload)
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": capture.record_id(payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": capture.uri,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if capture == original:
        return _build_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id(payload_digest),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(headers | revisit_headers, http_headers)


def iter_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and digest-verified block of each record in a decompressed stream."""
    while first_line := stream.readline():
        if first_line != _VERSION_LINE:
            raise ValueError(f"not the start of a WARC record: {first_line[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        terminator = stream.read(len(_BLANK_LINE))
        if terminator != _BLANK_LINE or digest(block) != headers["WARC-Block-Digest"]:
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        yield headers, block


def parse_http_payload(block: bytes) -> tuple[bytes, int]:
    """Return an HTTP message's body and the full body length declared in ``Content-Length``."""
    http_headers, _, body = block.partition(_BLANK_LINE)
    return body, int(http_headers.rpartition(b"Content-Length: ")[2])


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        _VERSION_LINE + header_text.encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )
