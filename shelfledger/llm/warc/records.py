"""WARC record serialization and parsing: headers, digests and per-record gzip compression."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RESPONSE = "response"
REVISIT = "revisit"
WARCINFO = "warcinfo"

# Library-specific extension headers, as permitted by the WARC specification.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha1:"

# Makes zlib write a gzip member with no timestamp.
_GZIP_WINDOW_BITS = 31


class CorruptArchive(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32."""
    return encode_digest(hashlib.sha1(content).digest())


def encode_digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters for a header. A missing URL becomes ``about:blank``."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, key_parts))).urn}>"


def _serialize_headers(headers: Mapping[str, object]) -> bytes:
    return (
        "".join(
            f"{name}: {value}\r\n"
            for name, value in headers.items()
            if value is not None
        ).encode()
        + b"\r\n"
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (
            line.partition(": ") for line in raw_headers.decode().split("\r\n")
        )
    }


@dataclass(frozen=True)
class Capture:
    """Identifies the page captured by a record. ``repeat`` disambiguates otherwise identical rows."""

    page_id: int | None
    url: str | None
    payload_digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(
            self.page_id, repr(self.url), self.payload_digest, self.repeat
        )


@dataclass(frozen=True)
class Record:
    """WARC header fields and a content block. A page's block is an HTTP response (headers only for a revisit)."""

    fields: Mapping[str, object]
    block: bytes

    @classmethod
    def warcinfo(cls, file_name: str, date: str) -> "Record":
        headers = {
            "WARC-Type": WARCINFO,
            "WARC-Record-ID": _record_id(file_name, date),
            "WARC-Date": date,
        }
        file_headers = {
            "WARC-Filename": file_name,
            "Content-Type": "application/warc-fields",
        }
        return cls(
            headers | file_headers,
            _serialize_headers(
                {"software": "shelfledger", "format": "WARC File Format 1.1"}
            ),
        )

    @classmethod
    def response(cls, capture: Capture, date: str, payload: bytes) -> "Record":
        return cls(
            _capture_headers(RESPONSE, capture, date),
            _http_response_header(len(payload)) + payload,
        )

    @classmethod
    def revisit(
        cls, capture: Capture, date: str, payload_bytes: int, original: Capture
    ) -> "Record":
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": target_uri(original.url),
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
            REFERS_TO_PAGE_ID: original.page_id,
        }
        return cls(
            _capture_headers(REVISIT, capture, date) | revisit_headers,
            _http_response_header(payload_bytes),
        )

    def compressed(self, level: int) -> bytes:
        """Serialize the record as a standalone gzip member, adding the block length and digest headers."""
        block_headers = {
            "WARC-Block-Digest": _DIGEST_LABEL + digest(self.block),
            "Content-Length": len(self.block),
        }
        content = (
            _VERSION_LINE
            + _serialize_headers({**self.fields, **block_headers})
            + self.block
            + _BLANK_LINE
        )
        return zlib.compress(content, level, _GZIP_WINDOW_BITS)

    def page(self) -> dict[str, object]:
        """Convert a response or revisit record to a page row, verifying the payload digest for responses."""
        http_headers, _, payload = self.block.partition(_BLANK_LINE)
        record_type = self.fields["WARC-Type"]
        payload_digest = self.fields["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL)
        if record_type == RESPONSE and digest(payload) != payload_digest:
            raise CorruptArchive(
                f"The payload of {self.fields['WARC-Record-ID']} does not match its digest"
            )
        page_id, refers_to = (
            int(self.fields[name]) if name in self.fields else None
            for name in (PAGE_ID, REFERS_TO_PAGE_ID)
        )
        return {
            "page_id": page_id,
            "payload_bytes": int(_parse_headers(http_headers)["Content-Length"]),
            "payload_digest": payload_digest,
            "record_type": record_type,
            "refers_to": refers_to,
            "url": self.fields["WARC-Target-URI"],
            "record_id": self.fields["WARC-Record-ID"],
            "payload": payload if record_type == RESPONSE else None,
        }


def _capture_headers(
    record_type: str, capture: Capture, date: str
) -> dict[str, object]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(capture.url),
        "WARC-Payload-Digest": _DIGEST_LABEL + capture.payload_digest,
        PAGE_ID: capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }


def _http_response_header(payload_bytes: int) -> bytes:
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    return b"HTTP/1.1 200 OK\r\n" + _serialize_headers(headers)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, verifying each block's length and digest."""
    while version := stream.readline():
        if version != _VERSION_LINE:
            raise CorruptArchive(f"A record begins with {version[:20]!r}")
        header_lines = []
        while (line := stream.readline()) not in (b"\r\n", b""):
            header_lines.append(line)
        headers = _parse_headers(b"".join(header_lines).removesuffix(b"\r\n"))
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or headers[
            "WARC-Block-Digest"
        ] != _DIGEST_LABEL + digest(block):
            raise CorruptArchive(
                f"The block of {headers.get('WARC-Record-ID')} does not match its length or digest"
            )
        yield Record(headers, block)
