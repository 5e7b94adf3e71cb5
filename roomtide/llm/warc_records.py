"""Serialize and parse WARC 1.1 (ISO 28500) records as independently readable gzip members."""

from __future__ import annotations

import uuid
import zlib
from string import punctuation
from urllib.parse import quote

_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_NO_URL = "about:invalid"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def pack_info(file_name: str, date: str) -> bytes:
    """Serialize the ``warcinfo`` record that starts an archive."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _pack_record(
        headers, b"software: roomtide\r\nformat: WARC File Format 1.1\r\n"
    )


def pack_page(page: dict, date: str) -> bytes:
    """Serialize a page as a response, or as a revisit with no payload if ``refers_to`` is set."""
    digest = page["payload_digest"]
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(date, digest, page["page_id"], page["url"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                date, digest, page["refers_to"], page["original_url"]
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    return _pack_record(
        headers,
        _format_headers("HTTP/1.1 200 OK", http_headers) + (page["payload"] or b""),
    )


def unpack_page(gzip_member: bytes) -> dict:
    """Parse a record into a page dict. A corrupt member fails its gzip checksum and raises."""
    headers, body = _split_headers(zlib.decompress(gzip_member, _GZIP_WBITS))
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    page_id = headers.get("Page-ID")
    refers_to = headers.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None
            if headers["WARC-Target-URI"] == _NO_URL
            else headers["WARC-Target-URI"]
        ),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": payload if headers["WARC-Type"] == "response" else None,
    }


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return _NO_URL if url is None else quote(url, safe=punctuation)


def _pack_record(headers: dict, block: bytes) -> bytes:
    header_bytes = _format_headers("WARC/1.1", headers | {"Content-Length": len(block)})
    return zlib.compress(
        header_bytes + block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def _format_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )
