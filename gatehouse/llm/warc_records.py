"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500)."""

import base64
import hashlib
import string
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _escape_target_uri(url: bytes | None) -> str:
    """Percent-encode a URL to prevent header injection."""
    return quote(url, safe=string.punctuation) if url else _NO_URL


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page as a response, or as a header-only revisit if it has an ``original``."""
    payload = page["payload"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": _digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def parse_record(record: bytes) -> dict:
    """Parse a record, validating its length and, for responses, its payload digest."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    n_bytes = int(fields["Content-Length"])
    is_response = fields["WARC-Type"] == "response"
    payload = body[:n_bytes].partition(_BLANK_LINE)[2] if is_response else None
    is_complete = version.startswith("WARC/") and body[n_bytes:] == _BLANK_LINE
    if not is_complete or (
        is_response and _digest(payload) != fields["WARC-Payload-Digest"]
    ):
        raise ValueError(f"the record {fields['WARC-Record-ID']} is damaged")
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "original_id": fields.get("WARC-Refers-To"),
        "payload": payload,
    }
