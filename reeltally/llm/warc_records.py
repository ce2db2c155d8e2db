"""Serialize and deserialize individual WARC 1.1 `response` and `revisit` records."""

import base64
import hashlib
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
    }
)

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The WARC standard requires a target URI, so pages without a URL use this placeholder.
_PLACEHOLDER_URL = "about:invalid"

_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


def encode_record(page: dict, date: str) -> bytes:
    """Encode a page as a response with its `payload`, or as a revisit if it has an `original`."""
    original = page["original"]
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": page["payload_bytes"],
        },
    )
    payload = b"" if original else page["payload"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:" + _base32(bytes.fromhex(page["sha1"])),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + len(payload),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return b"".join(
        [_encode_header("WARC/1.1", fields), http_header, payload, b"\r\n\r\n"]
    )


def decode_record(record: bytes) -> dict:
    """Decode a record into a dict matching `RECORD_SCHEMA`.

    Raises `ValueError` if the payload does not match its declared digest or length.
    """
    warc_header, http_header, body = record.split(b"\r\n\r\n", 2)
    fields = _parse_header_fields(warc_header)
    content_length = int(_parse_header_fields(http_header)["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = body[:-4] if fields["WARC-Type"] == "response" else None
    if payload is not None:
        if (len(payload), _base32(hashlib.sha1(payload).digest())) != (
            content_length,
            digest,
        ):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": page_id and int(page_id),
        "url": (
            None
            if fields["WARC-Target-URI"] == _PLACEHOLDER_URL
            else fields["WARC-Target-URI"]
        ),
        "payload": payload,
        "payload_bytes": content_length,
        "payload_digest": digest,
        "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "refers_to": refers_to and int(refers_to),
    }


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_SAFE_CHARS) if url else _PLACEHOLDER_URL


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
