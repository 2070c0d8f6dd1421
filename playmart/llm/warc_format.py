"""Serialize and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Placeholder for pages without a URL, since WARC requires a target URI.
_NO_URL = "urn:x-page:no-url"
_COMPRESSION_LEVEL = 6


class Capture(NamedTuple):
    """A page's identity within an archive. ``copy`` distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    copy: int = 0


class Page(NamedTuple):
    """A parsed response or revisit record. ``payload`` is None for revisits."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = _serialize_fields(
        {"software": "playmart", "format": "WARC File Format 1.1"}
    )
    return _serialize_record(
        "warcinfo", _make_record_id(date, file_name), date, fields, block
    )


def page_record(
    page: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record with the payload, or a revisit referring to ``original`` if given."""
    digest = _compute_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = b"HTTP/1.1 200 OK\r\n" + _serialize_fields(http_headers) + b"\r\n"
    fields = {
        "WARC-Target-URI": _format_target_uri(page.url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    record_id = _make_record_id(date, digest, *page)
    if original is None:
        return _serialize_record(
            "response", record_id, date, fields, http_head + payload
        )
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(date, digest, *original),
        "WARC-Refers-To-Target-URI": _format_target_uri(original.url),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record("revisit", record_id, date, fields, http_head)


def read_pages(compressed_stream: BinaryIO) -> Iterator[Page]:
    """Yield the pages of a gzip-compressed WARC file one at a time.

    Raises:
        ValueError: if a record is malformed or does not match its digests.
    """
    with gzip.GzipFile(fileobj=compressed_stream, mode="rb") as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/1."):
                raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
            fields = dict(map(_parse_field, iter(stream.readline, b"\r\n")))
            block = stream.read(int(fields["Content-Length"]))
            if (
                _compute_digest(block) != fields["WARC-Block-Digest"]
                or stream.read(4) != b"\r\n\r\n"
            ):
                raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
            if fields["WARC-Type"] in ("response", "revisit"):
                yield _parse_page(fields, block)


def _parse_page(fields: Mapping[str, str], block: bytes) -> Page:
    http_head, _, payload = block.partition(b"\r\n\r\n")
    is_response = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"]
    if is_response and _compute_digest(payload) != digest:
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    http_headers = dict(map(_parse_field, http_head.split(b"\r\n")[1:]))
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    return Page(
        page_id=page_id and int(page_id),
        url=None if fields["WARC-Target-URI"] == _NO_URL else fields["WARC-Target-URI"],
        record_type=fields["WARC-Type"],
        record_id=fields["WARC-Record-ID"],
        refers_to=refers_to and int(refers_to),
        payload_bytes=int(http_headers["Content-Length"]),
        payload_digest=digest.removeprefix("sha1:"),
        payload=payload if is_response else None,
    )


def _serialize_record(
    record_type: str, record_id: str, date: str, fields: Mapping, block: bytes
) -> bytes:
    header = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    header |= {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    record = b"".join(
        [b"WARC/1.1\r\n", _serialize_fields(header), b"\r\n", block, b"\r\n\r\n"]
    )
    return gzip.compress(record, _COMPRESSION_LEVEL, mtime=0)


def _serialize_fields(fields: Mapping[str, object]) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def _parse_field(line: bytes) -> tuple[str, str]:
    name, colon, value = line.decode().partition(":")
    if not colon:
        raise ValueError(f"not a header line: {line[:40]!r}")
    return name, value.strip()


def _compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _make_record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _format_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else _NO_URL
