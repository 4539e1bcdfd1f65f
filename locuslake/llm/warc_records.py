"""Serialize and parse individual WARC records."""

import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from locuslake.llm.zip_directory import InvalidArchiveError

# Control characters aren't allowed in headers, so they are percent-encoded in URLs.
URL_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


class Record(NamedTuple):
    """The main fields of a WARC record.

    A revisit record has no ``payload``; its ``payload_bytes`` and ``stated_digest`` describe the
    payload of the ``refers_to`` page. Payloads are kept as sent, including any content encoding.
    """

    record_type: str
    page_id: int | None
    url: str | None
    captured_at: str | None
    refers_to: int | None
    stated_digest: str | None
    payload_bytes: int | None
    payload: bytes | None


def _record_id(page_id: int | None, record: Record) -> str:
    page_key = record.url if page_id is None else page_id
    name = f"{page_key} {record.stated_digest} {record.captured_at}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def format_record(record: Record) -> bytes:
    """Serialize a response or revisit record as WARC 1.1, with page IDs in two extension fields."""
    block = HTTP_HEAD.format(record.payload_bytes).encode() + (record.payload or b"")
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record),
        "WARC-Date": record.captured_at,
        "WARC-Target-URI": record.url and record.url.translate(URL_ESCAPES),
        "WARC-Payload-Digest": record.stated_digest,
        "WARC-Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record.record_type == "revisit":
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(record.refers_to, record),
            "WARC-Refers-To-Page-ID": record.refers_to,
        }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    parts = (line.decode(errors="replace").partition(":") for line in lines)
    return {name.lower(): value.strip(" \t\r\n") for name, _, value in parts}


def _parse_int64(text: str | None) -> int | None:
    try:
        number = int(text)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed WARC stream, keeping one in memory at a time."""
    while line := stream.readline():
        if line.isspace():
            continue
        header_lines = []
        while (header_line := stream.readline()).strip():
            header_lines.append(header_line)
        fields = _parse_header_fields(header_lines)
        size = _parse_int64(fields.get("content-length"))
        if (
            not line.startswith(b"WARC/")
            or size is None
            or len(block := stream.read(size)) != size
        ):
            raise InvalidArchiveError("a WARC record is malformed or cut short")

        http_header, payload = b"", block
        if fields.get("content-type", "").startswith("application/http"):
            http_header, _, payload = block.partition(b"\r\n\r\n")
        payload_bytes = len(payload)
        if fields.get("warc-type") == "revisit":
            content_length = _parse_header_fields(http_header.splitlines()).get(
                "content-length"
            )
            payload = None
            payload_bytes = _parse_int64(content_length)
        yield Record(
            fields.get("warc-type"),
            _parse_int64(fields.get("warc-page-id")),
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
            _parse_int64(fields.get("warc-refers-to-page-id")),
            fields.get("warc-payload-digest"),
            payload_bytes,
            payload,
        )
