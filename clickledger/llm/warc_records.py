"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

_LINE_END = b"\r\n"
_MAX_LINE_BYTES = 1 << 24
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcFormatError(ValueError):
    """Raised when a record or archive is malformed or corrupt."""


def build_http_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap HTML in an HTTP response, using chunked encoding if it exceeds ``chunk_bytes``."""
    header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk_bytes:
        return header + b"Content-Length: %d\r\n\r\n" % len(payload) + payload
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    chunked_body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
    return header + b"Transfer-Encoding: chunked\r\n\r\n" + chunked_body + b"0\r\n\r\n"


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body with chunked framing, chunk extensions and trailers removed."""
    header_end = _HEADER_END.search(response)
    if not header_end:
        raise WarcFormatError("unfinished HTTP header")
    if not _CHUNKED.search(response, 0, header_end.start()):
        return response[header_end.end() :]
    chunks, offset = [], header_end.end()
    while size_match := _CHUNK_SIZE.match(response, offset):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        end = size_match.end() + size
        if response[end : end + 2] != _LINE_END:
            break
        chunks.append(response[size_match.end() : end])
        offset = end + 2
    raise WarcFormatError("broken chunked framing")


def pack_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields that are ``None``."""
    fields = fields | {"Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{header}\r\n".encode() + block + 2 * _LINE_END
    return zlib.compress(record, level=3, wbits=16 + zlib.MAX_WBITS)


def pack_segments(
    fields: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, splitting an oversized block into a first segment and continuations."""
    if len(block) <= segment_bytes:
        yield pack_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield pack_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        end = start + segment_bytes
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin_id}{number}').urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield pack_record(continuation_fields, block[start:end])


def parse_int_field(fields: dict[str, str], name: str) -> int | None:
    """Parse a field as a 64-bit integer, returning ``None`` if it is missing or invalid."""
    value = fields.get(name, "")
    if re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63:
        return int(value)
    return None


def _read_fields(archive: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while (
        line := archive.readline(_MAX_LINE_BYTES)
        .rstrip(_LINE_END)
        .decode(errors="replace")
    ):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t")
    return fields


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of an uncompressed stream, lowercasing field names."""
    while line := archive.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("no WARC record where one should start")
        fields = _read_fields(archive)
        length = parse_int_field(fields, "content-length")
        if length is None or not 0 <= length < 2**31:
            raise WarcFormatError("record without a usable length")
        block = archive.read(length)
        if len(block) < length:
            raise WarcFormatError("archive ends inside a record")
        yield fields, block
