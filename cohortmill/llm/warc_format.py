"""Serialisation and parsing of WARC 1.1 records and the chunked HTTP responses they contain."""

import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

LINE_END = b"\r\n"

RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)

_MAX_LINE_BYTES = 2**24
_READ_CHUNK_BYTES = 2**22
_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class WarcFormatError(ValueError):
    """Raised when a WARC record or file is malformed."""


def record_id(*key_parts: object) -> str:
    """Return a deterministic record ID derived from the key parts."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def build_chunked_response(payload: bytes, chunk_bytes: int) -> bytes:
    """Wrap the payload in an HTTP response with chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return RESPONSE_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


def extract_response_payload(block: bytes) -> bytes:
    """Return the HTTP message body, stripping any chunk framing, extensions and trailers."""
    header_end = _HEAD_END.search(block)
    if not header_end:
        raise WarcFormatError("unfinished HTTP header")
    position = header_end.end()
    if not _CHUNKED.search(block, 0, position):
        return block[position:]
    chunks = []
    while size_line := _CHUNK_SIZE.match(block, position):
        size = int(size_line[1], 16)
        if not size:
            return b"".join(chunks)
        end = size_line.end() + size
        position = end + len(LINE_END)
        if block[end:position] != LINE_END:
            break
        chunks.append(block[size_line.end() : end])
    raise WarcFormatError("broken chunk framing")


def segment_record(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield one record, or a first segment and continuation records if the block is too long."""
    if len(block) <= segment_bytes:
        yield serialise_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield serialise_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for segment_no, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        end = start + segment_bytes
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": record_id(origin_id, segment_no),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_no,
            "WARC-Segment-Total-Length": len(block) if end >= len(block) else None,
        }
        yield serialise_record(continuation, block[start:end])


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return header.encode() + block + 2 * LINE_END


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` per record of an uncompressed stream, lowercasing field names."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise WarcFormatError("not a WARC record")
        fields, name = {}, None
        while (
            line := stream.readline(_MAX_LINE_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if line[0] in " \t" and name:
                fields[name] = f"{fields[name]} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                name = name.lower()
                fields[name] = value.strip()
        yield fields, _read_block(stream, parse_int64(fields.get("content-length")))


def parse_int64(value: str | None) -> int | None:
    """Parse a field as a 64-bit integer, returning None if it is missing or invalid."""
    if (
        value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    return None


def _read_block(stream: BinaryIO, length: int | None) -> bytes:
    """Read a block in chunks so that a corrupt length cannot cause an oversized allocation."""
    chunks, remaining = [], length or 0
    while remaining > 0 and (chunk := stream.read(min(remaining, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if length is None or remaining:
        raise WarcFormatError("record cut short")
    return b"".join(chunks)
