"""Serialize and parse individual WARC 1.1 records (ISO 28500) and the HTTP messages they contain (RFC 9112)."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# Every WARC 1.0 and 1.1 record starts with this prefix.
RECORD_START = b"WARC/1."

_BLANK_LINE = b"\r\n\r\n"
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")


class Record(NamedTuple):
    """A parsed WARC record: header fields keyed by lowercase name, and the content block.

    `problem` holds an error code if the block is invalid.
    """

    fields: dict[str, str]
    block: bytes
    problem: str | None = None


def number(fields: Mapping[str, str], name: str) -> int | None:
    """Parse a header field as a 64-bit integer, returning None if it is missing or invalid."""
    value = fields.get(name, "")
    return (
        int(value)
        if _INTEGER_PATTERN.fullmatch(value) and -(2**63) <= int(value) < 2**63
        else None
    )


def serialize_message(
    start_line: str, fields: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialize a WARC or HTTP message: the start line, non-null header fields, a blank line and the body."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its header fields (keyed by lowercase name) and body."""
    header, _, body = data.partition(_BLANK_LINE)
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }, body


def segments(
    fields: Mapping[str, object], block: bytes, segment_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    """Split a record into a first segment and continuations, or yield it unchanged if its block fits in one segment.

    The caller must assign record IDs to the continuations.
    """
    if len(block) <= segment_bytes:
        yield dict(fields), block
        return
    yield {**fields, "WARC-Segment-Number": 1}, block[:segment_bytes]
    for start in range(segment_bytes, len(block), segment_bytes):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": start // segment_bytes + 1,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield continuation_fields, block[start : start + segment_bytes]


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return (
        serialize_message("WARC/1.1", {**fields, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )


def parse_records(pieces: Iterator[bytes]) -> Iterator[Record]:
    """Parse records from `pieces`, the contents of a single file split on `RECORD_START`.

    The delimiter can also occur inside a record, so pieces are concatenated until the declared length is reached. If
    the record does not end there, the extra pieces are pushed back and reparsed as separate records, so an incorrect
    length does not drop any other records.
    """
    pushback_buffer: deque[bytes] = deque()

    def read_piece() -> bytes | None:
        return pushback_buffer.popleft() if pushback_buffer else next(pieces, None)

    for piece in iter(read_piece, None):
        if not piece.strip():
            continue
        if not piece.startswith((b"0\r\n", b"1\r\n")):
            yield Record({}, b"", "bad_header")
            continue
        parts = [piece]
        while _BLANK_LINE not in parts[-1] and (lookahead := read_piece()) is not None:
            parts.append(lookahead)
        fields, body = parse_message(RECORD_START.join(parts))
        content_length = number(fields, "content-length")
        if content_length is None or content_length < 0:
            yield Record(fields, b"", "bad_header")
            continue
        parts, n_bytes = [body], len(body)
        while n_bytes < content_length and (lookahead := read_piece()) is not None:
            parts.append(lookahead)
            n_bytes += len(RECORD_START) + len(lookahead)
        body = RECORD_START.join(parts)
        overlaps_next_record = len(parts) > 1 and body[content_length:].strip()
        if body.startswith(_BLANK_LINE, content_length) and not overlaps_next_record:
            yield Record(fields, body[:content_length])
        else:
            pushback_buffer.extendleft(reversed(parts[1:]))
            yield Record(fields, b"", "wrong_length")


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunked_body(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, discarding chunk extensions and trailers. Return None if the framing is malformed."""
    chunks, offset = [], 0
    while header := _CHUNK_SIZE_PATTERN.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if not body.startswith(b"\r\n", end):
            break
        chunks.append(body[header.end() : end])
        offset = end + 2
    return None
