"""Write pages to WARC archives and read archives back, reassembling segmented records.

I/O uses Spark's built-in text writer and reader, so archives can be stored on any Spark-supported file system, task
retries leave no partial files, and files are streamed rather than loaded into memory.

A record's segments may span multiple files. They are shuffled by origin record ID and sorted by segment number, so a
task buffers one record at a time. Most records are unsegmented and are never shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelwire.llm import warc_format
from reelwire.llm.blocks import iter_text_blocks, sanitize_text
from reelwire.llm.warc_format import Record, number
from reelwire.operators.joins import broadcast_if_small
from reelwire.scratch import materialize, scratch_scope
from reelwire.sources import filesystem

MIN_REVISIT_BYTES = 100
SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 100_000

# The text writer appends a line separator to every row. A gzip member under 16 MiB ends with a zero byte (the high byte
# of its length), so we strip that byte and use it as the separator. The files are then plain concatenated gzip members.
_MAX_RECORD_BYTES = (1 << 24) - 1
_BATCH_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTML_HEADERS = {"Content-Type": "text/html; charset=utf-8"}

_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "file": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "problem": pa.string(),
        "block": pa.binary(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "n_segments": pa.int64(),
        "status": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write `pages_df` (page_id, url, html) to a new `output_dir` as `.warc.gz` files, one gzip member per record.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `MIN_REVISIT_BYTES` are deduplicated:
    the page with the smallest ID gets a response record and the others get revisit records. Responses use chunked
    transfer encoding and are segmented if they exceed `segment_bytes`.

    A null URL is written as `about:blank`. A page with a null ID can be a revisit but never the target of one.
    Duplicate rows are all written, with the same record ID. Other columns are ignored. Empty input produces an empty
    archive.
    """
    spark = pages_df.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads_df = pages_df.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )

    def iter_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes]]:
        for page in _batches_to_rows(batches):
            fields, block = _build_page_record(*page, warc_date, chunk_bytes)
            for index, (segment_fields, segment_block) in enumerate(
                warc_format.segments(fields, block, segment_bytes)
            ):
                if index:
                    segment_fields["WARC-Record-ID"] = _make_record_id(
                        fields["WARC-Record-ID"], index
                    )
                record = warc_format.serialize_record(segment_fields, segment_block)
                if len(record) > _MAX_RECORD_BYTES:
                    raise ValueError(
                        "A segment with its header must stay below 16 MiB; lower segment_bytes."
                    )
                yield (
                    zlib.compress(record, zlib.Z_BEST_SPEED, zlib.MAX_WBITS + 16)[:-1],
                )

    with scratch_scope(spark):
        is_same_page = F.col("page_id").eqNullSafe(F.col("revisitor")) & (
            F.xxhash64("payload") == F.col("check")
        )
        joined_df = payloads_df.join(
            broadcast_if_small(_find_revisits(payloads_df)), is_same_page, "left"
        )
        joined_df = joined_df.select("page_id", "url", "refers_to", "payload")
        members_df = joined_df.mapInArrow(
            lambda batches: _rows_to_batches(
                iter_gzip_members(batches), _MEMBER_SCHEMA
            ),
            from_arrow_schema(_MEMBER_SCHEMA),
        )
        writer = members_df.select(F.col("member").cast("string")).write.option(
            "maxRecordsPerFile", records_per_file
        )
        writer.text(output_dir, compression="none", lineSep="\0")
    filesystem.change_suffix(spark, output_dir, ".txt", ".warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the gzipped archives at `path` as one row per record, merging continuations into their origin record.

    `payload` is the de-chunked HTTP body, or the entire content block for non-HTTP records. `payload_digest` is its
    hex-encoded SHA-256. Revisit records have no payload and report the size and digest they declare for the original.
    `page_id` and `refers_to` are null for archives not written by `write_warc`.

    Corrupt records are returned with a null payload and an error code in `status` instead of `ok`: `bad_header`,
    `wrong_length`, `missing_segment`, `conflicting_segments`, `wrong_total_length`, `bad_chunks` or `wrong_digest`.
    Repeated continuations are deduplicated. A corrupt gzip stream fails the read unless
    `spark.sql.files.ignoreCorruptFiles` is set.
    """
    filesystem.require_paths(spark, path)
    raw_df = spark.read.text(path, lineSep=warc_format.RECORD_START.decode())
    raw_df = raw_df.select("_metadata.file_path", F.col("value").cast("binary"))

    def map_rows(df: DataFrame, transform, schema: pa.Schema) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _rows_to_batches(
                transform(_batches_to_rows(batches)), schema
            ),
            from_arrow_schema(schema),
        )

    segments_df = map_rows(raw_df, _iter_segments, _SEGMENT_SCHEMA).repartition(
        "origin"
    )
    sorted_df = segments_df.sortWithinPartitions("origin", "number", "file")
    return map_rows(raw_df, _iter_unsegmented_records, _RECORD_SCHEMA).union(
        map_rows(sorted_df, _reassemble_segments, _RECORD_SCHEMA)
    )


def _find_revisits(payloads_df: DataFrame) -> DataFrame:
    """Map each duplicate page (`revisitor`) to its original (`refers_to`).

    `check` is a payload hash that distinguishes different payloads with the same page ID.
    """
    eligible_df = payloads_df.where(F.length("payload") >= MIN_REVISIT_BYTES)
    digest = F.unhex(F.sha2("payload", 256))
    checksum = F.xxhash64("payload")
    digests_df = materialize(
        eligible_df.select("page_id", digest.alias("digest"), checksum.alias("check"))
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")
    )
    duplicates_df = digests_df.join(
        materialize(originals_df.where("n > 1")), "digest"
    ).where("NOT page_id <=> refers_to")
    return materialize(
        duplicates_df.select(
            F.col("page_id").alias("revisitor"), "check", "refers_to"
        ).distinct()
    )


def _make_record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _build_page_record(
    page_id: int | None,
    url: str,
    refers_to: int | None,
    payload: bytes,
    warc_date: str,
    chunk_bytes: int,
) -> tuple[dict, bytes]:
    digest = hashlib.sha256(payload).hexdigest()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, safe=punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if refers_to is None:
        headers = {**_HTML_HEADERS, "Transfer-Encoding": "chunked"}
        body = warc_format.chunked(payload, chunk_bytes)
    else:
        headers = {**_HTML_HEADERS, "Content-Length": len(payload)}
        body = b""
        original_id = _make_record_id(refers_to, digest, warc_date)
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "Refers-To-Page-ID": refers_to,
        }
    return fields, warc_format.serialize_message("HTTP/1.1 200 OK", headers, body)


def _iter_records(
    pieces: Iterator[tuple[str, bytes]],
) -> Iterator[tuple[str, str | None, Record]]:
    """Yield `(file_path, origin_id, record)` for each record. `origin_id` is None for unsegmented records."""
    for file_path, file_pieces in groupby(pieces, itemgetter(0)):
        for record in warc_format.parse_records(map(itemgetter(1), file_pieces)):
            origin_id = record.fields.get(
                "warc-segment-origin-id"
            ) or record.fields.get("warc-record-id")
            yield file_path, (
                origin_id if "warc-segment-number" in record.fields else None
            ), record


def _iter_unsegmented_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    return (
        _decode_record(file_path, record, 1)
        for file_path, origin_id, record in _iter_records(pieces)
        if origin_id is None
    )


def _iter_segments(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    for file_path, origin_id, (fields, block, error) in _iter_records(pieces):
        if origin_id is not None:
            yield origin_id, number(
                fields, "warc-segment-number"
            ), file_path, fields, error, block


def _reassemble_segments(segments: Iterator[tuple]) -> Iterator[tuple]:
    for origin_id, record_segments in groupby(segments, itemgetter(0)):
        blocks, first_segment, error, total_length, n_copies = {}, None, None, None, 0
        for (
            _,
            segment_number,
            file_path,
            field_items,
            segment_error,
            block,
        ) in record_segments:
            fields = dict(field_items)
            first_segment = first_segment or (
                file_path,
                fields | {"warc-record-id": origin_id},
            )
            error = error or segment_error
            if blocks.setdefault(segment_number, block) != block:
                error = error or "conflicting_segments"
            total_length = number(fields, "warc-segment-total-length")
            n_copies += segment_number == 1
        merged_block = b"".join(blocks.values())
        if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
            error = error or "missing_segment"
        elif total_length != len(merged_block):
            error = error or "wrong_total_length"
        row = _decode_record(
            first_segment[0], Record(first_segment[1], merged_block, error), len(blocks)
        )
        yield from (row for _ in range(max(n_copies, 1)))


def _decode_record(file_path: str, record: Record, n_segments: int) -> tuple:
    """Decode and validate a record, returning a row that matches `_RECORD_SCHEMA`."""
    fields, payload, error = record
    headers, payload_size, digest = {}, None, None
    if fields.get("content-type", "").lower().startswith("application/http"):
        headers, payload = warc_format.parse_message(payload)
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if error:
        payload = None
    elif fields.get("warc-type") == "revisit":
        payload, payload_size = None, number(headers, "content-length")
        digest = (
            declared_digest
            if algorithm == "sha256" and len(declared_digest) == 64
            else None
        )
    else:
        raw_body = payload
        if "chunked" in headers.get("transfer-encoding", "").lower():
            payload = warc_format.decode_chunked_body(raw_body)
        if payload is None:
            error = "bad_chunks"
        # Some crawlers compute the digest before de-chunking the body.
        elif any(
            _digest_matches(body, algorithm, declared_digest)
            for body in (payload, raw_body)
        ):
            payload_size = len(payload)
            digest = hashlib.sha256(payload).hexdigest()
        else:
            payload, error = None, "wrong_digest"
    metadata = (
        fields.get(name) for name in ("warc-record-id", "warc-type", "warc-target-uri")
    )
    page_ids = (number(fields, name) for name in ("page-id", "refers-to-page-id"))
    return (
        file_path,
        *metadata,
        *page_ids,
        n_segments,
        error or "ok",
        payload_size,
        digest,
        payload,
    )


def _digest_matches(body: bytes, algorithm: str, declared_digest: str) -> bool:
    """Check `body` against a lowercase hex or Base32 digest. Unsupported algorithms always pass."""
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, body).digest()
    return declared_digest == digest.hex() or declared_digest.rstrip(
        "="
    ) == base64.b32encode(digest).decode().lower().rstrip("=")


def _batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Convert Arrow batches to row tuples, one slice at a time. The last column must hold the binary content."""
    for batch in batches:
        for _, *columns in iter_text_blocks(batch.columns[-1], *batch.columns):
            yield from zip(*(column.to_pylist() for column in columns))


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert row tuples to Arrow batches of about `_BATCH_BYTES`. This is the inverse of `_batches_to_rows`."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[-1] or b"") + 256
        if n_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
