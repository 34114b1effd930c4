"""Tests for reading and writing WARC files. All archives in this file, including the corrupt ones, are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from reelwire.llm import warc_format
from reelwire.llm.queries import archived_pages
from reelwire.llm.queries_sql import ARCHIVED_PAGES
from reelwire.llm.warc import read_warc, write_warc
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
    create_df_with_ids,
)
from tests.support import assert_matches_sql, assert_same_rows, write_tables

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
WARC_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\nWARC/1."
BLOCKS = st.lists(
    st.sampled_from([b"WARC/1.", b"1\r\n", b"\r\n", b"0", b"\xff", b"W"])
).map(b"".join)


def make_warc_record(block: bytes, **fields: object) -> bytes:
    header_lines = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{header_lines}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def read_gzip_members(path: Path) -> list[bytes]:
    members, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return members


@given(BLOCKS, st.integers(1, 20))
def test_chunked_encoding_round_trips(payload, chunk_size):
    assert (
        warc_format.decode_chunked_body(warc_format.chunked(payload, chunk_size))
        == payload
    )


@given(st.lists(BLOCKS))
def test_detects_record_boundaries_regardless_of_content(blocks):
    archive = b"".join(
        make_warc_record(block, WARC_Target_URI="http://a.example/WARC/1.1")
        for block in blocks
    )
    records = warc_format.parse_records(iter(archive.split(warc_format.RECORD_START)))
    assert [(record.block, record.problem) for record in records] == [
        (block, None) for block in blocks
    ]


@pytest.mark.parametrize("n_lost", [1, 4, 31, 40, 69, 990])
def test_truncated_record_does_not_affect_subsequent_records(n_lost):
    # Truncating by 31 or 69 bytes moves the declared end to the blank line after a later header.
    archive = (
        make_warc_record(1000 * b"x")[:-n_lost]
        + make_warc_record(b"one")
        + make_warc_record(b"two")
    )
    records = warc_format.parse_records(iter(archive.split(warc_format.RECORD_START)))
    assert [(record.block, record.problem) for record in records] == [
        (b"", "wrong_length"),
        (b"one", None),
        (b"two", None),
    ]


def test_pages_round_trip_with_segments_across_files(spark, tmp_path, many_partitions):
    texts = [*EDGE_CASE_TEXTS, WARC_LIKE_PAYLOAD, 9 * WARC_LIKE_PAYLOAD]
    pages = create_df_with_ids(
        spark,
        [(n, f"http://a.example/{n}", text) for n, text in enumerate(texts)],
        PAGES_SCHEMA,
    )
    write_warc(
        pages, f"{tmp_path}/out", segment_bytes=120, chunk_bytes=50, records_per_file=7
    )
    actual = collect_sorted_by_id(
        read_warc(spark, f"{tmp_path}/out").select(
            "page_id", "status", "payload", "n_segments"
        )
    )
    assert [(row["status"], row["payload"]) for row in actual] == [
        ("ok", (text or "").encode()) for text in texts
    ]

    members = [
        member
        for path in tmp_path.glob("out/*.warc.gz")
        for member in read_gzip_members(path)
    ]
    assert len(members) == sum(row["n_segments"] for row in actual) > 35
    assert all(
        member.startswith(b"WARC/1.1\r\nWARC-Type: ") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages, f"{tmp_path}/out")


def test_handles_edge_case_rows(spark, tmp_path):
    duplicate_html = "é" * 300
    unique_html = "x" * 300
    rows = [
        (1, None, duplicate_html),
        (1, None, duplicate_html),
        (2, "a b\r\n", duplicate_html),
        (2, "u", unique_html),
    ]
    rows += [(None, "u", duplicate_html), (None, "u", "y" * 300)]
    pages = with_conflicting_columns(
        create_df_with_ids(spark, rows, PAGES_SCHEMA), "refers_to", "payload", "check"
    )
    write_warc(pages, f"{tmp_path}/odd", segment_bytes=200)
    assert_same_rows(
        read_warc(spark, f"{tmp_path}/odd").select(
            "page_id", "url", "record_type", "refers_to", "payload_bytes"
        ),
        [
            *2 * [(1, "about:blank", "response", None, 600)],
            (2, "a%20b%0D%0A", "revisit", 1, 600),
            (2, "u", "response", None, 300),
            (None, "u", "revisit", 1, 600),
            (None, "u", "response", None, 300),
        ],
    )
    write_warc(create_df_with_ids(spark, [], PAGES_SCHEMA), f"{tmp_path}/empty")
    assert read_warc(spark, f"{tmp_path}/empty").collect() == []


def test_reports_corruption_per_record(spark, tmp_path):
    http_headers = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING:\r\n Chunked\r\n\r\n"
    body = b"2;note=1\r\nab\r\n00A\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"ab0123456789").digest()).decode()

    def make_response(record_id: str, block: bytes, **fields: object) -> bytes:
        return make_warc_record(
            block,
            WARC_Record_ID=record_id,
            Content_Type="application/http",
            WARC_Payload_Digest=sha1,
            **fields,
        )

    def make_segments(
        record_id: str,
        second_block: bytes = body[:7],
        total_length: int = len(http_headers + body),
    ) -> list[bytes]:
        return [
            make_response(record_id, http_headers, WARC_Segment_Number=1),
            make_warc_record(
                second_block, WARC_Segment_Origin_ID=record_id, WARC_Segment_Number=2
            ),
            make_warc_record(
                body[7:],
                WARC_Segment_Origin_ID=record_id,
                WARC_Segment_Number=3,
                WARC_Segment_Total_Length=total_length,
            ),
        ]

    records = [
        *make_segments("whole"),
        make_segments("whole")[1],
        *make_segments("gap")[::2],
        *make_segments("headless")[1:],
        *make_segments("endless")[:2],
    ]
    records += [
        *make_segments("miscounted", total_length=5),
        *make_segments("disputed"),
        make_segments("disputed", second_block=b"other")[1],
    ]
    records += [
        make_response("altered", http_headers + body.replace(b"ab", b"ba")),
        make_response("unframed", http_headers + b"5\r\nab\r\n0\r\n"),
    ]
    records.append(make_warc_record(b"software: none", WARC_Record_ID="info"))
    random.Random(20).shuffle(records)
    files = [
        [b"junk", *records[::2]],
        [*records[1::2], make_response("cut", http_headers + body)[:-9]],
    ]
    for file_index, contents in enumerate(files):
        (tmp_path / f"{file_index}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, contents))
        )

    expected_errors = {
        **dict.fromkeys(["gap", "headless", "endless"], "missing_segment"),
        "miscounted": "wrong_total_length",
        "disputed": "conflicting_segments",
        "altered": "wrong_digest",
        "unframed": "bad_chunks",
        "cut": "wrong_length",
        None: "bad_header",
    }
    expected = [("whole", "ok", b"ab0123456789"), ("info", "ok", b"software: none")]
    expected += [
        (record_id, status, None) for record_id, status in expected_errors.items()
    ]
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("record_id", "status", "payload"),
        expected,
    )


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    texts = 3 * [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        generate_text(random.Random(21), 200_000),
    ]
    duplicates_dir = write_tables(
        tmp_path, {"pages": [(-n, None, text) for n, text in enumerate(texts)]}
    )
    for data_dir in (sample_dir, duplicates_dir):
        assert_matches_sql(archived_pages(spark, data_dir), data_dir, ARCHIVED_PAGES)
