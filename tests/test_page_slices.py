"""Tests that pages are converted to Python objects in small slices, regardless of the Arrow batch size."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa

from reelwire.operators.pages import with_body
from reelwire.plans.news.articles import extract_articles
from tests.support import assert_same_rows, write_tables

# Synthetic data: 4 MB of pages, including a failed fetch and one page that exceeds the slice size.
TEXTS = [None, "x" * 600_000, *(f"{number}é" * 5000 for number in range(160))]
PAGES = [
    text and f"<h1>T</h1><div class=quill-content><p>{text}</div>" for text in TEXTS
]


def test_large_batch_is_parsed_in_small_slices(spark, monkeypatch):
    pages_df = spark.createDataFrame([], "site STRING, html STRING")
    parsers = []
    original_map_in_arrow = type(pages_df).mapInArrow

    def capture_parser(df, parser, schema):
        parsers.append(parser)
        return original_map_in_arrow(df, parser, schema)

    monkeypatch.setattr(type(pages_df), "mapInArrow", capture_parser)
    with_body(pages_df)
    parsed_batches = list(
        parsers[0](
            iter([pa.record_batch({"site": ["wire"] * len(PAGES), "html": PAGES})])
        )
    )
    assert max(batch.nbytes for batch in parsed_batches) < 1 << 20
    bodies = [
        row["article"]["body"] for batch in parsed_batches for row in batch.to_pylist()
    ]
    assert bodies == [[[text]] if text else [] for text in TEXTS]


def test_article_content_is_preserved_across_slices(spark, tmp_path):
    rows = [
        (page_id, "wire", f"/{page_id}", datetime(2024, 1, 1), html)
        for page_id, html in enumerate(PAGES)
    ]
    articles_df = extract_articles(
        spark, write_tables(tmp_path, {"article_pages": rows})
    )
    assert_same_rows(
        articles_df,
        [(*row[:3], text and "T", text or "") for row, text in zip(rows, TEXTS)],
    )
