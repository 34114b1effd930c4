"""Test that streaming results are independent of input batching, arrival order, and restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from reelwire.sources import filesystem
from reelwire.streaming import ingest, news, ratings
from tests.support import assert_same_rows, append_table_file, read_records

# Maps each stream to (input tables, table to inject a commit failure into).
STREAMS = {
    ingest.stream_archive_ingest: (["export_archives"], "ledger"),
    news.stream_sentiment_scores: (["article_pages"], "winners"),
    news.stream_score_upserts: (["score_updates"], "sentiment_scores"),
    news.stream_link_registry: (["search_pages"], "table"),
    news.stream_link_page_matches: (["search_pages", "article_pages"], None),
    news.stream_ticker_sentiment: (["articles"], "table"),
    ratings.stream_top_rated_movies: (["ratings"], "report"),
    ratings.stream_top_genres: (["ratings"], "report"),
    ratings.stream_similar_movies: (["ratings"], "sums"),
    ratings.stream_daily_genre_ratings: (["ratings"], "table"),
}


def fail_before_commit(monkeypatch, table: str) -> None:
    create_marker = filesystem.create_marker

    def failing_create_marker(spark, path: str) -> None:
        if f"/{table}/_commits/" in path:
            raise OSError("stopped")
        create_marker(spark, path)

    monkeypatch.setattr(filesystem, "create_marker", failing_create_marker)


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_skewed_url_is_joined_across_tasks_without_duplicates(spark, tmp_path):
    fetched_at = datetime(2024, 10, 1, 12)
    url = "https://wire.example/pinned"
    search_html = f'<a data-sectiontype="default" href="{url}"></a>'
    append_table_file(
        tmp_path,
        "search_pages",
        [(n, "wire", "Acme", fetched_at, url, search_html) for n in range(400)],
    )
    append_table_file(
        tmp_path, "article_pages", 2 * [(7, "wire", url, fetched_at, "<h1>Pinned</h1>")]
    )
    matches_df = news.stream_link_page_matches(spark, str(tmp_path))
    assert_same_rows(
        matches_df.select("search_id", "page_id"), [(n, 7) for n in range(400)]
    )
    assert (
        max(spark.read.parquet(path).count() for path in matches_df.inputFiles()) < 200
    )


def test_routes_pages_only_to_shards_with_matching_links_and_parses_inputs_once(
    spark, tmp_path, monkeypatch
):
    fetched_at = datetime(2024, 10, 1, 12)
    urls = [f"https://wire.example/{n}" for n in range(50)]
    format_link = '<a data-sectiontype="default" href="{}"></a>'.format
    append_table_file(
        tmp_path,
        "search_pages",
        [
            (n, "wire", "Acme", fetched_at, url, format_link(url))
            for n, url in enumerate(urls[:20])
        ],
    )
    append_table_file(
        tmp_path,
        "article_pages",
        [
            (n, "wire", url, fetched_at, "<h1>Made up</h1>")
            for n, url in enumerate(urls)
        ],
    )
    queries = []
    original_start = DataStreamWriter.start

    def start_and_capture_query(writer: DataStreamWriter):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture_query)
    assert news.stream_link_page_matches(spark, str(tmp_path)).count() == 20
    (query,) = queries
    last_join_metrics = query.lastProgress.stateOperators[0]
    assert last_join_metrics.numRowsUpdated == 20 + 20
    plan = query._jsq.explainInternal(False)
    assert (plan.count("FileScan"), plan.count("MapInArrow")) == (2, 2), plan


def test_link_page_join_handles_edge_cases_in_either_arrival_order(spark, tmp_path):
    # Synthetic rows with nulls, duplicates, and fetch times on and just outside both bounds of the one-hour join window.
    start = datetime(2024, 10, 1, 12, 30)
    url = "https://wire.example/a"
    epsilon = timedelta(microseconds=1)
    search_html = f'<a data-sectiontype="default" href="{url}"></a>'
    end = start + timedelta(hours=1)
    searches = [
        (1, "Acme", start),
        (1, "Acme", start),
        (None, None, start),
        (2, "Acme", None),
    ]
    fetches = [
        (1, start, ""),
        (None, end, "<h1>A</h1>"),
        (2, start - epsilon, ""),
        (3, end + epsilon, ""),
        (4, None, ""),
    ]
    pages = [
        (page_id, "wire", url, fetched_at, html)
        for page_id, fetched_at, html in [*fetches, (5, start, None)]
    ]
    run_stream = partial(
        news.stream_link_page_matches, spark, str(tmp_path), f"{tmp_path}/out"
    )

    def append_searches_and_get_expected(rows: list[tuple]) -> list[tuple]:
        append_table_file(
            tmp_path,
            "search_pages",
            [
                (search_id, "wire", ticker, searched_at, url, search_html)
                for search_id, ticker, searched_at in rows
            ],
        )
        return [
            (search_id, 1, page_id, ticker, url, title, delay)
            for search_id, ticker, searched_at in rows
            if searched_at
            for page_id, title, delay in [(1, None, 0), (None, "A", 3600)]
        ]

    expected = append_searches_and_get_expected(searches)
    append_table_file(tmp_path, "article_pages", [])
    assert run_stream().isEmpty()
    append_table_file(
        tmp_path, "article_pages", [*pages, *pages, (6, "wire", None, start, "")]
    )
    assert_same_rows(run_stream(), expected)
    expected += append_searches_and_get_expected(
        [(n, "", start) for n in range(10, 50)]
    )
    append_table_file(tmp_path, "article_pages", pages)
    assert_same_rows(run_stream(), expected)
