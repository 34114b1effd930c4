"""Input table schemas and helpers for reading and writing Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelwire.functions.genres import GENRE_FLAGS
from reelwire.sources import filesystem

log = logging.getLogger(__name__)

SCHEMAS = {
    "users": "user_id BIGINT, age INT, gender STRING, occupation STRING, zip_code STRING",
    "movies": "item_id BIGINT, title STRING, release_date STRING, video_release_date STRING, imdb_url STRING, "
    + ", ".join(f"{flag} INT" for flag in GENRE_FLAGS),
    "ratings": "user_id BIGINT, item_id BIGINT, rating INT, rated_epoch BIGINT",
    "export_lines": "line_id BIGINT, file_name STRING, line_bytes BINARY",
    "export_archives": "archive_id BIGINT, archive_name STRING, fetched_at TIMESTAMP_NTZ, zip_bytes BINARY",
    "watchlist": "ticker STRING, list_pos INT",
    "search_pages": "search_id BIGINT, site STRING, ticker STRING, searched_at TIMESTAMP_NTZ, url STRING, html STRING",
    "article_pages": "page_id BIGINT, site STRING, url STRING, fetched_at TIMESTAMP_NTZ, html STRING",
    "articles": "article_id BIGINT, site STRING, ticker STRING, collected_at TIMESTAMP_NTZ, title STRING, "
    "body ARRAY<ARRAY<STRING>>, tone_label INT",
    "sentiment_scores": "title STRING, score DOUBLE",
    "score_updates": "update_id BIGINT, batch_id BIGINT, scored_at TIMESTAMP_NTZ, title STRING, score DOUBLE",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


class RatingTables(NamedTuple):
    """The three input tables used by every rating report."""

    ratings: DataFrame
    users: DataFrame
    movies: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_as(spark: SparkSession, paths: str | Sequence[str], name: str) -> DataFrame:
    """Read Parquet files or folders with the schema of table `name`. Raise `FileNotFoundError` if a path is missing."""
    paths = [paths] if isinstance(paths, str) else paths
    filesystem.require_paths(spark, *paths)
    return spark.read.schema(SCHEMAS[name]).parquet(*paths)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_as(spark, table_path(data_dir, name), name)


def read_rating_tables(spark: SparkSession, data_dir: str) -> RatingTables:
    return RatingTables(
        *(read_table(spark, data_dir, name) for name in RatingTables._fields)
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` as Parquet, replacing any existing table at `path`, and read the result back."""
    filesystem.publish(rows, path, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def quarantine(rows: DataFrame, path: str, description: str) -> int:
    """Write invalid rows to `path` for inspection, then log and return the row count."""
    n_rows = write_table(rows, path).count()
    log.info("Set aside %d %s in %s", n_rows, description, path)
    return n_rows
