"""Streaming jobs that incrementally update sentiment scores, links and per-ticker metrics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.scoring import Scorer
from reelwire.operators.pages import SITE_PROFILES, Profiles, with_article, with_body
from reelwire.plans.news.coverage import select_daily_titles, with_stored_score
from reelwire.plans.news.links import first_links
from reelwire.plans.news.scores import (
    UPDATE_ORDER,
    ScoreTable,
    get_latest_per_title,
    open_score_table,
    quarantine_untitled,
    read_scores,
    with_score,
)
from reelwire.scratch import materialize, resolve_output_folder
from reelwire.session import run_concurrently
from reelwire.sources.keyed_table import KeyedTable
from reelwire.streaming.runner import (
    FILES_PER_BATCH,
    process_available,
    deduplicate_stream,
    for_each_batch,
    stream_table,
)

MATCH_WINDOW_SECONDS = 3600
# Number of salt values per URL in the join key. Existing streaming state depends on this value.
LINK_SHARDS = 16

_PAGE_ORDER = ["fetched_at", "page_id"]


def stream_sentiment_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: ScoreTable | str | None = None,
    profiles: Profiles = SITE_PROFILES,
    scorer: Scorer | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming article pages and upsert the results into the score table by title.

    The latest fetch is tracked per title, so a late-arriving page never overwrites a newer one.
    """
    pages = stream_table(spark, data_dir, "article_pages", files_per_batch)
    output_root = resolve_output_folder(spark, output_dir)
    scores = open_score_table(spark, data_dir, output_root, table)
    job_dir = f"{output_root}/page_scores"
    schema = "title STRING, fetched_at TIMESTAMP_NTZ, page_id BIGINT, content_chars INT"
    latest_versions = KeyedTable(spark, f"{job_dir}/winners", schema, ["title"])

    def upsert_scores(articles: DataFrame) -> None:
        scored = with_score(
            _filter_newer_per_title(articles, latest_versions, _PAGE_ORDER), scorer
        )
        _commit(
            scored.withColumn("content_chars", F.length("content")).drop("content"),
            scores,
            latest_versions,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        articles = materialize(batch_df)
        quarantine_path = f"{job_dir}/quarantine/batch={batch_id}"
        run_concurrently(
            spark,
            partial(upsert_scores, articles),
            partial(quarantine_untitled, articles, quarantine_path),
        )

    for_each_batch(
        with_article(pages, profiles), f"{job_dir}/checkpoint", process_batch
    )
    return scores.read().join(
        latest_versions.read().drop("fetched_at"), "title", "left"
    )


def stream_score_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: ScoreTable | str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert incoming updates into the score table. Late or redelivered updates never overwrite newer ones."""
    updates = stream_table(spark, data_dir, "score_updates", files_per_batch)
    output_root = resolve_output_folder(spark, output_dir)
    scores = open_score_table(spark, data_dir, output_root, table)
    job_dir = f"{output_root}/updated_scores"
    schema = "title STRING, scored_at TIMESTAMP_NTZ, update_id BIGINT"
    latest_versions = KeyedTable(spark, f"{job_dir}/winners", schema, ["title"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: _commit(
                _filter_newer_per_title(batch_df, latest_versions, UPDATE_ORDER),
                scores,
                latest_versions,
            ),
            partial(
                quarantine_untitled, batch_df, f"{job_dir}/quarantine/batch={batch_id}"
            ),
        )

    for_each_batch(updates, f"{job_dir}/checkpoint", process_batch)
    return scores.read().join(latest_versions.read().drop("scored_at"), "title", "left")


def stream_link_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a registry of search result links per ticker, with first-seen and last-seen timestamps."""
    links = first_links(stream_table(spark, data_dir, "search_pages", files_per_batch))
    first_seen = F.min(F.struct("searched_at", "search_id", "link_pos"))
    link_stats = links.groupBy("ticker", "article_url").agg(
        first_seen["search_id"].alias("first_search_id"),
        first_seen["searched_at"].alias("first_seen_at"),
        first_seen["link_pos"].alias("first_link_pos"),
        F.max("searched_at").alias("last_seen_at"),
        F.count("*").alias("n_searches"),
    )
    return _persist_aggregates(
        link_stats,
        ["ticker", "article_url"],
        f"{resolve_output_folder(spark, output_dir)}/link_registry",
    )


def stream_ticker_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: ScoreTable | str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily title counts and score statistics per ticker as articles arrive.

    Each title uses the score stored in the table during the run in which it first arrives.
    """
    titles = deduplicate_stream(
        select_daily_titles(stream_table(spark, data_dir, "articles", files_per_batch))
    )
    daily_stats = (
        with_stored_score(titles, read_scores(spark, data_dir, table))
        .groupBy("ticker", "news_date")
        .agg(
            F.count("*").alias("n_titles"),
            F.count("score").alias("n_scored"),
            F.avg("score").alias("avg_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )
    return _persist_aggregates(
        daily_stats,
        ["ticker", "news_date"],
        f"{resolve_output_folder(spark, output_dir)}/ticker_sentiment",
    )


def match_fetches(
    links: DataFrame, pages: DataFrame, within_seconds: int = MATCH_WINDOW_SECONDS
) -> DataFrame:
    """Join each link to every distinct page fetched for its URL at most `within_seconds` later.

    The join key includes a time bucket of that length, so each link is only compared with fetches from two buckets.
    Spark does not split skewed keys in streaming joins, so the key is also salted: each link is assigned to one shard,
    and each page is replicated to the shards that hold a link to its URL, including links that arrive later.
    """

    def to_time_bucket(timestamp_col: str) -> Column:
        return F.floor(F.unix_seconds(timestamp_col) / within_seconds)

    links = links.select(
        "search_id",
        "link_pos",
        "ticker",
        "article_url",
        _to_utc_instant("searched_at").alias("linked"),
    )
    pages = pages.select(
        "url", "page_id", "title", _to_utc_instant("fetched_at").alias("fetched")
    )

    salt = F.pmod(F.hash(*links.columns), F.lit(LINK_SHARDS))
    join_keys = {
        "article_url": F.col("article_url"),
        "link_slot": to_time_bucket("linked"),
        "link_shard": salt,
    }
    # Both joins read the links. Spark parses and shuffles them only once, provided both need the same columns and rows.
    is_joinable = reduce(and_, map(F.isnotnull, ["linked", *join_keys.values()]))
    links = (
        links.filter(is_joinable)
        .repartition(*join_keys.values())
        .withColumns(join_keys)
    )
    active_shards = links.select(*join_keys).distinct()

    pages = pages.dropDuplicates(["page_id"]).withColumnRenamed("url", "article_url")
    pages = pages.withColumn(
        "link_slot",
        F.explode(F.array(to_time_bucket("fetched") - 1, to_time_bucket("fetched"))),
    )
    pages = pages.join(active_shards, ["article_url", "link_slot"])
    within_window = (
        f"fetched >= linked AND fetched <= linked + INTERVAL {within_seconds:d} SECONDS"
    )
    return (
        links.join(pages, list(join_keys))
        .filter(within_window)
        .selectExpr(
            *("search_id", "link_pos", "page_id", "ticker", "article_url", "title"),
            "(unix_micros(fetched) - unix_micros(linked)) DIV 1000000 AS delay_seconds",
        )
    )


def stream_link_page_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    within_seconds: int = MATCH_WINDOW_SECONDS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join links to pages fetched at most `within_seconds` after the search, and append the matches.

    Either side may arrive first. Join state is retained indefinitely, so no match is lost.
    """
    job_dir = f"{resolve_output_folder(spark, output_dir)}/link_page_matches"
    links = first_links(stream_table(spark, data_dir, "search_pages", files_per_batch))
    fetched_pages = stream_table(
        spark, data_dir, "article_pages", files_per_batch
    ).filter("html IS NOT NULL")
    matches = match_fetches(links, with_body(fetched_pages), within_seconds)
    process_available(
        matches.writeStream.format("parquet").option("path", f"{job_dir}/table"),
        f"{job_dir}/checkpoint",
    )
    return spark.read.schema(matches.schema).parquet(f"{job_dir}/table")


def _filter_newer_per_title(
    batch_df: DataFrame, latest_versions: KeyedTable, order_cols: Sequence[str]
) -> DataFrame:
    """Return each title's latest row in a materialized batch if the title is new or the row supersedes the stored one."""
    previous = latest_versions.matching(batch_df.select("title").distinct()).select(
        "title", F.struct(*order_cols).alias("_earlier")
    )
    joined = get_latest_per_title(batch_df, order_cols).join(previous, "title", "left")
    return joined.filter(
        F.isnull("_earlier") | (F.struct(*order_cols) > F.col("_earlier"))
    ).drop("_earlier")


def _commit(
    updates: DataFrame, scores: ScoreTable, latest_versions: KeyedTable
) -> None:
    # Record the versions last, so a batch that fails between the two merges upserts the same scores on retry.
    materialized = materialize(updates)
    scores.merge(materialized)
    latest_versions.merge(materialized)


def _persist_aggregates(
    aggregates: DataFrame, keys: list[str], job_dir: str
) -> DataFrame:
    table = KeyedTable(
        aggregates.sparkSession,
        f"{job_dir}/table",
        aggregates.schema.toNullable().toDDL(),
        keys,
    )
    for_each_batch(
        aggregates, f"{job_dir}/checkpoint", lambda batch_df, _: table.merge(batch_df)
    )
    return table.read()


def _to_utc_instant(timestamp_col: str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ column to TIMESTAMP, regardless of the session time zone."""
    return F.timestamp_micros(
        F.expr(
            f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {timestamp_col})"
        )
    )
