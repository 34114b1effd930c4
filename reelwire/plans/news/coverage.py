"""Company coverage and sentiment metrics, computed from collected articles and their stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwire.functions.text import clean_body_text
from reelwire.operators.pair_sums import pack_rows, pair_sums
from reelwire.operators.sequences import with_positions
from reelwire.plans.news.scores import ARTICLE_ORDER, ScoreTable, read_scores
from reelwire.scratch import materialize
from reelwire.sources.tables import read_table

TREND_DAYS = 7
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def select_daily_titles(
    articles: DataFrame, timestamp_col: str = "collected_at"
) -> DataFrame:
    """Select `ticker`, `news_date` and `title` from articles with a non-null title."""
    return articles.filter("title IS NOT NULL").select(
        "ticker", F.to_date(timestamp_col).alias("news_date"), "title"
    )


def select_ticker_titles(articles: DataFrame) -> DataFrame:
    return articles.filter("title IS NOT NULL").select("ticker", "title").distinct()


def with_stored_score(titles: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each title's stored `score`, or null if it is missing or outside [0, 1]."""
    return titles.join(scores.filter(F.col("score").between(0, 1)), "title", "left")


def compute_sentiment_trend(
    daily_titles: DataFrame, scores: DataFrame, days: int = TREND_DAYS
) -> DataFrame:
    """Compute daily and rolling `days`-day mean scores per ticker from deduplicated `select_daily_titles` rows."""
    daily_totals = (
        with_stored_score(daily_titles, scores)
        .groupBy("ticker", "news_date")
        .agg(
            F.count("*").alias("n_titles"),
            F.count("score").alias("n_scored"),
            F.sum("score").alias("total"),
        )
    )
    # Pre-aggregation limits the window to one row per day, regardless of a company's article volume.
    rolling_window = (
        Window.partitionBy("ticker")
        .orderBy(F.unix_date("news_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_totals.select(
        *("ticker", "news_date", "n_titles", "n_scored"),
        F.try_divide("total", "n_scored").alias("avg_score"),
        F.try_divide(
            F.sum("total").over(rolling_window), F.sum("n_scored").over(rolling_window)
        ).alias(f"avg_score_{days}d"),
    )


def compute_coverage_overlap(articles: DataFrame) -> DataFrame:
    coverage = materialize(select_ticker_titles(articles))
    title_counts = coverage.groupBy("ticker").agg(F.count("*").alias("size"))
    tickers, n_tickers = with_positions(title_counts, ["ticker"])
    cells = coverage.join(tickers, "ticker").selectExpr(
        "title AS row", "position", "1D AS value"
    )
    pairs = pair_sums(pack_rows(cells, n_tickers))
    for side in "ab":
        pairs = pairs.join(tickers.toDF(f"ticker_{side}", f"size_{side}", side), side)
    return pairs.selectExpr(
        "ticker_a",
        "ticker_b",
        "n_shared",
        "n_shared / (size_a + size_b - n_shared) AS overlap",
    )


def find_title_collisions(articles: DataFrame) -> DataFrame:
    digest = F.sha2(clean_body_text("body"), 256).alias("digest")
    versions = (
        articles.filter("title IS NOT NULL")
        .select("title", "site", digest, *ARTICLE_ORDER)
        .distinct()
    )
    groups = versions.groupingSets(
        [["title", "digest"], ["title", "site"]], "title", "digest", "site"
    ).agg(F.count("*").alias("n"), F.max(F.struct(*ARTICLE_ORDER)).alias("last"))
    content_stats = F.when(F.col("digest").isNotNull(), F.struct("last", "n"))
    title_stats = groups.groupBy("title").agg(
        F.sum(content_stats["n"]).alias("n_articles"),
        F.count("digest").alias("n_contents"),
        F.count("site").alias("n_sites"),
        F.max(content_stats).alias("winner"),
    )
    return title_stats.filter("n_contents > 1").selectExpr(
        *("title", "n_articles", "n_contents", "n_sites"),
        "winner.last.article_id AS winner_id",
        "n_articles - winner.n AS n_overwritten",
    )


def estimate_score_quantiles(articles: DataFrame, scores: DataFrame) -> DataFrame:
    scored_titles = with_stored_score(select_ticker_titles(articles), scores).filter(
        "score IS NOT NULL"
    )
    estimates = F.percentile_approx(
        "score", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return scored_titles.groupBy("ticker").agg(
        F.count("*").alias("n_scored"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def ticker_sentiment_daily(
    spark: SparkSession, data_dir: str, *, table: ScoreTable | str | None = None
) -> DataFrame:
    """Return the daily mean and 7-day rolling mean of each company's stored scores."""
    daily_titles = select_daily_titles(
        read_table(spark, data_dir, "articles")
    ).distinct()
    return compute_sentiment_trend(daily_titles, read_scores(spark, data_dir, table))


def ticker_co_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company pairs that share titles, and therefore scores, with the Jaccard similarity of their coverage."""
    return compute_coverage_overlap(read_table(spark, data_dir, "articles"))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by articles with different content, and count the articles whose score is overwritten."""
    return find_title_collisions(read_table(spark, data_dir, "articles"))


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, *, table: ScoreTable | str | None = None
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each company's stored scores using bounded-size sketches."""
    return estimate_score_quantiles(
        read_table(spark, data_dir, "articles"), read_scores(spark, data_dir, table)
    )
