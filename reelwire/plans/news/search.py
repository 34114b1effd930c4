"""Search stored articles for watchlist tickers instead of using each site's own search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.operators.pages import LINKS_PER_SEARCH, SITE_PROFILES, Profiles
from reelwire.operators.phrases import find_phrases
from reelwire.operators.ranking import top_k_per_group
from reelwire.plans.news.articles import extract_selected_articles, get_latest_fetches
from reelwire.scratch import materialize
from reelwire.sources.tables import read_table

_PAGE_COLUMNS = ["url", "page_id", "site", "fetched_at"]


def extract_current_articles(
    article_pages: DataFrame, profiles: Profiles = SITE_PROFILES
) -> DataFrame:
    """Extract the article from the latest fetch of each URL."""
    return extract_selected_articles(
        article_pages,
        materialize(get_latest_fetches(article_pages).select("page_id")),
        profiles,
    )


def find_mentions(articles: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per ticker and article that mentions it, with `in_title` and `in_content` flags."""
    texts = articles.unpivot(_PAGE_COLUMNS, ["title", "content"], "part", "text")
    matches = find_phrases(
        texts,
        [*_PAGE_COLUMNS, "part"],
        watchlist.select(F.col("ticker").alias("phrase")),
    )
    return matches.groupBy(F.col("phrase").alias("ticker"), *_PAGE_COLUMNS).agg(
        F.bool_or(F.col("part") == "title").alias("in_title"),
        F.bool_or(F.col("part") == "content").alias("in_content"),
    )


def find_latest_mentions(
    articles: DataFrame,
    watchlist: DataFrame,
    profiles: Profiles = SITE_PROFILES,
    n: int = LINKS_PER_SEARCH,
) -> DataFrame:
    """Return the `n` latest articles per site and ticker.

    Sort by `site_pos`, `list_pos`, `ticker`, `link_pos` to get the search order.
    """
    newest_first = [F.desc("fetched_at"), F.desc("page_id")]
    latest_mentions = top_k_per_group(
        find_mentions(articles, watchlist),
        ["site", "ticker"],
        newest_first,
        n,
        "link_pos",
    )
    site_pos = F.array_position(
        F.lit([profile.site for profile in profiles]), F.col("site")
    )
    return latest_mentions.join(watchlist, "ticker").withColumn("site_pos", site_pos)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored articles whose title or content mentions a watchlist phrase (case-insensitive)."""
    articles = extract_current_articles(read_table(spark, data_dir, "article_pages"))
    return find_mentions(articles, read_table(spark, data_dir, "watchlist")).drop(
        "fetched_at"
    )
