"""Rebuild the score history with a different scorer, simulating an end-of-day news job run for every day.

All days are replayed in a single pass. Links and fetches are first deduplicated by URL and day, so each window
partition holds at most two rows per day, regardless of how often a URL is linked or a title recurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelwire.functions.scoring import Scorer, word_list_scorer
from reelwire.operators.grouping import last_per_key
from reelwire.operators.pages import LINKS_PER_SEARCH, SITE_PROFILES, Profiles
from reelwire.plans.news.articles import extract_selected_articles, get_latest_fetches
from reelwire.plans.news.job import LINK_ORDER
from reelwire.plans.news.links import first_links
from reelwire.plans.news.scores import (
    get_latest_per_title,
    read_initial_scores,
    score_table,
    with_score,
)
from reelwire.scratch import materialize, resolve_output_folder
from reelwire.sources.tables import read_table, write_table


def compute_latest_daily_scores(
    links: DataFrame,
    article_pages: DataFrame,
    scorer: Scorer,
    profiles: Profiles = SITE_PROFILES,
) -> DataFrame:
    """Return the `ticker`, `page_id` and `score` of the latest link for each `run_date` and `title`."""
    links = links.select(
        "article_url", F.to_date("searched_at").alias("run_date"), "ticker", *LINK_ORDER
    )
    links = last_per_key(links, ["article_url", "run_date"], LINK_ORDER)
    fetches = get_latest_fetches(article_pages, F.to_date("fetched_at")).toDF(
        "article_url", "run_date", "page_id"
    )

    # As-of join: fetches sort before same-day links, so each link gets the latest page fetched on or before its date.
    as_of_window = Window.partitionBy("article_url").orderBy(
        "run_date", F.isnull("page_id")
    )
    events = links.unionByName(fetches, allowMissingColumns=True)
    forward_filled = events.withColumn(
        "page_id", F.last("page_id", ignorenulls=True).over(as_of_window)
    )
    resolved_links = materialize(forward_filled.dropna(subset=["link_pos", "page_id"]))

    articles = extract_selected_articles(
        article_pages, resolved_links, profiles
    ).filter("title IS NOT NULL")
    scored = materialize(
        with_score(articles, scorer).select("page_id", "title", "score")
    )
    daily_scores = last_per_key(
        resolved_links.drop("article_url").join(scored, "page_id"),
        ["run_date", "title"],
        LINK_ORDER,
    )
    return daily_scores.select("run_date", "title", "ticker", "page_id", "score")


def with_previous_scores(
    daily_scores: DataFrame, initial_scores: DataFrame
) -> DataFrame:
    """Add `outcome` and `previous_score` to each daily score. Initial scores sort before all runs."""
    title_window = Window.partitionBy("title").orderBy("run_date")
    all_scores = daily_scores.unionByName(initial_scores, allowMissingColumns=True)
    outcome = F.when(F.row_number().over(title_window) > 1, "updated").otherwise(
        "inserted"
    )
    history = all_scores.withColumns(
        {"outcome": outcome, "previous_score": F.lag("score").over(title_window)}
    )
    return history.filter("run_date IS NOT NULL")


def replay_daily_news_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    profiles: Profiles = SITE_PROFILES,
    n: int = LINKS_PER_SEARCH,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Replay each daily news run with `scorer`, using only pages fetched by that day, and write the score history.

    Defaults to the word-list scorer. The final state of the score table is written alongside the history,
    and a rerun overwrites both.
    """
    folder = resolve_output_folder(spark, output_dir)
    initial_scores = read_initial_scores(spark, data_dir)
    links = first_links(read_table(spark, data_dir, "search_pages"), profiles, n)
    daily_scores = compute_latest_daily_scores(
        links,
        read_table(spark, data_dir, "article_pages"),
        scorer or word_list_scorer(),
        profiles,
    )
    history = write_table(
        with_previous_scores(daily_scores, initial_scores), f"{folder}/replayed_history"
    )
    all_scores = history.select("title", "score", "run_date").unionByName(
        initial_scores, allowMissingColumns=True
    )
    score_table(spark, f"{folder}/replayed_scores").replace(
        get_latest_per_title(all_scores, ["run_date"])
    )
    return history
