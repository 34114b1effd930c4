"""Cluster article URLs into stories, linking reprints and revised headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.operators.components import connected_components
from reelwire.operators.grouping import with_totals
from reelwire.operators.pages import with_body
from reelwire.plans.news.articles import read_article_pages
from reelwire.scratch import materialize


def group_stories(headlines: DataFrame) -> DataFrame:
    """Assign each `url` to a story: a connected component of URLs linked by a shared `title`.

    URLs that share a title are linked to the minimum URL (the anchor) rather than pairwise, so a headline that occurs
    n times produces n edges instead of n^2.
    """
    headlines = materialize(
        headlines.filter("title <> ''").select("url", "title").distinct()
    )
    with_anchors = with_totals(headlines, ["title"], F.min("url").alias("anchor"))
    components = connected_components(
        with_anchors.selectExpr("url AS a", "anchor AS b")
    )

    # Count each title once, at its anchor URL.
    title_counts = with_anchors.groupBy("url").agg(
        F.count_if(F.col("url") == F.col("anchor")).alias("n_anchored")
    )
    with_components = title_counts.join(
        components.withColumnRenamed("node", "url"), "url", "left"
    )
    story_members = materialize(
        with_components.selectExpr(
            "url", "coalesce(component, url) AS story_url", "n_anchored"
        )
    )
    story_aggregates = F.count("*").alias("n_urls"), F.sum("n_anchored").alias(
        "n_titles"
    )
    return with_totals(story_members, ["story_url"], *story_aggregates).select(
        "url", "story_url", "n_urls", "n_titles"
    )


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group article URLs into stories, using the headlines from every fetch of each URL."""
    return group_stories(
        with_body(read_article_pages(spark, data_dir).select("site", "url", "html"))
    )
