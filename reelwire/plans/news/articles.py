"""Title extraction and text cleaning for stored article pages and previously collected articles."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.functions.text import (
    clean_body_text,
    normalize_whitespace,
    paragraphs,
    strip_tags,
)
from reelwire.operators.joins import prefilter_by_bitmap
from reelwire.operators.pages import (
    LINKS_PER_SEARCH,
    SITE_PROFILES,
    Profiles,
    SiteProfile,
    with_article,
    with_body,
)
from reelwire.operators.sequences import collapse_runs
from reelwire.plans.news.links import first_links
from reelwire.scratch import materialize, resolve_output_folder
from reelwire.session import run_concurrently
from reelwire.sources.tables import quarantine, read_table, write_table


class ResolvedLinks(NamedTuple):
    """A run's materialized links, and the extracted article for each distinct URL that has a stored page."""

    links: DataFrame
    articles: DataFrame  # article_url, page_id, title, content

    def collected(self) -> DataFrame:
        """Join each link to its article. Links without a stored page are dropped and not replaced."""
        return self.links.join(self.articles, "article_url").select(
            *self.links.columns, "page_id", "title", "content"
        )

    def quarantine_unfetched(self, output_dir: str) -> int:
        unmatched_links = self.links.join(self.articles, "article_url", "left_anti")
        return quarantine(
            unmatched_links,
            f"{output_dir}/quarantine/links_without_page",
            "links without a stored page",
        )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by `page_id`. Apply after extraction to avoid shuffling raw HTML."""
    return pages.dropDuplicates(["page_id"])


def deduplicate_articles(articles: DataFrame) -> DataFrame:
    return articles.dropDuplicates(["article_id"])


def get_latest_fetches(article_pages: DataFrame, *periods: Column) -> DataFrame:
    """Return the `page_id` of the latest successful fetch per `url`, or per URL and period."""
    latest_page_id = F.max_by("page_id", F.struct("fetched_at", "page_id")).alias(
        "page_id"
    )
    return (
        article_pages.filter("html IS NOT NULL")
        .groupBy("url", *periods)
        .agg(latest_page_id)
    )


def extract_selected_articles(
    article_pages: DataFrame, page_ids: DataFrame, profiles: Profiles = SITE_PROFILES
) -> DataFrame:
    """Extract the article for each `page_id` in `page_ids`. Pages are parsed map-side, so only text is shuffled."""
    parsed = with_article(
        prefilter_by_bitmap(article_pages, page_ids, "page_id"), profiles
    )
    return deduplicate_pages(parsed).join(page_ids, "page_id", "left_semi")


def resolve_links(
    search_pages: DataFrame,
    article_pages: DataFrame,
    profiles: Profiles = SITE_PROFILES,
    n: int = LINKS_PER_SEARCH,
) -> ResolvedLinks:
    """Resolve the first `n` links of every search to their articles.

    Parsing is expensive, so it runs last: only the latest fetch of a linked URL is parsed, and only once
    regardless of how many searches list it.
    """
    links, latest_fetches = run_concurrently(
        search_pages.sparkSession,
        partial(materialize, first_links(search_pages, profiles, n)),
        partial(
            materialize,
            get_latest_fetches(article_pages).withColumnRenamed("url", "article_url"),
        ),
    )
    articles = extract_selected_articles(
        article_pages,
        latest_fetches.join(links.select("article_url").distinct(), "article_url"),
        profiles,
    )
    return ResolvedLinks(
        links,
        materialize(
            articles.selectExpr("url AS article_url", "page_id", "title", "content")
        ),
    )


def extract_paragraphs(
    article_pages: DataFrame, profiles: Profiles = SITE_PROFILES
) -> DataFrame:
    bodies = deduplicate_pages(
        with_body(article_pages.select("page_id", "site", "html"), profiles)
    )
    containers = bodies.select(
        "page_id", F.posexplode("body").alias("container", "paragraphs")
    )
    return containers.select(
        "*", F.posexplode("paragraphs").alias("paragraph", "text")
    ).select(
        "page_id",
        (F.col("container") + 1).alias("container_pos"),
        (F.col("paragraph") + 1).alias("paragraph_pos"),
        normalize_whitespace("text").alias("paragraph_text"),
    )


def build_page_versions(
    article_pages: DataFrame, profiles: Profiles = SITE_PROFILES
) -> DataFrame:
    # Detect changes with a content hash to avoid shuffling the full text.
    fetches = (
        with_article(article_pages, profiles)
        .filter("title IS NOT NULL")
        .selectExpr(
            "url",
            "fetched_at",
            "page_id",
            "title",
            "sha2(content, 256) AS digest",
            "length(content) AS content_chars",
        )
    )
    return collapse_runs(
        fetches.distinct(), ["url"], ["fetched_at", "page_id"], ["title", "digest"]
    ).selectExpr(
        "url",
        "int(run_no) AS version_no",
        "page_id",
        "fetched_at AS valid_from",
        "next_run.fetched_at AS valid_to",
        "run_length AS n_fetches",
        "title",
        "content_chars",
    )


def compute_daily_extraction_health(
    article_pages: DataFrame, profiles: Profiles = SITE_PROFILES
) -> DataFrame:
    fetches = article_pages.selectExpr(
        "page_id",
        "site",
        "date(fetched_at) AS fetch_date",
        "coalesce(html, '') = '' AS failed",
        "html",
    )
    outcomes = with_article(fetches, profiles).selectExpr(
        "page_id",
        "site",
        "fetch_date",
        "failed",
        "title IS NULL AS no_title",
        "length(content) AS n_chars",
    )
    failed = F.col("failed")
    n_chars = F.col("n_chars")
    return (
        outcomes.distinct()
        .groupBy("site", "fetch_date")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(failed).alias("n_failed"),
            F.count_if(~failed & F.col("no_title")).alias("n_no_title"),
            F.count_if(~failed & (n_chars == 0)).alias("n_no_content"),
            F.avg(F.nullifzero(n_chars)).alias("avg_content_chars"),
        )
    )


def read_article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_pages")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and cleaned text of every stored article page using its site's selectors."""
    return deduplicate_pages(
        with_article(read_article_pages(spark, data_dir).drop("fetched_at"))
    )


def extract_articles_custom_profile(
    spark: SparkSession, data_dir: str, *, title: str = "h1", container: str = "article"
) -> DataFrame:
    """Extract articles from the `pages` table using custom `title` and `container` selectors."""
    profile = SiteProfile("custom", title, container)
    pages = read_table(spark, data_dir, "pages").withColumn("site", F.lit(profile.site))
    return with_article(pages, [profile]).drop("site")


def article_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every paragraph of every article page with its document position, for paragraph-level analysis."""
    return extract_paragraphs(read_article_pages(spark, data_dir))


def collect_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n: int = LINKS_PER_SEARCH,
) -> DataFrame:
    """Write the articles for the first `n` links of every search, across all sites, to a single table."""
    folder = resolve_output_folder(spark, output_dir)
    search_pages = read_table(spark, data_dir, "search_pages")
    resolved_links = resolve_links(
        search_pages, read_table(spark, data_dir, "article_pages"), n=n
    )
    collected, _ = run_concurrently(
        spark,
        partial(
            write_table, resolved_links.collected(), f"{folder}/collected_articles"
        ),
        partial(resolved_links.quarantine_unfetched, folder),
    )
    return collected


def article_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each article's title and text, to identify fetches that need rescoring."""
    return build_page_versions(read_article_pages(spark, data_dir))


def extraction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed fetches and missing titles or content per site and day. A spike indicates a markup change."""
    return compute_daily_extraction_health(read_article_pages(spark, data_dir))


def clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate and clean the paragraphs of every collected article, leaving the title unchanged."""
    return deduplicate_articles(read_table(spark, data_dir, "articles")).select(
        "article_id",
        "title",
        F.size(paragraphs("body")).alias("n_paragraphs"),
        clean_body_text("body").alias("content"),
    )


def clean_page_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip tags from the HTML in `pages` without parsing it, for sites that have no selectors."""
    stripped = read_table(spark, data_dir, "pages").select(
        "page_id", strip_tags("html").alias("text")
    )
    return stripped.select(
        "page_id",
        F.length("text").alias("stripped_chars"),
        normalize_whitespace("text").alias("content"),
    )
