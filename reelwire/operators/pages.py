"""Extract links and articles from stored HTML. Each site is configured entirely by its CSS selectors.

Each page is parsed exactly once, one at a time, in the task that reads it. Only the extracted text returns to the JVM
for cleaning, so downstream steps never handle the markup. These functions support both batch and streaming input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from reelwire.functions.html_page import extract_article_parts, extract_result_hrefs
from reelwire.functions.html_tokens import Selector
from reelwire.functions.text import clean_body_text, normalize_whitespace
from reelwire.functions.urls import resolve_url
from reelwire.operators.partitioning import slice_by_size

LINKS_PER_SEARCH = 5
# Bytes of HTML a task converts to Python objects at once, unless one page is larger. The objects use several times more.
HTML_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class SiteProfile:
    """CSS selectors for a site's article title, article body and search result links."""

    site: str
    title: str
    container: str
    result_link: str = "a"


# Selectors for the two news sites, in search order.
SITE_PROFILES = (
    SiteProfile(
        "wire",
        title="h1",
        container=".quill-content",
        result_link="a[data-sectiontype=default]",
    ),
    SiteProfile(
        "digest",
        title=".post-full-title",
        container=".post-content",
        result_link=".c-search-result",
    ),
)

Profiles = Sequence[SiteProfile]

_LINKS_TYPE = pa.list_(
    pa.struct({"href": pa.string(), "article_url": pa.string(), "is_first": pa.bool_()})
)
_ARTICLE_TYPE = pa.struct(
    {"title": pa.string(), "body": pa.list_(pa.list_(pa.string()))}
)


def with_result_links(
    pages: DataFrame, profiles: Profiles = SITE_PROFILES
) -> DataFrame:
    """Replace `html` with `links`, an array with one struct per search result.

    Each struct has the `href`, the absolute `article_url`, and `is_first`, which flags the URL's first occurrence on
    the page.
    """
    selectors = {
        profile.site: Selector.parse(profile.result_link) for profile in profiles
    }

    def parse_links(
        html: str | None, site: str, url: str | None
    ) -> list[tuple[str, str, bool]]:
        links, seen = [], set()
        for href in (
            extract_result_hrefs(html, selectors[site])
            if html and site in selectors
            else ()
        ):
            article_url = resolve_url(url or "", href)
            links.append((href, article_url, article_url not in seen))
            seen.add(article_url)
        return links

    return _parse_pages(pages, parse_links, ["site", "url"], "links", _LINKS_TYPE)


def with_first_urls(
    pages: DataFrame, profiles: Profiles = SITE_PROFILES, n: int = LINKS_PER_SEARCH
) -> DataFrame:
    """Replace `html` with `urls`, the first `n` result URLs after deduplication."""
    urls = F.slice(F.array_distinct("links.article_url"), 1, n)
    return with_result_links(pages, profiles).withColumn("urls", urls).drop("links")


def with_body(pages: DataFrame, profiles: Profiles = SITE_PROFILES) -> DataFrame:
    """Replace `html` with the `title` (null if missing) and the raw `body`, a list of paragraphs per container."""
    selectors = {
        p.site: (Selector.parse(p.title), Selector.parse(p.container)) for p in profiles
    }

    def parse_article(
        html: str | None, site: str
    ) -> tuple[str | None, list[list[str]]]:
        return (
            extract_article_parts(html, *selectors[site])
            if html and site in selectors
            else (None, [])
        )

    parsed = _parse_pages(pages, parse_article, ["site"], "article", _ARTICLE_TYPE)
    return parsed.select(
        "*", normalize_whitespace("article.title").alias("title"), "article.body"
    ).drop("article")


def with_article(pages: DataFrame, profiles: Profiles = SITE_PROFILES) -> DataFrame:
    """Replace `html` with the `title` and the cleaned `content`, which is empty if the page has no paragraphs."""
    return (
        with_body(pages, profiles)
        .withColumn("content", clean_body_text("body"))
        .drop("body")
    )


def _parse_pages(
    pages: DataFrame,
    parse: Callable[..., Any],
    arg_cols: Sequence[str],
    output_col: str,
    output_type: pa.DataType,
) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["html"]).fill_null(0).to_numpy()
            for chunk in slice_by_size(batch, sizes, HTML_BATCH_BYTES):
                parsed = map(
                    parse,
                    *(chunk[column].to_pylist() for column in ("html", *arg_cols)),
                )
                yield chunk.drop_columns("html").append_column(
                    output_col, pa.array(list(parsed), output_type)
                )

    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    return pages.mapInArrow(
        parse_batches,
        StructType(
            [*passthrough_fields, StructField(output_col, from_arrow_type(output_type))]
        ),
    )
