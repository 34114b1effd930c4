"""Main text extraction by site template removal.

The first pass hashes every subtree of every page and counts the pages containing it per host. The second pass removes
the recurring subtrees. Frequency counts miss boilerplate that varies between pages, such as reader comments, and are
uninformative for hosts with one or two pages, so markup heuristics are applied to the remaining content.

Frequency alone does not identify a template, because sites reprint articles and quote passages. Following Yi, Liu and
Li (KDD 2003), the criterion is whether a layout slot nearly always holds recurring content. Counts are aggregated
map-side before the shuffle and keyed by subtree, so even a host with a third of all pages does not cause skew.
"""

from __future__ import annotations

from collections.abc import Container
from itertools import compress

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.llm.blocks import sanitize_text, unique_column_name, with_block_columns
from reelwire.llm.page_outline import PageOutline
from reelwire.scratch import materialize_and_clean_up, materialize

MIN_PAGES = 3
MIN_ARTICLE_PAGES = 10
MIN_SHARE = 0.8
# A template with this many subtrees uses about 100 MB per task, including its hash table.
MAX_BROADCAST_KEYS = 3_000_000

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_RESULT_SCHEMA = "text STRING, n_template_chars BIGINT"


def learn_templates(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    min_article_pages: int = MIN_ARTICLE_PAGES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Return each host's template subtrees in `pages` (url, html) as a materialized table of `(host, key, n_pages)`.

    A subtree is recurring if it appears in the same layout slot on at least `min_pages` pages of a host. It then belongs
    to the template if at least `min_share` of the host's pages contain it, or at least `min_share` of all occurrences in
    its slot are recurring. Inside article markup only the first rule applies, with a minimum of `min_article_pages`
    pages. Pages with the same text, including duplicate rows, count once. Pages with a null or hostless URL are ignored.
    """

    def parse_outlines(htmls: pa.Array, hosts: pa.Array) -> dict:
        outlines = list(map(PageOutline, htmls.to_pylist(), hosts.to_pylist()))
        subtrees = [
            sorted({subtree[:3] for subtree in page.subtrees}) for page in outlines
        ]
        return {
            "content": [page.content_key() for page in outlines],
            "subtrees": subtrees,
        }

    def compute_templates() -> DataFrame:
        pages_with_host = pages.select(_extract_host().alias("host"), "html").where(
            "host != ''"
        )
        schema = "content BIGINT, subtrees ARRAY<STRUCT<slot: BIGINT, key: BIGINT, in_article: BOOLEAN>>"
        outlines = with_block_columns(
            pages_with_host,
            parse_outlines,
            schema,
            sanitize_text("html"),
            F.col("host"),
        )
        distinct_pages = materialize(
            outlines.groupBy("host", "content").agg(F.max("subtrees").alias("subtrees"))
        )
        subtrees = distinct_pages.select("host", F.inline("subtrees"))
        subtree_counts = materialize(
            subtrees.groupBy(*subtrees.columns).agg(F.count("*").alias("n_pages"))
        )

        n_pages = F.col("n_pages")
        recurring_share = F.sum(F.when(n_pages >= min_pages, n_pages)) / F.sum(n_pages)
        slot_shares = materialize(
            subtree_counts.groupBy("slot")
            .agg(recurring_share.alias("recurring_share"))
            .dropna()
        )
        host_counts = materialize(
            distinct_pages.groupBy("host").agg(F.count("*").alias("host_pages"))
        )
        is_site_wide = n_pages >= min_share * F.col("host_pages")
        is_template = F.when(
            F.col("in_article"), is_site_wide & (n_pages >= min_article_pages)
        ).otherwise(is_site_wide | (F.col("recurring_share") >= min_share))
        recurring_subtrees = (
            subtree_counts.where(n_pages >= min_pages)
            .join(slot_shares, "slot")
            .join(host_counts, "host")
        )
        return recurring_subtrees.where(is_template).select("host", "key", "n_pages")

    return materialize_and_clean_up(pages.sparkSession, compute_templates)


def extract_text(
    pages: DataFrame, templates: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add the main `text` and `n_template_chars`, the number of template characters removed, to `pages` (url, html).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null or empty html produces an empty text. Duplicate rows are preserved. The new columns overwrite any input columns
    of the same name.

    Templates with up to `max_broadcast_keys` keys are broadcast to avoid shuffling the pages. Above that, each page is
    joined with the template keys that it contains. Both strategies produce the same text.
    """
    if templates.count() <= max_broadcast_keys:
        keys = pd.Index(templates.select("key").distinct().toArrow()["key"].to_numpy())
        broadcast_keys = pages.sparkSession.sparkContext.broadcast(keys)

        def extract_with_broadcast(htmls: pa.Array, hosts: pa.Array) -> dict:
            return _extract_main_texts(
                htmls, hosts, [broadcast_keys.value] * len(htmls)
            )

        return with_block_columns(
            pages,
            extract_with_broadcast,
            _RESULT_SCHEMA,
            sanitize_text("html"),
            _extract_host(),
        )

    def list_keys(htmls: pa.Array, hosts: pa.Array) -> dict:
        outlines = map(PageOutline, htmls.to_pylist(), hosts.to_pylist())
        return {
            "keys": [
                list({subtree.key for subtree in page.subtrees}) for page in outlines
            ]
        }

    def extract_with_join(
        htmls: pa.Array, hosts: pa.Array, template_keys: pa.Array
    ) -> dict:
        return _extract_main_texts(
            htmls,
            hosts,
            [set(page_keys or ()) for page_keys in template_keys.to_pylist()],
        )

    digest_column = unique_column_name(pages, "page")
    keys_column = unique_column_name(pages, "template")
    digest = F.sha2(F.concat_ws("/", _extract_host(), sanitize_text("html")), 256)
    pages_with_keys = with_block_columns(
        pages.select("url", "html"),
        list_keys,
        "keys ARRAY<BIGINT>",
        sanitize_text("html"),
        _extract_host(),
    )
    subtrees = pages_with_keys.select(digest.alias(digest_column), "keys").select(
        digest_column, F.explode("keys").alias("key")
    )
    keys_by_page = materialize(
        subtrees.join(templates, "key", "semi")
        .groupBy(digest_column)
        .agg(F.collect_set("key").alias(keys_column))
    )
    joined = pages.join(keys_by_page, digest == F.col(digest_column), "left")
    return with_block_columns(
        joined,
        extract_with_join,
        _RESULT_SCHEMA,
        sanitize_text("html"),
        _extract_host(),
        F.col(keys_column),
    ).drop(digest_column, keys_column)


def _extract_host() -> Column:
    return F.lower(F.regexp_extract(sanitize_text("url"), _HOST_PATTERN, 1))


def _extract_main_texts(
    htmls: pa.Array, hosts: pa.Array, templates: list[Container[int]]
) -> dict:
    texts, n_template_chars = [], []
    for page, template in zip(
        map(PageOutline, htmls.to_pylist(), hosts.to_pylist()), templates
    ):
        template_mask = page.covered(
            subtree.blocks for subtree in page.subtrees if subtree.key in template
        )
        texts.append(page.main_text(template_mask))
        n_template_chars.append(sum(map(len, compress(page.blocks, template_mask))))
    return {"text": texts, "n_template_chars": n_template_chars}
