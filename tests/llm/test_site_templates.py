"""Tests for site template detection and boilerplate removal. All sites and pages in this file are synthetic."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwire.llm.page_outline import PageOutline
from reelwire.llm.queries import page_texts
from reelwire.llm.site_templates import (
    MAX_BROADCAST_KEYS,
    extract_text,
    learn_templates,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    collect_column,
    get_executed_plan,
    with_conflicting_columns,
    create_df_with_ids,
)
from tests.support import read_records

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
HTML_FRAGMENTS = [
    *"<>/& a",
    "<p>",
    "</p>",
    "<h1>",
    "<table>",
    "<td>",
    "<svg",
    "<nav>",
    "<div>",
    "</div>",
    "<div hidden>",
]


def make_page_without_template_hints(body: list[str], edition: int = 0) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    paragraphs = "".join(f"<p>{text}" for text in body)
    return f"Hello<div><p>Edition {edition}<p>Weather</div><div>{paragraphs}</div><div><b>Imprint</b> {edition}</div>"


@pytest.mark.parametrize(
    ("markup", "text"),
    {
        "<title>T</title><style>p{}</style><p> a\n <b>b</b>c&nbsp;&amp;lt; <script>'</p>'</script>d": "a bc &lt; d",
        "<ul><li>a<li>b</ul>c<br>d<table><tr><td>e<td>f</table><!-- g -->": "a\nb\nc\nd\ne\nf",
        "<header><h1>Site</h1></header><nav>n</nav><p>the text</p><aside>s</aside><form>f</form><footer>c": "the text",
        "<div class='top AdBanner'>x</div><div id=cookie-bar>y</div><div class=readme>a</div>": "a",
        "<p hidden>x<p style='display: none'>y<p>a<button>z</button><span class=comment> b</span>": "a b",
        "x<article><header><h1>H</h1></header>a<section id=comments><article>y</article></section></article>": "H\na",
        "<form><div class=sidebar-wrap>x<article><h1>H</h1>a</article></div></form>": "H\na",
        "<form><div class=has-sidebar><h1>H</h1>a</div></form>": "H\na",
        "<form><nav>x</nav><h2>H</h2>a</form>": "H\na",
        "x<main><h1>H</h1><p>y</p><article>a</article></main>": "H\na",
        "<div><a>Home</a> | <a>News</a></div><h1><a>H</a></h1><p>see <a>this</a>": "H\nsee this",
        "<div class=a><h1>H</h1><p>the long story</div><div class=b><p>a reply</div>": "H\nthe long story",
        "<div class=a><h1>Long headline</h1>me</div><div class=b>story</div>": "Long headline\nme\nstory",
        "<section><h1>H</h1><p>the long story</section><section>its end</section>": "H\nthe long story\nits end",
        "<nav>only a menu</nav>": "",
    }.items(),
)
def test_extracts_main_text_using_markup_hints(markup, text):
    assert PageOutline(markup, "").main_text() == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_outline_does_not_raise_on_malformed_html(fragments):
    PageOutline("".join(fragments), "").content_key()


@pytest.mark.parametrize("piece", ["<div>a", "<aside>a", "<article>a", "<b>a<br>"])
def test_parses_deeply_nested_pages_in_linear_time(piece):
    start = time.process_time()
    PageOutline(piece * 50_000, "").content_key()
    assert time.process_time() - start < 10


@pytest.fixture(scope="module")
def sites(spark) -> tuple:
    """Return the pages, their learned templates, and the expected text for each page."""
    cases = []
    for n in range(24):
        body = [
            f"Story {n}",
            "An often quoted passage" if n % 3 == 0 else f"More on {n}",
        ]
        cases.append(
            (
                f"https://user@Editions.example:8/{n}",
                make_page_without_template_hints(body, n % 6),
                "\n".join(body),
            )
        )
    for n in range(12):
        article_html = f"<article><p>Story {n}<p>Thanks for reading</article>"
        cases.append((f"http://marked.example/{n}", article_html, f"Story {n}"))
        cases.append(
            (
                f"http://mirror.example/{n}",
                f"<p>Offer {n}</p><article>Reprint</article>",
                "Reprint",
            )
        )
    full_text = "Hello\nEdition 0\nWeather\nAlone\nImprint 0"
    cases += [
        (url, make_page_without_template_hints(["Alone"]), full_text)
        for url in ("http://single.example", None, "no host")
    ]
    cases += [("http://marked.example", None, ""), (None, "", "")]
    cases.append(
        (
            "http://editions.example",
            make_page_without_template_hints(60_000 * ["long"]),
            "\n".join(60_000 * ["long"]),
        )
    )
    rows = [
        *((n, url, markup) for n, (url, markup, _) in enumerate(cases)),
        *3 * [(None, *cases[0][:2])],
    ]
    pages = with_conflicting_columns(
        create_df_with_ids(spark, rows, PAGES_SCHEMA), "text", "host", "key", "_page"
    )
    return pages, learn_templates(pages), [text for *_, text in cases + 3 * cases[:1]]


@pytest.mark.parametrize("max_broadcast_keys", [MAX_BROADCAST_KEYS, 0])
def test_removes_boilerplate_and_preserves_quotes_and_duplicate_articles(
    sites, max_broadcast_keys
):
    pages, templates, expected = sites
    actual = collect_sorted_by_id(extract_text(pages, templates, max_broadcast_keys))
    assert [row["text"] for row in actual] == expected
    assert actual[0]["n_template_chars"] == len("HelloEdition 0WeatherImprint 0")
    assert list(actual[0]) == [*pages.columns, "n_template_chars"]


def test_handles_empty_input(spark):
    pages = create_df_with_ids(spark, [], PAGES_SCHEMA)
    assert extract_text(pages, learn_templates(pages)).collect() == []


def test_query_extracts_sample_articles_without_shuffling_pages(spark, sample_dir):
    def extract_article_text(markup: str | None) -> str:
        article_html = (
            (markup or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, blocks))

    texts_df = page_texts(spark, sample_dir)
    pages = sorted(read_records(sample_dir, "pages"), key=lambda page: page["page_id"])
    assert "Exchange" not in get_executed_plan(texts_df)
    assert collect_column(texts_df, "text") == [
        extract_article_text(page["html"]) for page in pages
    ]
