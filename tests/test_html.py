"""Tests for parsing individual HTML pages. The malformed markup is synthetic."""

from __future__ import annotations

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwire.functions.html_page import extract_article_parts, extract_result_hrefs
from reelwire.functions.html_tokens import Selector
from tests import plain

TITLE, BOX, HIT = map(Selector.parse, ("h1", ".box", "a.hit"))


@pytest.mark.parametrize(
    ("inside", "paragraphs"),
    [
        ("<p>a<p>b", ["a", "b"]),
        ("<P>a<b>b<BR>c</br>d<p>e</b>f", ["ab c d", "ef"]),
        ("<p>a<div>b</div></p>", ["a", ""]),
        ("<p>a<span>b</div><p>outside", ["ab"]),
        ("<p>a</span></section>b</body></html>c", ["abc"]),
        ("<b><p>a</b>b</p>", ["ab"]),
        ("<div/><p>a</div><p>b", ["a", "b"]),
        ("<ul><li><p>a<li>b</ul>", ["a"]),
        ("<table><tr><td><p>a</div>b<td>c</table><p>d", ["ab", "d"]),
        ("<p>a<td>b</p>c", ["ab"]),
        ("<p>a<button><p>b</button>c", ["abc", "b"]),
        ("<p>a<svg><path/><text>b</text></svg>c", ["abc"]),
        ("<p>a<script>'</p>'</script ><style>p{}</STYLE>b", ["ab"]),
        ("<p>a<script><!--<script>x</script>y--></script>b", ["ab"]),
        ("<p>a<script><!-- x</script>b", ["ab"]),
        ("<p>a<textarea><p>&lt;</textarea>", ["a<p><"]),
        ("<p>a<template><p>x<template></template>y</template>b", ["ab"]),
        ("<p>a<!-- </p> -->b<!-->c<!--x--!>d<?php ?>e</>f", ["abcdef"]),
        ("<p>1 < 2 <3 &lt;i&gt; &amp;amp; &am<b>p;</b>", ["1 < 2 <3 <i> &amp; &amp;"]),
        (
            "<p>&copy2 &#x41;&#66 &#128; &#31; &bogus;",
            ["\xa92 AB \N{EURO SIGN} \x1f &bogus;"],
        ),
        (f"<p>&#0;&#xD800;&#{'9' * 5000};", ["\N{REPLACEMENT CHARACTER}" * 3]),
        ("<p title='>'>a<a href=\"cut>off", ["a"]),
        ("<p>a<!-- cut > off", ["a"]),
        ("<p>a<script>cut", ["a"]),
        ("<p>a<", ["a<"]),
        ("<p>a</", ["a</"]),
        ("<p>a</p", ["a"]),
    ],
    ids=lambda value: str(value)[:40],
)
def test_paragraph_boundaries_match_browser_parsing(inside, paragraphs):
    assert extract_article_parts(
        f"<p>before<div class='wide box'>{inside}", TITLE, BOX
    ) == (None, [paragraphs])


def test_nested_and_empty_containers():
    html = "<div class=box><p>a<div class=box><p>b</div></div><p class=box>c</p><img class=box><div class=boxes><p>d"
    assert extract_article_parts(html, TITLE, BOX)[1] == [["a", "b"], ["b"], [], []]


@pytest.mark.parametrize(
    ("html", "title"),
    [
        (
            "<title><h1>no</h1></title><h1>Q2 &amp; <i>more</i></h1><h1>second</h1>",
            "Q2 & more",
        ),
        ("<h1></h1><h1>second</h1>", ""),
        ("<h1>a<h2>b", "a"),
        ("<h1>a</h3>b", "a"),
        ("<header><h1>a</header>b", "a"),
        ("<h10>no</h10>", None),
    ],
)
def test_title_is_the_first_match(html, title):
    assert extract_article_parts(html, TITLE, BOX)[0] == title


@pytest.mark.parametrize(
    ("html", "hrefs"),
    [
        ("<A CLASS='x\thit' HREF = ' /a ' href=/b>", ["/a"]),
        ("<a class=hit href=/a/?x=1&amp;y=2&copy=3/>", ["/a/?x=1&y=2&copy=3/"]),
        ("<a class=h&#105;t href><a class=hit data-href=/a>", [""]),
        (
            "<a title='class=hit' href=/a><a class=Hit href=/a><a class='hit\xa0x' href=/a><b class=hit href=/a>",
            [],
        ),
        (
            "<!-- <a class=hit href=/a> --><script><a class=hit href=/a></script><a class=hit href=/a",
            [],
        ),
    ],
)
def test_extracts_result_hrefs(html, hrefs):
    assert extract_result_hrefs(html, HIT) == hrefs


def test_selector_parsing():
    assert Selector.parse('A.big[Data-Kind="x y"]') == Selector(
        "a", "big", "data-kind", "x y"
    )
    for text in ("", "div p", "#id"):
        with pytest.raises(ValueError, match="Not a selector"):
            Selector.parse(text)


def _wrap_in_tags(tags: list[str]):
    return lambda inner: st.builds(
        lambda tag, parts: f"<{tag}>{''.join(parts)}</{tag.split()[0]}>",
        st.sampled_from(tags),
        st.lists(inner),
    )


_INLINE = st.recursive(
    st.sampled_from(["a", " ", "&amp;", "<br>", "<!--x-->"]),
    _wrap_in_tags(["b", "span"]),
    max_leaves=4,
)
_BLOCKS = st.recursive(
    _wrap_in_tags(["p", "h1"])(_INLINE),
    _wrap_in_tags(["div", "section class=box"]),
    max_leaves=8,
)


@given(_BLOCKS)
def test_well_formed_pages_match_reference_tree_parser(html):
    expected = plain.read_article(html, "h1", ".box")
    title, body = extract_article_parts(html, TITLE, BOX)
    assert (title and plain.normalize_whitespace(title), body) == (
        expected["title"],
        expected["body"],
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/'\"=& p",
                "<p>",
                "<!--",
                "<script",
                "<table>",
                "<td",
                " class=box",
                "</div>",
            ]
        )
    )
)
def test_parser_does_not_raise_on_arbitrary_markup(fragments):
    extract_article_parts("".join(fragments), TITLE, BOX)
    extract_result_hrefs("".join(fragments), HIT)


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", "<a b='", "<!--", "<b>", "<div></i>", "<script><!--", "&", "<b></p>"],
)
@pytest.mark.parametrize("opening", ["<p>", "<p><button>", "<li><i><table>"])
def test_pathological_markup_parses_in_linear_time(opening, piece):
    start = time.process_time()
    extract_article_parts(f"<div class=box>{opening}" + piece * 50_000, TITLE, BOX)
    assert time.process_time() - start < 5
