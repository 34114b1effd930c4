"""Parse an HTML page into text blocks, hashed DOM subtrees and markup signals for main content extraction."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, zip_longest
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from reelwire.functions.html_stack import BLOCK_TAGS, TABLE_PART_TAGS, OpenElementStack
from reelwire.functions.html_tokens import attribute, decode_text, tokens

_CONTAINER_TAGS = BLOCK_TAGS | TABLE_PART_TAGS
# Layout elements are also identified by their index among siblings of the same kind, capped at `_LAYOUT_PLACES`.
_LAYOUT = frozenset("div section table td ul".split())
_LAYOUT_PLACES = 8

# Elements whose text is not rendered as page content.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist noscript object select svg video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tags, ARIA roles and class/id keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)
# These mark boilerplate only outside an article; inside one, such elements contain the headline.
_HEADER_KEYWORDS = frozenset("header masthead".split())
# Modifier classes such as `has-sidebar` describe an element's context or topic rather than the element itself.
_MODIFIER_NAME_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Subtree(NamedTuple):
    """An element or bare text block. `slot` hashes the host and DOM path; `key` also includes the content."""

    slot: int
    key: int
    touches_article: bool
    blocks: range


@dataclass(slots=True)
class _Element:
    slot: int
    first_block: int = 0
    first_char: int = 0
    landmark: str = ""
    is_furniture: bool = False
    in_article: bool = False
    kind: str = ""
    holds: set[str] = field(default_factory=set)
    child_keys: list[int] = field(default_factory=list)
    n_children: Counter | None = None


class PageOutline(OpenElementStack):
    """Single-pass page parser that splits text into blocks at `<br>` tags and block element boundaries."""

    def __init__(self, html: str, host: str):
        super().__init__()
        self.blocks: list[str] = []
        self.subtrees: list[Subtree] = []
        self._elements = [_Element(_hash(host))]
        self._landmarks: dict[str, list[range]] = {"article": [], "main": [], "h1": []}
        self._furniture: list[tuple[range, int, frozenset[str]]] = []
        self._headed: list[tuple[range, str, Counter]] = []
        self._link_blocks: set[int] = set()
        self._pieces: list[str] = []
        self._has_plain_text = False
        self._unseen_depth = 0
        self._n_chars = 0

        for text, end_tag, start_tag, _, _, attributes, content in tokens(
            html.removeprefix("\N{BOM}")
        ):
            if text and not self._unseen_depth:
                self._pieces.append(decode_text(text) if "&" in text else text)
                self._has_plain_text |= not self.is_open("a") and any(
                    map(str.isalnum, self._pieces[-1])
                )
            if end_tag:
                self.end(end_tag.lower())
            elif start_tag:
                self.start(start_tag.lower(), attributes, content)
        self.end_page()
        self._end_block()

    def main_text(self, deleted: Sequence[bool] = ()) -> str:
        """Extract the main content, one block per line, excluding blocks flagged in `deleted`.

        Boilerplate is removed first. If any text remains in an `<article>`, only that is used. Otherwise the text is
        narrowed to `<main>` and to the element containing the headline and most of the remaining text. If the page has
        neither, link-only blocks are dropped.
        """
        boilerplate = self.covered(
            span
            for span, *contents in self._furniture
            if not self._is_wrapper(*contents)
        )
        in_article, in_main, is_headline = (
            self.covered(self._landmarks[name]) for name in ("article", "main", "h1")
        )
        candidates = [
            block
            for block, flags in enumerate(zip_longest(boilerplate, deleted))
            if not any(flags)
        ]
        if any(in_article[block] for block in candidates):
            content = [
                block
                for block in candidates
                if in_article[block] or (in_main[block] and is_headline[block])
            ]
        else:
            main_blocks = [block for block in candidates if in_main[block]]
            content = (
                self._around_headline(main_blocks or candidates, is_headline)
                or main_blocks
            )
            content = content or [
                block
                for block in candidates
                if is_headline[block] or block not in self._link_blocks
            ]
        return "\n".join(self.blocks[block] for block in content)

    def content_key(self) -> int:
        """Return a hash of the main text, so pages with the same content share a key."""
        return _hash(self.main_text())

    def _is_wrapper(self, n_chars: int, subtree_labels: frozenset[str]) -> bool:
        """Return whether an element flagged as boilerplate, such as a form, actually wraps the page content."""
        return ("h1" in subtree_labels and 2 * n_chars > self._n_chars) or (
            bool(subtree_labels) and n_chars == self._n_chars
        )

    def _around_headline(self, blocks: list[int], is_headline: list[bool]) -> list[int]:
        """Return the blocks in the smallest element that contains a headline and most of the non-headline text.

        Elements with siblings of the same kind are skipped, since those may be further sections of the same article.
        """
        offsets = list(
            accumulate(
                (
                    len(self.blocks[block]) * (not is_headline[block])
                    for block in blocks
                ),
                initial=0,
            )
        )
        for span, kind, sibling_counts in self._headed:
            start = bisect_left(blocks, span.start)
            end = bisect_left(blocks, span.stop)
            if (
                sibling_counts[kind] == 1
                and 2 * (offsets[end] - offsets[start]) > offsets[-1]
            ):
                return blocks[start:end]
        return []

    def covered(self, spans: Iterable[range]) -> list[bool]:
        """Return a boolean mask of the blocks covered by at least one span."""
        deltas = [0] * (len(self.blocks) + 1)
        for span in spans:
            deltas[span.start] += 1
            deltas[span.stop] -= 1
        return [depth > 0 for depth in accumulate(deltas[:-1])]

    def opened(self, name: str, attributes: str, content: str) -> None:
        if not self._unseen_depth and (
            name in _NON_TEXT_TAGS or (attributes and _is_hidden(name, attributes))
        ):
            self._unseen_depth = len(self.names)
        if name == "br":
            self._end_block()
        elif name in _CONTAINER_TAGS:
            self._end_block()
            self._elements.append(self._new_element(name, attributes))

    def closed(self, name: str) -> None:
        if self._unseen_depth == len(self.names):
            self._unseen_depth = 0
        if name not in _CONTAINER_TAGS:
            return
        self._end_block()
        element = self._elements.pop()
        parent = self._elements[-1]
        if not element.child_keys:
            return
        span = range(element.first_block, len(self.blocks))
        subtree_labels = element.holds
        if element.landmark:
            self._landmarks[element.landmark].append(span)
            subtree_labels.add(element.landmark)
        if element.landmark == "main" or (
            element.landmark == "article" and "h1" in subtree_labels
        ):
            subtree_labels.add("story")
        if element.is_furniture and "story" not in subtree_labels:
            self._furniture.append(
                (span, self._n_chars - element.first_char, frozenset(subtree_labels))
            )
            subtree_labels.add("furniture")
        if name in _LAYOUT and "h1" in subtree_labels:
            self._headed.append((span, element.kind, parent.n_children))
        key = _hash(f"{element.slot}{element.child_keys}")
        if len(element.child_keys) > 1:
            self.subtrees.append(
                Subtree(
                    element.slot,
                    key,
                    element.in_article or "article" in subtree_labels,
                    span,
                )
            )
        parent.child_keys.append(key)
        parent.holds |= subtree_labels

    def _new_element(self, name: str, attributes: str) -> _Element:
        parent, role, words = self._elements[-1], "", []
        if attributes:
            role = (attribute(attributes, "role") or "").lower()
            class_and_id = f"{attribute(attributes, 'class') or ''} {attribute(attributes, 'id') or ''}"
            words = [
                word.lower()
                for word in _NAME_WORD_PATTERN.findall(
                    _MODIFIER_NAME_PATTERN.sub("", class_and_id)
                )
            ]
        kind, sibling_index = f"{name}{words[:2]}", 0
        if name in _LAYOUT:
            parent.n_children = parent.n_children or Counter()
            parent.n_children[kind] += 1
            sibling_index = min(parent.n_children[kind], _LAYOUT_PLACES)
        landmark = (
            name if name in self._landmarks else role if role in self._landmarks else ""
        )
        is_boilerplate = (
            name in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or not _BOILERPLATE_KEYWORDS.isdisjoint(words)
            or not (
                parent.in_article
                or self.is_open("main")
                or _HEADER_KEYWORDS.isdisjoint([name, *words])
            )
        )
        path_hash = _hash(f"{parent.slot}{kind}{sibling_index}")
        in_article = parent.in_article or landmark == "article"
        return _Element(
            path_hash,
            len(self.blocks),
            self._n_chars,
            landmark,
            is_boilerplate,
            in_article,
            kind,
        )

    def _end_block(self) -> None:
        if self._pieces and (
            text := " ".join("".join(self._pieces).replace("\0", "").split())
        ):
            element = self._elements[-1]
            block = len(self.blocks)
            key = _hash(f"{element.slot} {text}")
            element.child_keys.append(key)
            self.subtrees.append(
                Subtree(element.slot, key, element.in_article, range(block, block + 1))
            )
            self.blocks.append(text)
            self._n_chars += len(text)
            if not self._has_plain_text and any(map(str.isalnum, text)):
                self._link_blocks.add(block)
        self._pieces, self._has_plain_text = [], False


def _is_hidden(name: str, attributes: str) -> bool:
    attributes_lower = attributes.lower()
    if name in ("html", "body") or (
        "hidden" not in attributes_lower and "none" not in attributes_lower
    ):
        return False
    style = attribute(attributes, "style") or ""
    return attribute(attributes, "hidden") is not None or bool(
        _HIDDEN_STYLE_PATTERN.search(style)
    )


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) - (1 << 63)
