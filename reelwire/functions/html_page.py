"""Extract result links, or the title and paragraphs, from a stored HTML page in one pass without building a DOM."""

from __future__ import annotations

from reelwire.functions.html_stack import OpenElementStack
from reelwire.functions.html_tokens import Selector, attribute, decode_text, tokens


def extract_result_hrefs(html: str, selector: Selector) -> list[str]:
    """Return the trimmed `href` of each matching element that has one, in document order."""
    hint = selector.hint
    hrefs = [
        attribute(attributes, "href")
        for _, _, name, _, _, attributes, _ in tokens(html)
        if attributes
        and (hint in attributes or "&" in attributes)
        and selector.matches(name.lower(), attributes)
    ]
    return [href.strip() for href in hrefs if href is not None]


def extract_article_parts(
    html: str, title: Selector, container: Selector
) -> tuple[str | None, list[list[str]]]:
    """Return the text of the first `title` match and the paragraph texts inside each `container` match."""
    parser = _PageParser(title, container)
    for text, end_tag, start_tag, _, _, attributes, content in tokens(html):
        if text:
            parser.texts.append(text)
        if end_tag:
            parser.end(end_tag.lower())
        elif start_tag:
            parser.start(start_tag.lower(), attributes, content)
    paragraphs = (
        parser.paragraphs[span.first_paragraph : span.end_paragraph]
        for span in parser.containers
    )
    return parser.heading and parser.text(parser.heading), [
        list(map(parser.text, spans)) for spans in paragraphs
    ]


class _ElementSpan:
    """Index ranges of the text fragments and paragraphs in an element. An end of None means the end of the page."""

    def __init__(self, first_text: int, first_paragraph: int):
        self.first_text = first_text
        self.first_paragraph = first_paragraph
        self.end_text = self.end_paragraph = None


class _PageParser(OpenElementStack):
    def __init__(self, title: Selector, container: Selector):
        super().__init__()
        self.texts: list[str] = []
        self.heading: _ElementSpan | None = None
        self.containers: list[_ElementSpan] = []
        self.paragraphs: list[_ElementSpan] = []
        self._title, self._title_hint = title, title.hint
        self._container = container
        self._container_hint = container.hint
        self._spans_by_depth: dict[int, _ElementSpan] = {}

    def text(self, span: _ElementSpan) -> str:
        fragments = self.texts[span.first_text : span.end_text]
        text = "".join(fragments)
        return ("".join(map(decode_text, fragments)) if "&" in text else text).replace(
            "\0", ""
        )

    def opened(self, name: str, attributes: str, content: str) -> None:
        if name == "p":
            self.paragraphs.append(
                _ElementSpan(len(self.texts), len(self.paragraphs) + 1)
            )
            self._spans_by_depth[len(self.names)] = self.paragraphs[-1]
        has_entity = "&" in attributes
        if (
            not self.heading
            and (self._title_hint in attributes or has_entity)
            and self._title.matches(name, attributes)
        ):
            self.heading = self._track()
        if (
            self._container_hint in attributes or has_entity
        ) and self._container.matches(name, attributes):
            self.containers.append(self._track())
        if name == "br":
            self.texts.append(" ")
        elif content and name not in ("script", "style"):
            self.texts.append(
                content
                if name in ("title", "textarea")
                else content.replace("&", "&amp;")
            )

    def closed(self, name: str) -> None:
        if span := self._spans_by_depth.pop(len(self.names), None):
            span.end_text, span.end_paragraph = len(self.texts), len(self.paragraphs)

    def _track(self) -> _ElementSpan:
        """Get or create the span of the element that was just opened."""
        return self._spans_by_depth.setdefault(
            len(self.names), _ElementSpan(len(self.texts), len(self.paragraphs))
        )
