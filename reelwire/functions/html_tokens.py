"""An HTML tokenizer that follows the HTML5 tokenization rules, plus simple CSS selectors.

Spark's XPath functions require well-formed XML. The standard library's parser is several times slower than a single
regular expression and handles truncated tags, comments and attribute entities differently from a browser.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from html.entities import html5

_WHITESPACE = r"\t\n\f\r "
_ATTRIBUTE_NAME = rf"[^{_WHITESPACE}/>][^{_WHITESPACE}/>=]*+"
_EQUALS = rf"[{_WHITESPACE}]*+=[{_WHITESPACE}]*+"
_ATTRIBUTE_VALUE = rf"""(?:"[^"]*+"?|'[^']*+'?|[^{_WHITESPACE}>]*+)"""
_ATTRIBUTES = rf"(?:[{_WHITESPACE}/]*+{_ATTRIBUTE_NAME}(?:{_EQUALS}{_ATTRIBUTE_VALUE})?+)*+[{_WHITESPACE}/]*+"
_NAME_END = rf"(?=[{_WHITESPACE}/>])"

# Inside a script, `<!--` followed by `<script>` escapes the next `</script>`.
_SCRIPT_COMMENT = rf"""<!(?=--)(?:(?!-->|</script{_NAME_END})
    (?:<script{_NAME_END}(?:(?!-->|</script{_NAME_END}).)*+(?:</script)?|[^<-]++|.))*+"""

_TOKEN = re.compile(
    rf"""
    (?P<text>[^<]*+(?:<(?![a-z!?]|/.)[^<]*+)*+)
    (?: </(?P<end>[a-z][^{_WHITESPACE}/>]*+)(?:>|{_ATTRIBUTES}>)
      | <(?P<start>(?P<raw>(?P<script>script)|style|title|textarea|xmp|iframe|noembed|noframes){_NAME_END}
                  |[a-z][^{_WHITESPACE}/>]*+)
        (?:>|(?P<attributes>{_ATTRIBUTES})>)
        (?(raw)(?P<content>(?:[^<]++|(?(script){_SCRIPT_COMMENT}|(?!))|<(?!/(?P=raw){_NAME_END}))*+))
      | <!--(?:-?>|.*?--!?>)    # a comment
      | <(?:!(?!--)|\?|/(?![a-z]))[^>]*+>    # a doctype or a malformed comment
      | .*    # markup that the end of the page cuts off
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_TEMPLATE = re.compile("<template", re.IGNORECASE | re.ASCII)
_ATTRIBUTE = re.compile(rf"({_ATTRIBUTE_NAME})(?:{_EQUALS}({_ATTRIBUTE_VALUE}))?")
_ENTITY = re.compile(r"&(?:#([xX][0-9a-fA-F]+|[0-9]+);?|[A-Za-z0-9]+[;=]?)")
_CLASS_TOKEN = re.compile(rf"[^{_WHITESPACE}]+")
_SELECTOR = re.compile(
    r"""([\w-]+)?(?:\.([\w-]+))?(?:\[([\w:-]+)=["']?(.*?)["']?\])?"""
)

# (text, end, start, raw, script, attributes, content), with "" for absent parts. `end` and `start` are tag names, and
# `content` is the unparsed body of a script, style or other raw element.
Token = tuple[str, str, str, str, str, str, str]


def tokens(html: str) -> Iterable[Token]:
    """Tokenize a page into text fragments, each paired with the next tag. Inert `<template>` content is skipped."""
    all_tokens = _TOKEN.findall(html)
    return _skip_template_content(all_tokens) if _TEMPLATE.search(html) else all_tokens


def _skip_template_content(all_tokens: list[Token]) -> Iterator[Token]:
    depth = 0
    for token in all_tokens:
        text, end_tag, start_tag, *_ = token
        opens_template = start_tag.lower() == "template"
        if not depth:
            yield (text, "", "", "", "", "", "") if opens_template else token
        depth = max(depth + opens_template - (end_tag.lower() == "template"), 0)


def decode_text(text: str) -> str:
    return _ENTITY.sub(
        lambda entity: (
            _decode_numeric_entity(entity[1]) if entity[1] else unescape(entity[0])
        ),
        text,
    )


def attribute(attributes: str, name: str) -> str | None:
    """Return the decoded value of the first attribute called `name`, or None if it is absent."""
    for attribute_name, value in _ATTRIBUTE.findall(attributes):
        if attribute_name.lower() == name:
            value = value[1:-1] if value.startswith(('"', "'")) else value
            return (
                _ENTITY.sub(_decode_attribute_entity, value) if "&" in value else value
            )
    return None


def _decode_attribute_entity(entity: re.Match) -> str:
    # Match whole entity names only, so a query string such as `?a=1&copy=2` stays intact.
    return (
        _decode_numeric_entity(entity[1])
        if entity[1]
        else html5.get(entity[0][1:], entity[0])
    )


def _decode_numeric_entity(number: str) -> str:
    digits = number.lstrip("xX0") or "0"
    code_point = int(digits, 16 if number[0] in "xX" else 10) if len(digits) < 8 else 0
    return unescape(f"&#{code_point};") or chr(code_point)


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag, class token, the exact value of one attribute, or any combination of these."""

    tag: str | None = None
    css_class: str | None = None
    attribute: str | None = None
    value: str | None = None

    @classmethod
    def parse(cls, text: str) -> Selector:
        """Parse a CSS selector such as `h1`, `.story` or `a[rel=next]`."""
        match = _SELECTOR.fullmatch(text)
        if not text or not match:
            raise ValueError(
                f"Not a selector of the form tag.class[attribute=value]: {text!r}"
            )
        tag, css_class, attribute_name, value = match.groups()
        return cls(
            tag and tag.lower(),
            css_class,
            attribute_name and attribute_name.lower(),
            value,
        )

    @property
    def hint(self) -> str:
        """A substring for prefiltering: a matching element's attributes contain it unless they use entities."""
        return self.css_class or self.value or ""

    def matches(self, name: str, attributes: str) -> bool:
        return (
            (not self.tag or name == self.tag)
            and (
                not self.css_class
                or self.css_class
                in _CLASS_TOKEN.findall(attribute(attributes, "class") or "")
            )
            and (
                not self.attribute
                or attribute(attributes, self.attribute) == self.value
            )
        )
