"""A stack of open HTML elements that closes each element according to the HTML5 parsing rules.

Open element depths are indexed by tag name and by category. Checking whether an element is in scope then takes one
comparison, so parsing runs in linear time regardless of nesting depth. Unlike a browser, the stack neither clones
misnested inline elements nor moves misplaced content out of tables (foster parenting).
"""

from __future__ import annotations

from collections import defaultdict

# Element categories of the HTML standard.
VOID_TAGS = frozenset(
    "area base basefont bgsound br col embed frame hr image img input keygen link meta param source "
    "track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form header hgroup hr li listing main menu nav ol p "
    "plaintext pre search section summary table ul xmp".split()
)
TABLE_PART_TAGS = frozenset("caption colgroup tbody td tfoot th thead tr".split())
_SCOPE_TAGS = frozenset("applet caption marquee object table td th".split())
_SPECIAL_TAGS = (
    BLOCK_TAGS | _SCOPE_TAGS | TABLE_PART_TAGS | {"button", "noscript", "select"}
)
_CELLS = frozenset({"td", "th", "caption", "colgroup"})
_TERMS = frozenset({"dd", "dt"})
_PARAGRAPH_SCOPE = _SCOPE_TAGS | {"button"}
_LIST_SCOPE = _SCOPE_TAGS | {"ol", "ul"}
_LIST_ITEM_SCOPE = _SPECIAL_TAGS - {"address", "div", "p"}

_TAG_CATEGORIES = (
    _HEADING_TAGS,
    _SCOPE_TAGS,
    _SPECIAL_TAGS,
    _CELLS,
    _TERMS,
    _PARAGRAPH_SCOPE,
    _LIST_SCOPE,
    _LIST_ITEM_SCOPE,
)
_CATEGORIES_BY_TAG = {
    name: [category for category in _TAG_CATEGORIES if name in category]
    for name in _SPECIAL_TAGS
}

# Tag -> (open element it closes, scope boundary that stops the search). Each is a tag name or a category.
_START_TAG_CLOSE_RULES = {
    "li": ("li", _LIST_ITEM_SCOPE),
    "button": ("button", _SCOPE_TAGS),
    "a": ("a", _SPECIAL_TAGS),
    **dict.fromkeys(_TERMS, (_TERMS, _LIST_ITEM_SCOPE)),
    **dict.fromkeys(TABLE_PART_TAGS, (_CELLS, "table")),
}
_END_TAG_CLOSE_RULES = {
    **{name: (name, _SCOPE_TAGS) for name in _SPECIAL_TAGS},
    **{name: (name, "table") for name in TABLE_PART_TAGS | {"table"}},
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SCOPE_TAGS)),
    "p": ("p", _PARAGRAPH_SCOPE),
    "li": ("li", _LIST_SCOPE),
}


class OpenElementStack:
    """Tracks the open elements of a page. Subclasses handle each element through the `opened` and `closed` hooks."""

    def __init__(self):
        self.names: list[str] = [""]
        self._depths: dict[str | frozenset[str], list[int]] = defaultdict(list)

    def opened(self, name: str, attributes: str, content: str) -> None:
        """Called after an element is pushed onto `names`. `content` is the body of a script or other raw element."""

    def closed(self, name: str) -> None:
        """Called just before the last element of `names` is popped."""

    def start(self, name: str, attributes: str = "", content: str = "") -> None:
        """Open an element, first closing any that cannot contain it. Table parts outside a table are ignored."""
        depths = self._depths
        if name in _START_TAG_CLOSE_RULES:
            if name in TABLE_PART_TAGS and not depths["table"]:
                return
            self._close(*_START_TAG_CLOSE_RULES[name])
        if depths["p"] and name in BLOCK_TAGS:
            self._close(*_END_TAG_CLOSE_RULES["p"])
        if name in _HEADING_TAGS and self.names[-1] in _HEADING_TAGS:
            self._pop()
        depth = len(self.names)
        self.names.append(name)
        depths[name].append(depth)
        for category in _CATEGORIES_BY_TAG.get(name, ()):
            depths[category].append(depth)
        self.opened(name, attributes, content)
        if name in VOID_TAGS or (
            attributes[-1:] == "/" and not content and (depths["svg"] or depths["math"])
        ):
            self._pop()

    def end(self, name: str) -> None:
        if name in ("body", "html"):
            return
        if self.names[-1] == name:
            self._pop()
        elif name == "br":
            self.start("br")
        elif (
            not self._close(*_END_TAG_CLOSE_RULES.get(name, (name, _SPECIAL_TAGS)))
            and name == "p"
        ):
            self.start("p")
            self._pop()

    def end_page(self) -> None:
        while len(self.names) > 1:
            self._pop()

    def is_open(self, name: str) -> bool:
        return bool(self._depths[name])

    def _close(
        self, target: str | frozenset[str], boundary: str | frozenset[str]
    ) -> bool:
        """Close the innermost open `target` and its descendants, unless a `boundary` element is open inside it."""
        target_depths = self._depths[target]
        boundary_depths = self._depths[boundary]
        if not target_depths or (
            boundary_depths and boundary_depths[-1] > target_depths[-1]
        ):
            return False
        for _ in range(len(self.names) - target_depths[-1]):
            self._pop()
        return True

    def _pop(self) -> None:
        name = self.names[-1]
        self.closed(name)
        self.names.pop()
        self._depths[name].pop()
        for category in _CATEGORIES_BY_TAG.get(name, ()):
            self._depths[category].pop()
