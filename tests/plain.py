"""Naive pure-Python reference implementations of logic that SQL cannot express. They share no code with the library."""

from __future__ import annotations

import csv
import hashlib
import io
import re
import zipfile
from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin

import numpy as np

from tests.support import read_records

_CLOSES_PARAGRAPH = (
    "article aside blockquote div figure footer h1 h2 li nav p pre section ul".split()
)


class Node:
    def __init__(self, tag: str, attributes: dict):
        self.tag = tag
        self.attributes = attributes
        self.children = []

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def find(self, selector: str) -> list[Node]:
        """Return the descendants matching a tag name, or a class name if the selector starts with a dot."""
        if selector.startswith("."):
            return [
                node
                for node in self.descendants()
                if selector[1:] in (node.attributes.get("class") or "").split()
            ]
        return [node for node in self.descendants() if node.tag == selector]

    def text(self) -> str:
        if self.tag in ("script", "style", "br"):
            return " " * (self.tag == "br")
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("", {})]

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSES_PARAGRAPH and any(node.tag == "p" for node in self.open):
            self.handle_endtag("p")
        node = Node(tag, dict(reversed(attrs)))
        self.open[-1].children.append(node)
        if tag not in ("br", "img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str | None) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def normalize_whitespace(text: str) -> str:
    return " ".join(text.split())


def read_article(
    html: str | None, title_selector: str, container_selector: str
) -> dict:
    page = parse_html(html)
    headings = page.find(title_selector)
    body = [
        [paragraph.text() for paragraph in container.find("p")]
        for container in page.find(container_selector)
    ]
    content = normalize_whitespace(
        re.sub(
            "<[^>]+>", "", " ".join(text for paragraphs in body for text in paragraphs)
        )
    )
    return {
        "title": normalize_whitespace(headings[0].text()) if headings else None,
        "body": body,
        "content": content,
    }


@cache
def articles(data_dir: str) -> list[dict]:
    """Return the deduplicated article pages with their title, body and content, oldest first."""
    selectors = {
        "wire": ("h1", ".quill-content"),
        "digest": (".post-full-title", ".post-content"),
    }
    pages = {
        (page["fetched_at"], page["page_id"]): page
        for page in read_records(data_dir, "article_pages")
    }
    return [
        page | read_article(page["html"], *selectors.get(page["site"], "??"))
        for _, page in sorted(pages.items())
    ]


def read_latest_articles(data_dir: str) -> dict[str, dict]:
    return {
        page["url"]: page for page in articles(data_dir) if page["html"] is not None
    }


@cache
def searches(data_dir: str) -> list[dict]:
    """Return each search with its `hrefs`, resolved `urls` and `first` five distinct URLs, oldest first."""
    parsed_searches = []
    for search in sorted(
        read_records(data_dir, "search_pages"),
        key=lambda row: (row["searched_at"], row["search_id"]),
    ):
        page = parse_html(search["html"])
        result_nodes_by_site = {
            "wire": [
                node
                for node in page.find("a")
                if node.attributes.get("data-sectiontype") == "default"
            ],
            "digest": page.find(".c-search-result"),
        }
        nodes = result_nodes_by_site.get(search["site"], [])
        hrefs = [
            node.attributes["href"].strip()
            for node in nodes
            if "href" in node.attributes
        ]
        urls = [urljoin(search["url"], href) for href in hrefs]
        parsed_searches.append(
            search
            | {"hrefs": hrefs, "urls": urls, "first": list(dict.fromkeys(urls))[:5]}
        )
    return parsed_searches


def links(data_dir: str) -> list[dict]:
    return [
        search | {"link_pos": position, "article_url": url}
        for search in searches(data_dir)
        for position, url in enumerate(search["first"], 1)
    ]


def components(edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    component_by_node = {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = start
                stack.extend(neighbours[node])
    return component_by_node


def build_dense_matrix(cells) -> tuple[list, list, np.ndarray]:
    """Return the sorted users, sorted titles and zero-filled matrix built from (user, title, value) cells."""
    users = {
        user: index for index, user in enumerate(sorted({cell[0] for cell in cells}))
    }
    titles = {
        title: index for index, title in enumerate(sorted({cell[1] for cell in cells}))
    }
    matrix = np.zeros((len(users), len(titles)))
    for user, title, value in cells:
        matrix[users[user], titles[title]] = value
    return list(users), list(titles), matrix


def column_correlations(names: list, matrix: np.ndarray) -> tuple[list, np.ndarray]:
    """Return the names of the non-constant columns and their correlation matrix."""
    has_variance = np.ptp(matrix, axis=0) > 0
    return [
        name for name, selected in zip(names, has_variance) if selected
    ], np.corrcoef(matrix[:, has_variance].T)


# Separator, encoding, and the width in bits of each integer field (0 for text).
FILE_LAYOUTS = {
    "u.data": ("\t", "utf-8", [64, 64, 32, 64]),
    "u.user": ("|", "utf-8", [64, 32, 0, 0, 0]),
    "u.item": ("|", "latin-1", [64, 0, 0, 0, 0, *[32] * 19]),
}


def parse_file(file_name: str, lines: list[bytes]) -> tuple[list[tuple], list[bytes]]:
    """Parse delimited lines and return the typed rows and the rejected lines."""
    separator, encoding, widths = FILE_LAYOUTS[file_name]
    rows, rejected = [], []
    for line in lines:
        text = line.decode(encoding, "replace").removesuffix("\r")
        if not text:
            continue
        # csv.reader treats a carriage return as a line terminator, and consumes the next line if a quote is unclosed.
        fields, *rest = csv.reader(
            [text.replace("\r", "\N{SYMBOL FOR CARRIAGE RETURN}"), "next"],
            delimiter=separator,
        )
        if not rest or len(fields) > len(widths):
            rejected.append(line)
            continue
        fields = [
            field.replace("\N{SYMBOL FOR CARRIAGE RETURN}", "\r") for field in fields
        ] + [""] * len(widths)
        row = [
            _parse_integer(field, bits) if bits else field or None
            for field, bits in zip(fields, widths)
        ]
        if file_name == "u.data":
            is_valid_timestamp = row[3] is not None and 0 <= row[3] < 253402300800
            row[3] = (
                datetime(1970, 1, 1) + timedelta(seconds=row[3])
                if is_valid_timestamp
                else None
            )
        rows.append(tuple(row))
    return rows, rejected


def _parse_integer(field: str, bits: int) -> int | None:
    if re.fullmatch(" *[+-]?[0-9]+ *", field) and -(2 ** (bits - 1)) <= int(
        field
    ) < 2 ** (bits - 1):
        return int(field)
    return None


def members(zip_bytes: bytes | None) -> list[tuple[str, bytes]] | None:
    """Return the name and contents of each file in a ZIP archive, or None if the archive is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(zip_bytes or b"")) as archive:
            return [
                (entry.filename, archive.read(entry))
                for entry in archive.infolist()
                if not entry.is_dir()
            ]
    except zipfile.BadZipFile:
        return None


def export_lines(data_dir: str) -> dict[str, list[bytes]]:
    lines = read_records(data_dir, "export_lines")
    return {
        name: [line["line_bytes"] for line in lines if line["file_name"] == name]
        for name in FILE_LAYOUTS
    }


def read_archive_lines(zip_bytes: bytes | None) -> dict[str, list[bytes]]:
    lines_by_file = defaultdict(list)
    for name, data in members(zip_bytes) or []:
        if name.split("/")[-1] in FILE_LAYOUTS:
            lines_by_file[name.split("/")[-1]] += data.split(b"\n")
    return lines_by_file


def read_distinct_archive_lines(data_dir: str) -> dict[str, list[bytes]]:
    archives = [
        read_archive_lines(data)
        for data in {
            row["zip_bytes"] for row in read_records(data_dir, "export_archives")
        }
    ]
    return {
        name: [line for lines_by_file in archives for line in lines_by_file[name]]
        for name in FILE_LAYOUTS
    }


def ledger(data_dir: str) -> list[tuple]:
    return [
        (hashlib.sha256(data).hexdigest(), name, *map(len, parse_file(name, lines)))
        for data in {
            row["zip_bytes"] for row in read_records(data_dir, "export_archives")
        }
        for name, lines in read_archive_lines(data).items()
    ]


def parse_tables(lines_by_file: dict[str, list[bytes]]) -> dict[str, list[tuple]]:
    """Parse the three report input tables, dropping the rating timestamp because the reports do not use it."""
    ratings, users, movies = (
        parse_file(name, lines_by_file[name])[0] for name in FILE_LAYOUTS
    )
    return {"ratings": [row[:3] for row in ratings], "users": users, "movies": movies}
