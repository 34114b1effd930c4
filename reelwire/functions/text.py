"""Column expressions for cleaning article text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1C-\x1F]"


def strip_tags(text: Column | str) -> Column:
    """Remove all `<[^>]+>` matches in one pass, adding no space. Keeps `<>` but removes prose between `<` and `>`."""
    # Match and restore a suffix with no `>` as a whole; otherwise each `<` in it would rescan to the end.
    return F.regexp_replace(text, r"<(?:[^>]+>|(?!>)(?<=(<))([^>]*))", "$1$2")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    # Rule out printable ASCII and single spaces between words first, which is much faster.
    return F.trim(
        F.regexp_replace(
            text,
            f"[^!-~](?!(?<= )[!-~])(?<={WHITESPACE_PATTERN}){WHITESPACE_PATTERN}*",
            " ",
        )
    )


def clean_text(text: Column | str) -> Column:
    """Strip tags, then normalize whitespace. Entities, case and Unicode normalization form are unchanged."""
    return normalize_whitespace(strip_tags(text))


def paragraphs(body: Column | str) -> Column:
    """Flatten a body into its non-null paragraphs, in container order. A null body gives an empty array."""
    return F.coalesce(
        F.array_compact(F.flatten(F.array_compact(body))),
        F.array().cast("array<string>"),
    )


def clean_body_text(body: Column | str) -> Column:
    """Return the cleaned text of a body. Paragraphs are joined first, so a tag match may span several of them."""
    return clean_text(F.array_join(paragraphs(body), " "))
