"""Tests for column expressions."""

from __future__ import annotations

import random
import re
import sys

import pytest
from pyspark.sql import functions as F
from reelwire.functions.text import clean_text, normalize_whitespace


def apply(spark, function, values, dtype="STRING") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_clean_text_strips_tags_and_normalizes_whitespace(spark):
    cases = {
        "<p>up</p><p>down</p>": "updown",
        " a\t\n b ": "a b",
        "x < 5 and y > 3": "x 3",
        "a <> b": "a <> b",
        "a<b\nc>d": "ad",
        "R&amp;D": "R&amp;D",
        "1 < $2 \\": "1 < $2 \\",
        "<" * 300_000: "<" * 300_000,
        None: None,
    }
    assert apply(spark, clean_text, cases) == list(cases.values())


def test_clean_text_matches_python_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices("<<>>  a\xe9\n\xa0\x1f\N{CLAPPER BOARD}", k=rng.randrange(12))
        )
        for _ in range(3000)
    ]
    assert apply(spark, clean_text, texts) == [
        " ".join(re.sub("<[^>]+>", "", text).split()) for text in texts
    ]


def test_normalize_whitespace_handles_all_unicode_whitespace(spark):
    text = "x".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    assert apply(spark, normalize_whitespace, [text]) == [" ".join(text.split())]
