"""Tests for secret detection and redaction. All passwords, keys and tokens in this file are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelwire.llm.queries import document_secrets
from reelwire.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    documents,
    get_executed_plan,
    with_conflicting_columns,
    create_df_with_ids,
    write_texts,
)

RANDOM_KEY = "q7Zp3LxV9bRt2KmW8cYh5NdJ4sGf"
UPPER_HEX = "9F3A61C07BE2D845A0C3F719"
KNOWN_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def known_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(KNOWN_SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_known_patterns_match_brute_force_without_udfs_or_shuffle(spark, tmp_path):
    rng = random.Random(12)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "Password",
        "=",
        " = ",
        '": "',
        " ",
        "\n",
        "é😀",
    ]
    fragments += ["AKIA", "Q7W2E9R4", "c0ffee12ab"]
    texts = [*EDGE_CASE_TEXTS, "é token=hunter22 " * 20_000]
    texts += [
        "".join(rng.choices(fragments + 3 * fragments[-2:], k=rng.randint(1, 30)))
        for _ in range(400)
    ]
    secrets_df = document_secrets(spark, write_texts(tmp_path, "documents", texts))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(secrets_df))
    for row, expected in zip(
        collect_sorted_by_id(secrets_df), map(known_spans, texts), strict=True
    ):
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("entropy")
        ] == expected
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind, *_ in KNOWN_SECRET_PATTERNS
        )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_sliding_window_entropy_matches_brute_force(spark, characters):
    rng = random.Random(13)
    window_size = characters.window

    def compute_entropy(text: str) -> float:
        return -sum(
            n / window_size * math.log2(n / window_size) for n in Counter(text).values()
        )

    texts = [
        "".join(rng.choices(characters.alphabet[:size], k=rng.randint(window_size, 90)))
        for size in range(1, 60)
    ]
    entropy_df = documents(spark, texts).withColumn(
        "bits", max_window_entropy(F.col("text"), characters)
    )
    expected = [
        max(
            compute_entropy(text[i : i + window_size])
            for i in range(len(text) - window_size + 1)
        )
        for text in texts
    ]
    assert collect_column(entropy_df, "bits") == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_strings_unless_allowlisted_or_already_matched(spark):
    allowlisted = [
        "ThisQuickBrownFoxJumpsOverLazyDogs",
        f"sha256-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    texts = [
        f"é {RANDOM_KEY}.",
        UPPER_HEX,
        "Z" * 99 + RANDOM_KEY,
        f"token={RANDOM_KEY}",
        "Zz" * 40,
        *allowlisted,
    ]
    actual = collect_column(find_secrets(documents(spark, texts)), "secrets")
    assert [[tuple(span.values()) for span in spans] for spans in actual] == [
        [("entropy_base64", 2, 2, 30)],
        [("entropy_hex", 0, 0, 24)],
        [("entropy_base64", 0, 0, 127)],
        [("assign", 0, 6, 34)],
        *4 * [[]],
    ]
    assert all(
        collect_column(
            find_secrets(documents(spark, allowlisted), allow_list=()), "secrets"
        )
    )


def test_redacts_small_alphabet_keys_but_not_ordinary_words(spark):
    # These keys are synthetic test data.
    rng = random.Random(14)
    letter_sets = (string.ascii_lowercase, string.ascii_uppercase)
    key_formats = [
        (letters + digits, n)
        for letters in letter_sets
        for digits in (string.digits, "234567")
        for n in (24, 32)
    ]
    keys = [
        f"é {''.join(rng.choices(alphabet, k=n))}."
        for alphabet, n in key_formats
        for _ in range(200)
    ]
    non_secrets = [
        "thequickbrownfoxjumpsoverlazydogs",
        "sha256withrsa2048encryption",
        "docs/2024/11/30/quick-brown-fox",
    ]
    non_secrets += ["THEQUICKBROWNFOXJUMPSOVERLAZYDOGS", "x1y2z3" * 6]
    redacted = collect_column(
        redact_secrets(documents(spark, keys + non_secrets), mask="#"), "text"
    )
    recall = {
        key_format: redacted[200 * i : 200 * (i + 1)].count("é #.") / 200
        for i, key_format in enumerate(key_formats)
    }
    assert min(recall.values()) >= 0.92 and sum(recall.values()) >= 0.98 * len(
        key_formats
    ), recall
    assert redacted[len(keys) :] == non_secrets


def test_redacts_secrets_and_preserves_other_text(spark):
    expected_redactions = {
        f"😀 token = '{'ab12' * 8}'\N{BOM} and {RANDOM_KEY}\N{BOM}é": "😀 token = '#'\N{BOM} and #\N{BOM}é",
        f"secret=x.{'ab12' * 8}.y end": "secret=# end",
        "é token=hunter22 " * 20_000: "é token=# " * 20_000,
    }
    clean_texts = [text for text in EDGE_CASE_TEXTS if not known_spans(text)]
    rows = [
        *enumerate([*expected_redactions, *clean_texts]),
        (None, RANDOM_KEY),
        (None, RANDOM_KEY),
    ]
    docs = with_conflicting_columns(
        create_df_with_ids(spark, rows), "secrets", "start", "x"
    )
    assert collect_column(redact_secrets(docs, mask="#"), "text") == [
        *expected_redactions.values(),
        *clean_texts,
        "#",
        "#",
    ]
    assert find_secrets(docs).columns == redact_secrets(docs).columns == docs.columns
    assert find_secrets(documents(spark, [])).collect() == []
