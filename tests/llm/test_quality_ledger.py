from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelwire.llm.quality_ledger import (
    RULE_BITS,
    QUALITY_METRICS,
    MINIMAL,
    POLICIES,
    STRICT,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    write_ledger,
)
from reelwire.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    documents,
    generate_text,
    with_conflicting_columns,
    create_df_with_ids,
)
from tests.support import assert_same_rows, read_records

WHITESPACE = " \t\n\v\f\r"


def brute_force(text: str | None) -> dict[str, int]:
    text = text or ""
    words = re.findall(f"[^{WHITESPACE}]+", text)
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_letter_words": sum(
            not word.isascii() or any(map(str.isalpha, word)) for word in words
        ),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_bullet_lines": sum(
            line.strip(WHITESPACE).startswith(("- ", "* ", "•")) for line in lines
        ),
        "n_ellipsis_lines": sum(
            line.strip(WHITESPACE).endswith(("...", "…")) for line in lines
        ),
        "n_sentence_lines": sum(
            line.strip(WHITESPACE).endswith(tuple('.!?"')) for line in lines
        ),
    }


@pytest.fixture(scope="module")
def failing() -> dict[str, str]:
    """Map each quality rule to a synthetic text that fails it."""
    words = generate_text(random.Random(4), 80).split()
    return {
        "too_short": "Far too short.",
        "repeated_phrases": "buy this thing now. " * 20,
        "odd_word_length": " ".join(word * 6 for word in words),
        "many_symbols": "# ".join(words),
        "few_letter_words": " - ".join(words),
        "mostly_capitals": " ".join(words).upper(),
        "mostly_digits": "12345 ".join(words),
        "repeated_lines": " ".join(words) + "\nAgain." * 3,
        "bullet_list": "\n• ".join(words),
        "cut_off_lines": "…\n".join(words),
        "few_sentences": " ".join(words),
        "too_long": generate_text(random.Random(5), 100_001),
    }


def test_quality_metrics_match_brute_force(spark, failing):
    rng = random.Random(6)
    fragments = [
        *"aab é#1A.",
        " ",
        " ",
        " a b c",
        "\n",
        "\r\n",
        "\v",
        "\x1c",
        "\N{NO-BREAK SPACE}",
        "• ",
        "...",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *failing.values(),
        *("".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)),
    ]
    actual = [
        {name: row[name] for name in QUALITY_METRICS}
        for row in collect_sorted_by_id(write_ledger(documents(spark, texts)))
    ]
    assert actual == list(map(brute_force, texts))


def test_each_rule_sets_its_bit_and_ablations_match_rule_removal(
    spark, failing, tmp_path
):
    write_ledger(
        documents(
            spark, [*failing.values(), generate_text(random.Random(7), 90) + "."]
        ),
        str(tmp_path),
    )
    ledger = spark.read.parquet(str(tmp_path))
    *failing_rows, passing_row = rows = collect_sorted_by_id(
        apply_policy(ledger, STRICT)
    )
    assert list(failing) == list(RULE_BITS)
    assert all(
        rule in row["failed_rules"] and not row["kept"]
        for rule, row in zip(failing, failing_rows)
    )
    assert (
        passing_row["kept"],
        passing_row["failed_rules"],
        passing_row["policy"],
    ) == (True, [], "v3")

    expected = []
    for policy in POLICIES:
        failures = [
            (set(row["failed_rules"]) & set(policy.rules), row["n_words"])
            for row in rows
        ]
        for rule in policy.rules:
            recovered_word_counts = [
                n_words for failed, n_words in failures if failed == {rule}
            ]
            n_failed = sum(rule in failed for failed, _ in failures)
            n_kept = sum(not failed for failed, _ in failures)
            expected.append(
                (
                    policy.version,
                    rule,
                    n_failed,
                    len(recovered_word_counts),
                    sum(recovered_word_counts),
                    n_kept,
                )
            )
    assert_same_rows(compute_rule_ablations(ledger), expected)


def test_values_at_threshold_pass(spark):
    words = [f"w{index}" for index in range(50)]
    word_lists = [words, words[1:], words[:25] + 25 * ["x"], words[:24] + 26 * ["x"]]
    ledger = write_ledger(documents(spark, map(" ".join, word_lists)))
    assert collect_column(apply_policy(ledger, MINIMAL), "kept") == [
        True,
        False,
        True,
        False,
    ]
    assert collect_column(
        apply_policy(ledger, QualityPolicy("open", ())), "kept"
    ) == 4 * [True]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_df_with_ids(spark, [(1, None), (1, None), (None, "")]),
        "n_words",
        "failure_bits",
    )
    assert collect_column(write_ledger(docs), "failure_bits") == 3 * [
        RULE_BITS["too_short"]
    ]
    assert compute_rule_ablations(write_ledger(documents(spark, []))).collect() == []


def test_query_verdicts_agree_with_quality_labels(spark, sample_dir):
    verdicts = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(quality_verdicts(spark, sample_dir))
    }
    for doc in read_records(sample_dir, "documents"):
        actual, expected = verdicts[doc["doc_id"]], brute_force(doc["text"])
        assert all(
            actual[name] == expected[name] for name in actual.keys() & expected.keys()
        )
        assert actual["base_failed"] == (
            actual["n_words"] < 50 or 2 * actual["n_repeat_words"] > actual["n_words"]
        )
    labelled_verdicts = [
        (row["quality"], verdicts[row["doc_id"]])
        for row in read_records(sample_dir, "labels")
    ]
    is_correct = [
        verdict["kept"] == bool(quality)
        for quality, verdict in labelled_verdicts
        if not verdict["base_failed"]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)
