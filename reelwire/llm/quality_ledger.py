"""Document quality rules, stored in a ledger table of metrics and failure bitmasks.

The texts are scanned once. The ledger stores each document's metrics and one bit for each rule that it fails. A policy
is a mask over those bits, so switching policies, comparing them, or ablating a single rule reads one integer per
document and no text. Most rules follow Rae et al. 2021, "Scaling Language Models", appendix A.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.llm.blocks import (
    segment_count,
    segment_sum,
    sanitize_text,
    with_block_columns,
)
from reelwire.llm.tokens import (
    NON_SPACE,
    Tokens,
    build_byte_class_table,
    translate_bytes,
)
from reelwire.scratch import new_scratch_path
from reelwire.sources.tables import write_table

# Words are split on ASCII whitespace. Lines are split on \n, and blank lines are not counted.
QUALITY_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_letter_words": "words with an ASCII letter or a character beyond ASCII",
    "n_repeat_words": "words in three-word windows that the text has more than once",
    "n_lines": "lines",
    "n_dup_lines": "lines equal to an earlier one",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
    "n_sentence_lines": "lines that end as a sentence does",
}

# Rule name -> failure condition. A rule's position is its bit index in stored ledgers, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "mostly_capitals": "100 * n_capitals > 40 * word_chars",
    "mostly_digits": "100 * n_digits > 40 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "few_sentences": "100 * n_sentence_lines < 12 * n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << bit_index for bit_index, name in enumerate(RULES)}

_CHARACTER_CLASSES = build_byte_class_table(
    rb"[#*$%&|<>]", rb"[A-Z]", rb"[0-9]", rb"[\x80-\xBF]"
)
_LETTERS = build_byte_class_table(rb"[A-Za-z\x80-\xFF]")
_LINES = build_byte_class_table(rb"[^\n]")
_BULLETS = ("- ", "* ", "•", "‣", "◦", "▪")
_ELLIPSES = ("...", "…")
_SENTENCE_ENDS = (".", "!", "?", '"', "”", "»", "。")


@dataclass(frozen=True)
class QualityPolicy:
    """The rules that a document must pass to be kept. Never modify a published version; add a new one instead."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def failures(self) -> Column:
        return F.col("failure_bits").bitwiseAND(self.mask)


MINIMAL = QualityPolicy("v1", ("too_short", "repeated_phrases"))
STANDARD = QualityPolicy(
    "v2",
    (
        *MINIMAL.rules,
        "odd_word_length",
        "many_symbols",
        "few_letter_words",
        "mostly_capitals",
        "mostly_digits",
        "bullet_list",
        "cut_off_lines",
    ),
)
STRICT = QualityPolicy(
    "v3", (*STANDARD.rules, "repeated_lines", "few_sentences", "too_long")
)
POLICIES = (MINIMAL, STANDARD, STRICT)


def write_ledger(
    docs: DataFrame,
    path: str | None = None,
    keep_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Write and return one row per document with `keep_columns`, the `QUALITY_METRICS` and `failure_bits`.

    Without `path`, the ledger is written to scratch storage for the lifetime of the application. A null or empty text
    has 0 for every metric and fails only `too_short`. A value exactly at a rule's threshold passes. Rows with null ids
    and duplicate rows are preserved. Other input columns are dropped, and new columns overwrite any of the same name.
    """
    schema = ", ".join(f"{name} BIGINT" for name in QUALITY_METRICS)
    failure_bits = sum(
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in RULES.items()
    )
    metrics_df = with_block_columns(
        docs, _compute_metrics, schema, sanitize_text(text_column)
    ).withColumn("failure_bits", failure_bits)
    ledger = metrics_df.select(
        *dict.fromkeys([*keep_columns, *QUALITY_METRICS, "failure_bits"])
    )
    return write_table(ledger, path or new_scratch_path(docs.sparkSession, "ledger"))


def apply_policy(ledger: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add the columns `policy` (its version), `kept` and `failed_rules` (the policy's rules that a document fails)."""
    rule_checks = [
        F.when(policy.failures().bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    failed_rules = F.array_compact(F.array(*rule_checks).cast("array<string>"))
    return ledger.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.failures() == 0,
            "failed_rules": failed_rules,
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Compute the effect of removing each rule from each policy. An empty ledger returns no rows.

    `n_failed` counts the documents that fail the rule. `n_regained` counts those that fail only this rule of the policy
    and would pass without it, and `words_regained` sums their words. `n_kept` counts documents that pass the policy.
    """
    bitmask_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(
            F.lit(policy.version),
            F.lit(name),
            F.lit(policy.mask).cast("long"),
            F.lit(RULE_BITS[name]).cast("long"),
        )
        for policy in policies
        for name in policy.rules
    ]
    counts_by_rule = bitmask_counts.select(
        "*", F.inline(F.array(*rules)).alias("policy", "rule", "mask", "bit")
    )
    return counts_by_rule.groupBy("policy", "rule").agg(
        F.expr("sum(if(failure_bits & bit != 0, docs, 0))").alias("n_failed"),
        F.expr("sum(if(failure_bits & mask = bit, docs, 0))").alias("n_regained"),
        F.expr("sum(if(failure_bits & mask = bit, words, 0))").alias("words_regained"),
        F.expr("sum(if(failure_bits & mask = 0, docs, 0))").alias("n_kept"),
    )


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Tokens(texts, NON_SPACE, lower=False)
    byte_classes = translate_bytes(words.data, _CHARACTER_CLASSES)
    n_symbols, n_capitals, n_digits, n_continuation_bytes = (
        segment_count(byte_classes == class_id, words.offsets)
        for class_id in (1, 2, 3, 4)
    )
    has_letter = np.maximum.reduceat(
        translate_bytes(words.data, _LETTERS), words.starts
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sum(words.ends - words.starts, words.bounds)
        - n_continuation_bytes,
        "n_symbols": n_symbols,
        "n_capitals": n_capitals,
        "n_digits": n_digits,
        "n_letter_words": segment_sum(has_letter, words.bounds),
        "n_repeat_words": segment_count(_flag_repeated_windows(words), words.bounds),
        **_compute_line_metrics(Tokens(texts, _LINES, lower=False)),
    }


def _assign_token_ids(tokens: Tokens) -> np.ndarray:
    """Dictionary-encode the tokens as ids below `len(tokens)`. Tokens share an id if and only if they are equal."""
    return tokens.spellings().dictionary_encode().indices.to_numpy().astype(np.int64)


def _flag_repeated_windows(words: Tokens) -> np.ndarray:
    token_ids = _assign_token_ids(words)
    text_indices = words.owners()
    base = len(words)
    bigram_ids, _ = pd.factorize(
        (text_indices[:-2] * base + token_ids[:-2]) * base + token_ids[1:-1]
    )
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    repeated_starts = starts[
        pd.Series((bigram_ids * base + token_ids[2:])[starts])
        .duplicated(keep=False)
        .to_numpy()
    ]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated


def _compute_line_metrics(lines: Tokens) -> dict[str, np.ndarray]:
    trimmed = pc.ascii_trim_whitespace(lines.spellings().view(pa.large_string()))
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    flags = {
        "n_lines": has_word,
        "n_dup_lines": has_word
        & pd.Series(lines.owners() * len(lines) + _assign_token_ids(lines))
        .duplicated()
        .to_numpy(),
        "n_bullet_lines": np.any(
            [pc.starts_with(trimmed, prefix) for prefix in _BULLETS], axis=0
        ),
        "n_ellipsis_lines": np.any(
            [pc.ends_with(trimmed, suffix) for suffix in _ELLIPSES], axis=0
        ),
        "n_sentence_lines": np.any(
            [pc.ends_with(trimmed, suffix) for suffix in _SENTENCE_ENDS], axis=0
        ),
    }
    return {name: segment_count(flag, lines.bounds) for name, flag in flags.items()}
