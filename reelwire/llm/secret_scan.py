"""Secret detection and redaction using only column expressions, with no Python UDFs and no shuffle.

Known secret formats are detected by regex, and unknown ones by entropy. Each long run of one character class is a
candidate. Its Shannon entropy is computed over a sliding window and updated incrementally from the counts of the
incoming and outgoing characters. A candidate is reported as a secret if any window reaches its class's threshold,
unless it matches the allow list.
"""

from __future__ import annotations

import codecs
import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.llm.blocks import sanitize_text


class SecretPattern(NamedTuple):
    """A regex that captures a secret in `group`, which must end the match and have at least `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """Runs of `alphabet` are secrets if any `window` consecutive characters reach `min_bits` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @classmethod
    def for_random_keys(cls, kind: str, alphabet: str, window: int) -> CharacterClass:
        """Set the threshold 0.5 bits (about three standard deviations) below the mean entropy of a random window."""
        size = len(alphabet)
        count_probs = {
            n: math.comb(window, n) * (size - 1) ** (window - n) / size**window
            for n in range(1, window + 1)
        }
        mean_bits = size * sum(
            prob * n / window * math.log2(window / n) for n, prob in count_probs.items()
        )
        return cls(kind, alphabet, window, mean_bits - 0.5)


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# A random window of 24 characters has about 3.5 bits of entropy per character in hex and 4.2 in base64.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
    CharacterClass.for_random_keys(
        "entropy_base32_upper", string.ascii_uppercase + "234567", 24
    ),
    CharacterClass.for_random_keys(
        "entropy_base32_lower", string.ascii_lowercase + "234567", 24
    ),
    CharacterClass.for_random_keys(
        "entropy_base36_upper", string.ascii_uppercase + string.digits, 24
    ),
    CharacterClass.for_random_keys(
        "entropy_base36_lower", string.ascii_lowercase + string.digits, 24
    ),
)

# Many lowercase keys parse as words and numbers. Detect them by three digit runs, or one plus six consecutive consonants.
_LOWER_CASE_KEY = (
    r"(?=[a-z]*+[0-9][a-z0-9]*+$)(?:(?:[a-z]*+[0-9]++){3}|.*[b-df-hj-np-tv-xz]{6})"
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[0-9_/+-]+$",  # numbers and dates
    r"^[A-Z_/-]+$",  # uppercase words and constants
    rf"^(?!{_LOWER_CASE_KEY})"
    r"(?:[A-Z]?[a-z]{2,}+|[0-9]++|(?<![^_/+-])[A-Za-z](?![^_/+-])|[_/+-])++$",  # words, identifiers and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # subresource integrity hashes
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",  # documentation placeholders and alphabets
)

REDACTION_MASK = "[REDACTED]"


def find_secrets(docs: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """Add or overwrite the `secrets` column. See `find_secret_spans` for its contents and the options.

    A null or empty text has no spans. Rows are scanned independently, so duplicate rows get the same spans.
    """
    return docs.withColumn(
        "secrets", find_secret_spans(sanitize_text(text_column), **options)
    )


def redact_secrets(
    docs: DataFrame, text_column: str = "text", mask: str = REDACTION_MASK, **options
) -> DataFrame:
    """Replace each secret with `mask`, merging overlapping spans. Nulls and texts without secrets are unchanged."""

    def redact(text: Column) -> Column:
        spans_expr = find_secret_spans(text, **options)
        return _let(
            spans_expr,
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)),
        )

    return docs.withColumn(
        text_column, F.coalesce(_let(sanitize_text(text_column), redact), text_column)
    )


def find_secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return an array of `(kind, start, value_start, end)`, sorted by start, then in `patterns` and `classes` order.

    A span covers the full match, and the secret itself begins at `value_start`. Offsets are zero-based code points, and
    `end` is exclusive. The leftmost non-overlapping matches of each pattern are always reported. A high-entropy run is
    skipped if it contains a match for an `allow_list` pattern or is covered by an earlier span.
    """
    kinds = F.array(*(F.lit(detector.kind) for detector in (*patterns, *classes)))

    def to_ranked_spans(matches: Column, rank: int) -> Column:
        def to_span(match: Column) -> Column:
            value_start = match.end - F.length(match.value)
            return _named_struct(
                start=match.start,
                rank=F.lit(rank),
                value_start=value_start,
                end=match.end,
            )

        return F.transform(matches, to_span)

    def to_output_span(span: Column) -> Column:
        return _named_struct(
            kind=kinds[span.rank],
            start=span.start,
            value_start=span.value_start,
            end=span.end,
        )

    def find_all_spans(full_text: Column) -> Column:
        def run_detectors(entropy_input: Column) -> Column:
            match_arrays = [
                _find_pattern_matches(full_text, pattern) for pattern in patterns
            ]
            match_arrays += [
                _find_high_entropy_runs(entropy_input, char_class, allow_list)
                for char_class in classes
            ]
            return F.sort_array(
                F.concat(
                    *(
                        to_ranked_spans(matches, rank)
                        for rank, matches in enumerate(match_arrays)
                    )
                )
            )

        return _let(
            F.when(_has_long_run(full_text, classes), full_text).otherwise(""),
            run_detectors,
        )

    spans = _let(_let(text, find_all_spans), _with_max_previous_end)
    reported_spans = F.filter(
        spans, lambda span: (span.rank < len(patterns)) | (span.end > span.reach)
    )
    return F.transform(reported_spans, to_output_span)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy, in bits per character. `candidate` must be at least one window long.

    A window's entropy is log2(window) - weight / window, where `weight` sums n log2(n) over its character counts.
    """
    window = char_class.window

    def compute_increment(n: Column) -> Column:
        """Return the increase in weight when a count goes from n - 1 to n."""
        return F.when(n > 1, n * F.log2(n) - (n - 1) * F.log2(n - 1)).otherwise(0.0)

    def compute_min_weight(codes: Column) -> Column:
        def slide_window(state: Column, step: Column) -> Column:
            delta = compute_increment(
                state.counts[step.enters] + 1
            ) - compute_increment(F.get(state.counts, step.leaves))
            weight = state.weight + F.when(step.enters != step.leaves, delta).otherwise(
                0.0
            )
            counts = F.transform(
                state.counts,
                lambda n, code: n
                + (code == step.enters).cast("int")
                - (code == step.leaves).cast("int"),
            )
            return _named_struct(
                counts=counts,
                weight=weight,
                least=F.least(state.least, F.when(step.is_full, weight)),
            )

        def build_step(code: Column, i: Column) -> Column:
            return _named_struct(
                enters=code,
                leaves=F.nvl(F.get(codes, i - window), F.lit(-1)),
                is_full=i >= window - 1,
            )

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial_state = _named_struct(
            counts=zero_counts, weight=F.lit(0.0), least=F.lit(math.inf)
        )
        return F.aggregate(
            F.transform(codes, build_step), initial_state, slide_window
        ).least

    codes = F.transform(
        F.split(candidate, ""),
        lambda character: F.instr(F.lit(char_class.alphabet), character) - 1,
    )
    return math.log2(window) - _let(codes, compute_min_weight) / window


def _has_long_run(text: Column, classes: Sequence[CharacterClass]) -> Column:
    """Return false only if no class has a candidate. With this prefilter, most texts need one scan, not one per class."""
    if not classes:
        return F.lit(False)
    alphabet = re.escape(
        "".join(
            sorted(
                {
                    character
                    for char_class in classes
                    for character in char_class.alphabet
                }
            )
        )
    )
    return text.rlike(
        f"(?<![{alphabet}])[{alphabet}]{{{min(char_class.window for char_class in classes)}}}"
    )


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    alphabet = f"[{re.escape(char_class.alphabet)}]"
    candidates = _find_pattern_matches(
        text,
        SecretPattern(
            char_class.kind, f"(?<!{alphabet}){alphabet}{{{char_class.window},}}"
        ),
    )
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    return F.filter(
        candidates,
        lambda run: ~run.value.rlike(allow_regex)
        & (max_window_entropy(run.value, char_class) >= char_class.min_bits),
    )


def _find_pattern_matches(text: Column, secret_pattern: SecretPattern) -> Column:
    """Return each match's `start`, `end` and secret `value`. Offsets are cumulative sums of gap and match lengths."""
    pattern = F.lit(secret_pattern.pattern)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        values = (
            F.regexp_extract_all(text, pattern, secret_pattern.group)
            if secret_pattern.group
            else matches
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: _named_struct(start=end - F.length(match), end=end),
        )
        spans_with_values = F.zip_with(
            spans, values, lambda span, value: span.withField("value", value)
        )
        valid_spans = F.filter(
            spans_with_values,
            lambda match: F.length(match.value) >= secret_pattern.min_length,
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return _let(F.regexp_extract_all(text, pattern, 0), locate_matches)


def _with_max_previous_end(spans: Column) -> Column:
    """Add a `reach` field to each of the sorted spans: the maximum end of all preceding spans, or 0 for the first."""
    previous_ends = F.transform(
        spans, lambda _, i: F.nvl(F.get(spans, i - 1).end, F.lit(0))
    )
    return F.zip_with(
        spans,
        _prefix_scan(previous_ends, F.greatest),
        lambda span, max_end: span.withField("reach", max_end),
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    # Slicing UTF-8 by code point requires a scan from the start; fixed-width UTF-32 allows random access.
    def join_gaps(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            byte_order_mark = F.lit(codecs.BOM_UTF32_BE)
            return F.decode(
                F.concat(
                    byte_order_mark,
                    F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        value_spans = F.sort_array(
            F.transform(
                spans, lambda span: _named_struct(start=span.value_start, end=span.end)
            )
        )
        leading_spans = F.filter(
            _let(value_spans, _with_max_previous_end),
            lambda span: span.start >= span.reach,
        )
        gaps = F.transform(
            leading_spans, lambda span: decode_slice(span.reach, span.start)
        )
        return F.array_join(
            F.concat(
                gaps, F.array(decode_slice(F.array_max(spans.end), F.length(text)))
            ),
            mask,
        )

    return _let(F.encode(text, "UTF-32"), join_gaps)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative values by recursive doubling; repeated appends would be O(n^2)."""

    def apply_doubling_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            totals,
            lambda total, i: combine(total, F.nvl(F.get(totals, i - stride), F.lit(0))),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            apply_doubling_step,
        )

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
