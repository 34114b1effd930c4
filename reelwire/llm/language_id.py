"""Language identification with error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Every language has a codeword of +1 and -1. Each bit splits the languages into two classes, which a naive Bayes
classifier over hashed byte n-grams separates. A text is assigned the language whose codeword is nearest to the
classifiers' margins, so a few bit errors are tolerated. The distance is a per-bit loss, weighted by that bit's accuracy
for that language (Escalera, Pujol and Radeva, VISAPP 2008).

Training scans all labelled texts twice, once for the n-gram counts and once for the weights. Tasks emit only partial
sums, whose number is bounded by the languages and hash buckets. Prediction requires no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwire.llm.blocks import (
    segment_count,
    iter_text_blocks,
    lengths_to_offsets,
    segment_sum,
    sanitize_text,
    unique_column_name,
    with_block_columns,
)
from reelwire.llm.model_files import load_arrays, save_arrays
from reelwire.llm.tokens import concat_text_bytes, sliding_integers, translate_bytes

UNDETERMINED = "und"
HASH_BITS = 17
MIN_SCORE_MARGIN = 0.1
# A text is mixed-language if its loss gap is below this fraction of a typical text's: a mix more even than about 65:35.
MIN_GAP = 0.3
# Every task holds the model in memory, so its size is checked before any counts are collected.
MAX_MODEL_BYTES = 512 << 20

_NGRAM_ORDERS = (2, 3, 4)
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
# Weight of the mean over all languages when smoothing each language's n-gram distribution.
_SMOOTHING = 0.02
_CODEBOOK_TRIALS = 50


@dataclass(frozen=True)
class BitClassifiers:
    """One linear classifier per bit, scaled so that typical texts of its two classes have margins near +1 and -1."""

    weights: np.ndarray
    hash_bits: int

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of margins for each text, and the number of n-gram positions they are averaged over."""
        buckets, offsets = _hash_ngrams(texts, self.hash_bits)
        sums = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            sums[:, bit] = segment_sum(
                weights.take(buckets).sum(axis=0), offsets, np.float32
            )
        return sums / (len(_NGRAM_ORDERS) * np.diff(offsets)[:, None]), np.diff(offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    Each of the sorted `languages` has a row in `code` (its codeword), `trust` (bit reliability weights that sum to 1)
    and `typical` (the margins of a typical text).
    """

    languages: list[str]
    code: np.ndarray
    trust: np.ndarray
    classifiers: BitClassifiers
    typical: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {"code": self.code, "trust": self.trust, "typical": self.typical}
        save_arrays(
            spark, path, languages=self.languages, **arrays, **vars(self.classifiers)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        arrays = load_arrays(spark, path)
        classifiers = BitClassifiers(arrays["weights"], int(arrays["hash_bits"]))
        # Fall back to the codewords if the file has no typical margins.
        typical_margins = arrays.get("typical", arrays["code"])
        return cls(
            arrays["languages"].tolist(),
            arrays["code"],
            arrays["trust"],
            classifiers,
            typical_margins,
        )

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the loss of each row of margins against each codeword. Clipping bounds the effect of outlier bits."""
        margins = margins.clip(-2, 2)
        positive_loss = np.logaddexp(0, -2 * margins)
        negative_loss = np.logaddexp(0, 2 * margins)
        return (
            positive_loss @ (self.trust * (self.code > 0)).T
            + negative_loss @ (self.trust * (self.code < 0)).T
        )

    def relative_gaps(self, losses: np.ndarray) -> np.ndarray:
        """Return the gap between each row's two lowest losses, relative to a typical text of the predicted language.

        The ratio is about 1 for a monolingual text, however similar the runner-up language is, and 0 for an even mix.
        """
        if len(self.languages) < 2:
            return np.ones(len(losses))
        best, second_best = losses.argsort(axis=1, kind="stable")[:, :2].T
        rows = np.arange(len(losses))
        typical_losses = self.losses(self.typical)
        gaps = losses[rows, second_best] - losses[rows, best]
        typical_gaps = typical_losses[best, second_best] - typical_losses[best, best]
        return np.divide(
            gaps, typical_gaps, out=np.ones(len(losses)), where=typical_gaps > 0
        )

    def predict(
        self, texts: pa.Array, min_score_margin: float, min_gap: float = MIN_GAP
    ) -> dict:
        """Compute the `identify_language` columns for a block. Loss differences weigh more for longer texts."""
        # Pad with two zero columns, for `und` and for the runner-up of a single-language model.
        probabilities = np.zeros((len(texts), len(self.languages) + 2))
        is_classifiable = _has_letter(texts) & bool(self.languages)
        gaps = np.ones(len(texts))
        if self.languages:
            margins, n_positions = self.classifiers.margins(texts)
            losses = self.losses(margins)
            gaps = self.relative_gaps(losses)
            odds = np.exp(
                (losses.min(axis=1, keepdims=True) - losses)
                * np.sqrt(n_positions)[:, None]
            )
            probabilities[:, :-2] = (
                odds / odds.sum(axis=1, keepdims=True) * is_classifiable[:, None]
            )
        second_prob, top_prob = np.sort(probabilities, axis=1)[:, -2:].T
        label_indices = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        # In long texts even a tiny loss difference saturates the probability, so mixes are detected by the gap alone.
        is_mixed = gaps < min_gap
        scores = np.where(is_mixed, np.minimum(top_prob, (1 + gaps) / 2), top_prob)
        return {
            "lang_pred": labels,
            "score": scores,
            "ambiguous": is_classifiable
            & (is_mixed | (top_prob - second_prob < min_score_margin)),
        }


def fit_language_model(
    docs: DataFrame,
    hash_bits: int = HASH_BITS,
    label_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Train on every row that has a label and at least one letter. Duplicate rows are counted each time they occur."""
    labelled_df = docs.select(
        sanitize_text(text_column).alias("text"),
        F.col(label_column).cast("string").alias("lang"),
    )
    labelled_df = labelled_df.filter(F.isnotnull("lang"))
    languages, counts = _count_ngrams(labelled_df, hash_bits)
    codebook = build_codebook(len(languages))
    classifiers = BitClassifiers(_fit_bit_weights(counts, codebook), hash_bits)
    typical_margins = counts @ classifiers.weights.T / counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        codebook,
        _estimate_bit_reliability(labelled_df, languages, codebook, classifiers),
        classifiers,
        typical_margins,
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score_margin: float = MIN_SCORE_MARGIN,
    text_column: str = "text",
    min_gap: float = MIN_GAP,
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and `ambiguous` (true if the runner-up is within `min_score_margin`).

    A mixed-language text is also ambiguous, regardless of length: its relative loss gap is below `min_gap`, and its
    score is capped at the predicted language's estimated share of the top two languages.

    Only the text column is used. A text that is null or has no letters gets `und` with score 0 and is not ambiguous;
    the same applies to every text if the model was trained without labels. Ties go to the language that sorts first.
    Duplicate rows get the same result. Existing columns with the same names as the output columns are overwritten.
    """
    schema = "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN"
    return with_block_columns(
        docs,
        lambda texts: model.predict(texts, min_score_margin, min_gap),
        schema,
        sanitize_text(text_column),
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score_margin: float = MIN_SCORE_MARGIN,
    text_column: str = "text",
    min_gap: float = MIN_GAP,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose text contains a letter and is not ambiguous."""
    flag_column = unique_column_name(docs, "identified")

    def flag_identified(texts: pa.Array) -> dict:
        return {
            flag_column: _has_letter(texts)
            & ~model.predict(texts, min_score_margin, min_gap)["ambiguous"]
        }

    return (
        with_block_columns(
            docs, flag_identified, f"{flag_column} BOOLEAN", sanitize_text(text_column)
        )
        .filter(flag_column)
        .drop(flag_column)
    )


def build_codebook(n_languages: int) -> np.ndarray:
    """Build a codebook with one row of +1 and -1 per language.

    The columns are 10 log2(n) distinct splits, or all possible splits if there are fewer. Of several random codebooks,
    the one with the largest minimum Hamming distance between rows is returned.
    """
    if n_languages < 2:
        return np.zeros((n_languages, 0))
    n_bits = min(2 ** (n_languages - 1) - 1, math.ceil(10 * math.log2(n_languages)))
    rng = np.random.default_rng(0)

    def sample_codebook() -> np.ndarray:
        splits = set()
        while len(splits) < n_bits:
            split = (1.0, *rng.choice([-1.0, 1.0], n_languages - 1))
            if min(split) < 0:
                splits.add(split)
        return np.array(sorted(splits)).T

    pairs = np.triu_indices(n_languages, 1)
    return min(
        (sample_codebook() for _ in range(_CODEBOOK_TRIALS)),
        key=lambda codebook: (codebook @ codebook.T)[pairs].max(),
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts.to_pylist()], bool)


def _hash_ngrams(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets (one row per n-gram order, one column per position) and each text's column offset.

    Texts are lower-cased and padded with spaces, and each run of non-letter ASCII characters becomes a single space.
    """
    data, offsets = concat_text_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    letters = translate_bytes(data, _LETTERS_ONLY)
    is_extra_space = np.append(
        False, (letters[1:] == _SPACE) & (letters[:-1] == _SPACE)
    )
    is_extra_space[offsets[:-1]] = False
    offsets = offsets - lengths_to_offsets(segment_count(is_extra_space, offsets))
    byte_windows = sliding_integers(letters[~is_extra_space].tobytes(), 4).copy()
    for n_remaining in (1, 2, 3):
        byte_windows[(offsets[1:] - n_remaining)[np.diff(offsets) >= n_remaining]] &= (
            1 << 8 * n_remaining
        ) - 1
    buckets = np.empty((len(_NGRAM_ORDERS), len(byte_windows)), np.intp)
    for row, order in enumerate(_NGRAM_ORDERS):
        buckets[row] = (
            byte_windows & (1 << 8 * order) - 1
        ) * 0x9E3779B1 >> 32 - hash_bits
    return buckets, offsets


def _iter_language_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield `(language, texts)` blocks with a single label each, skipping texts that have no letters."""
    for batch in batches:
        for language in batch["lang"].unique():
            for (texts,) in iter_text_blocks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                if len(texts := texts.filter(_has_letter(texts))):
                    yield language.as_py(), texts


def _count_ngrams(
    labelled_df: DataFrame, hash_bits: int
) -> tuple[list[str], np.ndarray]:
    n_buckets = 1 << hash_bits

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for language, texts in _iter_language_blocks(batches):
            totals[language] += np.bincount(
                _hash_ngrams(texts, hash_bits)[0].ravel(), minlength=n_buckets
            )
        for language, counts in totals.items():
            used_buckets = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(used_buckets)),
                    "bucket": used_buckets,
                    "n": counts[used_buckets],
                }
            )

    n_labels = labelled_df.select("lang").distinct().count()
    if 8 * n_labels * n_buckets > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {n_labels} languages is too large with {hash_bits} hash bits; use fewer bits."
        )
    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "lang STRING, bucket BIGINT, n BIGINT"
    )
    sums = (
        partial_counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(sums["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), n_buckets))
    rows = pc.index_in(sums["lang"], pa.array(languages, pa.string()))
    counts[rows.to_numpy(), sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return languages, counts


def _fit_bit_weights(counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Fit log-likelihood ratios for each bit, with the boundary midway between its two classes' closest languages."""
    weights = np.zeros((codebook.shape[1], counts.shape[1]), np.float32)
    profiles = counts / counts.sum(axis=1, keepdims=True)
    is_observed = counts.any(axis=0)
    for bit, is_positive in enumerate(codebook.T > 0):
        smoothing = _SMOOTHING * (profiles.mean(axis=0) + 1 / counts.shape[1])
        log_ratios = np.log(
            (profiles[is_positive].mean(axis=0) + smoothing)
            / (profiles[~is_positive].mean(axis=0) + smoothing)
        )
        mean_scores = profiles @ log_ratios
        boundary = (
            mean_scores[is_positive].min() + mean_scores[~is_positive].max()
        ) / 2
        half_gap = (
            mean_scores[is_positive].mean() - mean_scores[~is_positive].mean()
        ) / 2
        weights[bit] = is_observed * (log_ratios - boundary) / max(half_gap, 1e-6)
    return weights


def _estimate_bit_reliability(
    labelled_df: DataFrame,
    languages: list[str],
    codebook: np.ndarray,
    classifiers: BitClassifiers,
) -> np.ndarray:
    """Count each bit's correct predictions on the training texts, normalized to sum to 1 for each language."""
    if not codebook.size:
        return codebook

    def count_correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_correct = np.zeros(codebook.shape, np.int64)
        for language, texts in _iter_language_blocks(batches):
            row = languages.index(language)
            n_correct[row] += (classifiers.margins(texts)[0] * codebook[row] > 0).sum(
                axis=0
            )
        yield pa.record_batch(
            {"cell": np.arange(codebook.size), "n": n_correct.ravel()}
        )

    sums_df = (
        labelled_df.mapInArrow(count_correct, "cell BIGINT, n BIGINT")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    n_correct = (
        sums_df.toArrow().sort_by("cell")["n"].to_numpy().reshape(codebook.shape) + 0.5
    )
    return n_correct / n_correct.sum(axis=1, keepdims=True)
