"""Licence detection with a positional index of rare words.

For each template, the index stores the positions of the `slack + 2` words with the highest inverse document frequency
in the corpus, where `slack` is the number of words a match may omit. Each occurrence of an indexed word votes for a
template start position. Where two votes agree, the key phrases are checked and the template is aligned with the text.
A text that shares only common words with the licences therefore costs one lookup per word.

The index size depends on the templates, not the corpus. It is shipped with each task, so a scan requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.llm.blocks import (
    iter_text_blocks,
    lengths_to_offsets,
    concat_ranges,
    sanitize_text,
    with_block_columns,
)
from reelwire.llm.licence_texts import TEMPLATES, LicenceTemplate
from reelwire.llm.tokens import Tokens


class _IndexEntry(NamedTuple):
    """A template encoded as one character per word. A match may omit up to `slack` words and be offset by as many."""

    label: str
    words: str
    key_phrases: list[str]
    slack: int


@dataclass(frozen=True)
class LicenceIndex:
    """An inverted index. The postings for word id `w` are the `(entry, position)` columns starting at `offsets[w]`."""

    vocabulary: pa.Array
    entries: list[_IndexEntry]
    offsets: np.ndarray
    postings: np.ndarray


def build_index(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    text_column: str = "text",
) -> LicenceIndex:
    """Index the templates by their words with the lowest document frequency in `docs`. The index works on any corpus."""
    texts = [
        text
        for template in templates
        for text in (template.text, *template.key_phrases)
    ]
    vocabulary = Tokens(pa.array(texts, pa.string())).spellings().unique()
    doc_frequencies = _count_document_frequencies(
        docs.select(sanitize_text(text_column).alias("text")), vocabulary
    )

    entries, postings = [], []
    for entry_id, template in enumerate(templates):
        parts = (template.text, *template.key_phrases)
        word_ids, *phrases = (
            _lookup_word_ids(Tokens(pa.array([text])), vocabulary) for text in parts
        )
        if not phrases or not all(map(len, [word_ids, *phrases])):
            raise ValueError(
                f"The template for {template.label} needs a text and key phrases with words in them."
            )
        slack = int(round((1 - template.min_coverage) * len(word_ids), 6))
        entries.append(
            _IndexEntry(
                template.label,
                _word_ids_to_string(word_ids),
                list(map(_word_ids_to_string, phrases)),
                slack,
            )
        )
        rarest_positions = np.argsort(doc_frequencies[word_ids], kind="stable")[
            : slack + 2
        ]
        postings += [
            (word_ids[position], entry_id, position) for position in rarest_positions
        ]
    word_ids, *columns = np.array(sorted(postings), np.int64).reshape(-1, 3).T
    offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(vocabulary) + 1))
    return LicenceIndex(vocabulary, entries, offsets, np.array(columns))


def scan_licences(
    docs: DataFrame, index: LicenceIndex, text_column: str = "text"
) -> DataFrame:
    """Add `n_words` and `licences`, a sorted array of `(word, label, coverage)` matches.

    Texts are lower-cased (ASCII only) and punctuation is ignored. `word` is the zero-based position of the match's
    first key phrase, and `coverage` is the fraction of the template's words that matched. Matches with the same word
    and label are deduplicated, keeping the highest coverage. A null or empty text has no words and no matches.
    Duplicate rows get the same result. Existing columns with the same names as the output columns are overwritten.
    """

    def scan_block(texts: pa.Array) -> dict:
        tokens = Tokens(texts)
        matches = [{} for _ in texts]
        for row, position, label, coverage in _iter_licence_matches(tokens, index):
            matches[row][position, label] = max(
                coverage, matches[row].get((position, label), 0.0)
            )
        return {
            "n_words": tokens.counts,
            "licences": [
                [(*key, coverages[key]) for key in sorted(coverages)]
                for coverages in matches
            ],
        }

    schema = "n_words BIGINT, licences ARRAY<STRUCT<word: BIGINT, label: STRING, coverage: DOUBLE>>"
    return with_block_columns(docs, scan_block, schema, sanitize_text(text_column))


def _lookup_word_ids(tokens: Tokens, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or `len(vocabulary)` for out-of-vocabulary words."""
    return (
        pc.index_in(tokens.spellings(), vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
    )


def _word_ids_to_string(numbers: np.ndarray) -> str:
    return numbers.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _count_document_frequencies(
    texts_df: DataFrame, vocabulary: pa.Array
) -> np.ndarray:
    vocab_size = len(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for (block,) in iter_text_blocks(batch["text"]):
                tokens = Tokens(block)
                word_ids = _lookup_word_ids(tokens, vocabulary)
                n_docs += np.bincount(
                    np.unique(
                        (tokens.owners() * vocab_size + word_ids)[word_ids < vocab_size]
                    )
                    % vocab_size,
                    minlength=vocab_size,
                )
        yield pa.record_batch({"word": np.arange(vocab_size), "n": n_docs})

    sums = (
        texts_df.mapInArrow(count_partition, "word BIGINT, n BIGINT")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(sums["word"].to_numpy(), sums["n"].to_numpy(), vocab_size)


def _iter_licence_matches(
    tokens: Tokens, index: LicenceIndex
) -> Iterator[tuple[int, int, str, float]]:
    word_ids = _lookup_word_ids(tokens, index.vocabulary)
    encoded_words = _word_ids_to_string(word_ids)
    bounds = tokens.bounds.tolist()
    for row, entry_id, start in _find_candidate_starts(tokens, word_ids, index):
        entry = index.entries[entry_id]
        window_start = max(start - entry.slack, bounds[row])
        window = encoded_words[
            window_start : min(start + len(entry.words) + entry.slack, bounds[row + 1])
        ]
        if all(phrase in window for phrase in entry.key_phrases):
            n_matched = _lcs_length(entry.words, window)
            if n_matched >= len(entry.words) - entry.slack:
                position = (
                    window_start + window.index(entry.key_phrases[0]) - bounds[row]
                )
                yield row, position, entry.label, n_matched / len(entry.words)


def _find_candidate_starts(
    tokens: Tokens, numbers: np.ndarray, index: LicenceIndex
) -> list[list[int]]:
    """Return each `(row, entry_id, start)` candidate where two rare-word votes agree to within the entry's slack."""
    n_postings = np.diff(index.offsets)[numbers]
    rare_positions = np.flatnonzero(n_postings > 0)
    entry_ids, template_positions = index.postings[
        :,
        concat_ranges(
            index.offsets[numbers[rare_positions]], n_postings[rare_positions]
        ),
    ]
    token_positions = np.repeat(rare_positions, n_postings[rare_positions])
    votes = np.stack(
        [
            np.searchsorted(tokens.bounds, token_positions, "right") - 1,
            entry_ids,
            token_positions - template_positions,
        ]
    )
    rows, entry_ids, starts = votes = votes[:, np.lexsort(votes[::-1])]

    slack = np.array([entry.slack for entry in index.entries], np.int64)[entry_ids]
    allows_single_vote = np.array(
        [len(entry.words) - entry.slack < 2 for entry in index.entries], bool
    )[entry_ids]
    has_second_vote = (
        (rows[1:] == rows[:-1])
        & (entry_ids[1:] == entry_ids[:-1])
        & (np.diff(starts) <= slack[1:])
    )
    return np.unique(
        votes.T[allows_single_vote | np.append(has_second_vote, False)], axis=0
    ).tolist()


def _lcs_length(left: str, right: str) -> int:
    """Return the longest common subsequence length, using a bit vector over `left` (Crochemore et al. 2001)."""
    position_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        position_masks[character] = position_masks.get(character, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for character in right:
        matched = unmatched & position_masks.get(character, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(left) - unmatched.bit_count()
