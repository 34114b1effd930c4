"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al., ACL 2020), and lossless decoding.

The encoder keeps a priority queue of candidate merges, ordered by best score and then by leftmost position. A popped
candidate is dropped if a hash of the document key, its position and the merged piece falls below the dropout rate. The
same word is therefore segmented differently across positions and seeds, while task retries remain deterministic.
With a dropout rate of 0 the token ids match the SentencePiece library.

No merge can span two characters that are never adjacent in a vocabulary piece. Texts are split at these boundaries into
short runs, each with its own queue, and merging is vectorised across a block's runs in NumPy. No shuffle is required.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelwire.llm.blocks import (
    BLOCK_BYTES,
    to_list_array,
    lengths_to_offsets,
    sanitize_text,
    with_block_columns,
)
from reelwire.llm.tokens import concat_text_bytes, mix64

MODEL_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1

_SPACE_MARK = "▁"
# Each vectorised merge step scans entire runs, so longer runs use a per-run heap. Both paths produce the same merges.
_LONGEST_JOINT_RUN = 64
_TOMBSTONE = -1
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
# Matching our encoding of this text shows that a model skips normalisation, adds a leading space and has byte fallback.
_PROBE_TEXT = "  The ﬁrst  ①\ttokenizations\n\U000f0000 "


class Vocabulary:
    """Piece and merge lookup tables for a BPE model with byte fallback and no input normalisation.

    `path` is the model file and defaults to `MODEL_FILE` in the TOKENIZER_DIR directory. It is read only on the
    driver. Other model types raise `ValueError` because they cannot decode losslessly.
    """

    def __init__(self, path: str | None = None):
        model = SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        )
        self.none = len(model)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_pieces = (
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        )
        ids = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in normal_pieces
        }
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )

        piece_bytes = {piece: text.encode() for text, piece in ids.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(len(model))],
            pa.large_binary(),
        )

        code_point_to_id = {
            ord(text): piece for text, piece in ids.items() if len(text) == 1
        }
        self.character_ids = np.full(max(code_point_to_id) + 2, self.none, np.int32)
        self.character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        merges = {(a, b): self.none for text in ids for a, b in pairwise(text)}
        merges |= {
            (text[:split], text[split:]): piece
            for text, piece in ids.items()
            for split in range(1, len(text))
        }
        merges = {
            self._pair(ids[a], ids[b]): piece
            for (a, b), piece in merges.items()
            if a in ids and b in ids
        }
        self._merges = merges
        self._pairs = pd.Index(list(merges))
        self.merged = np.array([*merges.values(), self.none])

        costs = [-model.get_score(piece) for piece in range(len(model))]
        self.priorities = (
            np.unique([*costs, np.inf], return_inverse=True)[1] << _POSITION_BITS
        )

        if self.encode(
            pa.array([_PROBE_TEXT]), np.zeros(1, np.int64), 0.0
        ).to_pylist() != [model.encode(_PROBE_TEXT)]:
            raise ValueError(
                "Only BPE models with byte fallback and without normalisation can be used."
            )

    def _pair(self, left, right):
        return left * (self.none + 1) + right

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index into `merged`, or -1 for characters that are never adjacent in a piece."""
        return self._pairs.get_indexer(self._pair(left, right))

    def merge_one(self, left: int, right: int) -> int:
        return self._merges.get(self._pair(left, right), self.none)

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode a block of texts into token ids, using one 64-bit dropout key per text."""
        # The model expects a leading space on each text.
        prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
        if len(prefixed_texts) > 1:
            return _Segmentation(self, prefixed_texts, keys, dropout).ids()
        chunks = (
            _Segmentation(self, [chunk], keys + start, dropout)
            for start, chunk in self._parts(prefixed_texts[0])
        )
        ids = pa.concat_arrays([chunk.ids().flatten() for chunk in chunks])
        return to_list_array(ids, np.array([0, len(ids)]))

    def _parts(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield `(offset, chunk)` pairs of roughly one block each, splitting only where no merge can cross."""
        start = 0
        while (end := start + BLOCK_BYTES) < len(text):
            while end < len(text) and self._can_touch(text[end - 1 : end + 1]):
                end += 1
            yield start, text[start:end]
            start = end
        yield start, text[start:]

    def _can_touch(self, char_pair: str) -> bool:
        return (
            self._pair(
                *self.character_ids.take(
                    list(map(ord, char_pair)), mode="clip"
                ).tolist()
            )
            in self._merges
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode a block of token id lists into texts."""
        data, offsets = concat_text_bytes(
            self.spellings.take(ids.flatten()).fill_null(b"")
        )
        bounds = offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        texts = [
            data[start:end].removeprefix(b" ").decode(errors="replace")
            for start, end in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = DROPOUT,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `token_ids`, `n_tokens` and a `lossless` flag indicating whether the ids decode back to the text.

    Use a different `seed` for each training epoch. Null or empty texts produce no tokens. A null document id is a valid
    key, and duplicate rows get the same token ids. U+2581, which SentencePiece treats as a space, is encoded with byte
    fallback so that it round-trips. Existing columns with the same names as the output columns are overwritten.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout rate must be between 0 and 1.")

    def encode_block(texts: pa.Array, keys: pa.Array) -> dict:
        ids = vocabulary.encode(texts, keys.to_numpy(), dropout)
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths(),
            "lossless": pc.equal(vocabulary.decode(ids), texts),
        }

    schema = "token_ids ARRAY<INT>, n_tokens BIGINT, lossless BOOLEAN"
    return with_block_columns(
        docs,
        encode_block,
        schema,
        sanitize_text(text_column),
        F.xxhash64(F.lit(seed), id_column),
    )


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `text` column, overwriting any existing column of that name.

    Null lists, null ids and control ids decode to empty strings. Invalid UTF-8 is replaced with U+FFFD. An
    out-of-vocabulary id raises an error, since it means the ids were produced by a different model.
    """
    return rows.withColumn(
        "text", F.arrow_udf(lambda ids: vocabulary.decode(ids), "string")(ids_column)
    )


class _Segmentation:
    """A block of texts stored as a linked list of pieces, each indexed by the position of its first character."""

    def __init__(
        self, vocabulary: Vocabulary, texts: list[str], keys: np.ndarray, dropout: float
    ):
        self.vocabulary = vocabulary
        self.threshold = int(dropout * 2**53)
        # Terminate each text with a sentinel that never merges.
        lengths = np.array([len(text) + 1 for text in texts])
        self.offsets = lengths_to_offsets(lengths)
        self.points = np.frombuffer(
            "\0".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        self.pieces = vocabulary.character_ids.take(self.points, mode="clip").astype(
            np.int64
        )
        self.pieces[self.offsets[1:] - 1] = vocabulary.none
        positions = np.arange(len(self.points))
        self.keys = (np.repeat(keys - self.offsets[:-1], lengths) + positions).view(
            np.uint64
        )
        self.before = positions - 1
        self.after = positions + 1

        pair_indices = np.append(
            vocabulary.find_pairs(self.pieces[:-1], self.pieces[1:]), -1
        )
        self.candidates = vocabulary.merged[pair_indices]
        self.agenda = vocabulary.priorities[self.candidates] | positions
        run_ends = np.flatnonzero(pair_indices < 0)
        runs = np.column_stack([np.append(0, run_ends[:-1] + 1), run_ends])
        n_pairs = runs[:, 1] - runs[:, 0]
        self._merge_jointly(
            runs.compress((n_pairs > 0) & (n_pairs < _LONGEST_JOINT_RUN), axis=0)
        )
        for first, last in runs[n_pairs >= _LONGEST_JOINT_RUN].tolist():
            self._merge_with_heap(slice(first, last + 1))

    def _is_taken(self, key, piece):
        return mix64(key + (piece << _POSITION_BITS)) >> 11 >= self.threshold

    def _merge_jointly(self, runs: np.ndarray) -> None:
        """Merge all `(first, last)` runs in vectorised steps, popping one candidate per run until none remain."""
        no_candidate = self.vocabulary.priorities[-1]
        while len(runs):
            best_entries = np.minimum.reduceat(self.agenda, runs.ravel())[::2]
            active_runs = np.flatnonzero(best_entries < no_candidate)
            runs = runs.take(active_runs, axis=0)
            left = best_entries[active_runs] & _POSITION_MASK
            self.agenda[left] = no_candidate
            left = left[
                self._is_taken(self.keys[left], self.candidates[left].view(np.uint64))
            ]

            merged = self.candidates[left]
            right = self.after[left]
            prev_positions = self.before[left]
            next_positions = self.after[right]
            self.pieces[left], self.pieces[right], self.agenda[right] = (
                merged,
                _TOMBSTONE,
                no_candidate,
            )
            self.after[left], self.before[next_positions] = next_positions, left
            self._propose(left, merged, self.pieces[next_positions])
            self._propose(prev_positions, self.pieces[prev_positions], merged)

    def _propose(
        self, positions: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> None:
        merged = self.vocabulary.merged[self.vocabulary.find_pairs(left, right)]
        self.candidates[positions] = merged
        self.agenda[positions] = self.vocabulary.priorities[merged] | positions

    def _merge_with_heap(self, run: slice) -> None:
        vocabulary = self.vocabulary
        keys = self.keys[run].tolist()
        pieces = [*self.pieces[run].tolist(), vocabulary.none]
        prev_positions = list(range(-1, len(keys)))
        next_positions = list(range(1, len(pieces)))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            merged = vocabulary.merge_one(pieces[left], pieces[right])
            if merged != vocabulary.none:
                heapq.heappush(
                    heap,
                    (
                        int(vocabulary.priorities[merged]),
                        left,
                        merged,
                        pieces[left],
                        pieces[right],
                    ),
                )

        for position in range(len(keys)):
            push_candidate(position, position + 1)
        while heap:
            _, left, merged, *expected_pair = heapq.heappop(heap)
            right = next_positions[left]
            if [pieces[left], pieces[right]] == expected_pair and self._is_taken(
                keys[left], merged
            ):
                pieces[left], pieces[right] = merged, _TOMBSTONE
                next_positions[left], prev_positions[next_positions[right]] = (
                    next_positions[right],
                    left,
                )
                push_candidate(prev_positions[left], left)
                push_candidate(left, next_positions[left])
        self.pieces[run] = pieces[:-1]

    def ids(self) -> pa.Array:
        """Return the token ids of each text, using byte fallback for out-of-vocabulary characters."""
        is_token = self.pieces != _TOMBSTONE
        is_token[self.offsets[1:] - 1] = False
        positions = np.flatnonzero(is_token)
        pieces = self.pieces[positions]
        oov_indices = np.flatnonzero(pieces == self.vocabulary.none)
        code_points = self.points[positions[oov_indices]]
        n_ids = np.ones(len(pieces), np.int64)
        n_ids[oov_indices] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(pieces.astype(np.int32), n_ids)
        fallback_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.vocabulary.none] = self.vocabulary.byte_ids[fallback_bytes]
        return to_list_array(
            ids, lengths_to_offsets(n_ids)[np.searchsorted(positions, self.offsets)]
        )
