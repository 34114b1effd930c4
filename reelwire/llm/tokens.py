"""Vectorized tokenization and hashing of text batches on their UTF-8 bytes, without a Python object per token."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelwire.llm.blocks import lengths_to_offsets, concat_ranges

_UINT64_MASK = (1 << 64) - 1
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def build_byte_class_table(*classes: bytes) -> bytes:
    """Build a lookup table from each byte to the 1-based index of its first matching character class, or 0 if none."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(classes, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# ASCII letters and digits, plus all non-ASCII characters.
WORDS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
WORDS_AND_PUNCTUATION = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]", rb"\S")
NON_SPACE = build_byte_class_table(rb"\S")


def mix64(value):
    """Mix 64 bits with the SplitMix64 finaliser. Accepts an unsigned array or a Python integer."""
    value = value & _UINT64_MASK
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & _UINT64_MASK
    return value ^ value >> 31


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the byte offset of each text."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def split_text_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` at `offsets` into an Arrow binary array. This is the inverse of `concat_text_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def translate_bytes(data: bytes, table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(table), np.uint8)


def sliding_integers(data: bytes, width: int) -> np.ndarray:
    """Read `width` bytes at each offset as a little-endian integer, zero-padding past the end of `data`."""
    return np.ndarray(len(data), f"<u{width}", data + bytes(width), strides=1)


class Tokens:
    """The tokens of a batch of texts: maximal runs of bytes of the same class, excluding class 0.

    Tokens are indexed across the batch. Token `i` is `data[starts[i]:ends[i]]`. Text `t` starts at byte `offsets[t]` and
    token `bounds[t]`, and ends where the next text starts. If `lower` is set, ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array, class_table: bytes = WORDS, lower: bool = True):
        data, self.offsets = concat_text_bytes(texts)
        self.data = data.lower() if lower else data
        byte_classes = translate_bytes(data, class_table)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.offsets] = True
        self._cuts = np.flatnonzero(is_boundary)
        self._runs = np.flatnonzero(byte_classes[self._cuts[:-1]] != 0)
        self.starts, self.ends = self._cuts[self._runs], self._cuts[self._runs + 1]
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the bytes of the tokens selected by `indices`."""
        return split_text_bytes(self.data, self._cuts).take(self._runs[indices])

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each token, processing it in 8-byte chunks."""
        chunks = sliding_integers(self.data, 8)
        lengths = self.ends - self.starts
        hashes = mix64(
            (chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            ^ mix64(seed + 1)
        )
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

        long_indices = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_indices] - 1) // 8
        token_indices = np.repeat(long_indices, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(long_indices), n_tail_chunks)
        tail_chunks = (
            chunks[self.starts[token_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[token_indices] - chunk_offsets, 8)]
        )
        tail_chunks = mix64(
            tail_chunks ^ mix64(hashes[token_indices] + chunk_offsets.view(np.uint64))
        )
        hashes[long_indices] = np.add.reduceat(
            tail_chunks, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes


def iter_window_hashes(
    hashes: np.ndarray, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width from 1 to `max_width` with the hashes of its token windows. Windows may cross text boundaries."""
    window_hashes = hashes
    for width in range(1, max_width + 1):
        if width > 1:
            window_hashes = window_hashes[:-1] * GOLDEN_RATIO_64 + hashes[width - 1 :]
        yield width, window_hashes


def hash_shingles(
    tokens: Tokens, width: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and first token index of each shingle of `width` tokens, and the shingle count per text.

    A text with at least one but fewer than `width` tokens is a single shingle.
    """
    counts = np.maximum(tokens.counts - width + 1, np.minimum(tokens.counts, 1))
    hashes_by_start = np.zeros(len(tokens), np.uint64)
    short_text_shingles = []
    for size, window_hashes in iter_window_hashes(tokens.hashes(seed), width):
        text_starts = tokens.bounds[:-1][tokens.counts == size]
        short_text_shingles.append((text_starts, window_hashes[text_starts]))
    hashes_by_start[: len(window_hashes)] = window_hashes
    for starts, hashes in short_text_shingles:
        hashes_by_start[starts] = hashes
    starts = concat_ranges(tokens.bounds[:-1], counts)
    return hashes_by_start[starts], starts, counts
