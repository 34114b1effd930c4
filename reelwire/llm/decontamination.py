"""Detect and remove benchmark contamination in training texts.

Texts are lower-cased (ASCII only) and tokenized into words. Every window of `window` consecutive words in a benchmark
item is added to a broadcast hash index; an item with fewer words forms a single window. Each task looks up its
documents' windows and verifies every hit word by word, so hash collisions never cause false positives.

A benchmark of up to `shard_bytes` needs one corpus scan and no shuffle. A larger one is split into shards of at most
that size, with one scan per shard, and only the hits are materialized and joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.llm.blocks import (
    segment_count,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    sanitize_text,
    unique_column_name,
    with_block_columns,
)
from reelwire.llm.tokens import (
    Tokens,
    concat_text_bytes,
    hash_shingles,
    iter_window_hashes,
)
from reelwire.scratch import materialize

WINDOW_SIZE = 10
# A shard's hash index takes about ten times as much memory as its text.
SHARD_BYTES = 16 << 20

# Per-item overhead in addition to its text and id.
_ITEM_BYTES = 16
_OUTPUT_COLUMNS = {
    "n_words": "BIGINT",
    "n_hit": "BIGINT",
    "item_ids": "ARRAY<STRING>",
    "remainder": "STRING",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    prefix: str = "",
) -> DataFrame:
    """Match `docs` against the `(item_id, text)` items of `benchmark` and add four columns prefixed with `prefix`.

    - `n_words` and `n_hit`: the total word count and the number of words covered by any matching window.
    - `item_ids`: the distinct ids of the items with a matching window, as sorted strings.
    - `remainder`: the text with the matched spans removed; null if nothing matched.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. An item with a null id
    still produces hits but is omitted from `item_ids`. Duplicate items count once; duplicate documents each keep their
    row. Existing columns with the same names as the output columns are overwritten.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    text = sanitize_text(text_column)
    shards = _shard_benchmark(benchmark, shard_bytes)
    schema = ", ".join(
        f"{prefix}{name} {data_type}" for name, data_type in _OUTPUT_COLUMNS.items()
    )

    def build_output(
        texts: pa.Array, tokens: Tokens, is_hit: np.ndarray, item_ids: pa.Array
    ) -> dict:
        values = (
            tokens.counts,
            segment_count(is_hit, tokens.bounds),
            item_ids,
            _remove_hit_spans(texts, tokens, is_hit),
        )
        return {prefix + name: value for name, value in zip(_OUTPUT_COLUMNS, values)}

    if len(shards) > 1:
        return _scan_by_shard(docs, text_column, shards, window, build_output, schema)
    broadcast_index = _broadcast_window_index(shards[0], window)

    def scan_block(texts: pa.Array) -> dict:
        tokens = Tokens(texts)
        return build_output(texts, tokens, *_find_hits(tokens, broadcast_index.value))

    return with_block_columns(docs, scan_block, schema, text)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` that have no hits, unchanged. `options` are passed to `find_contamination`."""
    prefix = unique_column_name(docs, "found")
    scanned_df = find_contamination(docs, benchmark, prefix=prefix, **options)
    return scanned_df.where(F.col(f"{prefix}n_hit") == 0).drop(
        *(prefix + name for name in _OUTPUT_COLUMNS)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Return all rows of `docs` with the contaminated spans removed from their texts."""
    prefix = unique_column_name(docs, "found")
    scanned_df = find_contamination(
        docs, benchmark, text_column=text_column, prefix=prefix, **options
    )
    cleaned_df = scanned_df.withColumn(
        text_column, F.coalesce(f"{prefix}remainder", text_column)
    )
    return cleaned_df.drop(*(prefix + name for name in _OUTPUT_COLUMNS))


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into shards. Only a single-item shard may exceed `shard_bytes`."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    size = F.sum(F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_BYTES)
    n_shards = 1
    while True:
        shard_id = F.pmod(
            F.xxhash64(F.isnull("item_id"), "item_id", "text"), F.lit(n_shards)
        )
        sizes = (
            items_df.groupBy(shard_id.alias("shard"))
            .agg(size.alias("bytes"), F.count("*").alias("items"))
            .collect()
        )
        largest_size = max(
            (row["bytes"] for row in sizes if row["items"] > 1), default=0
        )
        if largest_size <= shard_bytes:
            return [items_df.where(shard_id == row["shard"]) for row in sizes] or [
                items_df
            ]
        n_shards = n_shards * largest_size // shard_bytes + 1


def _broadcast_window_index(shard_df: DataFrame, window: int) -> Broadcast:
    """Build and broadcast a shard's index: the hash, word positions and source items of each distinct window."""
    items = shard_df.toArrow().sort_by("item_id")
    ids = items["item_id"].combine_chunks().dictionary_encode()
    tokens = Tokens(items["text"].combine_chunks())
    words = tokens.spellings()
    for seed in count():
        hashes, starts, n_windows = hash_shingles(tokens, window, seed)
        widths = np.repeat(np.minimum(tokens.counts, window), n_windows)
        unique_hashes, first_indices, entries = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        canonical = first_indices[entries]
        if (
            np.all(widths == widths[canonical])
            and _windows_equal(
                words.take, starts, words.take, starts[canonical], widths
            ).all()
        ):
            break
    item_codes = np.repeat(ids.indices.fill_null(-1).to_numpy(), n_windows)
    entries, item_codes = _distinct_pairs(
        entries[item_codes >= 0], item_codes[item_codes >= 0]
    )
    return shard_df.sparkSession.sparkContext.broadcast(
        {
            "seed": seed,
            "hashes": pd.Index(unique_hashes),
            "words": words,
            "starts": starts[first_indices],
            "widths": widths[first_indices],
            "used_widths": set(np.unique(widths).tolist()),
            "item_offsets": lengths_to_offsets(
                np.bincount(entries, minlength=len(unique_hashes))
            ),
            "items": item_codes.astype(np.int32),
            "item_ids": ids.dictionary,
        }
    )


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(major.astype(np.int64) << 32 | minor), 1 << 32)


def _windows_equal(
    left: Callable,
    left_starts: np.ndarray,
    right: Callable,
    right_starts: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """Compare pairs of windows word by word. `left` and `right` return the words at the given positions."""
    is_equal = np.ones(len(widths), bool)
    for step in range(widths.max(initial=0)):
        offsets = np.minimum(step, widths - 1)
        is_equal &= pc.equal(
            left(left_starts + offsets), right(right_starts + offsets)
        ).to_numpy(zero_copy_only=False)
    return is_equal


def _iter_verified_hits(
    tokens: Tokens, token_rows: np.ndarray, index: dict
) -> Iterator[np.ndarray]:
    """Yield verified window matches as two-row arrays: start positions in row 0, index entries in row 1."""
    for width, hashes in iter_window_hashes(
        tokens.hashes(index["seed"]), max(index["used_widths"], default=0)
    ):
        if width in index["used_widths"]:
            entries = index["hashes"].get_indexer(hashes)
            starts = np.flatnonzero(entries >= 0)
            starts = starts[
                (token_rows[starts] == token_rows[starts + width - 1])
                & (index["widths"][entries[starts]] == width)
            ]
            benchmark_starts = index["starts"][entries[starts]]
            starts = starts[
                _windows_equal(
                    tokens.spellings,
                    starts,
                    index["words"].take,
                    benchmark_starts,
                    np.full(len(starts), width),
                )
            ]
            yield np.stack([starts, entries[starts]])


def _find_hits(tokens: Tokens, index: dict) -> tuple[np.ndarray, pa.Array]:
    """Return a hit mask over the words of a block, and the matching item ids for each text."""
    token_rows = tokens.owners()
    starts, entries = np.hstack(
        [np.empty((2, 0), np.int64), *_iter_verified_hits(tokens, token_rows, index)]
    )
    is_hit = np.zeros(len(tokens), bool)
    is_hit[concat_ranges(starts, index["widths"][entries])] = True

    rows, entries = _distinct_pairs(token_rows[starts], entries)
    item_starts = index["item_offsets"][entries]
    n_items = index["item_offsets"][entries + 1] - item_starts
    rows, item_codes = _distinct_pairs(
        np.repeat(rows, n_items), index["items"][concat_ranges(item_starts, n_items)]
    )
    return is_hit, to_list_array(
        index["item_ids"].take(item_codes),
        np.searchsorted(rows, np.arange(len(tokens.bounds))),
    )


def _remove_hit_spans(
    texts: pa.Array, tokens: Tokens, is_hit: np.ndarray
) -> list[bytes | None]:
    data, offsets = concat_text_bytes(texts)
    remainders = [None] * len(texts)
    for row in np.flatnonzero(segment_count(is_hit, tokens.bounds)):
        token_start, token_end = tokens.bounds[row : row + 2]
        edges = token_start + np.flatnonzero(
            np.diff(is_hit[token_start:token_end], prepend=False, append=False)
        )
        clean_spans = zip(
            [offsets[row], *tokens.ends[edges[1::2] - 1]],
            [*tokens.starts[edges[::2]], offsets[row + 1]],
        )
        remainders[row] = b"".join(data[start:stop] for start, stop in clean_spans)
    return remainders


def _scan_by_shard(
    docs: DataFrame,
    text_column: str,
    shards: list[DataFrame],
    window: int,
    build_output: Callable,
    schema: str,
) -> DataFrame:
    text, hits_df = sanitize_text(text_column), None
    for shard_df in shards:
        shard_hits_df = _materialize_shard_hits(
            docs.select(text.alias("text")), _broadcast_window_index(shard_df, window)
        )
        hits_df = shard_hits_df if hits_df is None else hits_df.union(shard_hits_df)
    join_key, words_column, ids_column = (
        unique_column_name(docs, stem) for stem in ("digest", "words", "ids")
    )
    aggregations = (
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(name))))
        for name in ("hit_words", "item_ids")
    )
    merged_hits_df = materialize(
        hits_df.groupBy("digest")
        .agg(*aggregations)
        .toDF(join_key, words_column, ids_column)
    )

    def apply_hits(texts: pa.Array, hit_words: pa.Array, item_ids: pa.Array) -> dict:
        tokens = Tokens(texts)
        is_hit = np.zeros(len(tokens), bool)
        is_hit[
            np.repeat(tokens.bounds[:-1], hit_words.value_lengths())
            + hit_words.flatten().to_numpy()
        ] = True
        return build_output(texts, tokens, is_hit, item_ids)

    joined_df = docs.join(merged_hits_df, F.sha2(text, 256) == F.col(join_key), "left")
    hit_columns = (F.coalesce(name, F.array()) for name in (words_column, ids_column))
    return with_block_columns(joined_df, apply_hits, schema, text, *hit_columns).drop(
        join_key, words_column, ids_column
    )


def _materialize_shard_hits(
    texts_df: DataFrame, broadcast_index: Broadcast
) -> DataFrame:
    """Materialize the digest, hit positions and item ids of each text matching a shard, then destroy its broadcast."""

    def scan_block(block: pa.Array) -> dict:
        tokens = Tokens(block)
        is_hit, item_ids = _find_hits(tokens, broadcast_index.value)
        hit_indices = np.flatnonzero(is_hit)
        positions = hit_indices - tokens.bounds[tokens.owners()[hit_indices]]
        return {
            "hit_words": to_list_array(
                positions, np.searchsorted(hit_indices, tokens.bounds)
            ),
            "item_ids": item_ids,
        }

    scanned_df = with_block_columns(
        texts_df,
        scan_block,
        "hit_words ARRAY<INT>, item_ids ARRAY<STRING>",
        F.col("text"),
    )
    hits_df = scanned_df.where(F.size("hit_words") > 0).select(
        F.sha2("text", 256).alias("digest"), "hit_words", "item_ids"
    )
    materialized_df = materialize(hits_df)
    broadcast_index.destroy()
    return materialized_df
