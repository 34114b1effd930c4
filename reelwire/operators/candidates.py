"""Score recommendation candidates for each user from the neighbours of the items they rated.

Each user has far more candidates than ratings. When the neighbour lists are small enough to broadcast, scores are
therefore aggregated within the task that holds the user's row, and only the top candidates are emitted. Otherwise, the
neighbour lists are joined to the ratings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.joins import BROADCAST_BYTES
from reelwire.operators.pair_sums import PackedRows
from reelwire.operators.partitioning import repartition_if_large, slice_by_size

# Downstream rankings must keep at least this many decimal places when rounding scores.
SCORE_DECIMALS = 6

# Number of value-weight products a task keeps in memory at a time, unless a single user has more.
_PRODUCTS_AT_ONCE = 100_000
_LINK_BYTES = 16


def score_candidates(
    users: PackedRows,
    neighbours_df: DataFrame,
    k: int,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Score the unrated neighbours of each user's rated items, returning `user_id`, `position` and `score`.

    `neighbours_df` should be materialized and have `position`, `neighbour` and `weight` columns. Each score is the sum
    of `value * weight`. Candidates that cannot reach a user's top `k` under any tie-breaking rule may be pruned.
    """
    edges_df = neighbours_df.select("position", "neighbour", "weight")
    n_edges = edges_df.count()
    if n_edges * _LINK_BYTES > broadcast_bytes:
        return _score_with_join(users, edges_df, math.ceil(n_edges / users.n_columns))

    users_df = users.whole_rows()
    n_columns = users.n_columns
    broadcast_edges = edges_df.sparkSession.sparkContext.broadcast(
        edges_df.toArrow().sort_by("position")
    )
    schema = f"user_id {dict(users_df.dtypes)['row']}, position INT, score DOUBLE"
    scores_df = users_df.mapInArrow(
        lambda batches: _iter_top_scores(batches, broadcast_edges.value, n_columns, k),
        schema,
    )
    return repartition_if_large(scores_df, ["user_id"], k * users.segments.count())


def _score_with_join(
    users: PackedRows, edges_df: DataFrame, edges_per_item: int
) -> DataFrame:
    # Add self-loops with a null weight to flag already-rated items and avoid an anti-join.
    self_loops_df = edges_df.selectExpr("neighbour AS position", "neighbour").distinct()
    ratings_df = users.cells()
    joined_df = ratings_df.join(
        edges_df.unionByName(self_loops_df, allowMissingColumns=True), "position"
    )
    candidates_df = (
        repartition_if_large(
            joined_df, ["row"], ratings_df.count() * (edges_per_item + 1)
        )
        .groupBy("row", "neighbour")
        .agg(
            F.sum(F.col("value") * F.col("weight")).alias("score"),
            F.bool_or(F.isnull("weight")).alias("rated"),
        )
    )
    return candidates_df.filter(~F.col("rated")).selectExpr(
        "row AS user_id", "neighbour AS position", "score"
    )


def _iter_top_scores(
    batches: Iterator[pa.RecordBatch], edges: pa.Table, n_columns: int, k: int
) -> Iterator[pa.RecordBatch]:
    items, neighbours, weights = (column.to_numpy() for column in edges.columns)
    edge_counts = np.bincount(items, minlength=n_columns)
    edge_offsets = np.cumsum(edge_counts) - edge_counts
    for users in _slice_batches(
        batches, math.ceil(_PRODUCTS_AT_ONCE / edge_counts.max(initial=1))
    ):
        positions, values = (
            users[name].flatten().to_numpy() for name in ("positions", "values")
        )
        # Encode each (user, item) pair as a single integer key: user offset + item position.
        user_offsets = np.repeat(
            np.arange(len(users)) * n_columns, users["positions"].value_lengths()
        )
        counts = edge_counts[positions]
        edge_indices = np.arange(counts.sum()) + np.repeat(
            edge_offsets[positions] - (np.cumsum(counts) - counts), counts
        )
        pair_keys, pair_indices = np.unique(
            np.repeat(user_offsets, counts) + neighbours[edge_indices],
            return_inverse=True,
        )
        scores = np.bincount(
            pair_indices, np.repeat(values, counts) * weights[edge_indices]
        ).astype(np.float64)

        unrated_mask = ~np.isin(pair_keys, user_offsets + positions, assume_unique=True)
        (user_indices, candidates), scores = (
            np.divmod(pair_keys[unrated_mask], n_columns),
            scores[unrated_mask],
        )
        top_k_mask = _top_k_candidate_mask(user_indices, scores, k)
        columns = [
            users["row"].take(user_indices[top_k_mask]),
            candidates[top_k_mask].astype(np.int32),
            scores[top_k_mask],
        ]
        yield pa.record_batch(columns, ["user_id", "position", "score"])


def _slice_batches(
    batches: Iterator[pa.RecordBatch], ratings_per_slice: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from slice_by_size(
            batch, batch["positions"].value_lengths().to_numpy(), ratings_per_slice
        )


def _top_k_candidate_mask(
    user_indices: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the scores that are at least the user's `k`-th highest, or could tie with it after rounding."""
    _, group_starts, counts = np.unique(
        user_indices, return_index=True, return_counts=True
    )
    kth_scores = scores[np.lexsort((-scores, user_indices))][
        group_starts + np.clip(k, 1, counts) - 1
    ]
    return scores >= np.repeat(kth_scores, counts) - 2 * 10.0**-SCORE_DECIMALS
