"""Sparse user-item matrix factorization using alternating least squares (Zhou et al., AAIM 2008).

A user's ratings are bounded by the catalog size, so each user is solved within one task. An item's normal equations
are sums over its raters, which each task partially aggregates for its own users, so the ratings of a popular item are
never collected into a single task. Spark's built-in ALS does collect them, and only supports 32-bit IDs.

When the item factors are small enough to broadcast, ratings are grouped by user once and each iteration shuffles only
the per-item sums. Otherwise, each iteration joins the factors to the ratings. Both strategies give the same factors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.joins import BROADCAST_BYTES
from reelwire.scratch import materialize, make_iteration_materializer

# Number of ratings a task processes at a time, unless a single user has more.
_CELLS_PER_BATCH = 500_000


def factorize(
    ratings_df: DataFrame,
    rank: int,
    n_iterations: int,
    regularization: float,
    seed: int,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Run ALS and return the user factors `(user_id, taste)` and item factors `(item_id, traits)`.

    `ratings_df` (user_id, item_id, value) should already be materialized.
    """
    term_cols = [f"term_{index}" for index in range(len(_upper_triangle(rank)))]
    sums_schema = ", ".join(
        ["item_id BIGINT", *(f"{name} DOUBLE" for name in ("n", *term_cols))]
    )
    initial_user_factors = F.array(
        *(
            F.xxhash64(F.lit(seed), F.lit(dim), "user_id") / 2.0**63
            for dim in range(rank)
        )
    )

    def solve_item_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _solve_normal_equations(
                np.array(batch.columns[1:]), rank, regularization
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"], "traits": _to_list_array(vectors)}
            )

    @cache
    def get_ratings_by_user() -> DataFrame:
        return materialize(_group_by_user(ratings_df, "item_id", "value"))

    def map_users(
        transform: Callable, item_factors_df: DataFrame, result_schema: str
    ) -> DataFrame:
        transform = partial(transform, rank=rank, regularization=regularization)
        if item_factors_df.count() * (12 + 4 * rank) > broadcast_bytes:
            joined_df = ratings_df.join(item_factors_df, "item_id")
            return _group_by_user(joined_df, "item_id", "value", "traits").mapInArrow(
                transform, result_schema
            )
        broadcast_factors = ratings_df.sparkSession.sparkContext.broadcast(
            item_factors_df.toArrow()
        )
        return get_ratings_by_user().mapInArrow(
            lambda batches: transform(
                _with_item_factors(batches, broadcast_factors.value)
            ),
            result_schema,
        )

    materialize_iteration = make_iteration_materializer()
    partial_sums_df = ratings_df.select(
        "item_id", "value", initial_user_factors.alias("taste")
    ).mapInArrow(_initial_item_sums, sums_schema)
    for _ in range(n_iterations):
        totals_df = partial_sums_df.groupBy("item_id").sum("n", *term_cols)
        item_factors_df = materialize_iteration(
            totals_df.mapInArrow(
                solve_item_factors, "item_id BIGINT, traits ARRAY<FLOAT>"
            )
        )
        partial_sums_df = map_users(_next_item_sums, item_factors_df, sums_schema)
    return (
        map_users(
            _compute_user_factors, item_factors_df, "user_id BIGINT, taste ARRAY<FLOAT>"
        ),
        item_factors_df,
    )


def _group_by_user(ratings_df: DataFrame, *columns: str) -> DataFrame:
    return ratings_df.groupBy("user_id").agg(
        F.collect_list(F.struct(*columns)).alias("cells")
    )


def _with_item_factors(
    batches: Iterator[pa.RecordBatch], item_factors: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Attach the item's factor vector to each rating in the per-user rows."""
    item_index = pd.Index(item_factors["item_id"].to_numpy())
    vectors = item_factors["traits"].combine_chunks()
    for batch in batches:
        item_ids, values = batch["cells"].values.flatten()
        matched_factors = vectors.take(item_index.get_indexer(item_ids.to_numpy()))
        ratings = pa.StructArray.from_arrays(
            [item_ids, values, matched_factors], ["item_id", "value", "traits"]
        )
        yield batch.set_column(
            1, "cells", pa.ListArray.from_arrays(batch["cells"].offsets, ratings)
        )


def _upper_triangle(rank: int) -> list[tuple[int, int]]:
    """Return the upper-triangular indices of a symmetric matrix augmented with a right-hand-side column."""
    return [(row, column) for row in range(rank) for column in range(row, rank + 1)]


def _build_normal_equations(
    group_indices: np.ndarray, vectors: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return one column per user or item, holding its rating count followed by its normal equation terms."""
    augmented = np.vstack([vectors.T, values]).astype(np.float64, order="C")
    terms = (
        np.bincount(group_indices, augmented[row] * augmented[column])
        for row, column in _upper_triangle(vectors.shape[1])
    )
    return np.array([np.bincount(group_indices), *terms])


def _solve_normal_equations(
    sums: np.ndarray, rank: int, regularization: float
) -> np.ndarray:
    rows, columns = np.transpose(_upper_triangle(rank))
    system = np.zeros((sums.shape[1], rank + 1, rank + 1))
    system[:, rows, columns] = system[:, columns, rows] = sums[1:].T
    l2_penalty = regularization * sums[0, :, None, None] * np.eye(rank)
    return np.linalg.solve(
        system[:, :rank, :rank] + l2_penalty, system[:, :rank, rank:]
    )[:, :, 0]


def _to_list_array(vectors: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(vectors.ravel(), vectors.shape[1]).cast(
        pa.list_(pa.float32())
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_item_sums(
    item_ids: pa.Array, values: pa.Array, user_factors: np.ndarray
) -> pa.RecordBatch:
    item_ids = item_ids.dictionary_encode()
    counts, *terms = _build_normal_equations(
        item_ids.indices.to_numpy(), user_factors, values.to_numpy()
    )
    return pa.record_batch(
        {"item_id": item_ids.dictionary, "n": counts}
        | {f"term_{i}": term for i, term in enumerate(terms)}
    )


def _solve_user_batches(
    batches: Iterator[pa.RecordBatch], rank: int, regularization: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Solve for user factors in batch slices, yielding each slice, the user index of each rating, and the factors."""
    for batch in batches:
        rating_counts = batch["cells"].value_lengths().to_numpy()
        for rows in np.split(
            np.arange(len(batch)),
            np.flatnonzero(np.diff(rating_counts.cumsum() // _CELLS_PER_BATCH)) + 1,
        ):
            users = batch.slice(rows[0], len(rows))
            user_indices = np.repeat(np.arange(len(rows)), rating_counts[rows])
            _, values, item_factors = users["cells"].flatten().flatten()
            yield users, user_indices, _solve_normal_equations(
                _build_normal_equations(
                    user_indices, _to_matrix(item_factors), values.to_numpy()
                ),
                rank,
                regularization,
            )


def _initial_item_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _compute_item_sums(batch[0], batch[1], _to_matrix(batch[2]))
        for batch in batches
    )


def _next_item_sums(
    batches: Iterator[pa.RecordBatch], rank: int, regularization: float
) -> Iterator[pa.RecordBatch]:
    for users, user_indices, user_factors in _solve_user_batches(
        batches, rank, regularization
    ):
        item_ids, values, _ = users["cells"].flatten().flatten()
        yield _compute_item_sums(item_ids, values, user_factors[user_indices])


def _compute_user_factors(
    batches: Iterator[pa.RecordBatch], rank: int, regularization: float
) -> Iterator[pa.RecordBatch]:
    for users, _, user_factors in _solve_user_batches(batches, rank, regularization):
        yield pa.record_batch(
            {"user_id": users["user_id"], "taste": _to_list_array(user_factors)}
        )
