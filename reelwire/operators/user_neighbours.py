"""Approximate nearest-neighbour search for users, using sorted-neighbourhood blocking on weighted MinHash signatures.

Users who weight the same titles highly tend to get the same MinHash values, so sorting by signature places them close
together. The sorted table is split into fixed-size blocks, and exact correlations are computed within each block.
Multiple independent sort passes recover neighbours that a single pass separates.

Unlike hash buckets, blocks cannot become skewed: a title rated by everyone, or many identical users, only produces
more blocks, so the cost is linear in the number of users. Blocks are assigned by global sort position, so the result
does not depend on partitioning or batching.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.correlation import RANK_DECIMALS, RatingMatrix, deviation
from reelwire.operators.ranking import top_k_per_group
from reelwire.operators.sequences import with_positions
from reelwire.scratch import materialize

N_SORT_PASSES = 4
USERS_PER_BLOCK = 256
HASHES_PER_SORT = 4
# Titles per dense chunk when multiplying a block's rating matrix by its transpose.
_DENSE_TITLES = 4096


def find_nearest_users(
    matrix: RatingMatrix,
    k: int,
    sorts: int = N_SORT_PASSES,
    block_size: int = USERS_PER_BLOCK,
) -> DataFrame:
    """Return up to `k` neighbours per user: `user_id`, `place`, `neighbour_id` and their exact `correlation`."""
    total, squares = (
        F.expr(f"aggregate(values, 0D, (total, x) -> total + {term})")
        for term in ("x", "x * x")
    )
    norm = deviation(matrix.n_titles, total, squares)
    # The correlation of users x and y is scale_x * scale_y * dot(x, y) - offset_x * offset_y.
    factors = {"scale": math.sqrt(matrix.n_titles) / norm, "offset": total / norm}
    # Sort the cells so that floating-point sums are deterministic across runs.
    cells = F.sort_array(F.arrays_zip("positions", "values"))
    rows = (
        matrix.users.whole_rows()
        .withColumn("cells", cells)
        .select("row", "cells.positions", "cells.values")
    )
    users = materialize(rows.withColumns(factors)).filter("scale IS NOT NULL")

    hash_cols = [f"hash_{index}" for index in range(HASHES_PER_SORT)]
    schema = ", ".join(
        [users.schema.toDDL(), *(f"{name} BIGINT" for name in ("sort_no", *hash_cols))]
    )
    order_by = ["sort_no", *hash_cols, F.xxhash64("sort_no", "row")]
    signatures = users.mapInArrow(partial(_compute_signatures, sorts=sorts), schema)
    sorted_df, _ = with_positions(signatures, order_by, "bigint")
    n_users = max(users.count(), 1)
    n_blocks = math.ceil(n_users / block_size)
    block_id = F.expr(f"cast(position AS DECIMAL(19)) * {n_blocks} DIV {n_users}")
    blocks = (
        sorted_df.drop(*hash_cols).withColumn("stretch", block_id).groupBy("stretch")
    )

    def search_block(block: pa.Table) -> pa.Table:
        return pa.table(
            _find_nearest_in_block(
                block.sort_by("row").combine_chunks().to_batches()[0], k
            )
        )

    candidates = blocks.applyInArrow(
        search_block, "user_id BIGINT, neighbour_id BIGINT, correlation DOUBLE"
    )
    # Each user has at most `sorts * k` candidates, so one shuffle by user covers both deduplication and ranking.
    deduplicated = candidates.repartition("user_id").dropDuplicates(
        ["user_id", "neighbour_id"]
    )
    ranked = top_k_per_group(
        deduplicated, ["user_id"], [F.desc("correlation"), "neighbour_id"], k
    )
    return ranked.select("user_id", "place", "neighbour_id", "correlation")


def _flatten_cells(users: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cell count per user and the flattened positions and values."""
    positions = users["positions"]
    values = users["values"]
    return (
        positions.value_lengths().to_numpy(),
        positions.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], sorts: int
) -> Iterator[pa.RecordBatch]:
    """Yield each user once per sort pass, with a weighted MinHash signature.

    Each hash samples one of the user's titles with probability proportional to its squared value.
    """
    for batch in batches:
        sizes, positions, values = _flatten_cells(batch)
        starts = np.cumsum(sizes) - sizes
        weights = values**2 + 1e-12
        titles, title_idx = np.unique(positions, return_inverse=True)
        for sort_no in range(sorts):
            signatures = batch.append_column(
                "sort_no", pa.array(np.full(len(batch), sort_no))
            )
            for index in range(HASHES_PER_SORT):
                variates = (
                    _exponential_variates(titles, sort_no * HASHES_PER_SORT + index)[
                        title_idx
                    ]
                    / weights
                )
                is_min = variates == np.repeat(
                    np.minimum.reduceat(variates, starts), sizes
                )
                sampled_titles = np.maximum.reduceat(
                    np.where(is_min, positions, -1), starts
                )
                signatures = signatures.append_column(
                    f"hash_{index}", pa.array(sampled_titles, pa.int64())
                )
            yield signatures


def _exponential_variates(titles: np.ndarray, seed: int) -> np.ndarray:
    """Return one exponential variate per title, using the SplitMix64 mixer so it is identical in every task."""
    bits = (titles.astype(np.uint64) + np.uint64((seed << 32) + 1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return -np.log((((bits ^ (bits >> 31)) >> 11) + 0.5) / 2**53)


def _find_nearest_in_block(users: pa.RecordBatch, k: int) -> pa.RecordBatch:
    ids = users["row"].to_numpy()
    correlation = _pairwise_correlations(users).round(RANK_DECIMALS)
    user_idx = np.arange(len(ids))
    k = min(k, len(ids) - 1)
    nearest = np.zeros((k, len(ids)), int)
    scores = np.zeros((k, len(ids)))
    np.fill_diagonal(correlation, -np.inf)
    for rank in range(k):
        nearest[rank] = correlation.argmax(axis=1)
        scores[rank], correlation[user_idx, nearest[rank]] = (
            correlation[user_idx, nearest[rank]],
            -np.inf,
        )
    columns = [np.tile(ids, k), ids[nearest.ravel()], scores.ravel().clip(-1, 1)]
    return pa.record_batch(columns, ["user_id", "neighbour_id", "correlation"])


def _pairwise_correlations(users: pa.RecordBatch) -> np.ndarray:
    """Compute correlations between distinct users in a block.

    Titles rated by only one of the users add nothing to these dot products and are skipped.
    """
    sizes, positions, values = _flatten_cells(users)
    _, title_idx, n_raters = np.unique(
        positions, return_inverse=True, return_counts=True
    )
    user_idx = np.repeat(np.arange(len(users)), sizes)
    is_shared = n_raters > 1
    col_idx = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[title_idx]
    scaled = values * users["scale"].to_numpy()[user_idx]
    correlation = np.outer(-users["offset"].to_numpy(), users["offset"])
    for start in range(0, is_shared.sum(), _DENSE_TITLES):
        dense = np.zeros((len(users), min(_DENSE_TITLES, is_shared.sum() - start)))
        in_chunk = (col_idx >= start) & (col_idx < start + _DENSE_TITLES)
        dense[user_idx[in_chunk], col_idx[in_chunk] - start] = scaled[in_chunk]
        correlation += dense @ dense.T
    return correlation
