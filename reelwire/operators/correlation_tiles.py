"""The full title by title correlation matrix, one square tile per group.

Titles without a common rater have a correlation too, but no row in the sparse sums. Each tile therefore receives the
totals of its two blocks of titles and the sums that fall inside it, and fills in the rest. What a query does not want
is dropped inside the tile, so nearest titles and strong pairs never pass through a table of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.correlation import (
    RANK_DECIMALS,
    RatingMatrix,
    deviation,
    strongest_first,
)
from reelwire.operators.pair_sums import pair_sums
from reelwire.operators.ranking import top_k_per_group

MIN_TILE_TITLES, MAX_TILE_TITLES = 256, 2048

_PAIR_SCHEMA = "title_a STRING, title_b STRING, correlation DOUBLE, n_shared BIGINT"


class Tile(NamedTuple):
    """The correlations of one block of titles with the same or a later block. NaN stands for no variance."""

    block_a: int
    block_b: int
    titles_a: pa.Array
    titles_b: pa.Array
    correlation: np.ndarray
    n_shared: np.ndarray


def choose_tile_size(matrix: RatingMatrix) -> int:
    """The side of a tile: small enough that even a modest catalog makes a few dozen of them."""
    return min(max(matrix.users.n_columns // 8, MIN_TILE_TITLES), MAX_TILE_TITLES)


def map_tiles(
    matrix: RatingMatrix, use: Callable[[Tile], pa.Table], schema: str
) -> DataFrame:
    """Apply `use` to every tile on or above the diagonal."""
    side = choose_tile_size(matrix)
    n_users = matrix.n_users
    members = matrix.titles.select(
        "title",
        "position",
        "total",
        deviation(n_users, F.col("total"), F.col("squares")).alias("deviation"),
        F.expr(f"position DIV {side}").alias("own"),
        F.explode(
            F.sequence(F.lit(0), F.lit(max(matrix.users.n_columns - 1, 0) // side))
        ).alias("other"),
    )
    members = members.withColumns(
        {"block_a": F.least("own", "other"), "block_b": F.greatest("own", "other")}
    )
    sums = pair_sums(matrix.users).selectExpr(
        "*", f"a DIV {side} AS block_a", f"b DIV {side} AS block_b"
    )

    def apply(
        key: tuple[pa.Scalar, ...], titles: pa.Table, shared: pa.Table
    ) -> pa.Table:
        return use(
            _compute_tile(key[0].as_py(), key[1].as_py(), titles, shared, side, n_users)
        )

    return (
        members.groupBy("block_a", "block_b")
        .cogroup(sums.groupBy("block_a", "block_b"))
        .applyInArrow(apply, schema)
    )


def pearson_matrix(matrix: RatingMatrix) -> DataFrame:
    """One row for each unordered pair of different titles."""
    return map_tiles(
        matrix,
        lambda tile: _pairs(tile, np.ones(tile.correlation.shape, bool)),
        _PAIR_SCHEMA,
    )


def find_correlated_pairs(matrix: RatingMatrix, at_least: float) -> DataFrame:
    """The rows of `pearson_matrix` whose correlation reaches `at_least`."""
    return map_tiles(
        matrix,
        lambda tile: _pairs(tile, tile.correlation.round(RANK_DECIMALS) >= at_least),
        _PAIR_SCHEMA,
    )


def find_nearest_titles(matrix: RatingMatrix, k: int) -> DataFrame:
    """Each title's `k` most correlated other titles: `title`, `place`, `similar_title`, `correlation`."""

    def best(tile: Tile) -> pa.Table:
        diagonal = tile.block_a == tile.block_b
        lists = [
            _top_k_per_row(tile.titles_a, tile.titles_b, tile.correlation, k, diagonal)
        ]
        if not diagonal:
            lists.append(
                _top_k_per_row(
                    tile.titles_b, tile.titles_a, tile.correlation.T, k, diagonal
                )
            )
        return pa.concat_tables(lists)

    candidates = map_tiles(
        matrix, best, "title STRING, similar_title STRING, correlation DOUBLE"
    )
    ranked = top_k_per_group(candidates, ["title"], strongest_first("similar_title"), k)
    return ranked.select("title", "place", "similar_title", "correlation")


def _compute_tile(
    block_a: int,
    block_b: int,
    titles: pa.Table,
    shared: pa.Table,
    side: int,
    n_users: int,
) -> Tile:
    titles = titles.sort_by("position")
    left, right = (
        titles.filter(titles["own"].to_numpy() == block) for block in (block_a, block_b)
    )

    def dense(column: str) -> np.ndarray:
        values = shared[column].to_numpy()
        square = np.zeros((side, side), values.dtype)
        square[shared["a"].to_numpy() % side, shared["b"].to_numpy() % side] = values
        square = square + square.T if block_a == block_b else square
        return square[
            np.ix_(
                left["position"].to_numpy() % side, right["position"].to_numpy() % side
            )
        ]

    def outer(column: str) -> np.ndarray:
        return np.outer(left[column].to_numpy(), right[column].to_numpy())

    correlation = np.clip(
        (n_users * dense("dot") - outer("total")) / outer("deviation"), -1, 1
    )
    names = left["title"].combine_chunks(), right["title"].combine_chunks()
    return Tile(block_a, block_b, *names, correlation, dense("n_shared"))


def _pairs(tile: Tile, wanted: np.ndarray) -> pa.Table:
    a, b = np.nonzero(np.triu(wanted, 1) if tile.block_a == tile.block_b else wanted)
    return pa.table(
        {
            "title_a": tile.titles_a.take(a),
            "title_b": tile.titles_b.take(b),
            "correlation": pa.array(tile.correlation[a, b], from_pandas=True),
            "n_shared": tile.n_shared[a, b],
        }
    )


def _top_k_per_row(
    titles: pa.Array, others: pa.Array, correlation: np.ndarray, k: int, diagonal: bool
) -> pa.Table:
    # Columns are in title order, so a stable sort breaks ties by title. NaN sorts last.
    best = np.argsort(-correlation.round(RANK_DECIMALS), axis=1, kind="stable")[
        :, : k + diagonal
    ]
    a = np.repeat(np.arange(len(best)), best.shape[1])
    b = best.ravel()
    if diagonal:
        a, b = a[a != b], b[a != b]
    values = pa.array(correlation[a, b], from_pandas=True)
    return pa.table(
        {
            "title": titles.take(a),
            "similar_title": others.take(b),
            "correlation": values,
        }
    )
