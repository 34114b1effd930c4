"""Find strongly correlated title pairs when the catalog is too large for a full correlation matrix.

For two titles with no rater in common, the correlation is the negated product of their `offset`s, which is positive
only if one title's ratings sum to less than 0. Apart from those rare cases, only titles that share a rater are paired.

That is still quadratic for heavy users, who rated much of the catalog, so they are handled separately. By the
Cauchy-Schwarz inequality, their total contribution to a correlation is at most the product of the two titles' `reach`,
the L2 norm of a title's scaled ratings from heavy users. Pairs whose upper bound is below the threshold are pruned,
and the remaining correlations are computed exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.correlation import RatingMatrix, deviation, pearson
from reelwire.operators.pair_sums import pack_rows, pair_sums
from reelwire.operators.partitioning import repartition_if_large
from reelwire.scratch import materialize

# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-9


def find_threshold_pairs(matrix: RatingMatrix, threshold: float) -> DataFrame:
    """Return `title_a`, `title_b` and the exact `correlation` for all pairs at or above the positive `threshold`."""
    if threshold <= _TOLERANCE:
        raise ValueError(
            "The threshold must be positive; for all pairs, use the correlation matrix."
        )
    offset_pairs = _find_offset_only_pairs(matrix, threshold - _TOLERANCE)
    if matrix.users.has_long_rows:
        sums = materialize(
            _compute_candidate_sums(matrix, offset_pairs, threshold - _TOLERANCE)
        )
        n_sums = sums.count()
    else:
        sums = pair_sums(matrix.users).drop("n_shared").union(offset_pairs)
        n_sums = matrix.users.count_products()
    pairs = _compute_correlations(sums, n_sums, matrix.titles, matrix.n_users).filter(
        F.col("correlation") >= threshold
    )
    for side in "ab":
        pairs = pairs.join(
            matrix.titles.selectExpr(f"position AS {side}", f"title AS title_{side}"),
            side,
        )
    return pairs.select("title_a", "title_b", "correlation")


def _find_offset_only_pairs(matrix: RatingMatrix, threshold: float) -> DataFrame:
    """Return `a`, `b` and a zero `dot` for pairs whose offsets alone meet the threshold, joined by magnitude band."""
    offset = F.col("total") / deviation(
        matrix.n_users, F.col("total"), F.col("squares")
    )
    titles = matrix.titles.select("position", offset.alias("offset"))
    positive = titles.filter("offset > 0").selectExpr(
        "position AS x", "offset AS up", "floor(log2(offset)) AS band"
    )
    bands = F.lit(
        [band for (band,) in positive.select("band").distinct().collect()]
    ).cast("array<bigint>")
    negative = titles.filter("offset < 0").withColumn("band", F.explode(bands))
    candidates = negative.filter(
        -F.col("offset") * F.pow(2, F.col("band") + 1) >= threshold
    )
    pairs = candidates.join(positive, "band").filter(
        -F.col("offset") * F.col("up") >= threshold
    )
    return pairs.selectExpr(
        "least(position, x) AS a", "greatest(position, x) AS b", "0D AS dot"
    )


def _compute_candidate_sums(
    matrix: RatingMatrix, offset_pairs: DataFrame, threshold: float
) -> DataFrame:
    n_users = matrix.n_users
    segments = matrix.users.segments
    light_users = matrix.users._replace(
        segments=segments.filter("n_segments = 1"), has_long_rows=False
    )
    heavy_cells = materialize(
        matrix.users._replace(segments=segments.filter("n_segments > 1")).cells()
    )

    norm = deviation(n_users, F.col("total"), F.col("squares"))
    heavy_norms = heavy_cells.groupBy("position").agg(
        F.sqrt(n_users * F.sum(F.col("value") ** 2)).alias("reach")
    )
    titles = (
        matrix.titles.filter(norm.isNotNull())
        .join(heavy_norms, "position", "left")
        .fillna(0, ["reach"])
    )
    titles = materialize(
        titles.withColumns(
            {"reach": F.col("reach") / norm, "offset": F.col("total") / norm}
        )
    )

    # Mean-centering subtracts the product of the offsets, which raises a correlation only if their signs differ.
    max_offset_gain = titles.agg(
        F.greatest(-F.min("offset") * F.max("offset"), F.lit(0.0))
    ).first()[0]
    norm_cells = heavy_cells.join(titles, "position").selectExpr(
        "row", "position", "reach AS value"
    )
    heavy_pairs = materialize(
        pair_sums(
            pack_rows(norm_cells, matrix.users.n_columns),
            min_product=threshold - max_offset_gain,
        )
    )
    partial_sums = (
        pair_sums(light_users)
        .unionByName(heavy_pairs.withColumn("dot", F.lit(0.0)))
        .drop("n_shared")
        .union(offset_pairs)
    )
    pairs = _compute_correlations(
        partial_sums,
        light_users.count_products() + heavy_pairs.count(),
        titles,
        n_users,
    )
    feasible_pairs = pairs.filter(
        F.expr("correlation + reach_a * reach_b") >= threshold
    )
    candidates = materialize(feasible_pairs.select("a", "b", "dot"))

    co_ratings = candidates.join(heavy_cells.toDF("row", "a", "x"), "a").join(
        heavy_cells.toDF("row", "b", "y"), ["row", "b"]
    )
    return _sum_dot_products(candidates.union(co_ratings.selectExpr("a", "b", "x * y")))


def _sum_dot_products(partial_sums: DataFrame) -> DataFrame:
    return partial_sums.groupBy("a", "b").agg(F.sum("dot").alias("dot"))


def _compute_correlations(
    partial_sums: DataFrame, n_rows: int, titles: DataFrame, n_users: int
) -> DataFrame:
    """Aggregate `partial_sums` by pair, join title statistics and add `correlation`, without shuffling title names."""
    stats = titles.drop("title")
    left, right = (
        stats.toDF(
            *(
                side if name == "position" else f"{name}_{side}"
                for name in stats.columns
            )
        )
        for side in "ab"
    )
    sums = _sum_dot_products(repartition_if_large(partial_sums, ["a"], n_rows)).join(
        left, "a"
    )
    sums = repartition_if_large(sums, ["b"], n_rows).join(right, "b")
    correlation = pearson(
        n_users,
        sums.dot,
        (sums.total_a, sums.squares_a),
        (sums.total_b, sums.squares_b),
    )
    return sums.withColumn("correlation", correlation)
