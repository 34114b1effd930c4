"""Grouped aggregations. All use map-side partial aggregation, so a hot key shuffles only one row per task.

Aggregates are materialized before being joined back to their input. This gives Spark their size and, if they are too
large to broadcast, lets it split skewed join partitions, which it cannot do directly after an aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwire.scratch import materialize


def group_mean(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the mean of the non-null values per group. Rows with a null key are dropped."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )


def group_count_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact count of distinct non-null values per group. Rows with a null key are dropped."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count_distinct(value_col).alias(output_col))
    )


def distinct_count_exceeds(value_col: str, threshold: int) -> Column:
    """Return an aggregate expression that checks whether a group has more than `threshold` distinct non-null values.

    Uses a theta sketch to avoid shuffling the values. The sketch retains every value's 64-bit hash until it reaches
    capacity, and never estimates fewer than it retains. Its capacity exceeds `threshold`, so the comparison is exact.
    """
    return (
        F.theta_sketch_estimate(
            F.theta_sketch_agg(value_col, max(threshold.bit_length(), 4))
        )
        > threshold
    )


def filter_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, threshold: int, output_col: str
) -> DataFrame:
    """Keep the rows of groups with more than `threshold` distinct values, adding the count as `output_col`."""
    large_groups_df = group_count_distinct(df, keys, value_col, output_col).filter(
        F.col(output_col) > threshold
    )
    return df.join(materialize(large_groups_df), list(keys)).select(
        *df.columns, output_col
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key when sorted by `order_by` (ascending, nulls first), appending any `extra_aggs`."""
    non_key_cols = [name for name in df.columns if name not in keys]
    last_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_cols), F.struct(*order_by)).alias("_last"),
        *extra_aggs,
    )
    return last_df.select(*keys, "_last.*", *last_df.columns[len(keys) + 1 :])


def fill_missing_groups(
    counts_df: DataFrame, groups_df: DataFrame, value_col: str
) -> DataFrame:
    """Return each row of `groups_df` with its `value_col` from `counts_df`, defaulting to 0 for missing groups."""
    return groups_df.join(counts_df, groups_df.columns, "left").fillna(0, [value_col])


def with_totals(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Add per-group aggregates to every row, or global aggregates if `keys` is empty.

    Unlike a window function, this never shuffles a whole group into one task. `df` is scanned twice, so it should be
    materialized first.
    """
    if keys:
        return df.join(materialize(df.groupBy(*keys).agg(*aggs)), list(keys))
    global_totals = df.agg(F.struct(*aggs)).scalar()
    return df.withColumn("_totals", global_totals).select(*df.columns, "_totals.*")
