"""Global and per-group top-k selection. Each task keeps only its local top rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in `rank_col`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)


def top_k(df: DataFrame, order_by: Order, k: int, skip: int = 0) -> DataFrame:
    """Return the `k` rows after the first `skip`, in order, with their global rank in `place`."""
    top_rows = df.orderBy(*order_by).limit(skip + k).coalesce(1)
    # These few rows are already in a single partition, so rank them within it.
    rank = F.row_number().over(
        Window.partitionBy(F.spark_partition_id()).orderBy(*order_by)
    )
    return top_rows.withColumn("place", rank).filter(F.col("place") > skip)


def argmax_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Return the row with the largest `value_col` in each group, breaking ties by the smallest `tiebreak_col`."""
    return top_k_per_group(
        df, keys, [F.desc(value_col), tiebreak_col], 1, "_place"
    ).drop("_place")
