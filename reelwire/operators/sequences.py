"""Skew-resistant row numbering, lag/lead and run-length encoding within ordered groups.

A regular window sorts an entire group in one task. Here the table is first range-partitioned by the key and order
columns, so a hot key spans many partitions. Windows run within each partition, and one summary row per group and
partition propagates row counts and first/last values across partition boundaries.

Keys must not be null. The order columns sort ascending, nulls first, and must uniquely identify each row in a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelwire.scratch import materialize

_SLICE_COLUMN = "_slice"


def with_positions(
    df: DataFrame, order_by: Sequence[Column | str], dtype: str = "int"
) -> tuple[DataFrame, int]:
    """Return the materialized rows with a 0-based global `position`, and the row count.

    Only partition sizes are collected to the driver. Use `int` for positions that index an array, and `bigint` for
    anything that grows with the data.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    # The lower 33 bits hold the row number within the partition, and the upper bits hold the partition ID.
    partition_id = F.shiftright("_id", 33).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    position = (
        F.expr(f"array({', '.join(map(str, offsets))})")[partition_id]
        + F.col("_id") % 2**33
    )
    return indexed_df.select(*df.columns, position.cast(dtype).alias("position")), sum(
        sizes.values()
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as `output_col`."""
    return _with_window_columns(
        _slice(df, keys, order_by), keys, order_by, order_by
    ).select(*df.columns, F.col("_position").alias(output_col))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the preceding row's `value_cols` that is null for the first row of each group."""
    windowed_df = _with_window_columns(
        _slice(df, keys, order_by), keys, order_by, value_cols
    )
    return windowed_df.select(*df.columns, F.col("_previous").alias("previous"))


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the first row of each run of consecutive rows with equal `value_cols`, using null-safe equality.

    Adds `run_no` (1-based within each group), `run_length`, and `next_run`: the order columns of the next run's first
    row, as a struct that is null for the last run.
    """
    windowed_df = _with_window_columns(
        _slice(df, keys, order_by), keys, order_by, value_cols
    )
    run_starts = windowed_df.filter(
        ~F.col("_previous").eqNullSafe(F.struct(*value_cols))
    )
    run_starts = materialize(
        run_starts.select(
            *df.columns, _SLICE_COLUMN, F.col("_remaining").alias("_rows_to_end")
        )
    )
    return _with_window_columns(
        run_starts, keys, order_by, [*order_by, "_rows_to_end"]
    ).select(
        *df.columns,
        F.col("_position").alias("run_no"),
        (F.col("_rows_to_end") - F.coalesce("_next._rows_to_end", F.lit(0))).alias(
            "run_length"
        ),
        F.col("_next").dropFields("_rows_to_end").alias("next_run"),
    )


def _slice(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    # Range bounds are resampled on every evaluation, so materialize the partition IDs before using them.
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )


def _with_window_columns(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add `_position`, `_remaining` (rows left in the group, including this one), `_previous` and `_next`."""
    value = F.struct(*value_cols)
    sort_key = F.struct(*order_by)
    summaries = partitioned_df.groupBy(*keys, _SLICE_COLUMN).agg(
        F.count("*").alias("size"),
        F.min_by(value, sort_key).alias("head"),
        F.max_by(value, sort_key).alias("tail"),
    )
    group_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    boundaries = summaries.select(
        *keys,
        _SLICE_COLUMN,
        F.sum("size")
        .over(group_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_rows_before"),
        F.sum("size")
        .over(group_window.rowsBetween(1, Window.unboundedFollowing))
        .alias("_rows_after"),
        F.lag("tail").over(group_window).alias("_row_before"),
        F.lead("head").over(group_window).alias("_row_after"),
    ).filter("_rows_before IS NOT NULL OR _rows_after IS NOT NULL")

    local_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    row_number = F.row_number().over(local_window)
    size = F.count("*").over(
        local_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return partitioned_df.join(boundaries, [*keys, _SLICE_COLUMN], "left").select(
        *partitioned_df.columns,
        (F.coalesce("_rows_before", F.lit(0)) + row_number).alias("_position"),
        (F.coalesce("_rows_after", F.lit(0)) + size - row_number + 1).alias(
            "_remaining"
        ),
        F.coalesce(F.lag(value).over(local_window), "_row_before").alias("_previous"),
        F.coalesce(F.lead(value).over(local_window), "_row_after").alias("_next"),
    )
