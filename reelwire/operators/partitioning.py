"""Bound task memory by repartitioning on row count and slicing Arrow batches by size.

Spark sizes partitions by compressed bytes. A narrow numeric row takes 10 to 20 times more space in a hash table or a
sort, so a single task can receive millions of rows and need a gigabyte of memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROWS_PER_TASK = 1_000_000


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition a narrow DataFrame by `keys`, targeting at most `ROWS_PER_TASK` rows per partition.

    A downstream aggregation, window or inner join on these keys then needs no extra shuffle. Inputs within the limit
    are returned unchanged. `n_rows` is the row count or an upper estimate; if omitted, `df` is counted and should
    therefore be materialized.
    """
    n_partitions = math.ceil((df.count() if n_rows is None else n_rows) / ROWS_PER_TASK)
    if n_partitions <= 1:
        return df
    return df.repartition(
        max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def slice_by_size(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split `batch` into consecutive slices whose `sizes`, excluding each slice's last row, total less than `limit`."""
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit)) + 1
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([0, *boundaries, len(batch)])
    )
