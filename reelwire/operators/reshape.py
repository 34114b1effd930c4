"""Pivot and unpivot between wide format (one column per label) and long format (one row per label)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

_DENSE_CELLS = 2_000_000


def unpivot_flags(
    df: DataFrame,
    id_cols: Sequence[str],
    labels: Mapping[str, str],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the columns in `labels` into rows holding each column's label and value, keeping nulls."""
    return df.unpivot(
        list(id_cols),
        [F.col(column).alias(name) for column, name in labels.items()],
        label_col,
        value_col,
    )


def pivot_matrix(
    sparse_df: DataFrame,
    row_col: str,
    positions_col: str,
    values_col: str,
    names: Sequence[str],
    offset: int = 0,
) -> DataFrame:
    """Pivot sparse rows to dense columns, mapping position `offset + i` to `names[i]` and filling gaps with 0.

    `GroupedData.pivot` would shuffle every zero, and is slow to plan for thousands of columns.
    """
    temp_names = [f"_{index}" for index in range(len(names))]
    chunk_size = _DENSE_CELLS // (len(names) + 1)

    def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            dense = np.zeros((len(temp_names), len(chunk)))
            row_idx = np.repeat(
                np.arange(len(chunk)), chunk[positions_col].value_lengths()
            )
            col_idx = chunk[positions_col].flatten().to_numpy() - offset
            in_range = (col_idx >= 0) & (col_idx < len(temp_names))
            dense[col_idx[in_range], row_idx[in_range]] = (
                chunk[values_col].flatten().to_numpy()[in_range]
            )
            yield pa.record_batch([chunk[row_col], *dense], [row_col, *temp_names])

    schema = StructType(
        [
            sparse_df.schema[row_col],
            *(StructField(name, DoubleType()) for name in temp_names),
        ]
    )
    return (
        sparse_df.select(row_col, positions_col, values_col)
        .mapInArrow(densify, schema)
        .toDF(row_col, *names)
    )
