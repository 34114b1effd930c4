"""Helpers for running NumPy code over a text column in size-bounded blocks.

A text larger than the block size gets its own block and needs 10 to 40 times its size in working memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_text_blocks(
    texts: pa.Array, *extra_arrays: pa.Array
) -> Iterator[tuple[pa.Array, ...]]:
    """Yield aligned slices of equal-length arrays, each with at most `BLOCK_BYTES` of text or one oversized text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1,
            start + 1,
        )
        yield tuple(array[start:end] for array in (texts, *extra_arrays))
        start = end


def with_block_columns(
    df: DataFrame,
    compute: Callable[..., Mapping[str, Any]],
    schema: str,
    text: Column,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in `schema`, which `compute` returns by name for each block of `text` and `extra_cols`.

    Only those inputs are serialized to the Python workers. A new column replaces an input column of the same name.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_text_blocks(*batch.flatten()):
                outputs = compute(*block)
                yield pa.StructArray.from_arrays(
                    [pa.array(outputs[f.name], f.type) for f in fields], fields=fields
                )

    # The UDF is deterministic, but marking it otherwise stops Spark from re-evaluating it for each filter on it.
    block_udf = F.arrow_udf(compute_blocks, result_type).asNondeterministic()
    udf_args = F.struct(
        *(column.alias(f"argument_{i}") for i, column in enumerate((text, *extra_cols)))
    )
    result_col = unique_column_name(df, "result")
    result_df = df.withColumn(result_col, block_udf(udf_args))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name, also usable as a prefix, that does not collide with any column of `df`."""
    name = f"_{base_name}"
    while any(column.lower().startswith(name) for column in df.columns):
        name += "_"
    return name


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def segment_count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment of `mask`. Faster than `segment_sum` for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
