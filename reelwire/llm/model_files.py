"""Save and load a fitted model's arrays on any Spark-supported file system, for reuse on other corpora."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from reelwire.sources import filesystem
from reelwire.sources.tables import write_table

_ROW_BYTES = 1 << 20


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Serialise the arrays to `.npz` and write the bytes as a table of chunks keyed by byte offset."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    data = buffer.getvalue()
    offsets = range(0, len(data), _ROW_BYTES)
    chunks = pa.table(
        {
            "start": offsets,
            "piece": [data[offset : offset + _ROW_BYTES] for offset in offsets],
        }
    )
    write_table(spark.createDataFrame(chunks), path)


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the saved arrays, keyed by name. Pickle is disabled, so an untrusted model cannot execute code."""
    filesystem.require_paths(spark, path)
    chunks = spark.read.parquet(path).toArrow().sort_by("start")["piece"]
    return dict(np.load(io.BytesIO(b"".join(chunks.to_pylist())), allow_pickle=False))
