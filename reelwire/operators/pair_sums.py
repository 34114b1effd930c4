"""Pairwise column dot products of a sparse matrix packed by row.

A self-join on the row key would expand a row of n cells into n^2 Spark rows. Instead, each row is stored as two
arrays, and each task aggregates its products in memory and emits only partial sums.

To handle skew, very long rows are split into segments. Each pair of segments is a separate work unit of bounded size,
distributed across the cluster like any other row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwire.operators.partitioning import repartition_if_large, slice_by_size
from reelwire.scratch import materialize

SEGMENT_CELLS = 2048
# Up to this many columns, each task uses dense accumulators with one entry per column pair (64 MB in total).
MAX_DENSE_COLUMNS = 2048
# Products a task holds in memory at once. Above `MAX_DENSE_COLUMNS`, each chunk's sums are emitted immediately.
CHUNK_PRODUCTS = 250_000

_PairSums = tuple[np.ndarray, np.ndarray, np.ndarray]


class PackedRows(NamedTuple):
    segments: DataFrame  # row, n_segments, segment, positions, values
    n_columns: int
    has_long_rows: bool

    def count_rows(self) -> int:
        n_long = (
            self.segments.filter("n_segments > 1").select("row").distinct().count()
            if self.has_long_rows
            else 0
        )
        return self.segments.filter("n_segments = 1").count() + n_long

    def count_products(self) -> int:
        """Estimate the number of cell pairs that share a row."""
        return int(
            self.segments.selectExpr(
                "sum(n_segments * pow(size(positions), 2)) / 2"
            ).first()[0]
            or 0
        )

    def cells(self) -> DataFrame:
        return self.segments.selectExpr(
            "row", "inline(arrays_zip(positions, values)) AS (position, value)"
        )

    def whole_rows(self) -> DataFrame:
        """Merge segments into full rows (`row`, `positions`, `values`) of at most `n_columns` cells each."""
        short_rows = self.segments.filter("n_segments = 1").select(
            "row", "positions", "values"
        )
        merged_arrays = (
            F.flatten(F.collect_list(name)) for name in ("positions", "values")
        )
        long_rows = (
            self.segments.filter("n_segments > 1").groupBy("row").agg(*merged_arrays)
        )
        return short_rows.union(long_rows) if self.has_long_rows else short_rows


def pack_rows(cells: DataFrame, n_columns: int) -> PackedRows:
    """Pack `cells` into row segments and materialize them.

    Each cell must appear once, with a `row`, a `position` (0 to `n_columns - 1`) and a non-null `value`.
    """
    if n_columns <= SEGMENT_CELLS:
        cells = cells.withColumn("n_segments", F.lit(1))
        has_long_rows = False
    else:
        # Materialized cells are read back in splits of many millions, which one task would otherwise have to sort.
        cells = repartition_if_large(materialize(cells), ["row"])
        sizes = cells.groupBy("row").agg(
            F.ceil(F.count("*") / SEGMENT_CELLS).cast("int").alias("n_segments")
        )
        long_rows = materialize(sizes.filter("n_segments > 1"))
        cells = cells.join(long_rows, "row", "left").fillna(1, ["n_segments"])
        has_long_rows = not long_rows.isEmpty()
    segment = F.when(
        F.col("n_segments") > 1, F.pmod(F.hash("position"), F.col("n_segments"))
    ).otherwise(0)
    segments = cells.groupBy("row", "n_segments", segment.alias("segment")).agg(
        F.collect_list(F.col("position").cast("int")).alias("positions"),
        F.collect_list(F.col("value").cast("double")).alias("values"),
    )
    return PackedRows(materialize(segments), n_columns, has_long_rows)


def pair_sums(matrix: PackedRows, min_product: float | None = None) -> DataFrame:
    """Compute the dot product `dot` and co-occurrence count `n_shared` for each column pair `a < b` sharing a row.

    If `min_product` is set, smaller products are filtered out map-side, before aggregation.
    """
    aggregate = partial(
        _compute_partial_sums, n_columns=matrix.n_columns, min_product=min_product
    )
    partial_sums = _pieces(matrix).mapInArrow(
        aggregate, "a INT, b INT, dot DOUBLE, n_shared BIGINT"
    )
    if matrix.n_columns > MAX_DENSE_COLUMNS:
        # Most pairs in a wide matrix occur once, so a map-side combine would hold nearly all of them in memory.
        if min_product is None:
            partial_sums = repartition_if_large(
                partial_sums, ["a", "b"], matrix.count_products()
            )
        else:
            partial_sums = repartition_if_large(materialize(partial_sums), ["a", "b"])
    return partial_sums.groupBy("a", "b").agg(
        F.sum("dot").alias("dot"), F.sum("n_shared").alias("n_shared")
    )


def _pieces(matrix: PackedRows) -> DataFrame:
    """Build work units: `positions` and `values` of one segment (`split` is -1), or two concatenated at `split`."""
    single_segments = matrix.segments.selectExpr("positions", "values", "-1 AS split")
    if not matrix.has_long_rows:
        return single_segments
    replicas = matrix.segments.filter("n_segments > 1").selectExpr(
        "*", "explode(sequence(0, n_segments - 1)) AS other"
    )
    lower = replicas.filter("segment < other")
    upper = replicas.filter("segment > other").selectExpr(
        "row",
        "other AS segment",
        "segment AS other",
        "positions AS more_positions",
        "values AS more_values",
    )
    # Work units are small but compute-heavy, so set the partition count to stop AQE from coalescing them by size.
    n_partitions = int(
        single_segments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    paired = lower.join(upper, ["row", "segment", "other"]).repartition(n_partitions)
    return single_segments.union(
        paired.selectExpr(
            "positions || more_positions", "values || more_values", "size(positions)"
        )
    )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], n_columns: int, min_product: float | None
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for sub_batch in slice_by_size(
            batch, batch["positions"].value_lengths().to_numpy(), CHUNK_PRODUCTS
        )
        for chunk in _iter_pair_products(sub_batch, n_columns)
    )
    if min_product is not None:
        chunks = (
            (pair_ids[products >= min_product], products[products >= min_product])
            for pair_ids, products in chunks
        )
    sums = (
        _aggregate_dense(chunks, n_columns)
        if n_columns <= MAX_DENSE_COLUMNS
        else _aggregate_by_sorting(chunks)
    )
    for pair_ids, dots, counts in sums:
        a, b = np.divmod(pair_ids, n_columns)
        yield pa.record_batch(
            [a.astype(np.int32), b.astype(np.int32), dots, counts],
            ["a", "b", "dot", "n_shared"],
        )


def _iter_pair_products(
    batch: pa.RecordBatch, n_columns: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of `(pair_ids, products)`, where each column pair is encoded as `a * n_columns + b`."""
    positions = batch["positions"].flatten().to_numpy().astype(np.int64)
    values = batch["values"].flatten().to_numpy()
    sizes = batch["positions"].value_lengths().to_numpy()
    ends = np.repeat(np.cumsum(sizes), sizes)
    split = np.repeat(batch["split"].to_numpy(), sizes)
    upper_start = ends - np.repeat(sizes, sizes) + split

    # Within one segment, pair each cell with all later cells. Across two, pair each lower cell with all upper cells.
    cell_idx = np.arange(len(positions))
    right_start = np.where(
        split < 0, cell_idx + 1, np.where(cell_idx < upper_start, upper_start, ends)
    )
    n_pairs = ends - right_start

    for chunk in np.split(
        cell_idx, np.flatnonzero(np.diff(np.cumsum(n_pairs) // CHUNK_PRODUCTS)) + 1
    ):
        counts = n_pairs[chunk]
        right_idx = np.arange(counts.sum()) + np.repeat(
            right_start[chunk] - (np.cumsum(counts) - counts), counts
        )
        left = np.repeat(positions[chunk], counts)
        right = positions[right_idx]
        pair_ids = np.minimum(left, right) * n_columns + np.maximum(left, right)
        yield pair_ids, np.repeat(values[chunk], counts) * values[right_idx]


def _aggregate_dense(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]], n_columns: int
) -> Iterator[_PairSums]:
    dots = np.zeros(n_columns**2)
    counts = np.zeros(n_columns**2, np.int64)
    for pair_ids, products in chunks:
        np.add.at(dots, pair_ids, products)
        np.add.at(counts, pair_ids, 1)
    unique_ids = np.flatnonzero(counts)
    yield unique_ids, dots[unique_ids], counts[unique_ids]


def _aggregate_by_sorting(
    chunks: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[_PairSums]:
    for pair_ids, products in chunks:
        if len(pair_ids):
            unique_ids, inverse, counts = np.unique(
                pair_ids, return_inverse=True, return_counts=True
            )
            yield unique_ids, np.bincount(inverse, products), counts
