"""Item pairs from a wide catalog are processed in small batches in Python and without item names in Spark."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from reelwire.operators.pair_sums import _compute_partial_sums


@pytest.mark.parametrize(("n_rows", "n_cells"), [(1000, 100), (1_000_000, 2)])
def test_partial_sums_peak_memory_is_bounded(n_rows, n_cells):
    offsets = np.arange(n_rows + 1) * n_cells
    positions = np.arange(n_rows * n_cells)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (positions.astype(np.int32), np.ones(len(positions)))
    )
    batch = pa.record_batch(
        [*list_arrays, np.full(n_rows, -1)], ["positions", "values", "split"]
    )
    tracemalloc.start()
    try:
        n_pairs = sum(
            map(len, _compute_partial_sums(iter([batch]), len(positions), None))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_pairs == n_rows * n_cells * (n_cells - 1) // 2
    assert peak_bytes < 64 << 20
