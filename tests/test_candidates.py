"""Tests that candidates are scored within each user's partition and tasks emit only potential top-k results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwire.operators.candidates import score_candidates
from reelwire.operators.pair_sums import pack_rows
from reelwire.operators.ranking import top_k_per_group
from tests.support import assert_same_rows

CELLS = "row BIGINT, position INT, value DOUBLE"
LINKS = "position INT, neighbour INT, weight DOUBLE"


@pytest.mark.parametrize(
    ("broadcast_bytes", "segment_cells"), [(1 << 20, 40), (1 << 20, 8), (0, 8)]
)
def test_top_candidates_match_dense_matrix_product(
    spark, monkeypatch, broadcast_bytes, segment_cells
):
    monkeypatch.setattr("reelwire.operators.pair_sums.SEGMENT_CELLS", segment_cells)
    monkeypatch.setattr("reelwire.operators.candidates._PRODUCTS_AT_ONCE", 200)
    monkeypatch.setattr("reelwire.operators.partitioning.ROWS_PER_TASK", 80)
    rng = np.random.default_rng(1)
    values = rng.choice([-1, 2, 5], (30, 40)) * (
        rng.random((30, 40)) < np.array([1, 0.9, *[0.1] * 28])[:, None]
    )
    weights = rng.random((40, 40)) * (rng.random((40, 40)) < 0.15)
    cells = [
        (2**40 + int(user), int(item), float(values[user, item]))
        for user, item in zip(*np.nonzero(values))
    ]
    links = [
        (int(item), int(other), float(weights[item, other]))
        for item, other in zip(*np.nonzero(weights))
    ]
    packed_users = pack_rows(spark.createDataFrame(cells, CELLS), 40)
    scores_df = score_candidates(
        packed_users, spark.createDataFrame(links, LINKS), 3, broadcast_bytes
    )

    expected = []
    for user, scores in enumerate(values @ weights):
        top_items = sorted(
            np.flatnonzero((scores != 0) & (values[user] == 0)),
            key=scores.item,
            reverse=True,
        )[:3]
        expected += [
            (2**40 + user, int(item), float(scores[item]), rank)
            for rank, item in enumerate(top_items, 1)
        ]
    assert_same_rows(
        top_k_per_group(scores_df, ["user_id"], [F.desc("score")], 3), expected
    )


def test_emits_only_top_k_candidates_and_ties(spark):
    packed_users = pack_rows(
        spark.createDataFrame([(7, 0, 1.0), (8, 5, 1.0)], CELLS), 6
    )
    weights = {1: 0.5 - 4e-7, 2: 0.5, 3: 0.5 + 4e-7, 4: 0.4, 5: 0.9}
    links_df = spark.createDataFrame(
        [(0, item, weight) for item, weight in weights.items()], LINKS
    )
    assert_same_rows(
        score_candidates(packed_users, links_df, 2),
        [(7, item, weights[item]) for item in (1, 2, 3, 5)],
    )
    assert score_candidates(packed_users, links_df.limit(0), 2).isEmpty()
