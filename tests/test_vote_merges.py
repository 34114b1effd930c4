"""Test the outcomes reported by vote table merges and the data read to compute them, using synthetic votes."""

from __future__ import annotations

import pytest

from reelwire.plans.ratings.facts import (
    merge_current_ratings,
    merge_votes,
    open_vote_table,
)
from reelwire.sources import keyed_table
from reelwire.sources.tables import SCHEMAS
from tests.support import assert_same_rows, append_table_file


@pytest.mark.parametrize("compact_after", [1, 2, keyed_table.COMPACT_AFTER])
def test_merge_outcomes_for_new_late_and_empty_batches(
    spark, tmp_path, monkeypatch, compact_after
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", compact_after)
    table = open_vote_table(spark, str(tmp_path))

    def merge_batch(*votes: tuple):
        return merge_votes(
            table, spark.createDataFrame(list(votes), SCHEMAS["ratings"])
        )

    first_result = merge_batch((1, 1, 3, 10), (1, 2, None, None))
    second_result = merge_batch((1, 1, 5, 9), (2, 1, 4, 20))
    third_result = merge_batch((1, 2, 1, None), (2, 1, 2, 21), (3, 1, None, None))
    empty_batch_result = merge_batch()

    assert_same_rows(
        first_result, [(1, 1, 3, 10, "inserted"), (1, 2, None, None, "inserted")]
    )
    assert_same_rows(
        second_result,
        [
            (1, 1, 3, 10, "updated"),
            (1, 2, None, None, "kept"),
            (2, 1, 4, 20, "inserted"),
        ],
    )
    expected_votes = [(1, 1, 3, 10), (1, 2, 1, None), (2, 1, 2, 21), (3, 1, None, None)]
    expected_outcomes = ["kept", "updated", "updated", "inserted"]
    assert_same_rows(
        third_result,
        [(*vote, outcome) for vote, outcome in zip(expected_votes, expected_outcomes)],
    )
    assert_same_rows(empty_batch_result, [(*vote, "kept") for vote in expected_votes])


def test_merge_is_idempotent_and_null_keys_never_match(spark, tmp_path):
    null_key_votes = [(1, None, 2, 10), (1, None, 4, 30), (None, 1, 5, 30)]
    append_table_file(
        tmp_path,
        "ratings",
        2
        * [
            *null_key_votes,
            (1, 1, 5, None),
            (1, 1, None, 30),
            (2, 1, 3, 30),
            (2, 1, 4, 30),
        ],
    )
    expected_in_both_runs = [
        *((*vote, "kept") for vote in null_key_votes),
        (1, 1, None, 30, "updated"),
    ]
    for outcome in ("inserted", "updated"):
        result = merge_current_ratings(
            spark, str(tmp_path), f"{tmp_path}/out", delivery_epoch=20
        )
        assert_same_rows(result, [*expected_in_both_runs, (2, 1, 4, 30, outcome)])
