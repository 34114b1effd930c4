"""Tests that operators match brute-force reference implementations, including on skewed keys."""

from __future__ import annotations

import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelwire.operators.components import connected_components
from reelwire.operators.factors import factorize
from reelwire.operators.grouping import last_per_key, distinct_count_exceeds
from reelwire.operators.joins import broadcast_if_small, prefilter_by_bitmap
from reelwire.operators.pair_sums import MAX_DENSE_COLUMNS, pack_rows, pair_sums
from reelwire.operators.phrases import find_phrases
from reelwire.operators.ranking import top_k
from reelwire.operators.sequences import (
    collapse_runs,
    number_rows,
    with_positions,
    with_previous,
)
from tests import plain
from tests.support import assert_same_rows, to_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def events() -> list[tuple]:
    """Return sorted (key, time, value) rows. The hot key has a run that spans several range partitions."""
    rng = random.Random(2)
    values = [rng.choice([None, 1, 2]) for _ in range(100)]
    hot_key_rows = [
        ("hot", time, value)
        for time, value in enumerate(values + [None] * 200 + values)
    ]
    return [("a", 5, None), *hot_key_rows, ("x", 1, 1), ("x", 2, 1), ("y", 1, 1)]


def create_events_df(spark, events):
    return spark.createDataFrame(events[::-1], "key STRING, time INT, value INT")


def group_by_key(events) -> list[list[tuple]]:
    return [list(rows) for _, rows in groupby(events, lambda row: row[0])]


def test_number_rows_across_partitions(spark, events):
    numbered_df = number_rows(create_events_df(spark, events), ["key"], ["time"], "n")
    assert_same_rows(
        numbered_df,
        [(*row, n) for rows in group_by_key(events) for n, row in enumerate(rows, 1)],
    )
    assert (
        numbered_df.filter("key = 'hot'")
        .select(F.spark_partition_id(), "n")
        .groupBy(1)
        .max("n")
        .count()
        > 1
    )


def test_with_positions_follows_sort_order(spark, events):
    indexed_df, n_rows = with_positions(
        create_events_df(spark, events), [F.desc("key"), F.desc("time")]
    )
    assert_same_rows(
        indexed_df, [(*row, position) for position, row in enumerate(events[::-1])]
    )
    assert n_rows == len(events)


def test_with_previous_across_partitions(spark, events):
    lagged_df = with_previous(
        create_events_df(spark, events), ["key"], ["time"], ["time"]
    ).select("key", "time", "previous.time")
    pairs = (
        pair
        for group in group_by_key(events)
        for pair in pairwise([(None, None), *group])
    )
    assert_same_rows(
        lagged_df.collect(),
        [(*row[:2], previous_row[1]) for previous_row, row in pairs],
    )


def test_collapse_runs_across_partitions(spark, events):
    expected = []
    for rows in group_by_key(events):
        runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], number, len(run), end)
            for number, (run, end) in enumerate(zip(runs, end_times), 1)
        ]
    result_df = collapse_runs(
        create_events_df(spark, events), ["key"], ["time"], ["value"]
    )
    assert_same_rows(result_df.withColumn("next_run", F.col("next_run.time")), expected)


def test_last_per_key_keeps_latest_row_even_with_nulls(spark):
    events_df = create_events_df(
        spark, [("a", None, 1), ("a", 1, 2), ("a", 2, None), ("b", None, 3)]
    )
    assert_same_rows(
        last_per_key(events_df, ["key"], ["time"]), [("a", 2, None), ("b", None, 3)]
    )


def test_top_k_with_fewer_than_k_rows(spark):
    keys_df = (
        spark.range(100).groupBy((F.col("id") % 5).alias("key")).count().select("key")
    )
    assert to_tuples(top_k(keys_df, ["key"], k=200)) == [
        (key, key + 1) for key in range(5)
    ]


def test_top_k_with_offset(spark):
    assert to_tuples(top_k(spark.range(100), [F.desc("id")], k=2, skip=1)) == [
        (98, 2),
        (97, 3),
    ]


@pytest.mark.parametrize(
    ("n_columns", "segment_cells"), [(200, 200), (200, 30), (MAX_DENSE_COLUMNS + 1, 30)]
)
def test_pair_sums_match_dense_matrix_product(
    spark, monkeypatch, n_columns, segment_cells
):
    monkeypatch.setattr("reelwire.operators.pair_sums.SEGMENT_CELLS", segment_cells)
    rng = np.random.default_rng(3)
    observed = rng.random((40, 200)) < np.array([1, 0.5, *[0.05] * 38])[:, None]
    values = rng.integers(-1, 6, observed.shape) * observed
    cells = [
        (int(row), int(column), float(values[row, column]))
        for row, column in zip(*np.nonzero(observed))
    ]
    packed = pack_rows(
        spark.createDataFrame(cells, "row INT, position INT, value DOUBLE"), n_columns
    )

    gram = values.T @ values
    overlap = observed.T.astype(int) @ observed
    expected = [
        (int(a), int(b), float(gram[a, b]), int(overlap[a, b]))
        for a, b in zip(*np.nonzero(np.triu(overlap, 1)))
    ]
    assert_same_rows(pair_sums(packed), expected)
    assert_same_rows(
        packed.whole_rows().selectExpr("row", "inline(arrays_zip(positions, values))"),
        cells,
    )
    assert (
        packed.count_rows() == packed.whole_rows().count() == observed.any(axis=1).sum()
    )
    assert (
        packed.segments.agg(F.max(F.size("positions"))).first()[0]
        <= 1.5 * segment_cells
    )


def dense_correlation_pairs(values: np.ndarray) -> list[tuple]:
    titles, correlation = plain.column_correlations(
        range(values.shape[1]), values[values.any(axis=1)]
    )
    overlap = (values != 0).T.astype(int) @ (values != 0)
    return [
        (
            f"{titles[a]:04d}",
            f"{titles[b]:04d}",
            float(correlation[a, b]),
            int(overlap[titles[a], titles[b]]),
        )
        for a, b in zip(*np.triu_indices(len(titles), 1))
    ]


@pytest.mark.parametrize("threshold", [0, 35, 63, 64])
def test_distinct_count_exceeds_is_exact_around_threshold(spark, threshold):
    groups_df = spark.range(200, numPartitions=2).selectExpr(
        "id AS size", "explode_outer(sequence(0, id)) AS user"
    )
    votes_df = groups_df.selectExpr(
        "size", "explode(array_repeat(nullif(user, 0), 3)) AS user"
    ).repartition(5)
    result_df = votes_df.groupBy("size").agg(distinct_count_exceeds("user", threshold))
    assert_same_rows(result_df, [(size, size > threshold) for size in range(200)])


@pytest.mark.parametrize("edges_per_task", [100, 100_000])
def test_connected_components_on_chain_star_and_random_edges(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr("reelwire.operators.components.EDGES_PER_TASK", edges_per_task)
    rng = random.Random(4)
    chain = rng.sample(range(1500), 1500)
    edges = [
        *pairwise(chain),
        *((2999, leaf) for leaf in range(2000, 2999)),
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3300, 3600)) for _ in range(250)
    ]
    expected = plain.components(edge for edge in edges if edge[0] != edge[1])
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a INT, b INT")),
        expected.items(),
    )


@pytest.mark.parametrize("max_broadcast_chars", [1000, 20])
def test_find_phrases_is_independent_of_shard_count(spark, max_broadcast_chars):
    phrases = [
        "Acme",
        "ACME",
        "acme bank of the north",
        "acme bank of the south",
        "a.c+",
        "\xc5",
        "",
        "x",
    ]
    texts = [
        "The ACME Bank of the North",
        "a.c+ abcc",
        "\xe5 acme acme",
        "\N{CLAPPER BOARD}\nx",
        "acm",
        "",
        None,
    ]
    matches_df = find_phrases(
        spark.createDataFrame(enumerate(texts), "id INT, text STRING"),
        ["id"],
        spark.createDataFrame([(phrase,) for phrase in phrases], "phrase STRING"),
        max_broadcast_chars,
    )
    lowercased = [(text or "").lower() for text in texts]
    assert_same_rows(
        matches_df,
        [
            (n, p)
            for n, text in enumerate(lowercased)
            for p in phrases
            if p and p.lower() in text
        ],
    )


def test_lowercasing_is_independent_of_shard_count(spark):
    # Only recent Unicode versions define U+A7CB, the uppercase form of U+0264.
    texts_df = spark.createDataFrame([(1, "\ua7cbx")], "id INT, text STRING")
    phrases_df = spark.createDataFrame([("\u0264x",), ("X",)], "phrase STRING")
    assert_same_rows(
        find_phrases(texts_df, ["id"], phrases_df, 2),
        find_phrases(texts_df, ["id"], phrases_df),
    )


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = prefilter_by_bitmap(
        spark.range(-300_000, 300_000), spark.range(-300_000, 300_000, 3), "id"
    )
    assert filtered_df.filter("id % 3 = 0").count() == 200_000
    assert 0 < filtered_df.filter("id % 3 != 0").count() < 1000


def test_broadcast_if_small_enforces_size_limit_and_fixed_width_types(spark):
    df = spark.range(100)
    assert broadcast_if_small(df, 1600) is not df and broadcast_if_small(df, 1599) is df
    with pytest.raises(TypeError):
        broadcast_if_small(df.selectExpr("string(id)"))


def test_factorize_recovers_low_rank_matrix_with_users_across_partitions(spark):
    rng = np.random.default_rng(8)
    values = rng.normal(size=(300, 2)) @ rng.normal(size=(2, 12))
    observed = (rng.random(values.shape) < 0.7) | (np.arange(12) == 0)
    cells = [
        (2**40 + int(user), int(item), float(values[user, item]))
        for user, item in zip(*np.nonzero(observed))
    ]
    factors = factorize(
        spark.createDataFrame(cells, "user_id BIGINT, item_id BIGINT, value DOUBLE"),
        2,
        6,
        1e-4,
        0,
    )
    user_factors, item_factors = (
        np.array([vector for _, vector in sorted(to_tuples(df))]) for df in factors
    )
    assert (
        np.sqrt(np.mean((user_factors @ item_factors.T - values)[~observed] ** 2))
        < 0.05
    )


def test_factors_match_whether_item_vectors_are_broadcast_or_joined(
    spark, many_partitions
):
    cells_df = spark.range(900).selectExpr(
        "id DIV 9 AS user_id", "id * 7 % 20 AS item_id", "sin(id) AS value"
    )
    broadcast_factors, joined_factors = (
        factorize(cells_df, 2, 2, 0.1, 0, limit) for limit in (1 << 20, 0)
    )
    for broadcast_df, joined_df in zip(broadcast_factors, joined_factors):
        assert dict(to_tuples(broadcast_df)) == {
            key: pytest.approx(vector, abs=1e-5) for key, vector in to_tuples(joined_df)
        }
