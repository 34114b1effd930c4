from __future__ import annotations

import random

import pyarrow as pa
import pytest

from reelwire.llm import decontamination
from reelwire.llm.decontamination import (
    SHARD_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from reelwire.llm.queries import benchmark_overlap
from reelwire.llm.queries_sql import BENCHMARK_OVERLAP
from reelwire.llm.tokens import Tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    documents,
    get_executed_plan,
    with_conflicting_columns,
    create_df_with_ids,
    words_of,
)
from tests.support import assert_matches_sql

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


def brute_force_contamination(
    text: str | None, items: list[tuple], window_size: int
) -> tuple[int, int, list[str]]:
    words = words_of(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words_of(item_text)
        width = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 300])
def test_hits_match_brute_force(spark, shard_bytes):
    rng = random.Random(3)

    def generate_random_text(max_words: int) -> str:
        return "".join(
            rng.choice("abcABé") + rng.choice([" ", ", ", "-"])
            for _ in range(rng.randint(2, max_words))
        )

    items = [(index, generate_random_text(9)) for index in range(14)]
    items += [
        items[0],
        (1, "x"),
        (None, "one two"),
        (20, None),
        (21, "?"),
        (22, items[2][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(30) for _ in range(80)),
        "q " * 150_000 + items[3][1],
    ]
    actual = find_contamination(
        documents(spark, texts),
        create_df_with_ids(spark, items, ITEMS_SCHEMA),
        4,
        shard_bytes=shard_bytes,
    )
    assert [
        (row["n_words"], row["n_hit"], row["item_ids"])
        for row in collect_sorted_by_id(actual)
    ] == [brute_force_contamination(text, items, 4) for text in texts]


def test_hash_collision_is_not_a_hit(spark):
    shard = create_df_with_ids(spark, [("7", "a b")], "item_id STRING, text STRING")
    window_index = decontamination._broadcast_window_index(shard, 2).value
    tokens = Tokens(pa.array(["a b"]))
    assert decontamination._find_hits(tokens, window_index)[0].all()
    colliding_index = window_index | {
        "words": pa.array([b"a", b"c"], pa.large_binary())
    }
    assert not decontamination._find_hits(tokens, colliding_index)[0].any()


def test_removes_contaminated_spans_or_documents(spark):
    nine_words = PASSAGE.partition(" ten")[0]
    rows = [
        (0, f"É: {PASSAGE.upper()}. Rest {PASSAGE}"),
        (1, nine_words),
        (1, nine_words),
        (2, "ten"),
        (None, None),
    ]
    docs = with_conflicting_columns(
        create_df_with_ids(spark, rows), "n_hit", "_foundn_hit"
    )
    benchmark = create_df_with_ids(spark, [(0, PASSAGE)], ITEMS_SCHEMA)
    assert collect_column(remove_contaminated_spans(docs, benchmark), "text") == [
        "É: . Rest ",
        nine_words,
        nine_words,
        "ten",
        None,
    ]
    assert (
        collect_sorted_by_id(drop_contaminated(docs, benchmark))
        == collect_sorted_by_id(docs)[1:]
    )


def test_empty_tables(spark):
    assert collect_column(
        find_contamination(
            documents(spark, [PASSAGE]), create_df_with_ids(spark, [], ITEMS_SCHEMA)
        ),
        "n_hit",
    ) == [0]
    assert (
        find_contamination(
            documents(spark, []),
            create_df_with_ids(spark, [(0, PASSAGE)], ITEMS_SCHEMA),
        ).collect()
        == []
    )


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir):
    overlap = benchmark_overlap(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(overlap)
    assert_matches_sql(overlap, sample_dir, BENCHMARK_OVERLAP)
