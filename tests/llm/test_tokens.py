from __future__ import annotations

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelwire.llm.blocks import (
    BLOCK_BYTES,
    iter_text_blocks,
    sanitize_text,
    with_block_columns,
)
from reelwire.llm.tokens import Tokens, hash_shingles
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    get_executed_plan,
    with_conflicting_columns,
    words_of,
)

TEXT_FRAGMENTS = ["a", "A", "b", "abcdefgh", "é", "É", " ", " ", ".", "\0", "\n"]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@given(TEXTS)
def test_tokenizes_each_text_into_words(texts):
    tokens = Tokens(pa.array(["skipped", *texts])[1:])
    assert tokens.spellings().to_pylist() == [
        word.encode() for text in texts for word in words_of(text)
    ]
    assert tokens.counts.tolist() == [len(words_of(text)) for text in texts]


@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(texts, shingle_size):
    word_lists = [words for words in map(words_of, texts) if words]
    shingles = [
        tuple(words[i : i + shingle_size])
        for words in word_lists
        for i in range(max(len(words) - shingle_size + 1, 1))
    ]
    hashes = hash_shingles(Tokens(pa.array(texts, pa.string())), shingle_size)[
        0
    ].tolist()
    assert (
        len(set(zip(hashes, shingles, strict=True)))
        == len(set(hashes))
        == len(set(shingles))
    )


def test_blocks_are_size_bounded_without_splitting_texts():
    texts = [
        "x" * size
        for size in (
            BLOCK_BYTES // 3,
            BLOCK_BYTES // 2,
            BLOCK_BYTES // 3,
            3 * BLOCK_BYTES,
            0,
            1,
        )
    ]
    blocks = [block.to_pylist() for (block,) in iter_text_blocks(pa.array(texts))]
    assert blocks == [texts[:2], texts[2:3], texts[3:4], texts[4:]]


def test_block_columns_are_computed_once_and_replace_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, ["abc", None]), "SIZE")
    invalid_utf8_df = docs.withColumn(
        "text", F.concat("text", F.lit(b"\xff").cast("string"))
    )
    with_size_df = with_block_columns(
        invalid_utf8_df,
        lambda texts: {"size": [len(text) for text in texts.to_pylist()]},
        "size BIGINT",
        sanitize_text("text"),
    )
    filtered_df = with_size_df.filter("size > 0").drop("text")
    assert collect_sorted_by_id(filtered_df) == [
        {"doc_id": 0, "size": 4, "_result": "mine", "a.b": "mine"}
    ]
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
