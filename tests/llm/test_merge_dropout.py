from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from reelwire.llm import merge_dropout
from reelwire.llm.merge_dropout import MODEL_FILE, Vocabulary, decode, encode
from reelwire.llm.queries import document_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    documents,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
    create_df_with_ids,
)
from tests.support import read_records

TEXT_FRAGMENTS = [
    *"etahs =-.\n\r",
    "    ",
    "tion",
    "the",
    "é",
    "梦",
    "\U000f0000",
    "<s>",
    "=" * 40,
    "er" * 20,
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )


def encode_texts(vocabulary: Vocabulary, texts: list[str], dropout: float) -> pa.Array:
    return vocabulary.encode(
        pa.array(texts, pa.string()), np.arange(len(texts)) << 48, dropout
    )


@given(TEXTS)
def test_token_ids_match_sentencepiece_without_dropout(vocabulary, library, texts):
    assert encode_texts(vocabulary, texts, 0.0).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_token_ids_match_sentencepiece_on_sample_documents(
    vocabulary, library, sample_dir
):
    texts = [row["text"] or "" for row in read_records(sample_dir, "documents")]
    assert encode_texts(vocabulary, texts, 0.0).to_pylist() == library.encode(
        texts, num_threads=1
    )


@given(
    TEXTS | st.lists(st.text(), min_size=1) | st.just(["▁ a▁", "\0"]),
    st.sampled_from([0.0, 0.1, 0.5, 1.0]),
)
def test_every_segmentation_decodes_to_original_text(
    vocabulary, library, texts, dropout
):
    token_ids = encode_texts(vocabulary, texts, dropout)
    assert vocabulary.decode(token_ids).to_pylist() == texts
    assert [library.decode(sequence) for sequence in token_ids.to_pylist()] == texts


@given(TEXTS)
def test_long_and_short_run_code_paths_skip_same_merges(vocabulary, texts):
    encodings = []
    for max_run_length in (1, 10_000):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(merge_dropout, "_LONGEST_JOINT_RUN", max_run_length)
            encodings.append(encode_texts(vocabulary, texts, 0.3))
    assert encodings[0] == encodings[1]


@given(TEXTS.map("".join))
def test_token_ids_are_independent_of_block_size(vocabulary, text):
    expected = encode_texts(vocabulary, [text], 0.3)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merge_dropout, "BLOCK_BYTES", 7)
        assert encode_texts(vocabulary, [text], 0.3) == expected


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1.0])
def test_merges_are_skipped_at_dropout_rate(vocabulary, dropout):
    n_words = 20_000
    n_skipped = (
        len(encode_texts(vocabulary, [" ".join(n_words * "a")], dropout)[0]) - n_words
    )
    assert n_skipped / n_words == pytest.approx(dropout, abs=0.01)


def test_token_ids_depend_on_seed_but_not_partitioning(spark, vocabulary):
    docs = documents(spark, 6 * [generate_text(random.Random(1), 200)])
    baseline_ids = collect_column(encode(docs, vocabulary), "token_ids")
    assert len(set(map(tuple, baseline_ids))) == 6
    assert (
        collect_column(encode(docs.repartition(5), vocabulary), "token_ids")
        == baseline_ids
    )
    assert collect_column(encode(docs, vocabulary, seed=1), "token_ids") != baseline_ids


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(2), 100_000)]),
        (50, "twice"),
        (50, "twice"),
        (None, "no id"),
    ]
    encoded_df = encode(
        with_conflicting_columns(
            create_df_with_ids(spark, rows), "token_ids", "lossless"
        ),
        vocabulary,
    )
    actual = collect_sorted_by_id(decode(encoded_df, vocabulary))
    assert [row["text"] for row in actual] == [text or "" for _, text in rows]
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"]) for row in actual
    )
    assert actual[0]["token_ids"] == [] and actual[-3] == actual[-2]
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


def test_decode_handles_null_special_and_invalid_token_ids(spark, vocabulary, library):
    sequences = [
        None,
        [1, *library.encode("hi"), None, 2],
        [library.piece_to_id("<0xFF>")],
    ]
    encoded_df = create_df_with_ids(
        spark, enumerate(sequences), "doc_id BIGINT, token_ids ARRAY<INT>"
    )
    assert collect_column(decode(encoded_df, vocabulary), "text") == [
        "",
        "hi",
        "\N{REPLACEMENT CHARACTER}",
    ]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[len(library)]]))


def test_query_encodes_every_document_without_a_shuffle(spark, sample_dir):
    encoded_df = document_pieces(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert encoded_df.filter("lossless").count() == len(
        read_records(sample_dir, "documents")
    )
