from __future__ import annotations

import random

import pytest

import corpus_pipeline
from reelwire.llm.merge_dropout import Vocabulary, decode
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    collect_column,
    generate_text,
    with_conflicting_columns,
    create_df_with_ids,
    write_texts,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(25)
    clean_docs = [
        (generate_text(rng, 120, language), language)
        for language in 5 * list(SYLLABLES)
    ] + [(generate_text(rng, 60_000), None)]
    benchmark_text = generate_text(rng, 15)
    filler_text = generate_text(rng, 80)
    # The password is a dummy test value.
    dirty_texts = [
        None,
        "",
        "12 34",
        clean_docs[0][0],
        f"{clean_docs[4][0]} more",
        f"{filler_text} {benchmark_text}",
        "he on password=hunter22",
    ]
    rows = [
        (doc_id, text, lang, None, None)
        for doc_id, (text, lang) in enumerate(
            clean_docs + [(text, "aa") for text in dirty_texts]
        )
    ]
    docs = with_conflicting_columns(
        create_df_with_ids(spark, rows + rows[:1], DOCUMENTS_SCHEMA),
        "score",
        "n_hit",
        "class_id",
        "token_ids",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    encoded = corpus_pipeline.run(
        spark,
        write_texts(tmp_path, "benchmark", [benchmark_text], "item_id"),
        f"{tmp_path}/out",
    )

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    clean_ids = list(range(len(clean_docs)))
    assert [collect_column(df, "doc_id") for df in stage_outputs] == [
        [0, *clean_ids, 24, 25, 26, 27],
        [*clean_ids, 26, 27],
        [*clean_ids, 27],
        [*clean_ids, 27],
    ]
    assert all(
        row["n_chars"] == len(row["text"]) and row["score"] == "mine"
        for row in collect_sorted_by_id(stage_outputs[-1])
    )
    assert collect_column(decode(encoded, Vocabulary()), "text") == [
        *(text for text, _ in clean_docs),
        "he on password=[REDACTED]",
    ]


def test_resumes_only_after_completed_stage(spark, tmp_path):
    create_df_with_ids(
        spark, [(1, "he on", "aa", "web", 5)], DOCUMENTS_SCHEMA
    ).write.parquet(f"{tmp_path}/out/decontamination")
    with pytest.raises(FileNotFoundError, match="secret_scan"):
        corpus_pipeline.run(
            spark, str(tmp_path), f"{tmp_path}/out", after="secret_scan"
        )
    encoded = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/out", after="decontamination"
    )
    assert collect_column(decode(encoded, Vocabulary()), "text") == ["he on"]


def test_empty_input(spark, tmp_path):
    create_df_with_ids(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        corpus_pipeline.run(
            spark, write_texts(tmp_path, "benchmark", [], "item_id")
        ).collect()
        == []
    )
