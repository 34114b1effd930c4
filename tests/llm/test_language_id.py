from __future__ import annotations

import random
import zlib
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest

from reelwire.llm.language_id import (
    LanguageModel,
    build_codebook,
    drop_unidentified,
    fit_language_model,
    identify_language,
)
from reelwire.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    collect_column,
    documents,
    generate_text,
    with_conflicting_columns,
    create_df_with_ids,
)
from tests.support import read_records

LABELLED_SCHEMA = "lang STRING, text STRING"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (language, generate_text(rng, 100, language))
        for language in [*SYLLABLES, *5 * ["aa"]]
        for _ in range(20)
    ]
    return fit_language_model(
        create_df_with_ids(
            spark,
            [*rows, (None, "unlabelled"), ("zz", None), ("zz", "12 34")],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("n_languages", "n_bits", "distance"),
    [(2, 1, 1), (4, 7, 4), (5, 15, 8), (30, 50, 14)],
)
def test_codebook_meets_minimum_hamming_distance(n_languages, n_bits, distance):
    codebook = build_codebook(n_languages)
    assert codebook.shape == (n_languages, n_bits)
    assert (
        min(
            (codebook[a] != codebook[b]).sum()
            for a in range(n_languages)
            for b in range(a)
        )
        >= distance
    )


def test_corrects_any_single_bit_error(model):
    for language, codeword in enumerate(model.code):
        corrupted_codewords = codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.losses(corrupted_codewords).argmin(axis=1) == language).all()


def test_language_loss_ignores_zero_weight_bits(model):
    unreliable_bits = np.flatnonzero(model.code[0] != model.code[1])[:3]
    margins = model.code[:1].copy()
    bit_weights = model.trust.copy()
    margins[0, unreliable_bits] *= -1
    bit_weights[0] = np.where(np.isin(np.arange(7), unreliable_bits), 0, 1 / 4)
    assert (
        model.losses(margins).argmin(),
        replace(model, trust=bit_weights).losses(margins).argmin(),
    ) == (1, 0)


def test_identifies_unseen_texts_regardless_of_partitioning(spark, model):
    rng = random.Random(9)
    languages = 50 * list(SYLLABLES)
    docs = documents(
        spark, [generate_text(rng, 8, language).upper() for language in languages]
    )
    predictions = collect_sorted_by_id(identify_language(docs, model))
    assert model.languages == list(SYLLABLES)
    assert [row["lang_pred"] for row in predictions] == languages
    assert all(0.5 < row["score"] <= 1 and not row["ambiguous"] for row in predictions)
    scores = collect_column(identify_language(docs.repartition(7), model), "score")
    assert scores == pytest.approx([row["score"] for row in predictions])


def test_drops_long_mixed_language_texts_as_ambiguous_and_keeps_clean_texts(
    spark, model
):
    rng = random.Random(29)

    def generate_segment(language: str, n_bytes: int) -> str:
        return (
            generate_text(rng, n_bytes // 4, language)
            .encode()[:n_bytes]
            .decode(errors="ignore")
        )

    def generate_mixed_texts(*sizes: tuple[int, int]) -> list[str]:
        return [
            f"{generate_segment(a, n_a)} {generate_segment(b, n_b)}"
            for a, b in permutations(SYLLABLES, 2)
            for n_a, n_b in sizes
        ]

    mixed = generate_mixed_texts((1000, 1000), (1100, 900), (20_000, 20_000))
    clean = generate_mixed_texts((60, 0), (40_000, 0), (1800, 200))
    docs = documents(spark, mixed + clean)
    predictions = collect_sorted_by_id(identify_language(docs, model))
    assert [row["ambiguous"] for row in predictions] == [True] * len(mixed) + [
        False
    ] * len(clean)
    assert all((row["score"] < 0.65) == row["ambiguous"] for row in predictions)
    assert collect_column(drop_unidentified(docs, model), "text") == clean


def test_monolingual_texts_in_similar_languages_are_not_ambiguous(spark):
    rng = random.Random(30)
    languages = SYLLABLES | {"ab": [*SYLLABLES["aa"][:-2], "ko", "ul"]}
    doc_languages = 20 * list(languages.items())
    rows = [
        (name, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(400)))
        for name, syllables in doc_languages
    ]
    docs = create_df_with_ids(spark, rows, LABELLED_SCHEMA)
    assert drop_unidentified(docs, fit_language_model(docs)).count() == len(rows)


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    docs = documents(
        spark,
        [
            None,
            *(generate_text(random.Random(28), 5, language) for language in SYLLABLES),
        ],
    )
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model")
    assert collect_sorted_by_id(
        identify_language(docs, loaded_model)
    ) == collect_sorted_by_id(identify_language(docs, model))


def test_model_is_accurate_with_many_languages(spark):
    rng = random.Random(10)
    all_syllables = sorted(
        {syllable for syllables in SYLLABLES.values() for syllable in syllables}
    )
    languages = {f"l{index:02}": rng.sample(all_syllables, 10) for index in range(20)}

    def generate_rows(n_per_language: int) -> list[tuple[str, str]]:
        doc_languages = n_per_language * list(languages.items())
        return [
            (name, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(60)))
            for name, syllables in doc_languages
        ]

    predictions_df = identify_language(
        create_df_with_ids(spark, generate_rows(10), LABELLED_SCHEMA),
        fit_language_model(
            create_df_with_ids(spark, generate_rows(20), LABELLED_SCHEMA)
        ),
    )
    assert predictions_df.filter("lang = lang_pred").count() >= 196


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(11), 100_000, "cc")
    rows = [
        (0, None),
        (1, ""),
        (2, "12 € 😀"),
        (3, "только кириллица"),
        (4, long_text),
        (4, long_text),
        (None, "schung geber"),
    ]
    docs = with_conflicting_columns(
        create_df_with_ids(spark, rows), "score", "ambiguous", "_identified"
    )
    predictions = [
        (row["lang_pred"], row["ambiguous"], row["score"])
        for row in collect_sorted_by_id(identify_language(docs, model))
    ]
    assert predictions[:3] == 3 * [("und", False, 0.0)]
    # For a script not seen in training, the only signal comes from hash collisions.
    assert predictions[3][1:] == (True, pytest.approx(0.25, abs=0.05))
    assert [row[:2] for row in predictions[4:]] == [
        ("cc", False),
        ("cc", False),
        ("bb", False),
    ]
    assert (
        collect_sorted_by_id(drop_unidentified(docs, model))
        == collect_sorted_by_id(docs)[4:]
    )
    assert identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], ("und", 0.0, False)),
        ([("aa", "x")], ("aa", 1.0, False)),
        ([("bb", "x"), ("aa", "x")], ("aa", 0.5, True)),
    ],
)
def test_handles_empty_training_set_single_language_and_ties(spark, rows, expected):
    model = fit_language_model(create_df_with_ids(spark, rows, LABELLED_SCHEMA))
    assert identify_language(documents(spark, ["x"]), model).first()[2:] == expected


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in read_records(sample_dir, "documents")}
    predictions = collect_sorted_by_id(document_languages(spark, sample_dir))
    assert [row["held_out"] for row in predictions] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in sorted(docs_by_id)
    ]
    held_out = [
        (row["lang_pred"], docs_by_id[row["doc_id"]])
        for row in predictions
        if row["held_out"]
    ]
    is_correct = [
        predicted == doc["lang"]
        for predicted, doc in held_out
        if doc["lang"] and doc["text"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
