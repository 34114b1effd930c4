from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from reelwire.llm import licence_scan
from reelwire.llm.licence_scan import build_index, scan_licences
from reelwire.llm.licence_texts import TEMPLATES, LicenceTemplate, phrase
from reelwire.llm.queries import document_licences
from reelwire.llm.queries_sql import LICENCE_FAMILY_PHRASES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column,
    documents,
    generate_text,
    with_conflicting_columns,
    create_df_with_ids,
    write_texts,
)
from tests.support import assert_matches_sql

MIT_GRANT = next(
    template.text for template in TEMPLATES if template.text.startswith("Permission is")
)


def labels(spark, texts: list[str]) -> list[set[str]]:
    docs = documents(spark, texts)
    return [
        {match["label"] for match in matches}
        for matches in collect_column(
            scan_licences(docs, build_index(docs)), "licences"
        )
    ]


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(right) + 1)
    for a in left:
        prev_row, row = row, [0]
        for j, b in enumerate(right):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j]))
    assert licence_scan._lcs_length(left, right) == row[-1]


def test_detects_every_template_without_false_positives(spark):
    rng = random.Random(14)
    notices = (template.text.upper().replace(" ", " // ") for template in TEMPLATES)
    texts = [
        f"{generate_text(rng, 30)}\n{notice}\n{generate_text(rng, 30)}"
        for notice in notices
    ]
    for template, detected_labels in zip(TEMPLATES, labels(spark, texts)):
        assert template.label in detected_labels and detected_labels <= {
            template.label,
            "cc-by",
            "gpl",
        }, template


def test_edited_notices_require_key_phrases_and_minimum_coverage(spark):
    shuffled_words = MIT_GRANT.split()
    random.Random(15).shuffle(shuffled_words)
    texts = [
        MIT_GRANT.replace("this software", "the Quillmoor tool set").replace(
            "merge, ", ""
        ),
        MIT_GRANT.replace("free of charge", "for a charge"),
        "Permission is hereby granted, free of charge, to visit the garden without restriction.",
        " ".join(shuffled_words),
    ]
    assert labels(spark, texts) == [{"mit"}, set(), set(), set()]


def test_indexes_only_rarest_words_and_matches_when_some_are_missing(spark):
    docs = documents(
        spark,
        [
            "a b c d e f",
            "a b c d e f g h",
            "z a b c d e f g h y y",
            "a b c d e f g y y y",
        ],
    )
    index = build_index(docs, [LicenceTemplate("ten", "a b c d e f g h i j", ("c d",))])
    assert index.offsets.tolist() == [0, 0, 0, 0, 0, 0, 0, 1, 2, 3, 4, 4]
    match = {"label": "ten", "coverage": 0.8}
    assert collect_column(scan_licences(docs, index), "licences") == [
        [],
        [match | {"word": 2}],
        [match | {"word": 3}],
        [],
    ]


def test_handles_edge_case_rows(spark):
    rows = [(0, None), (1, "WTFPL wtfpl"), (1, "WTFPL wtfpl"), (None, "wtfpl")]
    docs = with_conflicting_columns(
        create_df_with_ids(spark, rows), "licences", "n_words"
    )
    empty_df = documents(spark, [])
    index = build_index(empty_df, [phrase("wtfpl", "WTFPL")])
    assert list(map(len, collect_column(scan_licences(docs, index), "licences"))) == [
        0,
        2,
        2,
        1,
    ]
    assert scan_licences(empty_df, index).collect() == []


def test_licence_family_phrases_match_reference_sql(spark, sample_dir, tmp_path):
    rng = random.Random(16)
    fragments = [
        "CC-",
        "by ",
        "cc by ",
        "General Public ",
        "license.",
        "all rights ",
        "Reserved\n",
        "é",
        "x ",
    ]
    texts = [*EDGE_CASE_TEXTS, "cc", "by", "x " * 200_000 + "CC BY"]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(200)]
    for data_dir in (sample_dir, write_texts(tmp_path, "documents", texts)):
        assert_matches_sql(
            document_licences(spark, data_dir).drop("labels", "score"),
            data_dir,
            LICENCE_FAMILY_PHRASES,
        )
