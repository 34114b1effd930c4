"""End-to-end job tests covering results, output files and failure modes."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelwire.cli import main
from reelwire.plans.ratings import (
    audience_sql,
    deliveries,
    rankings_sql,
    similarity_sql,
)
from reelwire.plans.ratings.matrix import user_title_matrix_wide
from tests import plain
from tests.support import assert_matches_sql, read_records, to_tuples, write_tables

REPORT_STATEMENTS = (
    audience_sql.MEAN_AGE_BY_OCCUPATION,
    rankings_sql.TOP_RATED_MOVIES,
    audience_sql.TOP_GENRES,
    similarity_sql.SIMILAR_MOVIES,
)


def assert_reports_match_sql(lines_by_file: dict, reports, tmp_dir: Path) -> None:
    data_dir = write_tables(tmp_dir, plain.parse_tables(lines_by_file))
    for report_df, statement in zip(reports, REPORT_STATEMENTS, strict=True):
        assert_matches_sql(report_df, data_dir, statement)


def test_field_audit_counts_nulls_by_cause(spark, tmp_path):
    lines = [
        b"1|30",
        b'2|"31"|F',
        b"3||F",
        b"4|old",
        b"5|3000000000",
        b"6",
        b"",
        b"7|1|2|3|4|5",
    ]
    data_dir = write_tables(
        tmp_path,
        {"export_lines": [(index, "u.user", line) for index, line in enumerate(lines)]},
    )
    audit = {
        row[:2]: row[2:]
        for row in to_tuples(deliveries.export_field_audit(spark, data_dir))
    }
    assert len(audit) == 4 + 5 + 24
    assert audit["u.user", "age"] == (2, 1, 1, 2)
    assert audit["u.user", "gender"] == (2, 4, 0, 0)
    assert audit["u.data", "rating"] == (0, 0, 0, 0)


def test_wide_matrix_is_exported_in_column_blocks(spark, tmp_path):
    movies = range(12_000)
    tables = {
        "users": [(0,), (1,)],
        "movies": [(movie, f"Film {movie:05}") for movie in movies],
        "ratings": [(movie % 2, movie, movie % 5 + 1) for movie in movies],
    }
    user_title_matrix_wide(spark, write_tables(tmp_path, tables), f"{tmp_path}/out")
    blocks = [
        pq.read_table(path)
        for path in tmp_path.glob("out/user_title_matrix_wide/block-*")
    ]
    columns = {
        name: values
        for block in blocks
        for name, values in block.sort_by("user_id").to_pydict().items()
    }
    expected = {
        f"Film {movie:05}": [(movie % 5 + 1) * (movie % 2 == user) for user in (0, 1)]
        for movie in movies
    }
    assert len(blocks) == 3 and columns == {"user_id": [0, 1]} | expected


def test_wide_matrix_preserves_all_titles_without_output_dir(spark, tmp_path):
    titles = [f"Film {movie:05}" for movie in range(12_000)]
    tables = {
        "users": [(0,), (1,)],
        "movies": list(enumerate(titles)),
        "ratings": [(movie % 2, movie, movie % 5 + 1) for movie in range(len(titles))],
    }
    expected = {"user_id": [0, 1]}
    expected |= {
        title: [(movie % 5 + 1) * (movie % 2 == user) for user in (0, 1)]
        for movie, title in enumerate(titles)
    }
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    pattern = "*/output-*/user_title_matrix_wide"
    existing_dirs = set(checkpoint_dir.glob(pattern))
    wide_df = user_title_matrix_wide(spark, write_tables(tmp_path, tables))
    assert len(wide_df.columns) == len(expected)
    assert wide_df.toArrow().sort_by("user_id").to_pydict() == expected
    (output_dir,) = set(checkpoint_dir.glob(pattern)) - existing_dirs
    blocks = [
        pq.read_table(path).sort_by("user_id").to_pydict()
        for path in output_dir.glob("block-*")
    ]
    assert {
        name: values for block in blocks for name, values in block.items()
    } == expected
    assert sorted(pq.read_table(output_dir / "titles")["title"].to_pylist()) == titles
