"""Tests for readers and writers. The malformed lines and corrupt archives are synthetic."""

from __future__ import annotations

import random
import zipfile
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelwire.scratch import (
    materialize_and_clean_up,
    materialize,
    make_iteration_materializer,
    get_shared_folder,
)
from reelwire.sources import archives, keyed_table
from reelwire.sources.keyed_table import KeyedTable
from reelwire.sources.tables import write_table
from tests.support import assert_same_rows, read_records, to_tuples

SCORES_SCHEMA = "title STRING, score DOUBLE"


def test_previous_output_is_preserved_on_failure_and_archived_on_success(
    spark, tmp_path
):
    path = f"{tmp_path}/table"
    write_table(spark.range(1), path)
    with pytest.raises((SparkRuntimeException, Py4JJavaError)):
        write_table(
            spark.range(5).filter(F.assert_true(F.col("id") < 3).isNull()), path
        )
    assert to_tuples(spark.read.parquet(path)) == [(0,)]

    assert to_tuples(write_table(spark.range(7, 8), path)) == [(7,)]
    (archived_success_marker,) = tmp_path.glob("_history/table/*/_SUCCESS")
    assert to_tuples(spark.read.parquet(str(archived_success_marker.parent))) == [(0,)]


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_iterations_and_completed_jobs_clean_up_intermediate_tables(spark):
    def input_files_exist(df) -> bool:
        return all(
            Path(path.removeprefix("file:")).exists() for path in df.inputFiles()
        )

    materialize_iteration = make_iteration_materializer()
    first_df = materialize_iteration(spark.range(3))
    second_df = materialize_iteration(first_df.selectExpr("id + 1 AS id"))
    assert not input_files_exist(first_df) and input_files_exist(second_df)

    intermediates = []
    result_df = materialize_and_clean_up(
        spark, lambda: intermediates.append(materialize(second_df)) or intermediates[0]
    )
    assert not input_files_exist(intermediates[0]) and input_files_exist(second_df)
    assert_same_rows(result_df, [(1,), (2,), (3,)])


def count_scanned_rows(plan) -> int:
    """Return the total number of rows read by the Parquet scans in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_scanned_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_scanned_rows(plan.plan())
    if plan.nodeName().startswith("Scan parquet"):
        return plan.metrics().apply("numOutputRows").value()
    return sum(
        count_scanned_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), SCORES_SCHEMA, ["title"])
        assert not table.exists() and table.read().isEmpty()
        table.merge(spark.createDataFrame([("A", 0.1), ("B", 0.2)], SCORES_SCHEMA))
        return table

    def test_merge_upserts_and_preserves_unmatched_rows(self, spark, table):
        snapshot_df = table.read()
        for rows in ([("B", None), ("b", 0.4)], [("B", None), ("b", 0.4)], []):
            table.merge(spark.createDataFrame(rows, SCORES_SCHEMA))
            assert_same_rows(table.read(), [("A", 0.1), ("B", None), ("b", 0.4)])
        assert_same_rows(snapshot_df, [("A", 0.1), ("B", 0.2)])

    def test_read_flags_keys_inserted_since_version(self, spark, table):
        version = table.next_version()
        table.merge(spark.createDataFrame([("B", None), ("C", 0.3)], SCORES_SCHEMA))
        assert_same_rows(
            table.read(new_since=version),
            [("A", 0.1, False), ("B", None, False), ("C", 0.3, True)],
        )
        table.replace(spark.createDataFrame([("A", 0.4), ("D", 0.5)], SCORES_SCHEMA))
        assert_same_rows(
            table.read(new_since=version), [("A", 0.4, False), ("D", 0.5, True)]
        )
        assert table.read(before=0, new_since=0).select("is_new").isEmpty()

    def test_failed_merge_leaves_table_unchanged(self, spark, table):
        with pytest.raises(SparkRuntimeException):
            table.merge(
                spark.range(9).selectExpr(
                    "string(id) AS title", "if(id < 8, 1D, raise_error('x')) AS score"
                )
            )
        assert_same_rows(table.read(), [("A", 0.1), ("B", 0.2)])
        table.merge(spark.createDataFrame([("A", 0.5)], SCORES_SCHEMA))
        assert_same_rows(table.read(), [("A", 0.5), ("B", 0.2)])

    def test_versions_are_committed_once_and_survive_compaction(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 3)
        for version in (1, 2, 3, 4):
            table.merge(
                spark.createDataFrame([("A", float(version))], SCORES_SCHEMA), version
            )
            table.merge(spark.createDataFrame([("again", 0.0)], SCORES_SCHEMA), version)
        for version in (1, 2, 3, 4):
            assert_same_rows(
                table.read(before=version + 1), [("A", float(version)), ("B", 0.2)]
            )
        assert len({Path(path).parent for path in table.read().inputFiles()}) == 2

        active_dirs = {
            Path(path).parent.name
            for before in (4, None)
            for path in table.read(before).inputFiles()
        }
        replaced_dirs = {Path(path).name for path in table.replaced_paths()}
        assert len(replaced_dirs) == 4 and not replaced_dirs & active_dirs

    def test_small_batches_avoid_full_table_scan_and_rewrite(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
        table.replace(
            spark.range(1_000_000, numPartitions=1).selectExpr(
                "string(id) AS title", "0D AS score"
            )
        )
        base_files = set(table.read().inputFiles())
        matched_df = table.matching(spark.createDataFrame([("7", 1.0)], SCORES_SCHEMA))
        assert matched_df.collect() == [("7", 0.0)]
        assert (
            0
            < count_scanned_rows(matched_df._jdf.queryExecution().executedPlan())
            <= 50_000
        )

        for title in "123":
            table.merge(spark.createDataFrame([(title, 1.0)], SCORES_SCHEMA))
        assert base_files < set(table.read().inputFiles())
        assert to_tuples(table.read().agg(F.count("*"), F.sum("score"))) == [
            (1_000_000, 3.0)
        ]
