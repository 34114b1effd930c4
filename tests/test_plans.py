"""Tests for query plan properties that small results cannot reveal, and for behaviour on empty tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from reelwire.cli import discover_queries
from reelwire.sources.archives import unzip
from reelwire.sources.tables import read_table

QUERIES = discover_queries()

# Audit queries that return rows even if every count is 0.
EMPTY_INPUT_ROW_COUNTS = {"ratings_integrity_audit": 9, "export_field_audit": 33}

# The only forced broadcast allowed is the fixed-size bitmap in `prefilter_by_bitmap`.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BroadcastHashJoin (?!.*_filter_word)|BatchEvalPython"
    r"|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan tree, followed by the input columns of each Exchange node."""
    execution = df._jdf.queryExecution()
    formatted_plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        execution, "formatted"
    )
    return "\n".join(
        [
            execution.executedPlan().toString(),
            *re.findall(r"\) Exchange\nInput .*", formatted_plan),
        ]
    )


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every write, with automatic broadcast joins disabled."""
    captured_plans = []
    original_mode = DataFrameWriter.mode

    def capture_plan(writer: DataFrameWriter, save_mode: str | None) -> DataFrameWriter:
        if save_mode:
            captured_plans.append(physical_plan(writer._df))
        return original_mode(writer, save_mode)

    monkeypatch.setattr(DataFrameWriter, "mode", capture_plan)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield captured_plans
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.filterwarnings("ignore:No known user")
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input_and_has_scalable_plans(
    spark, empty_dir, plans, name
):
    result_df = QUERIES[name](spark, empty_dir)
    for plan in (*plans, physical_plan(result_df)):
        assert not UNSCALABLE_PLAN_PATTERN.search(plan), plan
    assert result_df.count() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def assert_no_raw_payload_shuffle(plans: list[str]) -> None:
    shuffle_inputs = re.findall(r"\) Exchange\n(Input .*)", "\n".join(plans))
    assert shuffle_inputs and not re.search(
        "html|zip_bytes|member_bytes|lines#", "".join(shuffle_inputs)
    ), shuffle_inputs
    assert not re.search(r"partial_\w+\(.*\b(html|zip_bytes)#", "\n".join(plans))
