"""Small test corpora and helpers. All texts, names and addresses are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "É é \N{NO-BREAK SPACE}😀 中文\0z",
    "a" * 3000,
    "one two\r\none two\r\n",
]

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha".split(),
    "bb": "sch ei ung ch ber ge keit zu ü er".split(),
    "cc": "eau ai ou que é è oi ment on re".split(),
    "dd": "os ción ue ñ ar ez do as ra que".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0, coalesced to two partitions."""
    return create_df_with_ids(spark, enumerate(texts))


def create_df_with_ids(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    rows, column_names = list(rows), [
        column.split()[0] for column in schema.split(", ")
    ]
    table = pa.table(
        {name: [row[index] for row in rows] for index, name in enumerate(column_names)}
    )
    return spark.createDataFrame(table, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*column_names, "_result", "a.b")}
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, sorted by the first column with nulls last."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def collect_column(df: DataFrame, column_name: str) -> list:
    return [row[column_name] for row in collect_sorted_by_id(df)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_texts(
    data_dir: Path, table_name: str, texts: list[str | None], id_column: str = "doc_id"
) -> str:
    ids = pa.array(range(len(texts)), pa.int64())
    pq.write_table(
        pa.table({id_column: ids, "text": pa.array(texts, pa.string())}),
        data_dir / f"{table_name}.parquet",
    )
    return str(data_dir)
