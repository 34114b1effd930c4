"""Shared test helpers for writing and reading small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from reelwire.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<ARRAY<STRING>>": pa.list_(pa.list_(pa.string())),
}


def append_table_file(
    data_dir: Path | str, name: str, rows: Iterable[tuple | dict]
) -> None:
    """Append `rows` to the table `name` as a new Parquet part file."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple | dict]]) -> str:
    for name, rows in tables.items():
        append_table_file(data_dir, name, rows)
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | pa.Table | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by rounding error."""
    left, right = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(left, right):
        assert got == wanted or _close(got, wanted), f"{got} != {wanted}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the schema and rows match the SQL result. Compares in Arrow, since results may be large."""
    got = actual.toArrow()
    wanted = run_sql(data_dir, statement)
    assert list(zip(got.schema.names, got.schema.types)) == list(
        zip(wanted.schema.names, wanted.schema.types)
    )
    assert len(got) == len(wanted)
    sort_fields = (
        field
        for field in got.schema
        if field.type != pa.float64() and not pa.types.is_nested(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for name, left, right in zip(
        got.column_names,
        got.sort_by(sort_keys).columns,
        wanted.sort_by(sort_keys).columns,
    ):
        if left.type == pa.float64():
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert left.equals(right), name


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _close(got, wanted) -> bool:
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
