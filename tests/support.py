"""Helpers to build small tables and to compare results."""

import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.schemas import INPUT_SCHEMAS

TOLERANCE = 1e-9


def march_date(day: int) -> date:
    """Return a date in March 2026, the last month of the sample data."""
    return date(2026, 3, day)


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    )


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the input tables in ``data_dir`` and return the rows as dictionaries."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def to_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC datetimes."""
    return [
        {
            name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for name, value in row.items()
        }
        for row in _to_naive_utc(df.toArrow()).to_pylist()
    ]


def _to_naive_utc(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
            for f in table.schema
        )
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats within ``TOLERANCE``."""
    actual, expected = (
        to_records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not actual:
        return
    assert (
        actual[0].keys() == expected[0].keys()
    ), f"{list(actual[0])} instead of {list(expected[0])}"
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    sort_columns = sorted(actual[0], key=lambda name: (name in float_columns, name))

    def sort_key(row: dict) -> list[str]:
        rounded = {
            name: f"{row[name] + 0.0:.6g}"
            for name in float_columns
            if row[name] is not None
        }
        return [rounded.get(name) or repr(row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in sort_columns
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
