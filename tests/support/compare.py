"""Helpers for collecting results and comparing rows regardless of order."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df, name: str) -> list:
    return [row[name] for row in collect_rows(df)]


def get_physical_plan(df) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def evaluate_column_function(spark, function, *inputs: list) -> list:
    """Create a string column from each input list, call ``function`` with the column names and collect the result."""
    table = pa.table(
        {
            f"input_{index}": pa.array(values, pa.string())
            for index, values in enumerate(inputs)
        }
    )
    return collect_column(
        spark.createDataFrame(table).select(function(*table.column_names).alias("out")),
        "out",
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _normalize_and_sort_rows(rows: list[dict], columns: list[str]) -> list[list]:
    normalized = [[_strip_timezone(row[name]) for name in columns] for row in rows]
    return sorted(
        normalized,
        key=lambda row: [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(df, expected: list[dict]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    columns = df.columns
    assert not expected or sorted(columns) == sorted(expected[0])
    actual_rows = _normalize_and_sort_rows(collect_rows(df), columns)
    expected_rows = _normalize_and_sort_rows(expected, columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        differences = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _values_equal(a, b)
        }
        assert (
            not differences
        ), f"(got, expected) {differences} in the row starting {actual_row[:2]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
