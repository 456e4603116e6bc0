"""DataFrame assertions that ignore row order and allow a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "battery",
    "battery_lines",
    "battery_changes",
    "withdrawals",
    "degrees",
    "subtests",
    "cohort_rules",
    "weight_targets",
)

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@cache
def open_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection loaded with the tables in ``tables_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE {name} AS SELECT * FROM read_parquet(?)", [str(files)]
        )
    return connection


def assert_matches_sql(
    df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    same_types: bool = True,
) -> None:
    """Assert that the DataFrame matches the SQL result's columns, rows and, optionally, types."""
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    if same_types:
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence[Any]],
    expected: DataFrame | Iterable[Sequence[Any]],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, counting duplicates. Null equals null; NaN equals NaN."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            _values_equal(a, b, tolerance) for a, b in zip(row, expected_row)
        )
        assert matches, f"{row} instead of {expected_row}"


def _sort_rows(rows: DataFrame | Iterable[Sequence[Any]]) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def make_sort_key(row: tuple) -> list[str]:
        non_float_keys = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return non_float_keys + [
            "" if row[i] is None else f"{row[i] + 0.0:.7g}"
            for i in sorted(float_indices)
        ]

    return sorted(rows, key=make_sort_key)


def _values_equal(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
