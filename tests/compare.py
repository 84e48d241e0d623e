"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "TIMESTAMP": "timestamp_ntz",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        scan_sql = f"read_parquet('{files}', can_have_nan=true)"
        connection.execute(f"CREATE VIEW {path.stem} AS FROM {scan_sql}")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the schema and rows of ``sql`` run in DuckDB on ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == list(
            zip(expected.columns, map(_to_spark_type, expected.types))
        )
        assert_rows(df, expected.fetchall())


def assert_rows(df: DataFrame, expected: list[tuple], tolerance: float = 1e-9) -> None:
    """Assert that ``df`` matches the expected rows in any order, with floats within tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (df.collect(), expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return sorted((row[0] for row in df.select(column).collect()), key=_sort_key)


def _to_spark_type(kind: object) -> str:
    type_name = str(kind)
    if type_name.endswith("[]"):
        return f"array<{_to_spark_type(type_name[:-2])}>"
    return _DUCKDB_TO_SPARK_TYPES.get(type_name, type_name.lower())


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (2,) if value != value else (1, value)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=0, abs_tol=tolerance)
    return actual == expected
