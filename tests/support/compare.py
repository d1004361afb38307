"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

TOLERANCE = 1e-7


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _sort_key(row: dict) -> tuple:
    """Return a sort key with exact-valued columns first, so floating-point error cannot change the order."""
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        round(value, 5) for value in row.values() if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=TOLERANCE)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def _type_name(arrow_type: pa.DataType) -> str:
    return (
        f"{_type_name(arrow_type.value_type)}[]"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]} instead of {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"(actual, expected): {differences} in {expected_row}"
