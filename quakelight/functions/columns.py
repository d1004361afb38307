"""Helpers for applying named SQL expressions to a DataFrame."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """Escape a Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values: Iterable[str]) -> str:
    """Build a SQL array from Python strings."""
    return f"CAST(array({', '.join(map(text_literal, values))}) AS ARRAY<STRING>)"


def conditional_string_array(cases: Iterable[tuple[str, str]]) -> str:
    """Build an array from (condition, text) pairs, keeping the texts whose condition is true, in input order."""
    elements = ", ".join(f"IF({condition}, {text}, '')" for condition, text in cases)
    return f"array_remove(array({elements}), '')"


def record(fields: Mapping[str, str]) -> str:
    """Build a SQL struct from named expressions."""
    return (
        "struct("
        + ", ".join(f"{value} AS {quoted(name)}" for name, value in fields.items())
        + ")"
    )


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns({name: F.expr(value) for name, value in expressions.items()})


def with_columns_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns through a generator, so that downstream filters reuse them instead of inlining them."""
    return df.selectExpr("*", f"inline(array({record(expressions)}))")


def aggregate_by(df: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(
        *[F.expr(f"{value} AS {quoted(name)}") for name, value in aggregates.items()]
    )


def explode_rows(
    df: DataFrame, id_columns: Iterable[str], rows: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Explode each row into one row per mapping of named expressions in ``rows``, keeping ``id_columns``."""
    return df.selectExpr(*id_columns, f"inline(array({', '.join(map(record, rows))}))")
