"""Read and write CSV exports of any size, such as a plant's full history. Invalid values raise an error."""

from itertools import compress

from pyspark.sql import DataFrame, SparkSession

from quakelight.functions.columns import (
    with_columns,
    with_columns_once,
    quoted,
    text_literal,
)
from quakelight.functions.csv import clean_field
from quakelight.functions.numbers import parse_flag, parse_number
from quakelight.functions.times import (
    to_date,
    parse_instant,
    parse_iso_time,
    parse_mixed_time,
)
from quakelight.session import default_settings
from quakelight.sources.schemas import SCHEMAS, TIMESTAMP_TYPE
from quakelight.sources.scratch import materialize

# Surrogate key columns. If an export lacks one, IDs are generated in file order.
ROW_ID_COLUMNS = ("reading_id", "event_id", "request_id", "forecast_id")

# Multiline CSV files are not splittable (one task per file), so cap the number of rows in each exported file.
MAX_ROWS_PER_EXPORT_FILE = 250_000

# Casting all columns in one generated method would exceed the JVM's method size limit for JIT compilation.
_WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def _parse_or_raise_expr(parsed_expr: str, text_expr: str, column: str) -> str:
    message = f"concat({text_literal(f'cannot read {column}: ')}, {text_expr})"
    return f"IF({text_expr} IS NULL, NULL, coalesce({parsed_expr}, raise_error({message})))"


def _cast_expr(text_expr: str, sql_type: str) -> str:
    timestamp_expr = (
        f"coalesce({parse_instant(text_expr)}, {parse_mixed_time(text_expr)})"
    )
    exprs_by_type = {
        "double": parse_flag(text_expr),
        TIMESTAMP_TYPE: timestamp_expr,
        "date": to_date(timestamp_expr),
    }
    return exprs_by_type.get(sql_type, f"try_cast({text_expr} AS {sql_type})")


def parse_timestamps(
    df: DataFrame, column: str, pattern: str | None = None
) -> DataFrame:
    """Parse a string column as timestamps in a single format: the Spark datetime ``pattern``, or ISO by default.

    Partial dates raise an error. So do values with a time zone, because plant timestamps are timezone-naive.
    """
    text_expr = quoted(column)
    parsed_expr = (
        f"to_timestamp_ntz({text_expr}, {text_literal(pattern)})"
        if pattern
        else parse_iso_time(text_expr)
    )
    return with_columns(
        df, **{column: _parse_or_raise_expr(parsed_expr, text_expr, column)}
    )


def parse_mixed_timestamps(
    df: DataFrame, column: str, coerce: bool = False
) -> DataFrame:
    """Parse mixed-format timestamps, day first when ambiguous. ``coerce`` turns invalid values into null."""
    text_expr = quoted(column)
    parsed_expr = parse_mixed_time(text_expr)
    return with_columns(
        df,
        **{
            column: (
                parsed_expr
                if coerce
                else _parse_or_raise_expr(parsed_expr, text_expr, column)
            )
        },
    )


def _find_numeric_columns(raw_df: DataFrame, columns: list[str]) -> list[str]:
    """Return the string columns whose non-null values are all numeric, excluding all-null columns."""
    text_exprs = [clean_field(quoted(name)) for name in columns]
    numeric_checks = [
        f"bool_and(IF({expr} IS NULL, NULL, {parse_number(expr)} IS NOT NULL))"
        for expr in text_exprs
    ]
    return (
        list(compress(columns, raw_df.selectExpr(*numeric_checks).collect()[0]))
        if columns
        else []
    )


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line has unbalanced quotes, which indicates a multiline field."""
    return (
        not spark.read.text(path)
        .where("""(length(value) - length(replace(value, '"'))) % 2 = 1""")
        .isEmpty()
    )


def read_export(
    spark: SparkSession,
    path: str,
    table: str,
    site_id: int = 0,
    multiline: bool | None = None,
) -> DataFrame:
    """Load a CSV export into the schema of an input table, matching columns by header name.

    Quoted fields may contain line breaks, but multiline mode reads each file in a single task. Unless ``multiline``
    is specified, the export is scanned first to detect whether that mode is needed.

    If the export has no site column, rows are assigned ``site_id``. Undeclared columns are kept, and cast to double
    if all their values are numeric. The result is materialized as Parquet, which also keeps generated row IDs stable.
    """
    schema = SCHEMAS[table]
    multiline = _has_quoted_line_breaks(spark, path) if multiline is None else multiline
    # Use a sentinel nullValue to distinguish a quoted empty string from an unquoted empty field.
    reader = spark.read.options(
        header=True, escape='"', multiLine=multiline, nullValue="\0"
    )
    raw_df = reader.csv(path, enforceSchema=False, mode="FAILFAST")
    types = {
        name: schema.types[name] for name in raw_df.columns if name in schema.types
    }
    types |= dict.fromkeys(
        _find_numeric_columns(
            raw_df, [name for name in raw_df.columns if name not in types]
        ),
        "double",
    )
    cleaned_df = with_columns_once(
        raw_df, **{f"_text_{name}": clean_field(quoted(name)) for name in types}
    )
    parsed_df = with_columns_once(
        cleaned_df,
        **{
            f"_value_{name}": _cast_expr(quoted(f"_text_{name}"), types[name])
            for name in types
        },
    )
    validated_exprs = {
        name: _parse_or_raise_expr(
            quoted(f"_value_{name}"), quoted(f"_text_{name}"), name
        )
        for name in types
    }
    default_exprs = {
        "site_id": str(site_id),
        **dict.fromkeys(ROW_ID_COLUMNS, "monotonically_increasing_id()"),
    }
    missing_column_exprs = [
        f"CAST({default_exprs[name]} AS {sql_type}) AS {name}"
        for name, sql_type in schema.required.items()
        if name in default_exprs and name not in types
    ]
    typed_df = schema.check(
        with_columns(parsed_df, **validated_exprs).selectExpr(
            *missing_column_exprs, *map(quoted, raw_df.columns)
        ),
        path,
    )
    with default_settings(spark, _WIDE_ROW_SETTINGS):
        return materialize(typed_df)


def read_telemetry(spark: SparkSession, path: str, site_id: int = 0) -> DataFrame:
    """Load a CSV export of sensor readings."""
    return read_export(spark, path, "telemetry", site_id)


def read_events(spark: SparkSession, path: str, site_id: int = 0) -> DataFrame:
    """Load a CSV export of a seismic catalogue."""
    return read_export(spark, path, "seismic_events", site_id)


def write_export(df: DataFrame, path: str) -> None:
    """Write a flat table to a new directory of CSV files for :func:`read_export`, preserving strings exactly."""
    writer = df.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    writer.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=MAX_ROWS_PER_EXPORT_FILE,
    ).csv(path)
