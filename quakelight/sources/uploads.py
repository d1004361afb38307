"""Parse and validate uploaded CSV files, each against its own header, using only Spark expressions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from quakelight.domain import COORDINATES, COUNTERS, SENSORS
from quakelight.functions.columns import (
    with_columns,
    with_columns_once,
    aggregate_by,
    string_array,
    text_literal,
)
from quakelight.functions.csv import clean_field, split_fields, split_lines
from quakelight.functions.numbers import parse_flag, parse_number
from quakelight.functions.times import (
    parse_instant,
    parse_mixed_time,
    parse_time_formats,
)

FILE_COLUMNS = ("file_id", "site_id", "uploaded_at")
LINE_ERROR_CODES = ("bad_shape", "bad_time", "bad_number")


class Field(NamedTuple):
    """A declared CSV column: its parser and the error code (``problem``) reported when parsing fails."""

    parse: Callable[[str], str]
    problem: str
    in_every_file: bool = True
    in_every_line: bool = False


_NUMBER_FIELD = Field(parse_number, "bad_number")
_OPTIONAL_NUMBER_FIELD = Field(parse_number, "bad_number", in_every_file=False)

TELEMETRY_FIELDS = {
    "recorded_at": Field(parse_mixed_time, "bad_time", in_every_line=True),
    **dict.fromkeys(SENSORS, _NUMBER_FIELD),
    "is_producing": Field(parse_flag, "bad_number"),
    **dict.fromkeys(COUNTERS, _OPTIONAL_NUMBER_FIELD),
}
CATALOGUE_FIELDS = {
    "event_id": Field(str, "no_event_id", in_every_line=True),
    "occurred_at": Field(parse_instant, "bad_time", in_every_line=True),
    "magnitude": _NUMBER_FIELD,
    **dict.fromkeys(COORDINATES, _OPTIONAL_NUMBER_FIELD),
}


def _split_files(files: DataFrame, fields: dict[str, Field]) -> DataFrame:
    """Explode files into header and non-empty lines, with each declared column's raw text as ``_text_<name>``."""
    with_lines = with_columns_once(
        files,
        _lines=split_lines("coalesce(csv_text, '')"),
        _empty="coalesce(csv_text, '') = ''",
    )
    with_header = with_columns_once(
        with_lines,
        _header=f"transform({split_fields('_lines[0]')}, name -> trim(name))",
    )
    required_columns = string_array(
        sorted(name for name, field in fields.items() if field.in_every_file)
    )
    with_positions = with_columns_once(
        with_header,
        missing_columns=f"IF(_empty, array(), array_except({required_columns}, _header))",
        _unknown=f"array_except(_header, {string_array(fields)})",
        **{
            f"_at_{name}": f"int(array_position(_header, {text_literal(name)})) - 1"
            for name in fields
        },
    )
    lines = with_positions.selectExpr(
        "*", "posexplode(_lines) AS (_index, line)"
    ).where("_index = 0 OR line != ''")
    with_fields = with_columns_once(
        lines.drop("csv_text", "_lines"),
        _fields=split_fields("line"),
        line_no="_index + 1",
    )
    return with_columns_once(
        with_fields,
        **{
            f"_text_{name}": clean_field(f"get(_fields, _at_{name})") for name in fields
        },
    )


def parse_uploads(files: DataFrame, fields: dict[str, Field]) -> DataFrame:
    """Return a typed row per non-empty line, with its first error in ``problem`` and undeclared columns in map ``extra``.

    Line 1 carries file-level errors. A file with such an error produces only that row.
    """
    lines = _split_files(files, fields)
    file_error_expr = """CASE WHEN site_id IS NULL OR uploaded_at IS NULL THEN 'bad_file_name'
                           WHEN _empty THEN 'empty'
                           WHEN size(missing_columns) > 0 THEN 'missing_column' END"""
    typed = with_columns_once(
        lines.where(f"line_no = 1 OR {file_error_expr} IS NULL"),
        **{name: field.parse(f"_text_{name}") for name, field in fields.items()},
    )
    parse_error_cases = " ".join(
        f"WHEN {name} IS NULL AND ({field.in_every_line} OR _text_{name} IS NOT NULL) THEN '{field.problem}'"
        for name, field in fields.items()
    )
    error_expr = f"""CASE WHEN line_no = 1 THEN {file_error_expr}
                       WHEN size(_fields) != size(_header) THEN 'bad_shape' {parse_error_cases} END"""
    extra_values_expr = "transform(_unknown, name -> trim(get(_fields, int(array_position(_header, name)) - 1)))"
    validated = with_columns(
        typed,
        problem=error_expr,
        extra=f"map_from_arrays(_unknown, {extra_values_expr})",
    )
    return validated.select(
        *FILE_COLUMNS, "line_no", "line", "problem", "missing_columns", *fields, "extra"
    )


def parse_telemetry(files: DataFrame) -> DataFrame:
    """Parse logger exports. An invalid line is rejected without affecting the rest of its file."""
    return parse_uploads(files, TELEMETRY_FIELDS)


def parse_catalogue(files: DataFrame) -> DataFrame:
    """Parse bulletins all-or-nothing: one invalid line marks the file's other lines as ``file_refused``."""
    file_has_errors = "count(problem) OVER (PARTITION BY file_id) > 0"
    lines = parse_uploads(files, CATALOGUE_FIELDS)
    return with_columns(
        lines, problem=f"coalesce(problem, IF({file_has_errors}, 'file_refused', NULL))"
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the data lines that passed validation."""
    return parsed.where("line_no > 1 AND problem IS NULL").drop(
        "line", "problem", "missing_columns"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return rejected files (as line 1) and rejected lines, with their raw text and ``reason``."""
    return parsed.where("problem IS NOT NULL").selectExpr(
        *FILE_COLUMNS, "line_no", "problem AS reason", "missing_columns", "line"
    )


def build_validation_report(parsed: DataFrame) -> DataFrame:
    """Summarize each telemetry file: its status, line counts by outcome, and the time range of accepted lines."""
    is_accepted = "line_no > 1 AND problem IS NULL"
    return aggregate_by(
        with_columns(
            parsed, status="IF(line_no = 1 AND problem IS NOT NULL, problem, 'loaded')"
        ),
        ["file_id", "site_id", "status", "missing_columns"],
        n_accepted=f"count_if({is_accepted})",
        **{
            f"n_{error_code}": f"count_if(problem = '{error_code}')"
            for error_code in LINE_ERROR_CODES
        },
        first_at=f"min(IF({is_accepted}, recorded_at, NULL))",
        last_at=f"max(IF({is_accepted}, recorded_at, NULL))",
    )


def build_timestamp_format_report(files: DataFrame) -> DataFrame:
    """Report each distinct timestamp string in telemetry files, with its format, parsed value and ambiguity flag."""
    lines = _split_files(files, {"recorded_at": TELEMETRY_FIELDS["recorded_at"]})
    timestamped_lines = lines.where(
        "line_no > 1 AND size(_fields) = size(_header) AND _text_recorded_at IS NOT NULL"
    )
    timestamp_counts = aggregate_by(
        timestamped_lines.selectExpr("_text_recorded_at AS time_text"),
        ["time_text"],
        n_lines="count(*)",
    )
    format_exprs = parse_time_formats("time_text")
    format_cases = " ".join(
        f"WHEN {format_name} IS NOT NULL THEN '{format_name}'"
        for format_name in format_exprs
    )
    return with_columns(
        with_columns(timestamp_counts, **format_exprs),
        form=f"CASE {format_cases} END",
        parsed_at=f"coalesce({', '.join(format_exprs)})",
        ambiguous="coalesce(day_first != month_first, false)",
    ).drop(*format_exprs)
