"""Numeric expressions that treat NaN as missing and never divide by zero."""

from collections.abc import Iterable

# A decimal number with optional sign and exponent. Spark's cast alone would also accept "1f" or "Infinity".
NUMBER_PATTERN = r"^[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def double(value: float | None) -> str:
    """Convert a Python number to a SQL double without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def double_array(values: Iterable[float]) -> str:
    """Build a SQL array of doubles from Python numbers."""
    return f"array({', '.join(map(double, values))})"


def present(value: str) -> str:
    """Convert NaN to null. Spark orders NaN above every number, so it would dominate max() and exceed any limit."""
    return f"nanvl({value}, double(NULL))"


def finite(value: str) -> str:
    """Convert NaN and infinite values to null."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide(double({numerator}), {denominator}), 0D)"


def round_half_even(value: str, decimals: int) -> str:
    """Round to ``decimals`` places using half-even (banker's) rounding."""
    return f"rint(({value}) * {10**decimals}) / {10**decimals}"


def format_fixed_point(value: str, decimals: int) -> str:
    """Format a number with ``decimals`` places. Unlike ``format_string``, this rounds exact ties to even."""
    return f"format_number({value}, '0.{'0' * decimals}')"


def parse_number(text: str) -> str:
    """Parse a string as a finite double, returning null if it is invalid."""
    return f"IF({text} RLIKE r'{NUMBER_PATTERN}', {finite(f'try_cast({text} AS DOUBLE)')}, NULL)"


def parse_flag(text: str) -> str:
    """Like :func:`parse_number`, but also parse true and false (case-insensitive) as 1 and 0."""
    return f"coalesce({parse_number(text)}, CASE lower({text}) WHEN 'true' THEN 1D WHEN 'false' THEN 0D END)"
