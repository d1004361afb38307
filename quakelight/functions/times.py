"""Timestamp arithmetic and parsing. Plant timestamps are timezone-naive, so the session time zone is never used."""

from datetime import timedelta

MICROSECOND = "INTERVAL '0.000001' SECOND"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Timestamp formats used by loggers and analysts.
_YEAR = "((?!0000)[0-9]{4})"
_MONTH = "(0?[1-9]|1[0-2])"
_DAY = "([0-9]{1,2})"
_TIME_OF_DAY = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?"
_ISO = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}([ T]{_TIME_OF_DAY})?\z"
_DAY_FIRST = rf"^{_DAY}/{_MONTH}/{_YEAR}( {_TIME_OF_DAY})?\z"
_MONTH_FIRST = rf"^{_MONTH}/{_DAY}/{_YEAR}( {_TIME_OF_DAY})?\z"
_ISO_TIMESTAMP = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}(\.[0-9]{{1,6}})?\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Convert a duration to a SQL interval."""
    return f"({MICROSECOND} * {to_micros(duration)}L)"


def epoch_micros(timestamp: str) -> str:
    """Return the microseconds since the epoch in plant-local time."""
    return f"(({timestamp} - {EPOCH}) DIV {MICROSECOND})"


def floor_div(value: str, divisor: int) -> str:
    """Divide integers, rounding toward negative infinity."""
    return f"(({value} - pmod({value}, {divisor}L)) DIV {divisor}L)"


def time_bucket(timestamp: str, width: timedelta) -> str:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return floor_div(epoch_micros(timestamp), to_micros(width))


def time_bucket_start(bucket_index: str, width: timedelta) -> str:
    """Return the start timestamp for a :func:`time_bucket` index."""
    return f"({EPOCH} + {interval(width)} * ({bucket_index}))"


def hours_between(start: str, end: str) -> str:
    """Return the fractional hours from ``start`` to ``end``."""
    return f"((({end}) - ({start})) DIV {MICROSECOND}) / 3.6e9"


def to_date(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS DATE)"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp or date to the first day of its month."""
    return f"trunc({to_date(timestamp)}, 'month')"


def _parse_timestamp(
    text: str, pattern: str, iso_replacement: str | None = None
) -> str:
    iso_text = (
        f"regexp_replace({text}, r'{pattern}', '{iso_replacement}')"
        if iso_replacement
        else text
    )
    return f"IF({text} RLIKE r'{pattern}', try_cast({iso_text} AS TIMESTAMP_NTZ), NULL)"


def parse_time_formats(text: str) -> dict[str, str]:
    """Parse a logger timestamp with each supported format, in priority order. Non-matching formats yield null."""
    return {
        "iso": _parse_timestamp(text, _ISO),
        "day_first": _parse_timestamp(text, _DAY_FIRST, "$3-$2-$1$4"),
        "month_first": _parse_timestamp(text, _MONTH_FIRST, "$3-$1-$2$4"),
    }


def parse_mixed_time(text: str) -> str:
    """Parse a logger timestamp, returning the first valid result of :func:`parse_time_formats`, or null."""
    return f"coalesce({', '.join(parse_time_formats(text).values())})"


def parse_instant(text: str) -> str:
    """Parse a full ISO timestamp with up to microsecond precision, returning null if it is invalid."""
    return _parse_timestamp(text, _ISO_TIMESTAMP)


def parse_iso_time(text: str) -> str:
    """Parse a full ISO date with an optional time and no time zone, returning null if it is invalid."""
    return f"coalesce({parse_instant(text)}, {_parse_timestamp(text, _ISO)})"
