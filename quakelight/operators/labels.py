"""Selecting significant events and labeling the days and readings that precede them."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from quakelight.domain import HORIZON, LEAD_DAYS, SIGNIFICANT_MAGNITUDE, SITE_KEY
from quakelight.functions.columns import with_columns, explode_rows, aggregate_by
from quakelight.functions.numbers import double
from quakelight.functions.times import to_date, interval, time_bucket
from quakelight.operators.lookups import look_up


def is_significant_expr(min_magnitude: float = SIGNIFICANT_MAGNITUDE) -> str:
    """Return a SQL predicate for magnitudes strictly above ``min_magnitude``. Null and NaN never match."""
    return f"(magnitude > {double(min_magnitude)} AND NOT isnan(magnitude))"


def significant_events(
    events: DataFrame, min_magnitude: float = SIGNIFICANT_MAGNITUDE
) -> DataFrame:
    """Return the events with a magnitude above ``min_magnitude``."""
    return events.where(is_significant_expr(min_magnitude))


def count_upcoming_events(
    events: DataFrame, keys: Sequence[str] = SITE_KEY, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Count the events on each date and the next ``lead_days`` days as ``n_events``. Dates with a count of 0 are omitted."""
    date_rows = [
        {"date": f"date_sub({to_date('occurred_at')}, {offset})"}
        for offset in range(lead_days + 1)
    ]
    return aggregate_by(
        explode_rows(events, keys, date_rows), [*keys, "date"], n_events="count(*)"
    )


def label_days(
    days: DataFrame,
    events: DataFrame,
    keys: Sequence[str] = SITE_KEY,
    label: str = "has_event",
    lead_days: int = LEAD_DAYS,
) -> DataFrame:
    """Add a 0/1 label for whether any of ``events`` falls on the row's date or in the next ``lead_days`` days."""
    positive_days_df = count_upcoming_events(events, keys, lead_days).selectExpr(
        *keys, "date", f"1 AS {label}"
    )
    return with_columns(
        days.join(positive_days_df, [*keys, "date"], "left"),
        **{label: f"coalesce({label}, 0)"},
    )


def label_readings(
    readings: DataFrame,
    events: DataFrame,
    keys: Sequence[str] = SITE_KEY,
    time: str = "recorded_at",
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Add ``near_event``: whether any of ``events`` occurs in the closed interval ``[time, time + horizon]``.

    With time buckets one horizon wide, only two events matter: the last in the row's own bucket and the first
    in the next. Each row therefore joins to at most one summary row, however dense the aftershocks are.
    """
    event_bucket = time_bucket("occurred_at", horizon)
    bucket_rows = [
        {"_slot": event_bucket, "_own": "true"},
        {"_slot": f"{event_bucket} - 1", "_own": "false"},
    ]
    bucket_summary_df = aggregate_by(
        explode_rows(events, [*keys, "occurred_at"], bucket_rows),
        [*keys, "_slot"],
        _last_here="max(IF(_own, occurred_at, NULL))",
        _first_next="min(IF(_own, NULL, occurred_at))",
    )
    joined_df = look_up(
        with_columns(readings, _slot=time_bucket(time, horizon)),
        bucket_summary_df,
        [*keys, "_slot"],
    )
    is_near_event = f"coalesce(_last_here >= {time} OR _first_next <= {time} + {interval(horizon)}, false)"
    return with_columns(joined_df, near_event=is_near_event).drop(
        "_slot", "_last_here", "_first_next"
    )
