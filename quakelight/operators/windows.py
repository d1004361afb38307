"""Build multi-day feature windows from consecutive daily rows and look up the window for each request."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quakelight.domain import SENSORS, SITE_KEY, WINDOW_DAYS
from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.functions.times import to_date
from quakelight.operators.features import (
    assemble_features,
    build_daily_serving_features,
)
from quakelight.operators.lookups import look_up
from quakelight.operators.readings import get_history_as_of, get_recent_history
from quakelight.operators.rolling import WEEK_ROWS
from quakelight.operators.series import READING_SERIES, SeriesSpec, make_daily_series
from quakelight.sources.scratch import materialize

# Daily rows needed to compute one window: the window itself plus the weekly rolling frame of its oldest row.
LOOKBACK_DAYS = WINDOW_DAYS + WEEK_ROWS - 1


def build_day_windows(
    daily_df: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = SITE_KEY,
    n_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Replace the named columns with a ``features`` array of their values over the last ``n_days`` rows, oldest first.

    ``features`` is null for rows with insufficient history. Also adds the window's ``first_date``, a 1-based
    ``day_number`` and an ``is_latest`` flag.
    """
    window_spec = make_daily_series(keys).window()
    lag_exprs = [
        f"lag(features, {offset}) OVER ({window_spec})"
        for offset in range(n_days - 1, 0, -1)
    ]
    return with_columns(
        assemble_features(daily_df, names).drop(*names),
        first_date=f"lag(date, {n_days - 1}) OVER ({window_spec})",
        features=f"concat({', '.join([*lag_exprs, 'features'])})",
        day_number=f"bigint(row_number() OVER ({window_spec}))",
        is_latest=f"lead(date) OVER ({window_spec}) IS NULL",
    )


def build_complete_windows(
    daily_df: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = SITE_KEY,
    n_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return every window with a full ``n_days`` rows, regardless of gaps between their dates."""
    return (
        build_day_windows(daily_df, names, keys, n_days)
        .where(f"day_number >= {n_days}")
        .drop("day_number", "is_latest")
    )


def get_latest_window(
    daily_df: DataFrame,
    names: Sequence[str],
    keys: Sequence[str] = SITE_KEY,
    n_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Return the latest window of each series, with the series' day count (``n_days``) and any ``error``."""
    latest_df = build_day_windows(daily_df, names, keys, n_days).where("is_latest")
    result_df = with_columns(
        latest_df,
        n_days="day_number",
        error="IF(features IS NULL, 'not_enough_days', NULL)",
    )
    return result_df.drop("day_number", "is_latest")


def build_latest_windows_from_readings(
    readings: DataFrame, names: Sequence[str], series: SeriesSpec = READING_SERIES
) -> DataFrame:
    """Compute :func:`get_latest_window` from raw readings using only the lookback period, and add ``n_readings``."""
    keys = series.keys
    recent_readings = get_recent_history(readings, SENSORS, keys, n_days=LOOKBACK_DAYS)
    windows = get_latest_window(
        build_daily_serving_features(recent_readings, series), names, keys
    ).drop("n_readings", "n_days")
    series_counts = aggregate_by(
        readings,
        keys,
        n_readings="count(*)",
        n_days=f"count(DISTINCT {to_date(series.time)})",
    )
    return series_counts.join(windows, list(keys))


def build_requested_windows_from_readings(
    readings: DataFrame, names: Sequence[str], requests: DataFrame
) -> DataFrame:
    """Compute :func:`get_window_at` from raw readings using only the requests' lookback periods."""
    history = get_history_as_of(
        readings,
        SENSORS,
        with_columns(requests, date=to_date("target_at")),
        LOOKBACK_DAYS,
    )
    return get_window_at(build_daily_serving_features(history), names, requests)


def get_window_at(
    daily_df: DataFrame,
    names: Sequence[str],
    requests: DataFrame,
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Return the window ending on each request's exact date, or the latest window if ``target_at`` is null.

    A request that cannot be served gets an ``error`` and the available date range; other requests are unaffected.
    """
    windows = materialize(
        build_day_windows(daily_df, names, keys).selectExpr(
            *keys, "date", "features", "true AS _found"
        )
    )
    date_ranges = aggregate_by(
        windows, keys, available_from="min(date)", available_to="max(date)"
    )
    requests_with_range = look_up(
        requests.select("request_id", *keys, "target_at").distinct(), date_ranges, keys
    )
    requests_with_date = with_columns(
        requests_with_range, date=f"coalesce({to_date('target_at')}, available_to)"
    )
    error_expr = """CASE WHEN available_to IS NULL THEN 'no_data'
                    WHEN _found IS NULL THEN 'date_not_found'
                    WHEN features IS NULL THEN 'not_enough_days' END AS error"""
    return requests_with_date.join(windows, [*keys, "date"], "left").selectExpr(
        "request_id",
        *keys,
        "date",
        "features",
        error_expr,
        "available_from",
        "available_to",
    )


def get_reading_dates(readings: DataFrame, keys: Sequence[str] = SITE_KEY) -> DataFrame:
    """Return the distinct dates on which each series has readings."""
    return readings.selectExpr(*keys, f"{to_date('recorded_at')} AS date").distinct()


def predictable_dates(
    readings: DataFrame, keys: Sequence[str] = SITE_KEY, n_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the dates with enough history for a complete window, flagging the latest date of each series."""
    dates = build_day_windows(get_reading_dates(readings, keys), (), keys, n_days)
    return dates.where(f"day_number >= {n_days}").select(*keys, "date", "is_latest")
