"""Sensor reading preprocessing: ordering, gap filling, shutdown removal and step changes between consecutive rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quakelight.domain import HYDRAULICS, SITE_KEY
from quakelight.functions.columns import with_columns, quoted, aggregate_by
from quakelight.functions.numbers import present
from quakelight.functions.times import to_date
from quakelight.operators.lookups import look_up
from quakelight.operators.series import (
    FRAME_PRECEDING,
    READING_SERIES,
    FRAME_UNBOUNDED,
    RunningAggregate,
    SeriesSpec,
    make_daily_series,
    add_running_aggregates,
)
from quakelight.operators.shutdowns import mark_shutdowns

# Each step (first difference) column, mapped to its source column.
INJECTION_STEPS = {"inj_whp_change": "inj_whp", "inj_flow_change": "inj_flow"}
COUNTER_STEPS = {"volume_rate": "cum_volume", "energy_rate": "cum_inj_energy"}

POSITION_AGGREGATE = RunningAggregate("sum", "1", FRAME_PRECEDING)


def get_measure_columns(readings: DataFrame) -> list[str]:
    """Return the floating-point column names, which excludes ids, timestamps and notes."""
    return [
        name for name, sql_type in readings.dtypes if sql_type in ("double", "float")
    ]


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN measures with null so that aggregates and comparisons skip them."""
    return with_columns(
        df,
        **{name: present(quoted(name)) for name in columns or get_measure_columns(df)},
    )


def add_reading_position(
    readings: DataFrame, series: SeriesSpec = READING_SERIES
) -> DataFrame:
    """Add ``position``, the zero-based index of each reading within its series."""
    return add_running_aggregates(readings, series, position=POSITION_AGGREGATE)


def fill_gaps(
    readings: DataFrame,
    series: SeriesSpec = READING_SERIES,
    columns: Sequence[str] | None = None,
    steps: Mapping[str, str] | None = None,
    backward: bool = True,
    position: RunningAggregate = POSITION_AGGREGATE,
) -> DataFrame:
    """Forward-fill missing measures within each series, then backfill any leading gaps.

    The same pass adds ``position`` and any ``steps``: the filled value minus the previous reading's, null for the
    first reading. If ``backward`` is false, leading gaps stay null.
    """
    columns = list(columns or get_measure_columns(readings))
    running_aggs, fill_exprs = {}, {}
    for index, name in enumerate(columns):
        fill_sources = {
            f"_last_{index}": RunningAggregate("last", quoted(name), FRAME_PRECEDING)
        }
        if backward:
            fill_sources[f"_first_{index}"] = RunningAggregate(
                "first", quoted(name), FRAME_UNBOUNDED
            )
        running_aggs.update(fill_sources)
        fill_exprs[name] = f"coalesce({', '.join(fill_sources)})"
    value_exprs = {
        name: f"coalesce({quoted(name)}, {fill_exprs[name]})" for name in columns
    }
    step_exprs = {
        step: f"IF(position > 0, {value_exprs[column]} - {fill_exprs[column]}, NULL)"
        for step, column in (steps or {}).items()
    }
    windowed_df = add_running_aggregates(
        nan_to_null(readings, columns), series, position=position, **running_aggs
    )
    return with_columns(windowed_df, **value_exprs, **step_exprs).drop(*running_aggs)


def clean_readings(
    readings: DataFrame, periods: DataFrame, series: SeriesSpec = READING_SERIES
) -> DataFrame:
    """Fill gaps before dropping shutdown readings, so that values recorded during a shutdown can fill later gaps.

    The same pass adds each reading's ``position`` among the remaining readings.
    """
    split_series = series.split(readings)
    flagged_df = mark_shutdowns(readings, periods, series.time, series.keys)
    filled_df = fill_gaps(
        flagged_df,
        split_series,
        position=RunningAggregate("sum", "int(NOT in_shutdown)", FRAME_PRECEDING),
    )
    cleaned_df = filled_df.where("NOT in_shutdown").drop("in_shutdown")
    return cleaned_df if split_series is series else cleaned_df.drop(split_series.chunk)


def add_step_changes(
    df: DataFrame, steps: Mapping[str, str], series: SeriesSpec = READING_SERIES
) -> DataFrame:
    """Add each step column: its source column minus the previous row's value, null for the first row."""
    lagged_df = add_running_aggregates(
        df,
        series,
        **{
            step: RunningAggregate("lag", quoted(column))
            for step, column in steps.items()
        },
    )
    return with_columns(
        lagged_df,
        **{
            step: f"{quoted(column)} - {quoted(step)}" for step, column in steps.items()
        },
    )


def get_counter_steps(readings: DataFrame) -> dict[str, str]:
    """Return the ``COUNTER_STEPS`` entries whose cumulative counter is a column of ``readings``."""
    return {
        step: column
        for step, column in COUNTER_STEPS.items()
        if column in readings.columns
    }


def add_counter_rates(
    readings: DataFrame, series: SeriesSpec = READING_SERIES
) -> DataFrame:
    """Gap-fill raw readings and add each counter's step change. Steps are not divided by time, and are negative on a reset."""
    return fill_gaps(readings, series, steps=get_counter_steps(readings))


def compute_daily_counter_totals(
    rates_df: DataFrame, series: SeriesSpec = READING_SERIES
) -> DataFrame:
    """Sum injected volume and energy per day from :func:`add_counter_rates`. Resets are counted, not subtracted."""
    total_exprs, reset_exprs = {}, {}
    for step, counter in get_counter_steps(rates_df).items():
        name = step.removesuffix("_rate")
        total_exprs[name] = f"sum(IF({counter} IS NULL, NULL, greatest({step}, 0D)))"
        reset_exprs[f"{name}_resets"] = f"count_if({step} < 0)"
    return aggregate_by(
        with_columns(rates_df, date=to_date(series.time)),
        [*series.keys, "date"],
        **total_exprs,
        **reset_exprs,
    )


def select_days_with_fill_sources(
    days_df: DataFrame,
    is_recent: str,
    has_value_flags: Sequence[str],
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Keep each series' recent days and, for each of ``has_value_flags``, the latest earlier day on which it is true.

    Gap-filling only these days gives the recent days the same values as gap-filling the whole series.
    """
    source_date_aggs = {
        f"_source_{flag}": RunningAggregate(
            "max", f"IF({flag} AND NOT ({is_recent}), date, NULL)"
        )
        for flag in has_value_flags
    }
    windowed_df = add_running_aggregates(
        days_df, make_daily_series(keys, newest_first=True), **source_date_aggs
    )
    return windowed_df.where(
        f"({is_recent}) OR date IN ({', '.join(source_date_aggs)})"
    ).drop(*source_date_aggs)


def _summarize_reading_days(
    readings: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return each series' dates with a reading count ``_n`` and a has-value flag per column, plus the flag names."""
    has_value_exprs = {
        f"_has_{index}": f"count({present(quoted(name))}) > 0"
        for index, name in enumerate(columns)
    }
    dated_df = with_columns(readings, date=to_date("recorded_at"))
    return aggregate_by(
        dated_df, [*keys, "date"], _n="count(*)", **has_value_exprs
    ), list(has_value_exprs)


def _filter_to_days(
    readings: DataFrame, days_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    day_keys = [*keys, "date"]
    return look_up(
        with_columns(readings, date=to_date("recorded_at")),
        days_df.select(*day_keys),
        day_keys,
        "left_semi",
    ).drop("date")


def get_recent_history(
    readings: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = SITE_KEY,
    n_readings: int = 1,
    n_days: int = 1,
) -> DataFrame:
    """Return the raw readings needed to gap-fill the last ``n_readings`` readings and ``n_days`` dates of each series.

    This lets queries on the latest state avoid shuffling or sorting the rest of the history.
    """
    days_df, has_value_flags = _summarize_reading_days(readings, columns, keys)
    recency_aggs = {
        "_later_readings": RunningAggregate("sum", "_n", FRAME_PRECEDING),
        "_later_days": POSITION_AGGREGATE,
    }
    ranked_days_df = add_running_aggregates(
        days_df, make_daily_series(keys, newest_first=True), **recency_aggs
    )
    is_recent = f"_later_readings < {n_readings} OR _later_days < {n_days}"
    return _filter_to_days(
        readings,
        select_days_with_fill_sources(ranked_days_df, is_recent, has_value_flags, keys),
        keys,
    )


def get_history_as_of(
    readings: DataFrame,
    columns: Sequence[str],
    requests_df: DataFrame,
    n_days: int,
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Return the raw readings needed to gap-fill the ``n_days`` dates ending on each requested date (null means latest).

    The result also covers the dates that supply their fill values, and the first and last date of each series. Series
    absent from ``requests_df`` are excluded.
    """
    days_df, has_value_flags = _summarize_reading_days(readings, columns, keys)
    requested_dates_df = requests_df.selectExpr(
        *keys, "date", "true AS _asked"
    ).distinct()
    requested_series_df = aggregate_by(
        requested_dates_df, keys, _asks_latest="bool_or(date IS NULL)"
    )
    descending_series = make_daily_series(keys, newest_first=True)
    ranked_days_df = add_running_aggregates(
        days_df.join(requested_series_df, list(keys)).join(
            requested_dates_df, [*keys, "date"], "left"
        ),
        descending_series,
        _later_days=POSITION_AGGREGATE,
        _first=RunningAggregate("min", "date", FRAME_UNBOUNDED),
    )
    window_frame = f"{n_days - 1} PRECEDING AND CURRENT ROW"
    is_requested = "nvl(_asked, false) OR (_asks_latest AND _later_days = 0)"
    flagged_days_df = add_running_aggregates(
        ranked_days_df,
        descending_series,
        _needed=RunningAggregate("max", is_requested, window_frame),
    )
    running_aggs = {}
    keep_conditions = ["_needed", "_later_days = 0", "date = _first"]
    for flag in has_value_flags:
        running_aggs[f"_awaited{flag}"] = RunningAggregate(
            "last", f"IF(_needed OR {flag}, _needed, NULL)", FRAME_PRECEDING
        )
        running_aggs[f"_first{flag}"] = RunningAggregate(
            "min", f"IF({flag}, date, NULL)", FRAME_UNBOUNDED
        )
        keep_conditions += [f"({flag} AND _awaited{flag})", f"date = _first{flag}"]
    return _filter_to_days(
        readings,
        add_running_aggregates(
            flagged_days_df, descending_series, **running_aggs
        ).where(" OR ".join(keep_conditions)),
        keys,
    )


def last_readings(
    readings: DataFrame,
    count: int,
    series: SeriesSpec = READING_SERIES,
    columns: Sequence[str] | None = None,
    steps: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the last ``count`` raw readings of each series after :func:`fill_gaps`, flagging the newest as ``is_latest``."""
    columns = columns or get_measure_columns(readings)
    recent_df = get_recent_history(readings, columns, series.keys, n_readings=count + 1)
    series = series.split(recent_df)
    with_length_df = add_running_aggregates(
        fill_gaps(recent_df, series, columns, steps),
        series,
        _length=RunningAggregate("sum", "1", FRAME_UNBOUNDED),
    )
    tail_df = with_columns(
        with_length_df.where(f"position >= _length - {count}"),
        is_latest="position = _length - 1",
    )
    return tail_df.drop("_length", series.chunk)


def get_latest_reading(
    readings: DataFrame,
    series: SeriesSpec = READING_SERIES,
    columns: Sequence[str] = HYDRAULICS,
) -> DataFrame:
    """Return the latest raw reading of each series, gap-filled, with its pressure and flow step changes."""
    latest_df = last_readings(readings, 1, series, columns, INJECTION_STEPS)
    return latest_df.select(
        *series.keys, *reversed(series.order), *columns, *INJECTION_STEPS
    )
