"""Summaries of plant sensor readings in the hours before each event."""

from datetime import timedelta

from pyspark.sql import DataFrame

from quakelight.domain import HORIZON
from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.functions.times import interval
from quakelight.operators.features import READING_BALANCE_EXPRS
from quakelight.operators.intervals import lookback_range_join, aggregate_lookback
from quakelight.operators.readings import INJECTION_STEPS
from quakelight.operators.series import READING_SERIES, SeriesSpec

HOUR = timedelta(hours=1)
INJECTION_SENSORS = tuple(INJECTION_STEPS.values())

_COUNT_AGGREGATES = {"n_readings": ("sum", "1")}
_PEAK_AGGREGATES = {
    **{f"{sensor}_max": ("max", sensor) for sensor in INJECTION_SENSORS},
    **{
        name: ("max", READING_BALANCE_EXPRS[name])
        for name in ("pressure_diff", "flow_imbalance")
    },
}
_SUM_AGGREGATES = {
    **{f"_sum_{sensor}": ("sum", sensor) for sensor in INJECTION_SENSORS},
    **{
        f"_n_{sensor}": ("sum", f"int({sensor} IS NOT NULL)")
        for sensor in INJECTION_SENSORS
    },
}


def _select_event_columns(events: DataFrame, series: SeriesSpec) -> DataFrame:
    return events.select("event_id", *series.keys, "occurred_at", "magnitude")


def join_pre_event_readings(
    readings: DataFrame,
    events: DataFrame,
    series: SeriesSpec = READING_SERIES,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Join each event to the readings in the preceding ``horizon``, excluding the event's own timestamp."""
    return lookback_range_join(
        readings,
        _select_event_columns(events, series),
        series.time,
        "occurred_at",
        series.keys,
        horizon,
    )


def compute_pre_event_peaks(
    readings: DataFrame,
    events: DataFrame,
    series: SeriesSpec = READING_SERIES,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Compute peak pressures and flows in the ``horizon`` before each event, dropping events with no readings in it."""
    peaks_df = aggregate_lookback(
        readings,
        _select_event_columns(events, series),
        series,
        "occurred_at",
        _COUNT_AGGREGATES | _PEAK_AGGREGATES,
        horizon,
    )
    return peaks_df.where("n_readings > 0")


def compute_pre_event_profile(
    readings: DataFrame,
    events: DataFrame,
    series: SeriesSpec = READING_SERIES,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Extend :func:`compute_pre_event_peaks` with means and the largest changes between consecutive readings in the horizon."""
    events = _select_event_columns(events, series)
    step_aggs = {step: ("max_step", sensor) for step, sensor in INJECTION_STEPS.items()}
    aggregated_df = aggregate_lookback(
        readings,
        events,
        series,
        "occurred_at",
        _COUNT_AGGREGATES | _PEAK_AGGREGATES | _SUM_AGGREGATES | step_aggs,
        horizon,
    )
    profile_df = with_columns(
        aggregated_df,
        **{
            f"{sensor}_mean": f"try_divide(_sum_{sensor}, _n_{sensor})"
            for sensor in INJECTION_SENSORS
        },
    )
    stat_columns = [
        f"{sensor}_{statistic}"
        for sensor in INJECTION_SENSORS
        for statistic in ("max", "mean")
    ]
    return profile_df.where("n_readings > 0").select(
        *events.columns,
        "n_readings",
        *stat_columns,
        "pressure_diff",
        "flow_imbalance",
        *step_aggs,
    )


def compute_pre_event_trend(
    readings: DataFrame,
    events: DataFrame,
    series: SeriesSpec = READING_SERIES,
    horizon: timedelta = HORIZON,
) -> DataFrame:
    """Compute mean pressure and flow by whole hours before an event. A reading counts once per event it precedes."""
    event_hours_df = with_columns(
        _select_event_columns(events, series),
        hours_before=f"explode(sequence(1, {horizon // HOUR}))",
    )
    hour_end = f"(occurred_at - {interval(HOUR)} * (hours_before - 1))"
    hourly_totals_df = aggregate_lookback(
        readings,
        event_hours_df,
        series,
        hour_end,
        _COUNT_AGGREGATES | _SUM_AGGREGATES,
        HOUR,
    )
    return aggregate_by(
        hourly_totals_df.where("n_readings > 0"),
        [*series.keys, "hours_before"],
        n_events="count(*)",
        n_pairs="sum(n_readings)",
        **{
            f"{sensor}_mean": f"try_divide(sum(_sum_{sensor}), sum(_n_{sensor}))"
            for sensor in INJECTION_SENSORS
        },
    )
