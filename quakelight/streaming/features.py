"""Gap-filled daily features and the warnings derived from them, kept exact when readings arrive late.

Forward filling can propagate one late value to any number of later days. Days are therefore stored as independent
summaries: forward-filled only within the day, with leading nulls left unfilled. A micro-batch recomputes summaries
only for the days it has readings for. From the earliest of those days onward, leading nulls are then filled from
neighbouring summaries, processing one row per day instead of one per reading. The site calendars identify the
required summaries, which avoids scanning the full history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quakelight.domain import DAY_KEY, READING_KEY, SENSORS, SITE_KEY
from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.functions.times import to_date
from quakelight.models.bundle import ModelBundle
from quakelight.operators.alerts import warning_flag
from quakelight.operators.features import (
    DAILY_COLUMNS,
    THREE_DAY_FEATURES,
    daily_features,
)
from quakelight.operators.readings import fill_gaps, select_days_with_fill_sources
from quakelight.operators.series import (
    FRAME_PRECEDING,
    READING_SERIES,
    FRAME_UNBOUNDED,
    RunningAggregate,
    SeriesSpec,
    make_daily_series,
    add_running_aggregates,
)
from quakelight.operators.windows import LOOKBACK_DAYS, build_complete_windows
from quakelight.sources.scratch import materialize
from quakelight.sources.store import Store, Table, partition_by_time
from quakelight.streaming.calendars import (
    SITE_CALENDARS,
    upsert_calendar_days,
    read_calendar_days,
)
from quakelight.streaming.moments import build_moment_aggregates, with_stddev
from quakelight.streaming.sink import build_store_writer

READING_HISTORY = Table("readings", partition=partition_by_time("date"))
DAY_SUMMARIES = Table("day_summaries", DAY_KEY, partition_by_time("date"))
DAILY_FEATURES = Table("daily_features", DAY_KEY, partition_by_time("date"))
WINDOW_WARNINGS = Table("window_warnings", DAY_KEY, partition_by_time("date"))


def _summarize_days(readings: DataFrame) -> DataFrame:
    """Compute each day's moments and each sensor's first and last value, after forward-filling within the day.

    Readings delivered more than once are deduplicated by ``reading_id``.
    """
    first_last_exprs = {}
    for sensor in SENSORS:
        first_last_exprs[f"{sensor}_first"] = (
            f"min_by({sensor}, IF({sensor} IS NULL, NULL, position))"
        )
        first_last_exprs[f"{sensor}_last"] = f"max_by({sensor}, position)"
    intraday_series = SeriesSpec(DAY_KEY, READING_SERIES.order).split(readings)
    filled = fill_gaps(readings, intraday_series, SENSORS, backward=False)
    with_previous_id = add_running_aggregates(
        filled, intraday_series, _previous_id=RunningAggregate("lag", "reading_id")
    )
    return aggregate_by(
        with_previous_id.where("reading_id IS DISTINCT FROM _previous_id"),
        DAY_KEY,
        **build_moment_aggregates(SENSORS),
        **first_last_exprs,
    )


def _find_days_to_recompute(
    calendar_days: DataFrame, updated_days: DataFrame
) -> DataFrame:
    """Return the days ``affected`` by new readings on ``updated_days``, plus the days they depend on.

    All later days for the site are affected. All earlier days are too if a sensor's first value may have changed,
    because that value is backward-filled.
    """
    first_date_aggs = {
        f"_first_{sensor}": RunningAggregate(
            "min", f"IF({sensor}, date, NULL)", FRAME_UNBOUNDED
        )
        for sensor in SENSORS
    }
    days = add_running_aggregates(
        calendar_days.join(
            aggregate_by(updated_days, SITE_KEY, _since="min(date)"), list(SITE_KEY)
        ),
        make_daily_series(newest_first=True),
        _rows_back=RunningAggregate("sum", "int(date < _since)"),
        **first_date_aggs,
    )
    flagged = with_columns(
        days, affected=f"greatest(date, {', '.join(first_date_aggs)}) >= _since"
    )
    return select_days_with_fill_sources(
        flagged, f"affected OR _rows_back < {LOOKBACK_DAYS}", SENSORS
    ).select(*DAY_KEY, "affected")


def _compute_filled_daily_stats(summaries: DataFrame) -> DataFrame:
    """Compute fully gap-filled daily statistics, counting each day's leading nulls as copies of the fill value."""
    fill_value_aggs, filled_moment_exprs = {}, {}
    for sensor in SENSORS:
        fill_value_aggs[f"_earlier_{sensor}"] = RunningAggregate(
            "last", f"{sensor}_last", FRAME_PRECEDING
        )
        fill_value_aggs[f"_first_{sensor}"] = RunningAggregate(
            "first", f"{sensor}_first", FRAME_UNBOUNDED
        )
        fill_value = f"coalesce(_earlier_{sensor}, _first_{sensor})"
        non_null_fraction = f"({sensor}_n / n_readings)"
        mean_delta = f"coalesce({sensor}_mean - {fill_value}, 0D)"
        filled_moment_exprs[f"{sensor}_n"] = f"IF({fill_value} IS NULL, 0, n_readings)"
        filled_moment_exprs[f"{sensor}_mean"] = (
            f"coalesce({sensor}_mean, {fill_value}) - {mean_delta} * (1 - {non_null_fraction})"
        )
        filled_moment_exprs[f"{sensor}_max"] = (
            f"greatest({sensor}_max, IF({non_null_fraction} < 1, {fill_value}, NULL))"
        )
        filled_moment_exprs[f"{sensor}_m2"] = (
            f"coalesce({sensor}_m2, 0D) + pow({mean_delta}, 2) * {sensor}_n * (1 - {non_null_fraction})"
        )
    moments = with_columns(
        add_running_aggregates(summaries, make_daily_series(), **fill_value_aggs),
        **filled_moment_exprs,
    )
    return with_stddev(moments, SENSORS).selectExpr(
        *DAY_KEY, "affected", "n_readings", *DAILY_COLUMNS
    )


def absorb_readings(store: Store, batch: DataFrame) -> DataFrame:
    """Ingest a batch of readings and return daily features for the ``affected`` days and the days they depend on."""
    new_readings = batch.selectExpr(
        *READING_KEY, *SENSORS, f"{to_date('recorded_at')} AS date"
    )
    updated_days = materialize(new_readings.select(*DAY_KEY).distinct())
    store.append(READING_HISTORY, new_readings)
    readings = store.read(READING_HISTORY, near=updated_days).join(
        updated_days, list(DAY_KEY), "left_semi"
    )
    updated_summaries = materialize(_summarize_days(readings))
    store.merge(DAY_SUMMARIES, updated_summaries)
    summaries_to_index = (
        updated_summaries if store.has(SITE_CALENDARS) else store.read(DAY_SUMMARIES)
    )
    upsert_calendar_days(
        store,
        summaries_to_index.selectExpr(
            *DAY_KEY, *(f"{sensor}_n > 0 AS {sensor}" for sensor in SENSORS)
        ),
    )

    days_to_recompute = materialize(
        _find_days_to_recompute(read_calendar_days(store, updated_days), updated_days)
    )
    summaries = store.read(DAY_SUMMARIES, near=days_to_recompute).join(
        days_to_recompute, list(DAY_KEY)
    )
    return daily_features(_compute_filled_daily_stats(summaries), THREE_DAY_FEATURES)


def update_daily_features(store: Store, batch: DataFrame) -> None:
    """Update the three-day model's stored features with one batch of readings."""
    store.merge(
        DAILY_FEATURES, absorb_readings(store, batch).where("affected").drop("affected")
    )


def follow_daily_features(readings: DataFrame, path: str) -> DataStreamWriter:
    """Maintain the three-day model's daily features, including shutdown periods."""
    return build_store_writer(readings, path, update_daily_features)


def read_daily_features(store: Store) -> DataFrame:
    """Read the features maintained by :func:`follow_daily_features`."""
    return store.read(DAILY_FEATURES)


def follow_window_warnings(
    readings: DataFrame, path: str, bundle: ModelBundle
) -> DataStreamWriter:
    """Maintain a warning per site and date, scoring only the windows affected by each batch."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        windows = build_complete_windows(
            absorb_readings(store, batch), bundle.feature_names
        ).where("affected")
        scored = bundle.forest.score(windows, "event_probability").select(
            *DAY_KEY, "n_readings", "event_probability"
        )
        store.merge(WINDOW_WARNINGS, warning_flag(scored, "event_probability"))

    return build_store_writer(readings, path, process_batch)


def read_window_warnings(store: Store) -> DataFrame:
    """Read the warnings maintained by :func:`follow_window_warnings`."""
    return store.read(WINDOW_WARNINGS)
