"""Streaming views of plant operating conditions, computed from raw readings that may arrive out of order."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quakelight.domain import DAY_KEY, HORIZON, HYDRAULICS, SENSORS, SITE_KEY
from quakelight.functions.columns import (
    with_columns,
    explode_rows,
    aggregate_by,
    text_literal,
)
from quakelight.functions.times import (
    to_date,
    hours_between,
    interval,
    time_bucket,
    time_bucket_start,
)
from quakelight.operators.features import DAILY_COLUMNS
from quakelight.operators.precursors import INJECTION_SENSORS
from quakelight.operators.readings import nan_to_null
from quakelight.operators.series import (
    FRAME_PRECEDING,
    RunningAggregate,
    SeriesSpec,
    add_running_aggregates,
)
from quakelight.operators.shutdowns import IS_ACTIVE
from quakelight.sources.store import Store, Table, partition_by_hash, partition_by_time
from quakelight.streaming.moments import (
    merge_moments,
    build_moment_aggregates,
    with_stddev,
)
from quakelight.streaming.sink import build_store_writer

DAILY_MOMENTS = Table("daily_stats", DAY_KEY, partition_by_time("date"))
WINDOW_MOMENTS = Table(
    "sliding_conditions", (*SITE_KEY, "window_start"), partition_by_time("window_start")
)
SITE_STATUS = Table("site_status", (*SITE_KEY, "metric"))
OPERATING_RUNS = Table("operating_runs", SITE_KEY, partition_by_hash("site_id"))

# Slide interval of the 48-hour windows.
SLIDE = timedelta(hours=6)

# Session gap: an operating run ends when no active reading follows within this interval.
MAX_PAUSE = timedelta(hours=24)


def follow_daily_stats(readings: DataFrame, path: str) -> DataStreamWriter:
    """Maintain statistical moments per site and day. A late reading updates the day on which it was recorded."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        daily_moments = aggregate_by(
            with_columns(nan_to_null(batch), date=to_date("recorded_at")),
            DAY_KEY,
            **build_moment_aggregates(SENSORS),
        )
        store.merge(
            DAILY_MOMENTS,
            daily_moments,
            partial(merge_moments, keys=DAY_KEY, sensors=SENSORS),
        )

    return build_store_writer(readings, path, process_batch)


def read_daily_stats(store: Store) -> DataFrame:
    """Read the 17 daily statistics maintained by :func:`follow_daily_stats`."""
    return with_stddev(store.read(DAILY_MOMENTS), SENSORS).select(
        *DAY_KEY, "n_readings", *DAILY_COLUMNS
    )


def follow_sliding_conditions(readings: DataFrame, path: str) -> DataStreamWriter:
    """Maintain injection statistics over sliding 48-hour windows. Each reading is aggregated once, into a 6-hour pane."""
    merge_fn = partial(
        merge_moments, keys=WINDOW_MOMENTS.key, sensors=INJECTION_SENSORS
    )
    window_starts = [
        {"window_start": time_bucket_start(f"_pane - {offset}", SLIDE)}
        for offset in range(HORIZON // SLIDE)
    ]

    def process_batch(store: Store, batch: DataFrame) -> None:
        bucketed = with_columns(
            nan_to_null(batch), _pane=time_bucket("recorded_at", SLIDE)
        )
        panes = aggregate_by(
            bucketed, [*SITE_KEY, "_pane"], **build_moment_aggregates(INJECTION_SENSORS)
        )
        store.merge(
            WINDOW_MOMENTS,
            merge_fn(explode_rows(panes, ["*"], window_starts)),
            merge_fn,
        )

    return build_store_writer(readings, path, process_batch)


def read_sliding_conditions(store: Store) -> DataFrame:
    """Read the window statistics maintained by :func:`follow_sliding_conditions`."""
    return with_stddev(store.read(WINDOW_MOMENTS), INJECTION_SENSORS).selectExpr(
        *WINDOW_MOMENTS.key,
        f"window_start + {interval(HORIZON)} AS window_end",
        *(
            "n_readings",
            "inj_whp_mean",
            "inj_whp_std",
            "inj_whp_max",
            "inj_flow_mean",
            "inj_flow_std",
        ),
    )


def follow_site_status(readings: DataFrame, path: str) -> DataStreamWriter:
    """Maintain each site's latest non-null flows and pressures and their staleness. Spark holds one state row per site."""
    latest = aggregate_by(
        nan_to_null(readings),
        SITE_KEY,
        last_reading_at="max(recorded_at)",
        **{
            name: f"max(IF({name} IS NULL, NULL, struct(recorded_at, reading_id, {name} AS value)))"
            for name in HYDRAULICS
        },
    )
    metric_rows = [
        {
            "metric": text_literal(name),
            "value": f"{name}.value",
            "measured_at": f"{name}.recorded_at",
            "last_reading_at": "last_reading_at",
            "stale_hours": hours_between(f"{name}.recorded_at", "last_reading_at"),
        }
        for name in HYDRAULICS
    ]
    site_status = explode_rows(latest, SITE_KEY, metric_rows)
    return build_store_writer(
        site_status, path, lambda store, batch: store.merge(SITE_STATUS, batch)
    ).outputMode("update")


def read_site_status(store: Store) -> DataFrame:
    """Read the status table maintained by :func:`follow_site_status`."""
    return store.read(SITE_STATUS)


def _merge_activity_intervals(spans: DataFrame) -> DataFrame:
    """Merge activity intervals that overlap or are at most ``MAX_PAUSE`` apart."""
    series = SeriesSpec(SITE_KEY, ("started_at", "ended_at"), cuts=())
    with_previous_end = add_running_aggregates(
        spans, series, _reached=RunningAggregate("max", "ended_at", FRAME_PRECEDING)
    )
    with_run_id = add_running_aggregates(
        with_previous_end,
        series,
        _run=RunningAggregate(
            "sum", f"int(started_at > _reached + {interval(MAX_PAUSE)})"
        ),
    )
    return aggregate_by(
        with_run_id,
        [*SITE_KEY, "_run"],
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        n_readings="sum(n_readings)",
    ).drop("_run")


def follow_operating_runs(readings: DataFrame, path: str) -> DataStreamWriter:
    """Sessionize each site's active readings into continuous operating runs. A late reading can merge two runs.

    A run cannot break within a time bucket of width ``MAX_PAUSE``, so batches are pre-aggregated to one interval per bucket.
    """

    def process_batch(store: Store, batch: DataFrame) -> None:
        spans = aggregate_by(
            with_columns(
                batch.where(IS_ACTIVE), _slot=time_bucket("recorded_at", MAX_PAUSE)
            ),
            [*SITE_KEY, "_slot"],
            started_at="min(recorded_at)",
            ended_at="max(recorded_at)",
            n_readings="count(*)",
        )
        store.merge(
            OPERATING_RUNS, _merge_activity_intervals(spans), _merge_activity_intervals
        )

    return build_store_writer(readings, path, process_batch)


def read_operating_runs(store: Store) -> DataFrame:
    """Read the runs maintained by :func:`follow_operating_runs`, including each site's latest, still open run."""
    return store.read(OPERATING_RUNS)
