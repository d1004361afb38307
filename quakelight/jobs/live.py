"""Streaming queries that maintain the live tables from the production feed directories."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from quakelight.jobs.training import load_or_train_window_model
from quakelight.plans.fleet import Fleet
from quakelight.sources.landing import read_landing_stream
from quakelight.sources.store import Store
from quakelight.sources.tables import read_table_stream
from quakelight.streaming import alerts, conditions, events, features, uploads


class LiveTable(NamedTuple):
    """A live table definition: its stream writer factory, reader, source feeds and optional static input."""

    follow: Callable[..., DataStreamWriter]
    read: Callable[[Store], DataFrame]
    feeds: tuple[str, ...] = ("telemetry",)
    needs: str | None = None


_BOTH_FEEDS = ("telemetry", "seismic_events")

LIVE_TABLES = {
    "uploaded_readings": LiveTable(
        uploads.follow_uploads, uploads.read_uploaded_readings, ("uploads",)
    ),
    "daily_stats": LiveTable(
        conditions.follow_daily_stats, conditions.read_daily_stats
    ),
    "sliding_conditions": LiveTable(
        conditions.follow_sliding_conditions, conditions.read_sliding_conditions
    ),
    "site_status": LiveTable(
        conditions.follow_site_status, conditions.read_site_status
    ),
    "operating_runs": LiveTable(
        conditions.follow_operating_runs, conditions.read_operating_runs
    ),
    "rule_alerts": LiveTable(
        alerts.follow_rule_alerts, alerts.read_rule_alerts, needs="limits"
    ),
    "pre_event_conditions": LiveTable(
        events.follow_pre_event_conditions,
        events.read_pre_event_conditions,
        _BOTH_FEEDS,
    ),
    "day_labels": LiveTable(
        events.follow_day_labels, events.read_day_labels, _BOTH_FEEDS, needs="periods"
    ),
    "daily_features": LiveTable(
        features.follow_daily_features, features.read_daily_features
    ),
    "window_warnings": LiveTable(
        features.follow_window_warnings, features.read_window_warnings, needs="bundle"
    ),
}


def watch(
    spark: SparkSession,
    table_name: str,
    feeds_dir: str,
    output: str,
    data_dir: str,
    model_dir: str | None = None,
) -> DataStreamWriter:
    """Build the stream writer for a live table. The caller sets the trigger and starts the query.

    Each feed is a subdirectory of ``feeds_dir``: ``telemetry`` and ``seismic_events`` receive Parquet files, and
    ``uploads`` is a landing directory. Limits, the shutdown calendar and training inputs are read from ``data_dir``.
    """
    table = LIVE_TABLES[table_name]
    fleet = Fleet(spark, data_dir)
    static_input_loaders = {
        "limits": lambda: fleet.table("alert_limits"),
        "periods": lambda: fleet.periods,
        "bundle": lambda: load_or_train_window_model(
            fleet, model_dir or f"{output}/model"
        ),
    }

    def read_feed_stream(feed: str) -> DataFrame:
        path = f"{feeds_dir}/{feed}"
        return (
            read_landing_stream(spark, path)
            if feed == "uploads"
            else read_table_stream(spark, path, feed)
        )

    static_inputs = (
        {table.needs: static_input_loaders[table.needs]()} if table.needs else {}
    )
    return table.follow(*map(read_feed_stream, table.feeds), output, **static_inputs)
