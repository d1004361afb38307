"""Jobs that backfill the live tables by replaying archived feeds through their streaming queries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import HYDRAULICS, READING_KEY, SENSORS
from quakelight.jobs.locations import resolve_output_dir
from quakelight.jobs.training import load_or_train_window_model
from quakelight.plans.fleet import Fleet
from quakelight.streaming import alerts, conditions, events, features, uploads
from quakelight.streaming.replay import Archive, UploadArchive, replay


def _readings_archive(fleet: Fleet, sensors: Sequence[str]) -> Archive:
    return Archive(
        fleet.readings.select(*READING_KEY, "received_at", *sensors), "reading_id"
    )


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream uploads from a landing directory and return the latest values for each site and timestamp."""
    archive = UploadArchive(Fleet(spark, data_dir).uploads("telemetry_files"))
    return uploads.read_uploaded_readings(
        replay([archive], uploads.follow_uploads, resolve_output_dir(spark, output))
    )


def stream_daily_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the 17 daily statistics of the raw readings, updated on every micro-batch."""
    feeds = [_readings_archive(Fleet(spark, data_dir), SENSORS)]
    return conditions.read_daily_stats(
        replay(feeds, conditions.follow_daily_stats, resolve_output_dir(spark, output))
    )


def stream_sliding_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate injection pressure and flow over 48-hour windows with a six-hour slide, updated every micro-batch."""
    feeds = [_readings_archive(Fleet(spark, data_dir), ("inj_whp", "inj_flow"))]
    store = replay(
        feeds, conditions.follow_sliding_conditions, resolve_output_dir(spark, output)
    )
    return conditions.read_sliding_conditions(store)


def stream_site_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each site's latest flows and pressures, and the lag of each value behind the site's last reading."""
    feeds = [_readings_archive(Fleet(spark, data_dir), HYDRAULICS)]
    return conditions.read_site_status(
        replay(feeds, conditions.follow_site_status, resolve_output_dir(spark, output))
    )


def stream_operating_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each site's readings into operating runs, split at gaps over one day and updated every micro-batch."""
    feeds = [_readings_archive(Fleet(spark, data_dir), ("inj_flow", "prod_flow"))]
    return conditions.read_operating_runs(
        replay(
            feeds, conditions.follow_operating_runs, resolve_output_dir(spark, output)
        )
    )


def stream_rule_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise and clear alerts against the configured limits as readings arrive."""
    fleet = Fleet(spark, data_dir)
    build_writer = partial(
        alerts.follow_rule_alerts, limits=fleet.table("alert_limits")
    )
    return alerts.read_rule_alerts(
        replay(
            [_readings_archive(fleet, HYDRAULICS)],
            build_writer,
            resolve_output_dir(spark, output),
        )
    )


def stream_pre_event_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute peak values in the 48 hours before each reported significant event, regardless of feed arrival order."""
    fleet = Fleet(spark, data_dir)
    feeds = [_readings_archive(fleet, HYDRAULICS), Archive(fleet.events, "event_id")]
    store = replay(
        feeds, events.follow_pre_event_conditions, resolve_output_dir(spark, output)
    )
    return events.read_pre_event_conditions(store)


def stream_day_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute training labels for operating days, updating them as late readings and event reports arrive."""
    fleet = Fleet(spark, data_dir)
    feeds = [_readings_archive(fleet, ()), Archive(fleet.events, "event_id")]
    build_writer = partial(events.follow_day_labels, periods=fleet.periods)
    return events.read_day_labels(
        replay(feeds, build_writer, resolve_output_dir(spark, output))
    )


def incremental_daily_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the model's gap-filled daily features on every micro-batch, including arbitrarily late readings."""
    feeds = [_readings_archive(Fleet(spark, data_dir), SENSORS)]
    return features.read_daily_features(
        replay(feeds, features.follow_daily_features, resolve_output_dir(spark, output))
    )


def stream_window_warnings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each site and date with the saved three-day model, revising warnings when late readings change them."""
    fleet = Fleet(spark, data_dir)
    bundle = load_or_train_window_model(
        fleet, model_dir or (output and f"{output}/model")
    )
    build_writer = partial(features.follow_window_warnings, bundle=bundle)
    return features.read_window_warnings(
        replay(
            [_readings_archive(fleet, SENSORS)],
            build_writer,
            resolve_output_dir(spark, output),
        )
    )
