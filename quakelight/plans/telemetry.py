"""Queries on telemetry readings: ordering, gaps and value ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import READING_KEY, SENSORS
from quakelight.operators import quality, readings, reports
from quakelight.plans.fleet import Fleet


def order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's zero-based position within its site, ordered by time."""
    return readings.add_reading_position(Fleet(spark, data_dir).readings).select(
        *READING_KEY, "position"
    )


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its position, forward-filling and then backfilling missing measures per site."""
    raw_df = Fleet(spark, data_dir).readings
    return readings.fill_gaps(raw_df).select(
        *READING_KEY, "position", *readings.get_measure_columns(raw_df)
    )


def step_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in injection pressure and flow since the previous reading."""
    return Fleet(spark, data_dir).rule_inputs.select(
        *READING_KEY, *readings.INJECTION_STEPS
    )


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in the volume and energy counters since the previous reading."""
    raw_df = Fleet(spark, data_dir).readings
    return readings.add_counter_rates(raw_df).select(
        *READING_KEY, *readings.get_counter_steps(raw_df)
    )


def daily_counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the injected volume, injected energy and counter reset counts per site and day."""
    return readings.compute_daily_counter_totals(
        readings.add_counter_rates(Fleet(spark, data_dir).readings)
    )


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest pressures and flows, with the latest change in injection pressure and flow."""
    return readings.get_latest_reading(Fleet(spark, data_dir).readings)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each site's readings: row count, time range, duplicate timestamps and missing values."""
    return quality.dataset_profile(Fleet(spark, data_dir).readings)


def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long pressure or flow sensor outages, which gap filling replaces with a constant value."""
    return quality.sensor_dropouts(Fleet(spark, data_dir).readings)


def telemetry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between a site's consecutive readings."""
    return quality.telemetry_gaps(Fleet(spark, data_dir).readings)


def approx_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of sites, site-days and timestamps per month across the fleet."""
    return quality.reporting_coverage(Fleet(spark, data_dir).readings)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of each flow, pressure and temperature sensor while its site is operating."""
    continuous_sensors = [sensor for sensor in SENSORS if sensor != "is_producing"]
    return reports.compute_operating_ranges(
        Fleet(spark, data_dir).operating_readings, continuous_sensors
    )


def metric_series(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot ``metrics`` (default: all measures) of the cleaned readings into (metric, value) rows for plotting."""
    return reports.metric_series(Fleet(spark, data_dir).cleaned, metrics=metrics)


def metric_series_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the cleaned series to daily and monthly grain, keeping min and max so spikes stay visible."""
    return reports.build_metric_overview(Fleet(spark, data_dir).cleaned)
