"""Queries on plant shutdown periods and the data lost by excluding them."""

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import READING_KEY
from quakelight.operators import quality, shutdowns
from quakelight.operators.readings import get_measure_columns, nan_to_null
from quakelight.plans.fleet import Fleet


def exclude_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings outside shutdown periods, without filling missing values."""
    operating_df = Fleet(spark, data_dir).operating_readings
    return nan_to_null(operating_df).select(
        *READING_KEY, *get_measure_columns(operating_df)
    )


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings and events that the shutdown filter removes and retains for each site."""
    fleet = Fleet(spark, data_dir)
    return quality.exclusion_audit(fleet.readings, fleet.events, fleet.periods)


def low_flow_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a site's mean injection flow was below one litre per second."""
    return shutdowns.low_flow_months(
        shutdowns.monthly_activity(Fleet(spark, data_dir).readings)
    )


def inactive_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's number of inactive months and its first and last inactive month."""
    return shutdowns.summarize_inactive_months(
        shutdowns.monthly_activity(Fleet(spark, data_dir).readings)
    )


def shutdown_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which the shutdown calendar is inconsistent with the measured flows."""
    fleet = Fleet(spark, data_dir)
    return shutdowns.audit_calendar(fleet.readings, fleet.periods)
