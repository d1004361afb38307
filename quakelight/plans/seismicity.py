"""Queries on seismic events and the operating conditions that preceded them."""

from pyspark.sql import DataFrame, SparkSession

from quakelight.operators import precursors, reports, swarms
from quakelight.plans.fleet import Fleet


def significant_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events above magnitude 0.5 that occurred while their plant was operating."""
    return (
        Fleet(spark, data_dir)
        .significant()
        .select("event_id", "site_id", "occurred_at", "magnitude")
    )


def yearly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events of any magnitude per site and year, excluding shutdowns."""
    return reports.yearly_event_counts(Fleet(spark, data_dir).operating_events)


def injection_seismicity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize injection and seismicity per site and month, including shutdowns."""
    fleet = Fleet(spark, data_dir)
    return reports.summarize_injection_and_seismicity(fleet.readings, fleet.events)


def event_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into swarms to show where a single seismic sequence is counted as several events."""
    return swarms.cluster_event_swarms(Fleet(spark, data_dir).events)


def pre_event_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned pressure and flow readings from the 48 hours before each significant event."""
    fleet = Fleet(spark, data_dir)
    event_readings = precursors.join_pre_event_readings(
        fleet.cleaned, fleet.significant()
    )
    key_columns = ("event_id", "reading_id", "site_id", "occurred_at", "recorded_at")
    return event_readings.select(
        *key_columns, "inj_whp", "inj_flow", "prod_whp", "prod_flow"
    )


def pre_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, mean and largest step change of pressure and flow in the 48 hours before each significant event."""
    return Fleet(spark, data_dir).profiles


def pre_event_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's average pressure and flow for each hour leading up to its significant events."""
    fleet = Fleet(spark, data_dir)
    return precursors.compute_pre_event_trend(
        fleet.cleaned, fleet.significant(), fleet.series
    )
