"""Queries that inspect archived telemetry uploads without ingesting them."""

from pyspark.sql import DataFrame, SparkSession

from quakelight.plans.fleet import Fleet
from quakelight.sources.uploads import (
    parse_telemetry,
    build_timestamp_format_report,
    build_validation_report,
)


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's load status and rejected line counts by reason, as feedback for its sender."""
    return build_validation_report(
        parse_telemetry(Fleet(spark, data_dir).uploads("telemetry_files"))
    )


def parse_mixed_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each uploaded timestamp string is parsed, flagging invalid values and day/month ambiguity."""
    return build_timestamp_format_report(
        Fleet(spark, data_dir).uploads("telemetry_files")
    )
