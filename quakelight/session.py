"""Spark session setup for the CLI. Library functions work with any session."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A file stream lists new files in a Spark job, by default with one task per file for up to 10,000 small uploads.
MANY_FILES_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}

DEFAULT_SPARK_SETTINGS = {
    **MANY_FILES_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Lookup joins on high-volume sites rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("quakelight").config(
        map={**DEFAULT_SPARK_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def required_shuffle_partitions(
    spark: SparkSession, total_size: int, size_per_partition: int
) -> int | None:
    """Return the shuffle partition count needed for ``size_per_partition``, or None if Spark's default is enough.

    Spark starts from ``spark.sql.shuffle.partitions`` and may coalesce down to one partition per core.
    """
    required = math.ceil(total_size / size_per_partition)
    guaranteed = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return required if required > guaranteed else None


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
