"""Streaming ingestion of telemetry uploads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quakelight.domain import COUNTERS, SENSORS
from quakelight.sources.intake import (
    TELEMETRY,
    merge_telemetry_uploads,
    ingest_telemetry,
)
from quakelight.sources.store import Store
from quakelight.streaming.sink import build_store_writer


def follow_uploads(files: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that upserts the latest uploaded record per site and time, quarantining invalid files and lines."""
    return build_store_writer(
        files,
        path,
        lambda store, batch_df: merge_telemetry_uploads(
            store, ingest_telemetry(store, batch_df)
        ),
    )


def read_uploaded_readings(store: Store) -> DataFrame:
    """Return the readings stored by :func:`follow_uploads`, each with its source file ID and line number."""
    return store.read(TELEMETRY).selectExpr(
        *TELEMETRY.key, "source_id AS file_id", "line_no", *SENSORS, *COUNTERS
    )
