"""Jobs that ingest uploaded CSV files from a landing directory into typed tables and quarantine invalid data."""

from pyspark.sql import DataFrame, SparkSession

from quakelight.jobs.locations import resolve_output_dir
from quakelight.plans.fleet import Fleet
from quakelight.sources.intake import (
    ACCEPTED_EVENTS,
    ACCEPTED_READINGS,
    get_processed_files,
    ingest_catalogue,
    ingest_telemetry,
)
from quakelight.sources.landing import read_landing, write_landing
from quakelight.sources.scratch import new_scratch_path
from quakelight.sources.store import Store
from quakelight.sources.uploads import CATALOGUE_FIELDS, TELEMETRY_FIELDS


def _read_landing_files(
    store: Store, data_dir: str, file_type: str, landing: str | None
) -> DataFrame:
    """Read unprocessed files from ``landing``. If it is None, restore archived uploads to a scratch directory first."""
    if landing is None:
        landing = new_scratch_path(store.spark, "landing")
        write_landing(
            Fleet(store.spark, data_dir).uploads(f"{file_type}_files"), landing
        )
    return read_landing(store.spark, landing, get_processed_files(store, file_type))


def ingest_telemetry_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load valid lines from logger exports and quarantine the rest. Each file is ingested only once."""
    store = Store(spark, resolve_output_dir(spark, output))
    ingest_telemetry(store, _read_landing_files(store, data_dir, "telemetry", landing))
    store.commit()
    return store.read(ACCEPTED_READINGS).select(
        "file_id", "line_no", "site_id", *TELEMETRY_FIELDS
    )


def ingest_catalogue_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load valid bulletins and quarantine the entire file on any error. Each file is ingested only once."""
    store = Store(spark, resolve_output_dir(spark, output))
    ingest_catalogue(store, _read_landing_files(store, data_dir, "catalogue", landing))
    store.commit()
    return store.read(ACCEPTED_EVENTS).select(
        "file_id", "line_no", "site_id", *CATALOGUE_FIELDS
    )
