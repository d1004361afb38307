"""Helpers for building test DataFrames and collecting results."""

from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import SENSORS
from quakelight.sources.schemas import SCHEMAS
from quakelight.sources.tables import small_table

NAN = float("nan")

at = datetime.fromisoformat


def make_readings(
    spark: SparkSession, times: list[str | datetime], **measures: list[float | None]
) -> DataFrame:
    """Build readings for site 1, with IDs assigned in input order. Unspecified sensors default to 1.0."""
    columns = {**dict.fromkeys(SENSORS, [1.0] * len(times)), **measures}
    timestamps = [at(time) if isinstance(time, str) else time for time in times]
    rows = [
        (reading_id, 1, *values)
        for reading_id, values in enumerate(
            zip(timestamps, *columns.values(), strict=True)
        )
    ]
    column_types = SCHEMAS["telemetry"].types
    schema = ", ".join(
        f"{name} {column_types[name]}"
        for name in ("reading_id", "site_id", "recorded_at", *columns)
    )
    return small_table(spark, rows, schema)


def make_events(spark: SparkSession, *events: tuple[str, float | None]) -> DataFrame:
    """Build seismic events for site 1 from (time, magnitude) pairs."""
    rows = [
        (f"e{index}", 1, at(time), magnitude)
        for index, (time, magnitude) in enumerate(events)
    ]
    return small_table(
        spark,
        rows,
        "event_id string, site_id bigint, occurred_at timestamp_ntz, magnitude double",
    )


def collect_columns(df: DataFrame, *order_by: str) -> dict[str, list]:
    """Collect a DataFrame as one list per column, sorted by the ``order_by`` columns."""
    result = df.toArrow()
    return (
        result.sort_by([(name, "ascending") for name in order_by])
        if order_by
        else result
    ).to_pydict()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC from score ranks, counting ties as half."""
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def run_concurrently(jobs: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run small Spark jobs in a thread pool, since running them sequentially would leave most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(job) for name, job in jobs.items()}
