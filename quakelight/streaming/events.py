"""Streaming tables built from two streams, readings and event reports, either of which may arrive first."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quakelight.domain import DAY_KEY, HORIZON, HYDRAULICS, READING_KEY, SITE_KEY
from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.functions.times import to_date
from quakelight.operators.labels import count_upcoming_events, significant_events
from quakelight.operators.precursors import compute_pre_event_peaks
from quakelight.operators.readings import nan_to_null
from quakelight.operators.shutdowns import exclude_shutdowns
from quakelight.sources.scratch import materialize
from quakelight.sources.store import Store, Table, partition_by_time
from quakelight.streaming.sink import build_store_writer

DAY_COUNTS = Table("day_labels", DAY_KEY, partition_by_time("date"))
READING_HISTORY = Table("readings", partition=partition_by_time("recorded_at"))
EVENT_HISTORY = Table("significant_events", partition=partition_by_time("occurred_at"))
EVENT_CONDITIONS = Table(
    "event_conditions", ("event_id",), partition_by_time("occurred_at")
)

_EVENT_COLUMNS = ("event_id", *SITE_KEY, "occurred_at", "magnitude")


def _union_streams(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Union readings and significant events so that they share a checkpoint and their offsets commit together."""
    return readings.unionByName(
        significant_events(events).select(*_EVENT_COLUMNS), allowMissingColumns=True
    )


def _sum_daily_counts(days: DataFrame) -> DataFrame:
    return aggregate_by(
        days,
        DAY_KEY,
        n_readings="coalesce(sum(n_readings), 0)",
        n_events="coalesce(sum(n_events), 0)",
    )


def follow_day_labels(
    readings: DataFrame, events: DataFrame, path: str, periods: DataFrame
) -> DataStreamWriter:
    """Maintain daily counts of readings and upcoming significant events, excluding shutdown periods from both."""

    def process_batch(store: Store, batch: DataFrame) -> None:
        outside_shutdowns = exclude_shutdowns(
            with_columns(batch, _at="coalesce(recorded_at, occurred_at)"),
            periods,
            "_at",
        )
        reading_counts = outside_shutdowns.where("event_id IS NULL").selectExpr(
            *SITE_KEY, f"{to_date('_at')} AS date", "1L AS n_readings"
        )
        counts = reading_counts.unionByName(
            count_upcoming_events(outside_shutdowns.where("event_id IS NOT NULL")),
            allowMissingColumns=True,
        )
        store.merge(DAY_COUNTS, _sum_daily_counts(counts), _sum_daily_counts)

    return build_store_writer(
        _union_streams(readings.select(*SITE_KEY, "recorded_at"), events),
        path,
        process_batch,
    )


def read_day_labels(store: Store) -> DataFrame:
    """Read the labels maintained by :func:`follow_day_labels`, for days with at least one reading."""
    return (
        store.read(DAY_COUNTS)
        .where("n_readings > 0")
        .selectExpr(*DAY_KEY, "n_events", "int(n_events > 0) AS has_event")
    )


def follow_pre_event_conditions(
    readings: DataFrame, events: DataFrame, path: str
) -> DataStreamWriter:
    """Maintain peak values for the 48 hours before each significant event, recomputing those a batch affects."""
    day_offsets_expr = f"explode(sequence(0, {HORIZON.days})) AS _days"

    def process_batch(store: Store, batch: DataFrame) -> None:
        store.append(
            READING_HISTORY,
            batch.where("event_id IS NULL").select(*READING_KEY, *HYDRAULICS),
        )
        store.append(
            EVENT_HISTORY, batch.where("event_id IS NOT NULL").select(*_EVENT_COLUMNS)
        )
        # A new row can affect events on its own date and up to one horizon later.
        batch_dates = batch.selectExpr(
            *SITE_KEY, f"{to_date('coalesce(recorded_at, occurred_at)')} AS date"
        ).distinct()
        affected_dates = materialize(
            with_columns(
                batch_dates.selectExpr("*", day_offsets_expr),
                date="date_add(date, _days)",
            )
        )
        candidate_events = store.read(
            EVENT_HISTORY, near=with_columns(affected_dates, occurred_at="date")
        )
        affected_events = materialize(
            with_columns(candidate_events, date=to_date("occurred_at")).join(
                affected_dates, list(DAY_KEY), "left_semi"
            )
        )
        lookback_dates = with_columns(
            affected_events.selectExpr("date", day_offsets_expr),
            recorded_at="date_sub(date, _days)",
        )
        store.merge(
            EVENT_CONDITIONS,
            compute_pre_event_peaks(
                store.read(READING_HISTORY, near=lookback_dates), affected_events
            ),
        )

    return build_store_writer(
        _union_streams(nan_to_null(readings.select(*READING_KEY, *HYDRAULICS)), events),
        path,
        process_batch,
    )


def read_pre_event_conditions(store: Store) -> DataFrame:
    """Read the peak values maintained by :func:`follow_pre_event_conditions`, for events with matching readings."""
    return store.read(EVENT_CONDITIONS)
