"""Streaming rule-based alerts. Emitted alerts are never revised, so late readings are ignored."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quakelight.domain import HYDRAULICS, READING_KEY, SITE_KEY
from quakelight.functions.columns import with_columns
from quakelight.operators.features import READING_BALANCE_EXPRS
from quakelight.operators.readings import INJECTION_STEPS, fill_gaps
from quakelight.operators.rules import check_rules
from quakelight.operators.series import (
    FRAME_PRECEDING,
    FRAME_UNBOUNDED,
    RunningAggregate,
    SeriesSpec,
    add_running_aggregates,
)
from quakelight.sources.scratch import materialize
from quakelight.sources.store import Store, Table, partition_by_time
from quakelight.streaming.sink import build_store_writer

ALERT_LOG = Table("alert_log", partition=partition_by_time("recorded_at"))
LAST_READINGS = Table("last_readings", SITE_KEY)

ARRIVALS = SeriesSpec(SITE_KEY, ("received_at", "recorded_at", "reading_id"))


def _assign_alert_levels(arrivals: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the current and previous alert level to each reading that is newer than all earlier arrivals for its site.

    Each site's last stored reading is included with its ``known_level`` and a null arrival time, so it sorts first.
    """
    series = ARRIVALS.split(arrivals)
    with_max_times = add_running_aggregates(
        arrivals,
        series,
        _newest_before=RunningAggregate("max", "recorded_at", FRAME_PRECEDING),
        _newest=RunningAggregate("max", "recorded_at", FRAME_UNBOUNDED),
    )
    in_order_readings = with_max_times.where(
        "coalesce(recorded_at > _newest_before, true)"
    )
    filled = fill_gaps(
        in_order_readings, series, HYDRAULICS, INJECTION_STEPS, backward=False
    )
    with_balances = with_columns(
        filled,
        **{
            name: READING_BALANCE_EXPRS[name]
            for name in ("pressure_diff", "flow_imbalance")
        }
    )
    with_levels = with_columns(
        check_rules(with_balances, limits),
        rule_level="coalesce(known_level, rule_level)",
    )
    with_previous_level = add_running_aggregates(
        with_levels, series, previous_level=RunningAggregate("lag", "rule_level")
    )
    return with_columns(
        with_previous_level.where("known_level IS NULL"),
        previous_level="coalesce(previous_level, 'GREEN')",
        is_latest="recorded_at = _newest",
    )


def follow_rule_alerts(
    readings: DataFrame, path: str, limits: DataFrame
) -> DataStreamWriter:
    """Log every change in a site's rule level. Micro-batches must arrive in ``received_at`` order."""
    log_columns = (*READING_KEY, "previous_level", "rule_level", "violated")

    def process_batch(store: Store, batch: DataFrame) -> None:
        arrivals = with_columns(batch, known_level="string(NULL)")
        if store.has(LAST_READINGS):
            arrivals = arrivals.unionByName(
                store.read(LAST_READINGS), allowMissingColumns=True
            )
        with_levels = _assign_alert_levels(arrivals, limits).select(
            *log_columns, *HYDRAULICS, "is_latest"
        )
        latest_or_changed = materialize(
            with_levels.where("is_latest OR rule_level != previous_level")
        )
        store.append(
            ALERT_LOG,
            latest_or_changed.where("rule_level != previous_level").select(
                *log_columns
            ),
        )
        latest = latest_or_changed.where("is_latest").selectExpr(
            *READING_KEY, *HYDRAULICS, "rule_level AS known_level"
        )
        store.merge(LAST_READINGS, latest)

    return build_store_writer(
        readings.select(*READING_KEY, "received_at", *HYDRAULICS), path, process_batch
    )


def read_rule_alerts(store: Store) -> DataFrame:
    """Read the alert log maintained by :func:`follow_rule_alerts`."""
    return store.read(ALERT_LOG)
