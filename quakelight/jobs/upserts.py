"""Jobs that upsert uploaded corrections into the stored telemetry, the event catalogue and its derived labels."""

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import DAY_KEY
from quakelight.jobs.locations import resolve_output_dir
from quakelight.operators.labels import label_days, significant_events
from quakelight.operators.revisions import (
    feed_to_versions,
    uploads_to_versions,
    winning_versions,
    add_upsert_outcome,
)
from quakelight.operators.shutdowns import exclude_shutdowns
from quakelight.plans.fleet import Fleet
from quakelight.sources.intake import (
    CATALOGUE,
    EVENT_COLUMNS,
    TELEMETRY,
    merge_feed,
    merge_telemetry_feed,
    merge_telemetry_uploads,
    merge_versions,
)
from quakelight.sources.store import Store, Table, partition_by_time
from quakelight.sources.uploads import (
    get_accepted_lines,
    parse_catalogue,
    parse_telemetry,
)

DAY_LABELS = Table("day_labels", DAY_KEY, partition_by_time("date"))


def _catalogue_versions(fleet: Fleet) -> DataFrame:
    return uploads_to_versions(
        get_accepted_lines(parse_catalogue(fleet.uploads("catalogue_files"))),
        EVENT_COLUMNS,
    )


def upsert_telemetry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert readings by site and timestamp. Uploaded corrections and backfills take precedence over the feed."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, resolve_output_dir(spark, output))
    feed_fingerprint = fleet.fingerprint("telemetry")
    if store.facts.get("feed_merged") != feed_fingerprint:
        merge_telemetry_feed(store, fleet.readings)
        store.commit(feed_merged=feed_fingerprint)
    merge_telemetry_uploads(
        store, get_accepted_lines(parse_telemetry(fleet.uploads("telemetry_files")))
    )
    store.commit()
    return add_upsert_outcome(store.read(TELEMETRY))


def upsert_catalogue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert analysts' bulletins into the automatic catalogue, keeping one row per event."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, resolve_output_dir(spark, output))
    feed_fingerprint = fleet.fingerprint("seismic_events")
    if store.facts.get("events_merged") != feed_fingerprint:
        merge_feed(store, CATALOGUE, feed_to_versions(fleet.events, EVENT_COLUMNS))
        store.commit(events_merged=feed_fingerprint)
    merge_versions(store, CATALOGUE, _catalogue_versions(fleet))
    store.commit()
    return add_upsert_outcome(store.read(CATALOGUE))


def relabel_after_revisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update stored day labels from the revised catalogue. Return the days whose label differs from the original."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, resolve_output_dir(spark, output))
    input_fingerprint = fleet.fingerprint(
        "telemetry", "seismic_events", "shutdown_periods"
    )
    if store.facts.get("labelled") != input_fingerprint:
        original_labels = label_days(fleet.operating_days, fleet.significant())
        store.replace(
            DAY_LABELS, original_labels.selectExpr("*", "has_event AS original_label")
        )
        store.commit(labelled=input_fingerprint)

    versions = feed_to_versions(fleet.events, EVENT_COLUMNS).unionByName(
        _catalogue_versions(fleet)
    )
    revised_events = significant_events(winning_versions(versions, CATALOGUE.key))
    days = label_days(
        store.read(DAY_LABELS),
        exclude_shutdowns(revised_events, fleet.periods, "occurred_at"),
        label="revised",
    )
    stale_labels = days.where("revised != has_event")
    store.merge(
        DAY_LABELS,
        stale_labels.selectExpr(*DAY_KEY, "revised AS has_event", "original_label"),
    )
    store.commit()
    changed_labels = store.read(DAY_LABELS).where("has_event != original_label")
    return changed_labels.selectExpr(
        *DAY_KEY, "original_label AS old_label", "has_event AS new_label"
    )
