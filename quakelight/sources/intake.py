"""Ingest uploads into a store: stage validated lines, then merge them into the stored readings and events."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelight.domain import SITE_KEY
from quakelight.functions.columns import with_columns
from quakelight.operators.revisions import (
    detect_feed_changes,
    feed_to_versions,
    uploads_to_versions,
    winning_versions,
)
from quakelight.sources.scratch import materialize
from quakelight.sources.store import Store, Table, partition_by_hash, partition_by_time
from quakelight.sources.uploads import (
    CATALOGUE_FIELDS,
    FILE_COLUMNS,
    TELEMETRY_FIELDS,
    get_accepted_lines,
    parse_catalogue,
    parse_telemetry,
    get_rejected_lines,
)

ACCEPTED_READINGS = "telemetry_accepted"
ACCEPTED_EVENTS = "catalogue_accepted"
TELEMETRY = Table(
    "telemetry", (*SITE_KEY, "recorded_at"), partition_by_time("recorded_at")
)
CATALOGUE = Table("catalogue", ("event_id",), partition_by_hash("event_id"))

READING_COLUMNS = (*SITE_KEY, *TELEMETRY_FIELDS)
EVENT_COLUMNS = (*SITE_KEY, *CATALOGUE_FIELDS)


def _intake_table(kind: str, suffix: str) -> Table:
    return Table(f"{kind}_{suffix}", partition=partition_by_time("uploaded_at"))


def get_processed_files(store: Store, kind: str) -> DataFrame | None:
    """Return the IDs of processed uploads. Empty files are excluded, as they may have been read before being written."""
    seen_table = _intake_table(kind, "seen")
    return (
        store.read(seen_table)
        .where("problem IS DISTINCT FROM 'empty'")
        .select("file_id")
        if store.has(seen_table)
        else None
    )


def _filter_new_files(store: Store, files_df: DataFrame, kind: str) -> DataFrame:
    """Return uploads that are new or no longer empty, deduplicated by ``file_id`` keeping the longest copy."""
    num_partitions = store.spark.sparkContext.defaultParallelism
    dedup_window = "PARTITION BY file_id ORDER BY octet_length(csv_text) DESC, uploaded_at, site_id, xxhash64(csv_text)"
    ranked_df = with_columns(
        files_df.repartition(num_partitions, "file_id"),
        _copy=f"sum(1) OVER ({dedup_window} ROWS UNBOUNDED PRECEDING)",
    )
    files_df = ranked_df.where("_copy = 1").drop("_copy")
    seen_table = _intake_table(kind, "seen")
    if not store.has(seen_table):
        return files_df
    seen_df = store.read(seen_table).selectExpr(
        "file_id AS _seen_id", "problem <=> 'empty' AS _was_empty"
    )
    return files_df.join(
        seen_df,
        F.expr("file_id = _seen_id AND (NOT _was_empty OR nvl(csv_text, '') = '')"),
        "left_anti",
    )


def _ingest_files(
    store: Store,
    files_df: DataFrame,
    kind: str,
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse new files and append the results to the ``<kind>_accepted``, ``_quarantine`` and ``_seen`` tables.

    The ``intake`` column records the version of the commit that ingests each row. Returns the newly accepted lines.
    """
    accepted_table, quarantine_table, seen_table = (
        _intake_table(kind, suffix) for suffix in ("accepted", "quarantine", "seen")
    )
    files_df = _filter_new_files(store, files_df, kind)
    audit_columns = {"intake": f"{store.version + 1}L"}
    parsed_df = materialize(
        with_columns(parse(files_df), line="IF(problem IS NULL, NULL, line)").hint(
            "rebalance"
        )
    )
    store.append(
        accepted_table, with_columns(get_accepted_lines(parsed_df), **audit_columns)
    )
    store.append(
        quarantine_table, with_columns(get_rejected_lines(parsed_df), **audit_columns)
    )
    store.append(
        seen_table,
        with_columns(
            parsed_df.where("line_no = 1").select(*FILE_COLUMNS, "problem"),
            **audit_columns,
        ),
    )
    return get_accepted_lines(parsed_df)


def ingest_telemetry(store: Store, files_df: DataFrame) -> DataFrame:
    """Stage new telemetry uploads in ``store`` and return their accepted lines."""
    return _ingest_files(store, files_df, "telemetry", parse_telemetry)


def ingest_catalogue(store: Store, files_df: DataFrame) -> DataFrame:
    """Stage new catalogue uploads in ``store`` and return the lines of the files that pass validation."""
    return _ingest_files(store, files_df, "catalogue", parse_catalogue)


def merge_versions(store: Store, table: Table, versions_df: DataFrame) -> None:
    """Merge new record versions into ``table``, keeping the highest-precedence version of each key."""
    store.merge_versions(table, versions_df, winning_versions)


def merge_feed(store: Store, table: Table, versions_df: DataFrame) -> None:
    """Compare a full feed with the stored records and upsert only the new or changed ones."""
    if store.has(table):
        store.merge(
            table,
            detect_feed_changes(
                winning_versions(versions_df, table.key), store.read(table), table.key
            ),
        )
    else:
        merge_versions(store, table, versions_df)


def merge_telemetry_feed(store: Store, readings_df: DataFrame) -> None:
    """Merge feed readings into the telemetry table, which keeps one row per site and timestamp."""
    merge_feed(
        store, TELEMETRY, feed_to_versions(readings_df, READING_COLUMNS, "reading_id")
    )


def merge_telemetry_uploads(store: Store, lines_df: DataFrame) -> None:
    """Merge accepted upload lines into the telemetry table."""
    merge_versions(store, TELEMETRY, uploads_to_versions(lines_df, READING_COLUMNS))
