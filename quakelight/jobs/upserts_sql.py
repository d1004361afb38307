"""DuckDB SQL for the expected contents of the stored tables after corrections are upserted."""

from collections.abc import Sequence

from quakelight.jobs.ingest_sql import INGEST_CATALOGUE_FILES, INGEST_TELEMETRY_FILES
from quakelight.plans.fleet_sql import (
    EVENT_NUMERIC_COLUMNS,
    EVENTS,
    LOGGED_MEASURES,
    READINGS,
    expand_template,
    in_shutdown,
)
from quakelight.plans.samples_sql import LABEL_DAYS


def _latest_lines_sql(lines_sql: str, files_table: str, key: str) -> str:
    return f"""
    SELECT l.* FROM ({lines_sql}) l JOIN (SELECT file_id, uploaded_at FROM {files_table}) USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
    """


def _upsert_sql(
    target_sql: str, source_sql: str, key: str, value_columns: Sequence[str]
) -> str:
    columns = f"{key}, {expand_template('{0}', value_columns)}"
    return f"""
    WITH stored AS ({target_sql}), uploaded AS ({source_sql})
    SELECT {columns}, 'kept' AS outcome FROM stored ANTI JOIN uploaded USING ({key})
    UNION ALL SELECT {columns}, 'updated' FROM uploaded SEMI JOIN stored USING ({key})
    UNION ALL SELECT {columns}, 'inserted' FROM uploaded ANTI JOIN stored USING ({key})
    """


LATEST_UPLOADED_READINGS = _latest_lines_sql(
    INGEST_TELEMETRY_FILES, "telemetry_files", "site_id, recorded_at"
)

_LATEST_DELIVERED_READINGS = f"""
SELECT * FROM ({READINGS})
QUALIFY row_number() OVER (PARTITION BY site_id, recorded_at ORDER BY received_at DESC, reading_id DESC) = 1
"""

UPSERT_TELEMETRY = _upsert_sql(
    _LATEST_DELIVERED_READINGS,
    LATEST_UPLOADED_READINGS,
    "site_id, recorded_at",
    LOGGED_MEASURES,
)

UPSERT_CATALOGUE = _upsert_sql(
    EVENTS,
    _latest_lines_sql(INGEST_CATALOGUE_FILES, "catalogue_files", "event_id"),
    "event_id",
    ("site_id", "occurred_at", *EVENT_NUMERIC_COLUMNS),
)

RELABEL_AFTER_REVISIONS = f"""
WITH revised AS (SELECT * FROM ({UPSERT_CATALOGUE}) e WHERE magnitude > 0.5 AND NOT {in_shutdown("e", "occurred_at")})
SELECT * FROM (
    SELECT site_id, date, has_event AS old_label,
           EXISTS (SELECT 1 FROM revised e
                   WHERE e.site_id = d.site_id AND e.occurred_at::DATE BETWEEN d.date AND d.date + 2)::INT AS new_label
    FROM ({LABEL_DAYS}) d
) WHERE old_label != new_label
"""
