"""DuckDB reference queries for the ingest jobs."""

from quakelight.plans.fleet_sql import (
    EVENT_NUMERIC_COLUMNS,
    LOGGED_MEASURES,
    expand_template,
)
from quakelight.plans.uploads_sql import (
    PARSE_NUMBER_TEMPLATE,
    TELEMETRY_LINES,
    IS_UNPARSEABLE_TEMPLATE,
    csv_lines_sql,
)

_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"

INGEST_TELEMETRY_FILES = f"""
SELECT file_id, line_no, site_id, recorded_at, {expand_template("{0}", LOGGED_MEASURES)} FROM ({TELEMETRY_LINES}) WHERE fate = 'accepted'
"""

INGEST_CATALOGUE_FILES = f"""
WITH typed AS (
    SELECT *, event_id_text AS event_id, {expand_template(PARSE_NUMBER_TEMPLATE, EVENT_NUMERIC_COLUMNS)},
           if(regexp_full_match(occurred_at_text, '{_TIMESTAMP_PATTERN}'), try_cast(occurred_at_text AS TIMESTAMP), NULL)
           AS occurred_at
    FROM ({csv_lines_sql("catalogue_files", ["event_id", "occurred_at", *EVENT_NUMERIC_COLUMNS])})
    WHERE line_no > 1 AND list_has_all(header, ['event_id', 'occurred_at', 'magnitude'])
)
SELECT file_id, line_no, site_id, event_id, occurred_at, {expand_template("{0}", EVENT_NUMERIC_COLUMNS)} FROM typed
WHERE file_id NOT IN (
    SELECT file_id FROM typed
    WHERE NOT well_shaped OR event_id IS NULL OR occurred_at IS NULL OR {expand_template(IS_UNPARSEABLE_TEMPLATE, EVENT_NUMERIC_COLUMNS, " OR ")}
)
"""
