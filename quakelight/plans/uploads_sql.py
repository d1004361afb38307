"""DuckDB reference SQL for parsing uploaded CSV files."""

from collections.abc import Sequence

from quakelight.plans.fleet_sql import LOGGED_MEASURES, SENSORS, expand_template

# Templates to parse a string as a number (null if invalid) and to detect non-null strings that failed to parse.
PARSE_NUMBER_TEMPLATE = """if(regexp_full_match({0}_text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast({0}_text AS DOUBLE)), try_cast({0}_text AS DOUBLE), NULL) AS {0}"""
IS_UNPARSEABLE_TEMPLATE = "({0} IS NULL AND {0}_text IS NOT NULL)"

_FIELD_TEXT_TEMPLATE = """if(fields[list_position(header, '{0}')] IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL'),
              NULL, fields[list_position(header, '{0}')]) AS {0}_text"""


def csv_lines_sql(files_table: str, columns: Sequence[str]) -> str:
    """Build SQL that splits each file into its header and non-empty lines, extracting ``columns`` as strings."""
    return f"""
    WITH numbered AS (
        SELECT file_id, site_id, uploaded_at, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
        FROM (SELECT *, regexp_split_to_array(ltrim(csv_text, chr(65279)), '\\r?\\n') AS lines FROM {files_table})
    ), divided AS (
        SELECT *, [trim(if(trim(field) LIKE '"%"', replace(trim(field)[2:-2], '""', '"'), field))
                   FOR field IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)] AS fields
        FROM numbered WHERE line_no = 1 OR line != ''
    )
    SELECT *, len(fields) = len(header) AS well_shaped, {expand_template(_FIELD_TEXT_TEMPLATE, columns)}
    FROM divided JOIN (SELECT file_id, fields AS header FROM divided WHERE line_no = 1) USING (file_id)
    """


def _parse_timestamp_sql(
    date_pattern: str, date_format: str, separators: str = " "
) -> str:
    formats = [date_format, f"{date_format} %H:%M", f"{date_format} %H:%M:%S"]
    timestamp_pattern = (
        f"{date_pattern}([{separators}]([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?)?"
    )
    parsed = f"try_strptime(replace(recorded_at_text, 'T', ' '), {formats})"
    return f"if(regexp_full_match(recorded_at_text, '{timestamp_pattern}') AND year({parsed}) > 0, {parsed}, NULL)"


_SLASH_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"

TELEMETRY_LINES = f"""
WITH texts AS (
    SELECT * REPLACE (CASE lower(is_producing_text) WHEN 'true' THEN '1' WHEN 'false' THEN '0'
                      ELSE is_producing_text END AS is_producing_text)
    FROM ({csv_lines_sql("telemetry_files", ["recorded_at", *LOGGED_MEASURES])})
), typed AS (
    SELECT *, {expand_template(PARSE_NUMBER_TEMPLATE, LOGGED_MEASURES)}, {_parse_timestamp_sql("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d", " T")} AS iso,
           {_parse_timestamp_sql(_SLASH_DATE_PATTERN, "%d/%m/%Y")} AS day_first, {_parse_timestamp_sql(_SLASH_DATE_PATTERN, "%m/%d/%Y")} AS month_first,
           [name FOR name IN {sorted(SENSORS + ("recorded_at",))} IF NOT list_contains(header, name)] AS missing_columns
    FROM texts
)
SELECT *, coalesce(iso, day_first, month_first) AS recorded_at,
       CASE WHEN line_no = 1 OR len(missing_columns) > 0 THEN NULL WHEN NOT well_shaped THEN 'bad_shape'
            WHEN recorded_at IS NULL THEN 'bad_time' WHEN {expand_template(IS_UNPARSEABLE_TEMPLATE, LOGGED_MEASURES, " OR ")} THEN 'bad_number'
            ELSE 'accepted' END AS fate
FROM typed
"""

UPLOAD_VALIDATION_REPORT = f"""
SELECT file_id, site_id,
       CASE WHEN coalesce(csv_text, '') = '' THEN 'empty' WHEN len(l.missing_columns) > 0 THEN 'missing_column'
            ELSE 'loaded' END AS status,
       if(coalesce(csv_text, '') = '', [], l.missing_columns) AS missing_columns,
       {expand_template("count(*) FILTER (fate = '{0}') AS n_{0}", ["accepted", "bad_shape", "bad_time", "bad_number"])},
       min(recorded_at) FILTER (fate = 'accepted') AS first_at, max(recorded_at) FILTER (fate = 'accepted') AS last_at
FROM telemetry_files LEFT JOIN ({TELEMETRY_LINES}) l USING (file_id, site_id) GROUP BY 1, 2, 3, 4
"""

PARSE_MIXED_TIMESTAMPS = f"""
SELECT recorded_at_text AS time_text, count(*) AS n_lines,
       CASE WHEN iso IS NOT NULL THEN 'iso' WHEN day_first IS NOT NULL THEN 'day_first'
            WHEN month_first IS NOT NULL THEN 'month_first' END AS form,
       recorded_at AS parsed_at, coalesce(day_first::DATE != month_first::DATE, false) AS ambiguous
FROM ({TELEMETRY_LINES}) WHERE line_no > 1 AND well_shaped AND recorded_at_text IS NOT NULL GROUP BY ALL
"""
