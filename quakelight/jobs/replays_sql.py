"""DuckDB SQL for the expected contents of the streaming tables after all input has been processed."""

from quakelight.jobs.upserts_sql import LATEST_UPLOADED_READINGS
from quakelight.plans.features_sql import (
    THREE_DAY_COLUMNS,
    daily_features_sql,
    daily_stats_sql,
)
from quakelight.plans.fleet_sql import (
    EVENTS,
    FILLED_READINGS,
    HYDRAULIC_SENSORS,
    SITE_TIME_WINDOW,
    IS_ACTIVE,
    LOGGED_MEASURES,
    OPERATING_DAYS,
    READINGS,
    expand_template,
    upcoming_event_count_sql,
    unpivot_measures_sql,
)
from quakelight.plans.rules_sql import reading_rule_levels_sql

UPLOADED_READINGS = f"""
SELECT site_id, recorded_at, file_id, line_no, {expand_template("{0}", LOGGED_MEASURES)} FROM ({LATEST_UPLOADED_READINGS})
"""

RAW_DAILY_STATS = daily_stats_sql(READINGS)

SERVING_FEATURES = daily_features_sql(FILLED_READINGS, THREE_DAY_COLUMNS)

SLIDING_CONDITIONS = f"""
SELECT site_id, window_start, window_start + INTERVAL 48 HOURS AS window_end, count(*) AS n_readings,
       avg(inj_whp) AS inj_whp_mean, stddev_samp(inj_whp) AS inj_whp_std, max(inj_whp) AS inj_whp_max,
       avg(inj_flow) AS inj_flow_mean, stddev_samp(inj_flow) AS inj_flow_std
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, recorded_at) - to_hours(unnest(range(0, 48, 6))) AS window_start
    FROM ({READINGS})
) GROUP BY ALL
"""

SITE_STATUS = f"""
SELECT site_id, metric, last(r.value ORDER BY recorded_at, reading_id) FILTER (r.value IS NOT NULL) AS value,
       max(recorded_at) FILTER (r.value IS NOT NULL) AS measured_at, max(recorded_at) AS last_reading_at,
       date_diff('microsecond', measured_at, last_reading_at) / 3.6e9 AS stale_hours
FROM ({unpivot_measures_sql(READINGS, HYDRAULIC_SENSORS)}) r GROUP BY site_id, metric
"""

OPERATING_RUNS = f"""
WITH active AS (
    SELECT *, recorded_at > lag(recorded_at) OVER ({SITE_TIME_WINDOW}) + INTERVAL 24 HOURS AS opens
    FROM ({READINGS}) WHERE {IS_ACTIVE}
)
SELECT site_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS n_readings
FROM (SELECT *, count(*) FILTER (opens) OVER ({SITE_TIME_WINDOW}) AS run FROM active) GROUP BY site_id, run
"""

_CURRENT_READINGS = f"""
WITH current_readings AS (
    SELECT * FROM ({READINGS})
    WINDOW arrived_before AS (PARTITION BY site_id ORDER BY received_at, recorded_at, reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY coalesce(recorded_at > max(recorded_at) OVER arrived_before, true)
)
SELECT * REPLACE ({expand_template("last({0} IGNORE NULLS) OVER so_far AS {0}", HYDRAULIC_SENSORS)})
FROM current_readings WINDOW so_far AS ({SITE_TIME_WINDOW})
"""

ALERT_LOG = f"""
SELECT reading_id, site_id, recorded_at, lag(rule_level, 1, 'GREEN') OVER ({SITE_TIME_WINDOW}) AS previous_level, rule_level,
       violated
FROM ({reading_rule_levels_sql(_CURRENT_READINGS)}) QUALIFY rule_level != previous_level
"""

PRE_EVENT_CONDITIONS = f"""
SELECT event_id, site_id, occurred_at, magnitude, count(*) AS n_readings, max(inj_whp) AS inj_whp_max,
       max(inj_flow) AS inj_flow_max, max(inj_whp - prod_whp) AS pressure_diff,
       max(inj_flow - prod_flow) AS flow_imbalance
FROM ({EVENTS}) JOIN ({READINGS}) USING (site_id)
WHERE magnitude > 0.5 AND recorded_at >= occurred_at - INTERVAL 48 HOURS AND recorded_at < occurred_at GROUP BY ALL
"""

DAY_LABELS = f"""
SELECT *, (n_events > 0)::INT AS has_event
FROM (SELECT *, {upcoming_event_count_sql("d", 0.5)} AS n_events FROM ({OPERATING_DAYS}) d)
"""
