"""DuckDB SQL for the expected results of the report jobs."""

from quakelight.plans.features_sql import (
    DAILY_RECIPE_FEATURES,
    ONE_DAY_COLUMNS,
    PREDICTABLE_DATES,
)
from quakelight.plans.fleet_sql import (
    SITE_DATE_WINDOW,
    CLEANED_READINGS,
    SITE_TIME_WINDOW,
    MEASURES,
    expand_template,
)
from quakelight.plans.samples_sql import LABEL_DAYS
from quakelight.plans.shutdowns_sql import EXCLUSION_AUDIT, MONTHLY_ACTIVITY

CLEAN_READINGS = f"""
SELECT reading_id, site_id, recorded_at, row_number() OVER ({SITE_TIME_WINDOW}) - 1 AS position, {expand_template("{0}", MEASURES)}
FROM ({CLEANED_READINGS})
"""

DETECT_SHUTDOWN_PERIODS = f"""
WITH idle AS (
    SELECT *, lag(month) OVER (PARTITION BY site_id ORDER BY month) + INTERVAL 1 MONTH IS DISTINCT FROM month AS opens
    FROM ({MONTHLY_ACTIVITY}) WHERE inactive
)
SELECT site_id, min(month) AS start_date, last_day(max(month)) AS end_date, count(*) AS n_months,
       sum(n_readings)::BIGINT AS n_readings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY site_id ORDER BY month) AS run FROM idle)
GROUP BY site_id, run
"""

_STANDARDIZED = "({0} - avg({0}) OVER ()) / if(stddev_pop({0}) OVER () < 1e-12, 1, stddev_pop({0}) OVER ()) AS {0}"

STANDARDIZE_FEATURES = f"SELECT site_id, date, {expand_template(_STANDARDIZED, ONE_DAY_COLUMNS)} FROM ({DAILY_RECIPE_FEATURES})"

DASHBOARD_SUMMARY = f"""
WITH days AS (
    SELECT site_id, count(*) AS n_days, count(*) FILTER (place > 2) AS n_windows,
           count(*) FILTER (place > 2 AND has_event = 1) AS n_event_windows
    FROM (SELECT *, row_number() OVER ({SITE_DATE_WINDOW}) AS place FROM ({LABEL_DAYS})) GROUP BY ALL
), dates AS (
    SELECT site_id, min(date) AS predict_from, max(date) AS predict_to FROM ({PREDICTABLE_DATES}) GROUP BY ALL
)
SELECT site_id, readings_remaining AS n_readings, events_remaining AS n_events,
       {expand_template("coalesce({0}, 0) AS {0}", ["n_days", "n_windows", "n_event_windows"])},
       100 * n_event_windows / nullif(n_windows, 0) AS event_pct, predict_from, predict_to
FROM ({EXCLUSION_AUDIT}) LEFT JOIN days USING (site_id) LEFT JOIN dates USING (site_id)
"""
