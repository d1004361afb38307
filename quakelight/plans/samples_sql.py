"""DuckDB reference SQL for training sample labels and splits."""

from quakelight.plans.features_sql import STACK_DAYS
from quakelight.plans.fleet_sql import (
    SITE_TIME_WINDOW,
    OPERATING_DAYS,
    OPERATING_EVENTS,
    OPERATING_READINGS,
    upcoming_event_count_sql,
)

LABEL_DAYS = f"""
SELECT *, ({upcoming_event_count_sql("d", 0.5)} > 0)::INT AS has_event, ({upcoming_event_count_sql("d", 0.17)} > 0)::INT AS has_event_low
FROM ({OPERATING_DAYS}) d
"""

LABEL_READINGS = f"""
SELECT reading_id, site_id, recorded_at,
       EXISTS (SELECT 1 FROM ({OPERATING_EVENTS}) e WHERE e.site_id = r.site_id AND e.magnitude > 0.5
               AND e.occurred_at BETWEEN r.recorded_at AND r.recorded_at + INTERVAL 48 HOURS) AS near_event
FROM ({OPERATING_READINGS}) r
"""

CLASS_BALANCE = f"""
SELECT recipe, n_samples, n_positive, n_samples - n_positive AS n_negative,
       100 * n_positive / nullif(n_samples, 0) AS positive_pct,
       100 * n_negative / nullif(n_samples, 0) AS negative_pct,
       n_negative / nullif(n_positive, 0) AS ratio,
       n_samples / nullif(2 * n_positive, 0) AS positive_weight,
       n_samples / nullif(2 * n_negative, 0) AS negative_weight
FROM (
    SELECT 'reading' AS recipe, count(*) AS n_samples, count(*) FILTER (near_event) AS n_positive
    FROM ({LABEL_READINGS})
    UNION ALL SELECT 'daily', count(*), count(*) FILTER (has_event = 1) FROM ({LABEL_DAYS})
    UNION ALL SELECT 'window', count(*), count(*) FILTER (has_event = 1) FROM ({STACK_DAYS})
)
"""

CHRONOLOGICAL_SPLIT = f"""
WITH divided AS (
    SELECT reading_id, site_id, recorded_at,
           if(row_number() OVER ({SITE_TIME_WINDOW}) <= 4 * count(*) OVER (PARTITION BY site_id) // 5, 'train', 'test') AS split,
           near_event
    FROM ({LABEL_READINGS})
)
SELECT *, CASE WHEN split = 'test' THEN NULL WHEN NOT near_event THEN 1
               ELSE (SELECT count(*) FILTER (NOT near_event) / count(*) FILTER (near_event)
                     FROM divided WHERE split = 'train') END AS weight
FROM divided
"""
