"""DuckDB reference SQL for learned limits and the alert levels of readings and days."""

from quakelight.plans.features_sql import DAILY_RECIPE_FEATURES
from quakelight.plans.fleet_sql import (
    CLEANED_READINGS,
    FILLED_READINGS,
    SITE_TIME_WINDOW,
    reading_signals_sql,
)
from quakelight.plans.samples_sql import LABEL_DAYS, LABEL_READINGS
from quakelight.plans.seismicity_sql import PRE_EVENT_PROFILE

_READING_PARAMS = """
unnest(range(6)) AS place,
unnest(['inj_whp', 'inj_flow', 'pressure_diff', 'flow_imbalance',
        'inj_whp_change_rate', 'inj_flow_change_rate']) AS param,
unnest(['MPa', 'L/s', 'MPa', 'L/s', 'MPa/5min', 'L/s/5min']) AS unit
"""

EVENT_VALUES = f"""
SELECT event_id, site_id, occurred_at, {_READING_PARAMS},
       unnest([inj_whp_max, inj_flow_max, pressure_diff, flow_imbalance, inj_whp_change, inj_flow_change]) AS value
FROM ({PRE_EVENT_PROFILE})
"""

_DAY_VALUES = f"""
SELECT site_id, date, unnest(range(3)) AS place, unnest(['inj_whp_max', 'inj_flow_max', 'pressure_diff_max']) AS param,
       unnest(['MPa', 'L/s', 'MPa']) AS unit, unnest([inj_whp_max, inj_flow_max, pressure_diff_max]) AS value
FROM ({DAILY_RECIPE_FEATURES})
"""


def _rule_levels_sql(
    values_sql: str, group_keys: str, limits: str, join_keys: str, tolerance: float
) -> str:
    """Build a query that aggregates (param, value) pairs into one alert level per ``group_keys`` group."""
    return f"""
    WITH tested AS (
        SELECT {group_keys}, place, param, value, yellow, red,
               CASE WHEN value > red + {tolerance} THEN 2 WHEN value > yellow + {tolerance} THEN 1 ELSE 0 END AS grade
        FROM ({values_sql}) LEFT JOIN ({limits}) USING ({join_keys})
    )
    SELECT {group_keys}, ['GREEN', 'YELLOW', 'RED'][max(grade) + 1] AS rule_level,
           coalesce(list(param ORDER BY place) FILTER (worst), []) AS violated,
           coalesce(list(printf('%s: %.2f > %.2f', param, value, [yellow, red][grade]) ORDER BY place)
                    FILTER (worst), []) AS violations,
           count(red) > 0 AS has_limits
    FROM (SELECT *, grade > 0 AND grade = max(grade) OVER (PARTITION BY {group_keys}) AS worst FROM tested) GROUP BY ALL
    """


def reading_rule_levels_sql(
    filled_readings_sql: str, learned_limits: str | None = None
) -> str:
    """Build a query that checks gap-filled readings against per-site ``learned_limits``, or configured limits if omitted."""
    values_sql = f"""
    SELECT reading_id, site_id, recorded_at, {_READING_PARAMS},
           unnest([inj_whp, inj_flow, pressure_diff, flow_imbalance,
                   abs(inj_whp_change), abs(inj_flow_change)]) AS value
    FROM ({reading_signals_sql(filled_readings_sql)})
    """
    limit_args = (
        (learned_limits, "site_id, param", 1e-9)
        if learned_limits
        else ("FROM alert_limits", "param", 0)
    )
    return _rule_levels_sql(values_sql, "reading_id, site_id, recorded_at", *limit_args)


CHECK_RULES = f"SELECT reading_id, site_id, recorded_at, rule_level, violations FROM ({reading_rule_levels_sql(FILLED_READINGS)})"

ALERT_EPISODES = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (rule_level = 'GREEN') OVER w AS episode, lead(recorded_at) OVER w AS next_at
    FROM ({CHECK_RULES}) WINDOW w AS ({SITE_TIME_WINDOW})
)
SELECT first(reading_id ORDER BY recorded_at, reading_id) AS first_reading_id, site_id,
       min(recorded_at) AS started_at, max(recorded_at) AS ended_at,
       if(count(next_at) = count(*), max(next_at), NULL) AS cleared_at, count(*) AS n_readings,
       count(*) FILTER (rule_level = 'RED') AS n_red, if(n_red > 0, 'RED', 'YELLOW') AS worst_level
FROM numbered WHERE rule_level != 'GREEN' GROUP BY site_id, episode
"""

EVENT_THRESHOLDS = f"""
SELECT site_id, param, quantile_cont(value, 0.5) AS yellow, quantile_cont(value, 0.75) AS red, unit,
       count(*) AS n_events
FROM ({EVENT_VALUES}) WHERE value IS NOT NULL GROUP BY ALL
"""

EVENT_DAY_THRESHOLDS = f"""
SELECT site_id, param, quantile_cont(value, 0.5) AS yellow, quantile_cont(value, 0.75) AS red, unit, count(*) AS n_days
FROM ({_DAY_VALUES}) JOIN ({LABEL_DAYS}) USING (site_id, date) WHERE has_event = 1 GROUP BY ALL
"""

POINT_IN_TIME_THRESHOLDS = f"""
WITH observations AS ({EVENT_VALUES})
SELECT own.event_id, own.param, own.site_id, own.occurred_at, own.value AS observed, count(earlier.value) AS n_prior,
       quantile_cont(earlier.value, 0.5) AS yellow, quantile_cont(earlier.value, 0.75) AS red
FROM observations own LEFT JOIN observations earlier
ON earlier.site_id = own.site_id AND earlier.param = own.param AND earlier.occurred_at < own.occurred_at
GROUP BY ALL
"""

LEARNED_RULE_BACKTEST = f"""
WITH levels AS (
    SELECT site_id, rule_level, count(*) AS n_readings, count(*) FILTER (near_event) AS n_near_event
    FROM ({reading_rule_levels_sql(CLEANED_READINGS, EVENT_THRESHOLDS)}) JOIN ({LABEL_READINGS}) USING (reading_id, site_id) GROUP BY ALL
)
SELECT *, n_near_event / n_readings AS event_rate,
       coalesce(event_rate / nullif(sum(n_near_event) OVER site / sum(n_readings) OVER site, 0), 0) AS enrichment
FROM levels WINDOW site AS (PARTITION BY site_id)
"""

DAILY_RULE_LEVELS = f"""
SELECT * EXCLUDE (violations)
FROM ({_rule_levels_sql(_DAY_VALUES, "site_id, date", EVENT_DAY_THRESHOLDS, "site_id, param", 1e-9)})
"""
