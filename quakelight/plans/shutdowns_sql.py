"""DuckDB reference SQL for the shutdown queries."""

from quakelight.plans.fleet_sql import (
    EVENTS,
    IS_ACTIVE,
    OPERATING_READINGS,
    READINGS,
    expand_template,
    in_shutdown,
)

EXCLUDE_PERIODS = f"SELECT * EXCLUDE (received_at) FROM ({OPERATING_READINGS})"

_EXCLUSION_COUNTS_TEMPLATE = """count(*) FILTER (kind = '{0}') AS {0}_loaded,
            count(*) FILTER (kind = '{0}' AND removed) AS {0}_removed,
            count(*) FILTER (kind = '{0}' AND NOT removed) AS {0}_remaining"""

EXCLUSION_AUDIT = f"""
SELECT site_id, {expand_template(_EXCLUSION_COUNTS_TEMPLATE, ["readings", "events"])},
       count(*) FILTER (significant) AS significant_before,
       count(*) FILTER (significant AND NOT removed) AS significant_after
FROM (
    SELECT site_id, 'readings' AS kind, false AS significant, {in_shutdown("r", "recorded_at")} AS removed
    FROM telemetry r
    UNION ALL
    SELECT site_id, 'events', magnitude > 0.5, {in_shutdown("e", "occurred_at")} FROM ({EVENTS}) e
) GROUP BY ALL
"""

MONTHLY_ACTIVITY = f"""
SELECT site_id, date_trunc('month', recorded_at)::DATE AS month, count(*) AS n_readings,
       {expand_template("round_even(avg({0}) * 100, 0) / 100 AS {0}_mean", ["inj_flow", "inj_whp", "prod_flow", "is_producing"])},
       coalesce(inj_flow_mean < 1, false) AS low_flow,
       avg({IS_ACTIVE}::INT) AS active_share,
       10 * count(*) FILTER ({IS_ACTIVE}) < count(*) AS inactive
FROM ({READINGS}) GROUP BY site_id, month
"""

LOW_FLOW_MONTHS = (
    f"SELECT * EXCLUDE (low_flow) FROM ({MONTHLY_ACTIVITY}) WHERE low_flow"
)

INACTIVE_SPAN = f"""
SELECT site_id, count(*) AS n_months, count(*) FILTER (inactive) AS n_inactive,
       min(month) FILTER (inactive) AS first_inactive, max(month) FILTER (inactive) AS last_inactive
FROM ({MONTHLY_ACTIVITY}) GROUP BY ALL
"""

SHUTDOWN_CALENDAR_AUDIT = f"""
WITH days AS (
    SELECT site_id, recorded_at::DATE AS date, count(*) AS n_readings, avg({IS_ACTIVE}::INT) AS active_share,
           10 * count(*) FILTER ({IS_ACTIVE}) < count(*) AS idle
    FROM ({READINGS}) GROUP BY ALL
)
SELECT * EXCLUDE (idle), if(idle, 'idle_not_listed', 'listed_but_running') AS finding
FROM days d WHERE idle != {in_shutdown("d", "date")}
"""
