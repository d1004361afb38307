"""DuckDB reference SQL for the seismicity queries."""

from quakelight.plans.fleet_sql import (
    CLEANED_READINGS,
    EVENTS,
    OPERATING_EVENTS,
    READINGS,
    expand_template,
)

SIGNIFICANT_EVENTS = f"SELECT event_id, site_id, occurred_at, magnitude FROM ({OPERATING_EVENTS}) WHERE magnitude > 0.5"

YEARLY_EVENT_COUNTS = f"""
SELECT site_id, year(occurred_at)::INT AS year, count(*) AS event_count FROM ({OPERATING_EVENTS}) GROUP BY ALL
"""

INJECTION_SEISMICITY_MONTHLY = f"""
SELECT site_id, date_trunc('month', coalesce(recorded_at, occurred_at))::DATE AS month,
       count(reading_id) AS n_readings, avg(inj_flow) AS inj_flow_mean, max(inj_whp) AS inj_whp_max,
       count(event_id) AS n_events, count(*) FILTER (magnitude > 0.5) AS n_significant, max(magnitude) AS magnitude_max
FROM ({READINGS} UNION ALL BY NAME {EVENTS}) GROUP BY ALL
"""

EVENT_SWARMS = f"""
WITH RECURSIVE shocks AS ({EVENTS}),
links AS (
    SELECT a.event_id AS member, b.event_id AS neighbour
    FROM shocks a JOIN shocks b USING (site_id)
    WHERE b.occurred_at BETWEEN a.occurred_at - INTERVAL 48 HOURS AND a.occurred_at + INTERVAL 48 HOURS
    AND {expand_template("(a.{0} - b.{0}) * (a.{0} - b.{0})", ["east_m", "north_m", "depth_m"], " + ")} <= 150 * 150
),
reached(event_id, member) AS (
    SELECT event_id, event_id FROM shocks
    UNION SELECT event_id, neighbour FROM reached JOIN links USING (member)
)
SELECT reached.event_id, m.site_id, first(m.event_id ORDER BY m.occurred_at, m.event_id) AS swarm_id,
       count(*) AS swarm_size, count(*) FILTER (m.magnitude > 0.5) AS n_significant, max(m.magnitude) AS magnitude_max
FROM reached JOIN shocks m ON m.event_id = reached.member GROUP BY ALL
"""

PRE_EVENT_READINGS = f"""
SELECT event_id, reading_id, site_id, occurred_at, recorded_at, inj_whp, inj_flow, prod_whp, prod_flow
FROM ({SIGNIFICANT_EVENTS}) JOIN ({CLEANED_READINGS}) USING (site_id)
WHERE recorded_at >= occurred_at - INTERVAL 48 HOURS AND recorded_at < occurred_at
"""

PRE_EVENT_PROFILE = f"""
WITH slices AS (
    SELECT *, {expand_template("abs({0} - lag({0}) OVER slice) AS {0}_step", ["inj_whp", "inj_flow"])}
    FROM ({PRE_EVENT_READINGS}) WINDOW slice AS (PARTITION BY event_id ORDER BY recorded_at, reading_id)
)
SELECT event_id, site_id, occurred_at, magnitude, count(*) AS n_readings,
       {expand_template("max({0}) AS {0}_max, avg({0}) AS {0}_mean", ["inj_whp", "inj_flow"])},
       max(inj_whp - prod_whp) AS pressure_diff, max(inj_flow - prod_flow) AS flow_imbalance,
       max(inj_whp_step) AS inj_whp_change, max(inj_flow_step) AS inj_flow_change
FROM slices JOIN seismic_events USING (event_id, site_id, occurred_at) GROUP BY ALL
"""

PRE_EVENT_TREND = f"""
SELECT site_id, ceil(date_diff('microsecond', recorded_at, occurred_at) / 3.6e9)::INT AS hours_before,
       count(DISTINCT event_id) AS n_events, count(*) AS n_pairs,
       avg(inj_whp) AS inj_whp_mean, avg(inj_flow) AS inj_flow_mean
FROM ({PRE_EVENT_READINGS}) GROUP BY ALL
"""
