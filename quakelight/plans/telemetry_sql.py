"""DuckDB reference SQL for the telemetry queries."""

from quakelight.plans.fleet_sql import (
    CLEANED_READINGS,
    FILLED_READINGS,
    HYDRAULIC_SENSORS,
    SITE_TIME_WINDOW,
    MEASURES,
    READINGS,
    expand_template,
    unpivot_measures_sql,
    reading_signals_sql,
)

ORDER_READINGS = f"""
SELECT reading_id, site_id, recorded_at, row_number() OVER ({SITE_TIME_WINDOW}) - 1 AS position FROM telemetry
"""

FILL_GAPS = f"SELECT * FROM ({ORDER_READINGS}) JOIN ({FILLED_READINGS}) USING (reading_id, site_id, recorded_at)"

STEP_CHANGE = f"SELECT reading_id, site_id, recorded_at, inj_whp_change, inj_flow_change FROM ({reading_signals_sql(FILLED_READINGS)})"

COUNTER_RATES = f"SELECT reading_id, site_id, recorded_at, volume_rate, energy_rate FROM ({reading_signals_sql(FILLED_READINGS)})"

DAILY_COUNTER_TOTALS = f"""
SELECT site_id, recorded_at::DATE AS date,
       if(count(cum_volume) > 0, coalesce(sum(volume_rate) FILTER (volume_rate > 0), 0), NULL) AS volume,
       if(count(cum_inj_energy) > 0, coalesce(sum(energy_rate) FILTER (energy_rate > 0), 0), NULL) AS energy,
       count(*) FILTER (volume_rate < 0) AS volume_resets,
       count(*) FILTER (energy_rate < 0) AS energy_resets
FROM ({reading_signals_sql(FILLED_READINGS)}) GROUP BY ALL
"""

LATEST_READING = f"""
SELECT site_id, reading_id, recorded_at, {expand_template("{0}", HYDRAULIC_SENSORS)}, inj_whp_change, inj_flow_change
FROM ({reading_signals_sql(FILLED_READINGS)}) QUALIFY lead(reading_id) OVER ({SITE_TIME_WINDOW}) IS NULL
"""

DATASET_PROFILE = f"""
SELECT site_id, count(*) AS n_readings, min(recorded_at) AS first_at, max(recorded_at) AS last_at,
       count(DISTINCT recorded_at::DATE) AS n_dates, count(*) - count(DISTINCT recorded_at) AS n_repeats,
       {expand_template("count(*) - count({0}) AS {0}_missing", HYDRAULIC_SENSORS)}
FROM ({READINGS}) GROUP BY ALL
"""

SENSOR_DROPOUTS = f"""
WITH numbered AS (
    SELECT *, count(value) OVER (PARTITION BY site_id, metric ORDER BY recorded_at, reading_id) AS run
    FROM ({unpivot_measures_sql(READINGS, HYDRAULIC_SENSORS)})
)
SELECT site_id, metric, first(reading_id ORDER BY recorded_at, reading_id) AS first_reading_id,
       min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS n_readings,
       max(filled.value) AS fill_value
FROM numbered JOIN ({unpivot_measures_sql(FILLED_READINGS, HYDRAULIC_SENSORS)}) filled USING (reading_id, metric, site_id, recorded_at)
WHERE numbered.value IS NULL GROUP BY site_id, metric, run HAVING count(*) >= 12
"""

TELEMETRY_GAPS = f"""
SELECT *, date_diff('microsecond', gap_start, gap_end) / 3.6e9 AS gap_hours,
       greatest(gap_end::DATE - gap_start::DATE - 1, 0)::INT AS missing_dates
FROM (SELECT site_id, lag(recorded_at) OVER ({SITE_TIME_WINDOW}) AS gap_start, recorded_at AS gap_end FROM telemetry)
WHERE gap_end > gap_start + INTERVAL 1 HOUR
"""

METRIC_SERIES = f"SELECT * FROM ({unpivot_measures_sql(CLEANED_READINGS, MEASURES)}) WHERE value IS NOT NULL"

METRIC_SERIES_OVERVIEW = f"""
SELECT site_id, metric, grain, date_trunc(grain, recorded_at)::DATE AS period_start, count(*) AS n_readings,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value,
       first(value ORDER BY recorded_at, reading_id) AS opening_value,
       last(value ORDER BY recorded_at, reading_id) AS closing_value
FROM (SELECT *, unnest(['day', 'month']) AS grain FROM ({METRIC_SERIES})) GROUP BY ALL
"""
