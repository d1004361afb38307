"""DuckDB reference SQL for the input features of the three models."""

from quakelight.plans.fleet_sql import (
    SITE_DATE_WINDOW,
    CLEANED_READINGS,
    FILLED_READINGS,
    HYDRAULIC_SENSORS,
    SITE_TIME_WINDOW,
    expand_template,
    upcoming_event_count_sql,
    reading_signals_sql,
)

STATISTIC_COLUMNS = (
    *(
        f"{sensor}_{statistic}"
        for sensor in HYDRAULIC_SENSORS
        for statistic in ("mean", "max", "std")
    ),
    *(
        "inj_temp_mean",
        "inj_temp_max",
        "prod_temp_mean",
        "prod_temp_max",
        "is_producing_mean",
    ),
)
ONE_DAY_COLUMNS = (
    *STATISTIC_COLUMNS,
    *(
        "pressure_diff_mean",
        "pressure_diff_max",
        "flow_imbalance_mean",
        "temp_diff_mean",
    ),
    *(
        "inj_whp_max_7d_max",
        "inj_whp_max_7d_mean",
        "inj_flow_max_7d_max",
        "inj_flow_max_7d_mean",
    ),
    *(
        "pressure_diff_max_7d_max",
        "pressure_diff_max_7d_mean",
        "inj_whp_change",
        "inj_flow_change",
    ),
)
THREE_DAY_COLUMNS = (
    *STATISTIC_COLUMNS,
    *("pressure_diff", "flow_imbalance", "temp_diff"),
    *(
        "inj_whp_max_7d_max",
        "inj_whp_max_7d_mean",
        "flow_imbalance_7d_max",
        "flow_imbalance_7d_mean",
    ),
    *(
        "pressure_diff_7d_max",
        "pressure_diff_7d_mean",
        "inj_whp_change",
        "inj_flow_change",
    ),
)

_ZERO_FILL_TEMPLATE = "coalesce({0}, 0) AS {0}"
_WEEKLY_ROLLING_TEMPLATE = (
    "max({0}) OVER week AS {0}_7d_max, avg({0}) OVER week AS {0}_7d_mean"
)
_ROLLING_WINDOWS = ("1h", "6h", "24h", "48h")
_PRESSURE_ROLLING_TEMPLATE = """avg(inj_whp) OVER last_{0} AS inj_whp_mean_{0},
                     stddev_samp(inj_whp) OVER last_{0} AS inj_whp_std_{0},
                     max(inj_whp) OVER last_{0} AS inj_whp_max_{0}"""
_FLOW_ROLLING_TEMPLATE = """avg(inj_flow) OVER last_{0} AS inj_flow_mean_{0},
                 stddev_samp(inj_flow) OVER last_{0} AS inj_flow_std_{0}"""


def daily_stats_sql(readings_sql: str) -> str:
    """Build a query for the reading count and the 17 summary statistics per site and date."""
    return f"""
    SELECT site_id, recorded_at::DATE AS date, count(*) AS n_readings,
           {expand_template("avg({0}) AS {0}_mean, max({0}) AS {0}_max, stddev_samp({0}) AS {0}_std", HYDRAULIC_SENSORS)},
           {expand_template("avg({0}) AS {0}_mean, max({0}) AS {0}_max", ["inj_temp", "prod_temp"])},
           avg(is_producing) AS is_producing_mean
    FROM ({readings_sql}) GROUP BY ALL
    """


def daily_features_sql(readings_sql: str, columns: tuple[str, ...]) -> str:
    """Build a query for the reading count and the given feature columns per site and date."""
    return f"""
    WITH balanced AS (
        SELECT *, inj_whp_mean - prod_whp_mean AS pressure_diff, inj_flow_mean - prod_flow_mean AS flow_imbalance,
               prod_temp_mean - inj_temp_mean AS temp_diff, inj_whp_max - prod_whp_max AS pressure_diff_max
        FROM ({daily_stats_sql(readings_sql)})
    ), followed AS (
        SELECT *, {expand_template("{0} AS {0}_mean", ["pressure_diff", "flow_imbalance", "temp_diff"])},
               {expand_template(_WEEKLY_ROLLING_TEMPLATE, ["inj_whp_max", "inj_flow_max", "flow_imbalance", "pressure_diff", "pressure_diff_max"])},
               {expand_template("{0}_mean - lag({0}_mean) OVER days AS {0}_change", ["inj_whp", "inj_flow"])}
        FROM balanced WINDOW days AS ({SITE_DATE_WINDOW}), week AS ({SITE_DATE_WINDOW} ROWS 6 PRECEDING)
    )
    SELECT site_id, date, n_readings, {expand_template(_ZERO_FILL_TEMPLATE, columns)} FROM followed
    """


def _day_windows_sql(readings_sql: str) -> str:
    return f"""
    SELECT site_id, date, lag(date, 2) OVER days AS first_date, row_number() OVER days AS n_days,
           if(n_days >= 3, lag(today, 2) OVER days || lag(today) OVER days || today, NULL) AS features
    FROM (SELECT *, [{expand_template("{0}", THREE_DAY_COLUMNS)}] AS today FROM ({daily_features_sql(readings_sql, THREE_DAY_COLUMNS)}))
    WINDOW days AS ({SITE_DATE_WINDOW})
    """


READING_BALANCES = f"""
SELECT reading_id, site_id, recorded_at, pressure_diff, flow_imbalance, temp_diff, hydraulic_power
FROM ({reading_signals_sql(CLEANED_READINGS)})
"""

READING_RECIPE_FEATURES = f"""
SELECT reading_id, site_id, recorded_at, coalesce(COLUMNS(* EXCLUDE (reading_id, site_id, recorded_at)), 0)
FROM (
    SELECT reading_id, site_id, recorded_at,
           inj_whp, inj_whp_change, {expand_template(_PRESSURE_ROLLING_TEMPLATE, _ROLLING_WINDOWS)}, prod_whp, pressure_diff,
           inj_flow, inj_flow_change, {expand_template(_FLOW_ROLLING_TEMPLATE, _ROLLING_WINDOWS)}, prod_flow, flow_imbalance,
           temp_diff, volume_rate, energy_rate, hydraulic_power
    FROM ({reading_signals_sql(CLEANED_READINGS)})
    WINDOW last_1h AS ({SITE_TIME_WINDOW} ROWS 11 PRECEDING), last_6h AS ({SITE_TIME_WINDOW} ROWS 71 PRECEDING),
           last_24h AS ({SITE_TIME_WINDOW} ROWS 287 PRECEDING), last_48h AS ({SITE_TIME_WINDOW} ROWS 575 PRECEDING)
)
"""

DAILY_STATS = daily_stats_sql(CLEANED_READINGS)

DAILY_RECIPE_FEATURES = f"SELECT * EXCLUDE (n_readings) FROM ({daily_features_sql(CLEANED_READINGS, ONE_DAY_COLUMNS)})"

WINDOW_RECIPE_FEATURES = f"SELECT * EXCLUDE (n_readings) FROM ({daily_features_sql(CLEANED_READINGS, THREE_DAY_COLUMNS)})"

STACK_DAYS = f"""
SELECT site_id, date, first_date, features, ({upcoming_event_count_sql("w", 0.17)} > 0)::INT AS has_event
FROM ({_day_windows_sql(CLEANED_READINGS)}) w WHERE n_days >= 3
"""

WINDOW_AT = f"""
WITH windows AS ({_day_windows_sql(FILLED_READINGS)}),
asked AS (
    SELECT DISTINCT request_id, site_id, coalesce(target_at::DATE, available_to) AS date, available_from, available_to
    FROM warning_requests
    LEFT JOIN (SELECT site_id, min(date) AS available_from, max(date) AS available_to FROM windows GROUP BY ALL)
    USING (site_id)
)
SELECT request_id, site_id, date, features,
       CASE WHEN available_to IS NULL THEN 'no_data'
            WHEN n_days IS NULL THEN 'date_not_found'
            WHEN n_days < 3 THEN 'not_enough_days' END AS error,
       available_from, available_to
FROM asked LEFT JOIN windows USING (site_id, date)
"""

LATEST_WINDOW = f"""
SELECT *, if(n_days < 3, 'not_enough_days', NULL) AS error
FROM ({_day_windows_sql(FILLED_READINGS)}) QUALIFY date = max(date) OVER (PARTITION BY site_id)
"""

PREDICTABLE_DATES = f"""
SELECT site_id, date, date = max(date) OVER (PARTITION BY site_id) AS is_latest
FROM (SELECT DISTINCT site_id, recorded_at::DATE AS date FROM telemetry) QUALIFY row_number() OVER ({SITE_DATE_WINDOW}) > 2
"""

TRAINING_SERVING_SKEW = f"""
SELECT * FROM (
    SELECT site_id, date, unnest([{expand_template("'{0}'", THREE_DAY_COLUMNS)}]) AS feature,
           unnest([{expand_template("trained.{0}", THREE_DAY_COLUMNS)}]) AS training_value,
           unnest([{expand_template("served.{0}", THREE_DAY_COLUMNS)}]) AS serving_value
    FROM ({WINDOW_RECIPE_FEATURES}) trained
    JOIN ({daily_features_sql(FILLED_READINGS, THREE_DAY_COLUMNS)}) served USING (site_id, date)
) WHERE abs(training_value - serving_value) > 1e-6
"""
