"""DuckDB reference SQL for the intermediate results shared across queries."""

from collections.abc import Iterable

HYDRAULIC_SENSORS = ("inj_flow", "inj_whp", "prod_flow", "prod_whp")
SENSORS = (
    "inj_flow",
    "inj_whp",
    "inj_temp",
    "prod_flow",
    "prod_whp",
    "prod_temp",
    "is_producing",
)
LOGGED_MEASURES = (*SENSORS, "cum_volume", "cum_inj_energy")
MEASURES = (*LOGGED_MEASURES, "ambient_temp")
EVENT_NUMERIC_COLUMNS = ("magnitude", "east_m", "north_m", "depth_m")

SITE_TIME_WINDOW = "PARTITION BY site_id ORDER BY recorded_at, reading_id"
SITE_DATE_WINDOW = "PARTITION BY site_id ORDER BY date"
NAN_TO_NULL_TEMPLATE = "if(isnan({0}), NULL, {0}) AS {0}"
IS_ACTIVE = "coalesce(inj_flow > 0 OR prod_flow > 0, false)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def in_shutdown(table_alias: str, time_col: str) -> str:
    """Build a predicate that checks whether a row's timestamp falls within a shutdown period of its site."""
    return f"""EXISTS (SELECT 1 FROM shutdown_periods p WHERE p.site_id = {table_alias}.site_id
                       AND {table_alias}.{time_col} BETWEEN p.start_date::TIMESTAMP AND p.end_date::TIMESTAMP)"""


READINGS = f"SELECT reading_id, site_id, recorded_at, received_at, {expand_template(NAN_TO_NULL_TEMPLATE, MEASURES)} FROM telemetry"
EVENTS = f"SELECT event_id, site_id, occurred_at, {expand_template(NAN_TO_NULL_TEMPLATE, EVENT_NUMERIC_COLUMNS)} FROM seismic_events"

FILLED_READINGS = f"""
SELECT reading_id, site_id, recorded_at,
       {expand_template("coalesce(last({0} IGNORE NULLS) OVER so_far, first({0} IGNORE NULLS) OVER ahead) AS {0}", MEASURES)}
FROM ({READINGS})
WINDOW so_far AS ({SITE_TIME_WINDOW} ROWS UNBOUNDED PRECEDING),
       ahead AS ({SITE_TIME_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

CLEANED_READINGS = (
    f"SELECT * FROM ({FILLED_READINGS}) r WHERE NOT {in_shutdown('r', 'recorded_at')}"
)
OPERATING_READINGS = (
    f"SELECT * FROM ({READINGS}) r WHERE NOT {in_shutdown('r', 'recorded_at')}"
)
OPERATING_DAYS = (
    f"SELECT DISTINCT site_id, recorded_at::DATE AS date FROM ({OPERATING_READINGS})"
)
OPERATING_EVENTS = (
    f"SELECT * FROM ({EVENTS}) e WHERE NOT {in_shutdown('e', 'occurred_at')}"
)


def upcoming_event_count_sql(table_alias: str, min_magnitude: float) -> str:
    """Build a subquery counting events above ``min_magnitude`` on a row's date or the next two, outside shutdowns."""
    return f"""(SELECT count(*) FROM ({OPERATING_EVENTS}) e
                WHERE e.site_id = {table_alias}.site_id AND e.magnitude > {min_magnitude}
                AND e.occurred_at::DATE BETWEEN {table_alias}.date AND {table_alias}.date + 2)"""


def reading_signals_sql(readings_sql: str) -> str:
    """Build a query that adds balance and step-change columns to gap-filled readings."""
    return f"""
    SELECT *, inj_whp - prod_whp AS pressure_diff, inj_flow - prod_flow AS flow_imbalance,
           prod_temp - inj_temp AS temp_diff, inj_flow * inj_whp AS hydraulic_power,
           inj_whp - lag(inj_whp) OVER w AS inj_whp_change, inj_flow - lag(inj_flow) OVER w AS inj_flow_change,
           cum_volume - lag(cum_volume) OVER w AS volume_rate,
           cum_inj_energy - lag(cum_inj_energy) OVER w AS energy_rate
    FROM ({readings_sql}) WINDOW w AS ({SITE_TIME_WINDOW})
    """


def unpivot_measures_sql(readings_sql: str, measures: Iterable[str]) -> str:
    """Build a query that unpivots readings to one row per reading and measure, keeping nulls."""
    return f"""
    SELECT reading_id, unnest([{expand_template("'{0}'", measures)}]) AS metric, site_id, recorded_at,
           unnest([{expand_template("{0}", measures)}]) AS value
    FROM ({readings_sql})
    """
