"""DuckDB reference SQL for the forecast log queries."""

from quakelight.plans.fleet_sql import EVENTS
from quakelight.plans.rules_sql import CHECK_RULES

_VALID_FORECASTS = (
    "SELECT DISTINCT * FROM forecast_log WHERE probability BETWEEN 0 AND 1"
)

_LABELLED_FORECASTS = f"""
SELECT *, EXISTS (SELECT 1 FROM ({EVENTS}) e WHERE e.site_id = f.site_id AND e.magnitude > 0.5
                  AND e.occurred_at BETWEEN f.issued_at AND f.issued_at + INTERVAL 48 HOURS) AS positive
FROM ({_VALID_FORECASTS}) f
"""

_WITH_WARNING_CUTOFF = f"SELECT *, 0.3::DOUBLE AS cutoff FROM ({_LABELLED_FORECASTS})"
_WITH_GRID_CUTOFFS = f"SELECT *, unnest([0.05, 0.1, 0.15, 0.2, 0.25, 0.3])::DOUBLE AS cutoff FROM ({_LABELLED_FORECASTS})"


def _metrics_sql(forecasts_sql: str, group_keys: str) -> str:
    """Build a query for confusion counts and metrics per group, from forecasts with ``positive`` and ``cutoff`` columns."""
    return f"""
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           coalesce("precision" / nullif((tp + fn) / (tp + fp + fn + tn), 0), 0) AS enrichment,
           coalesce(fp / nullif(fp + tn, 0), 0) AS false_alarm_rate
    FROM (
        SELECT {group_keys}, count(*) FILTER (warned AND positive) AS tp, count(*) FILTER (warned AND NOT positive) AS fp,
               count(*) FILTER (NOT warned AND positive) AS fn, count(*) FILTER (NOT warned AND NOT positive) AS tn
        FROM (SELECT *, probability >= cutoff AS warned FROM ({forecasts_sql})) GROUP BY ALL
    )
    """


WARNING_FLAG_CHANGES = f"""
SELECT forecast_id, site_id, forecaster, issued_at, probability,
       CASE WHEN probability >= 0.6 THEN 2 WHEN probability >= 0.3 THEN 1 ELSE 0 END AS warning_flag,
       lag(warning_flag) OVER (PARTITION BY site_id, forecaster ORDER BY issued_at, forecast_id) AS previous_flag
FROM ({_VALID_FORECASTS}) QUALIFY warning_flag IS DISTINCT FROM previous_flag
"""

SCORE_PERCENTILE = f"""
SELECT forecast_id, forecaster, probability, 100 * lower / total AS pct_below, 100 * higher / total AS ml_percentile,
       CASE WHEN lower = 0 THEN 'GREEN' WHEN 50 * higher < total THEN 'RED' WHEN 10 * higher < total THEN 'YELLOW'
            ELSE 'GREEN' END AS ml_level
FROM (
    SELECT *, count(*) OVER (PARTITION BY forecaster) AS total,
           rank() OVER (PARTITION BY forecaster ORDER BY probability) - 1 AS lower,
           rank() OVER (PARTITION BY forecaster ORDER BY probability DESC) - 1 AS higher
    FROM ({_VALID_FORECASTS})
)
"""

# The traffic light levels of each forecast, excluding the advice text columns.
FORECAST_LEVELS = f"""
SELECT forecast_id, f.site_id, issued_at, reading_id, coalesce(r.rule_level, 'GREEN') AS rule_level, ml_level,
       CASE WHEN r.rule_level = 'RED' OR ml_level = 'RED' THEN 'RED'
            WHEN r.rule_level = 'YELLOW' OR ml_level = 'YELLOW' THEN 'YELLOW' ELSE 'GREEN' END AS final_level
FROM ({_VALID_FORECASTS}) f JOIN ({SCORE_PERCENTILE}) USING (forecast_id)
LEFT JOIN ({CHECK_RULES}) r ON r.site_id = f.site_id AND recorded_at BETWEEN issued_at - INTERVAL 24 HOURS AND issued_at
QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY recorded_at DESC, reading_id DESC) = 1
"""

FORECAST_METRICS = f"SELECT * EXCLUDE (false_alarm_rate) FROM ({_metrics_sql(_WITH_WARNING_CUTOFF, 'forecaster, site_id')})"

_WITH_FOLD_NAMES = f"SELECT *, unnest([fold::VARCHAR, 'pooled']) AS fold_name FROM ({_WITH_WARNING_CUTOFF}) WHERE fold IS NOT NULL"

FOLD_METRICS_LONG = f"""
SELECT forecaster, fold_name, unnest(['precision', 'recall', 'f1']) AS metric,
       unnest(["precision", recall, f1]) AS score
FROM ({_metrics_sql(_WITH_FOLD_NAMES, "forecaster, fold_name")})
"""

THRESHOLD_SWEEP = f"""
SELECT forecaster, cutoff, tp, fp, fn, "precision", recall, f1 FROM ({_metrics_sql(_WITH_GRID_CUTOFFS, "forecaster, cutoff")})
"""

BEST_THRESHOLD = f"""
SELECT forecaster, site_id, cutoff, tp, fp, fn, f1 FROM ({_metrics_sql(_WITH_GRID_CUTOFFS, "forecaster, site_id, cutoff")})
WINDOW best_first AS (PARTITION BY forecaster, site_id ORDER BY f1 DESC, cutoff)
QUALIFY cutoff = if(first(f1) OVER best_first > 0, first(cutoff) OVER best_first, 0.1)
"""

POSITIVE_SCORE_STATS = f"""
SELECT forecaster, count(*) AS n_forecasts, count(*) FILTER (positive) AS n_positive,
       min(probability) FILTER (positive) AS positive_min, avg(probability) FILTER (positive) AS positive_mean,
       max(probability) FILTER (positive) AS positive_max
FROM ({_LABELLED_FORECASTS}) GROUP BY ALL
"""

_WITH_ALL_CUTOFFS = f"""
SELECT * FROM ({_LABELLED_FORECASTS}) JOIN (SELECT DISTINCT forecaster, probability AS cutoff FROM ({_VALID_FORECASTS})) USING (forecaster)
"""

PRECISION_RECALL_CURVE = f"""
SELECT forecaster, cutoff, tp, fp, fn, tn, "precision", recall, false_alarm_rate
FROM ({_metrics_sql(_WITH_ALL_CUTOFFS, "forecaster, cutoff")})
"""

FORECAST_RANKING_QUALITY = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY forecaster ORDER BY probability)
              + (count(*) OVER (PARTITION BY forecaster, probability) - 1) / 2 AS middle_rank
    FROM ({_LABELLED_FORECASTS})
)
SELECT forecaster, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
       (sum(middle_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0)
       AS auc
FROM ranked GROUP BY forecaster
"""

EVENT_WARNING_LEAD_TIMES = f"""
WITH pairs AS (
    SELECT *, issued_at BETWEEN occurred_at - INTERVAL 48 HOURS AND occurred_at AS covers
    FROM ({EVENTS}) JOIN ({_VALID_FORECASTS}) USING (site_id) WHERE magnitude > 0.5
)
SELECT event_id, forecaster, site_id, count(*) FILTER (covers) AS n_forecasts,
       max(probability) FILTER (covers) AS max_probability,
       min(issued_at) FILTER (covers AND probability >= 0.3) AS first_warning_at,
       date_diff('microsecond', first_warning_at, occurred_at) / 3.6e9 AS lead_hours
FROM pairs GROUP BY event_id, forecaster, site_id, occurred_at
"""
