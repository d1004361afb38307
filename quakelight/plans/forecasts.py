"""Queries that derive warnings from logged forecast probabilities and evaluate them against observed events."""

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import MAX_READING_AGE, READING_KEY
from quakelight.functions.columns import with_columns
from quakelight.operators import alerts, metrics
from quakelight.operators.forecasts import (
    FORECAST_SERIES,
    get_valid_forecasts,
    compute_warning_lead_times,
    label_forecasts,
)
from quakelight.operators.intervals import asof_join
from quakelight.operators.labels import significant_events
from quakelight.operators.metrics import CONFUSION_COUNT_COLUMNS, SCORE_COLUMNS
from quakelight.operators.rules import RULE_INPUTS, check_rules
from quakelight.plans.fleet import Fleet
from quakelight.sources.scratch import materialize

FORECASTER_KEYS = ("forecaster",)
FORECASTER_SITE_KEYS = ("forecaster", "site_id")


def _load_labelled_forecasts(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load valid forecasts with their ``label``. Forecasters keep running during shutdowns, so those events count too."""
    fleet = Fleet(spark, data_dir)
    forecasts = get_valid_forecasts(
        fleet.table("forecast_log"),
        (*FORECASTER_SITE_KEYS, "issued_at", *extra_columns),
    )
    return label_forecasts(forecasts, significant_events(fleet.events))


def warning_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warning flag transitions (low risk, warning, severe) per forecaster and site."""
    forecast_log = Fleet(spark, data_dir).table("forecast_log")
    series = FORECAST_SERIES.split(forecast_log)
    return alerts.detect_flag_changes(
        alerts.warning_flag(get_valid_forecasts(forecast_log)), series
    ).drop(series.chunk)


def score_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probability's percentile rank within its forecaster's history and the resulting alert level."""
    forecasts = get_valid_forecasts(
        Fleet(spark, data_dir).table("forecast_log"), FORECASTER_KEYS
    )
    percentile_df = alerts.add_score_percentile(forecasts, by=FORECASTER_KEYS)
    return percentile_df.select(
        *forecasts.columns, "pct_below", "ml_percentile", "ml_level"
    )


def forecast_traffic_lights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each forecast's alert level with the site's rule level as of issue time, and add a recommended action."""
    fleet = Fleet(spark, data_dir)
    forecasts = materialize(
        alerts.add_score_percentile(
            get_valid_forecasts(fleet.table("forecast_log")), by=FORECASTER_KEYS
        )
    )
    readings = fleet.rule_inputs.select(*READING_KEY, *RULE_INPUTS)
    joined_df = asof_join(
        readings, forecasts, fleet.series, "issued_at", MAX_READING_AGE
    )
    alerts_df = alerts.add_alert_advice(
        alerts.combine_levels(check_rules(joined_df, fleet.table("alert_limits")))
    )
    level_columns = ("rule_level", "ml_level", "final_level")
    return alerts_df.select(
        "forecast_id",
        "site_id",
        "issued_at",
        "reading_id",
        *level_columns,
        "action",
        "details"
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics for warnings against the event catalogue, per forecaster and site."""
    confusion_counts = metrics.confusion_matrix(
        _load_labelled_forecasts(spark, data_dir), FORECASTER_SITE_KEYS
    )
    metrics_df = metrics.enrichment(
        metrics.add_classification_metrics(confusion_counts)
    )
    return metrics_df.select(
        *FORECASTER_SITE_KEYS,
        *CONFUSION_COUNT_COLUMNS,
        "accuracy",
        *SCORE_COLUMNS,
        "enrichment"
    )


def fold_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's precision, recall and F1, per fold and pooled, in long format."""
    fold_forecasts = with_columns(
        _load_labelled_forecasts(spark, data_dir, "fold").where("fold IS NOT NULL"),
        fold_name="string(fold)",
    )
    group_keys = (*FORECASTER_KEYS, "fold_name")
    confusion_counts = metrics.add_pooled_fold(
        metrics.confusion_matrix(fold_forecasts, group_keys),
        FORECASTER_KEYS,
        "fold_name",
        "pooled",
    )
    return metrics.unpivot_fold_metrics(
        metrics.add_classification_metrics(confusion_counts), group_keys
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics at each of the six candidate thresholds, per forecaster."""
    sweep = metrics.sweep_thresholds(
        _load_labelled_forecasts(spark, data_dir), FORECASTER_KEYS
    )
    return sweep.select(*FORECASTER_KEYS, "cutoff", "tp", "fp", "fn", *SCORE_COLUMNS)


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the highest F1 per forecaster and site."""
    sweep = metrics.sweep_thresholds(
        _load_labelled_forecasts(spark, data_dir), FORECASTER_SITE_KEYS
    )
    return metrics.select_best_threshold(
        sweep.select(*FORECASTER_SITE_KEYS, "cutoff", "tp", "fp", "fn", "f1"),
        FORECASTER_SITE_KEYS,
    )


def positive_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each forecaster's probabilities for forecasts that were followed by a significant event."""
    stats = metrics.positive_score_stats(
        _load_labelled_forecasts(spark, data_dir), FORECASTER_KEYS
    )
    return stats.withColumnRenamed("n_scored", "n_forecasts")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false alarm rate at every distinct probability threshold, per forecaster."""
    curve = metrics.precision_recall_curve(
        _load_labelled_forecasts(spark, data_dir), FORECASTER_KEYS
    )
    return curve.select(
        *FORECASTER_KEYS,
        "cutoff",
        *CONFUSION_COUNT_COLUMNS,
        "precision",
        "recall",
        "false_alarm_rate"
    )


def forecast_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecaster's ROC AUC, which allows comparing forecasters without choosing a threshold."""
    return metrics.area_under_roc(
        _load_labelled_forecasts(spark, data_dir), FORECASTER_KEYS
    )


def event_warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return which forecasters warned of each significant event, with the lead time in hours."""
    fleet = Fleet(spark, data_dir)
    return compute_warning_lead_times(
        fleet.table("forecast_log"), significant_events(fleet.events)
    )
