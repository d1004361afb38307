"""Jobs that rebuild tables for reporting and downstream jobs. A rerun atomically replaces all of a job's tables."""

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import DAY_KEY, READING_KEY, SITE_KEY
from quakelight.functions.columns import aggregate_by
from quakelight.jobs.locations import resolve_output_dir
from quakelight.models.scaling import fit_scaling, standardize
from quakelight.operators import limits, shutdowns
from quakelight.operators.features import (
    ONE_DAY_FEATURES,
    THREE_DAY_FEATURES,
    assemble_features,
    daily_features,
    daily_stats,
)
from quakelight.operators.labels import label_days
from quakelight.operators.readings import get_measure_columns
from quakelight.operators.reports import yearly_event_counts
from quakelight.operators.windows import (
    predictable_dates,
    get_reading_dates,
    build_complete_windows,
)
from quakelight.plans.fleet import Fleet
from quakelight.sources.scratch import materialize
from quakelight.sources.store import Store, overwrite_table
from quakelight.sources.tables import small_table


def _select_cleaned_readings(fleet: Fleet) -> DataFrame:
    return fleet.cleaned.select(
        *READING_KEY, "position", *get_measure_columns(fleet.readings)
    )


def clean_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the readings used for training, with gaps filled, shutdowns excluded and rows renumbered per site."""
    return overwrite_table(
        _select_cleaned_readings(Fleet(spark, data_dir)),
        resolve_output_dir(spark, output),
        "clean_readings",
    )


def shutdown_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each site's monthly activity, low-flow and inactive months, and reading count and time range."""
    readings = Fleet(spark, data_dir).readings
    store = Store(spark, resolve_output_dir(spark, output))
    monthly = store.replace("monthly_activity", shutdowns.monthly_activity(readings))
    store.replace("low_flow_months", shutdowns.low_flow_months(monthly))
    coverage = aggregate_by(
        readings,
        SITE_KEY,
        n_readings="count(*)",
        first_at="min(recorded_at)",
        last_at="max(recorded_at)",
    )
    store.replace(
        "site_activity",
        coverage.join(shutdowns.summarize_inactive_months(monthly), list(SITE_KEY)),
    )
    store.commit()
    return monthly


def detect_shutdown_periods(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a shutdown calendar derived from the inactive months.

    If the output is ``<data_dir>/shutdown_periods``, training and all other jobs use it instead of the manual calendar.
    """
    periods = shutdowns.detect_periods(
        shutdowns.monthly_activity(Fleet(spark, data_dir).readings)
    )
    return overwrite_table(
        periods, resolve_output_dir(spark, output), "shutdown_periods"
    )


def event_thresholds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write per-site thresholds for the reading rules, learned from the readings preceding significant events.

    If the output is ``<data_dir>/alert_limits``, the rule checks use them instead of the manually configured ones.
    """
    thresholds = limits.event_thresholds(Fleet(spark, data_dir).profiles)
    return overwrite_table(
        thresholds, resolve_output_dir(spark, output), "alert_limits"
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scale the one-day model's features to zero mean and unit variance, saving the parameters for later scoring."""
    days = materialize(Fleet(spark, data_dir).training_days(ONE_DAY_FEATURES))
    feature_names = ONE_DAY_FEATURES.names
    if days.isEmpty():
        return days
    scaling = fit_scaling(assemble_features(days, feature_names))
    scaling_rows = list(
        zip(range(len(feature_names)), feature_names, scaling.center, scaling.spread)
    )
    scaling_df = small_table(
        spark,
        scaling_rows,
        "position int, feature string, center double, spread double",
    )
    overwrite_table(scaling_df, resolve_output_dir(spark, output), "scaling")
    return standardize(days, feature_names, scaling)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild all monitoring dashboard tables and return a per-site summary aggregated from them."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, resolve_output_dir(spark, output))
    events = fleet.significant()
    cleaned = store.replace("clean_readings", _select_cleaned_readings(fleet))
    days = store.replace(
        "labelled_days",
        label_days(daily_features(daily_stats(cleaned), THREE_DAY_FEATURES), events),
    )
    complete_windows = build_complete_windows(days, THREE_DAY_FEATURES.names).select(
        *DAY_KEY, "first_date", "features", "has_event"
    )
    windows = store.replace("labelled_windows", complete_windows)
    yearly_counts = store.replace(
        "yearly_event_counts", yearly_event_counts(fleet.operating_events)
    )
    reading_dates = materialize(get_reading_dates(fleet.readings)).withColumnRenamed(
        "date", "recorded_at"
    )
    prediction_dates = store.replace(
        "predictable_dates", predictable_dates(reading_dates)
    )

    summary = (
        reading_dates.select(*SITE_KEY).union(fleet.events.select(*SITE_KEY)).distinct()
    )
    for site_stats in (
        aggregate_by(days, SITE_KEY, n_readings="sum(n_readings)", n_days="count(*)"),
        aggregate_by(yearly_counts, SITE_KEY, n_events="sum(event_count)"),
        aggregate_by(
            windows,
            SITE_KEY,
            n_windows="count(*)",
            n_event_windows="count_if(has_event = 1)",
        ),
        aggregate_by(
            prediction_dates, SITE_KEY, predict_from="min(date)", predict_to="max(date)"
        ),
    ):
        summary = summary.join(site_stats, list(SITE_KEY), "left")
    count_columns = ["n_readings", "n_events", "n_days", "n_windows", "n_event_windows"]
    event_pct_expr = "try_divide(100D * n_event_windows, n_windows) AS event_pct"
    site_summary = store.replace(
        "site_summary",
        summary.fillna(0, count_columns).selectExpr(
            *SITE_KEY, *count_columns, event_pct_expr, "predict_from", "predict_to"
        ),
    )
    store.commit()
    return site_summary
