"""Unsupervised anomaly detection queries that provide early warning without an event history."""

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import READING_KEY, SITE_KEY
from quakelight.models import anomaly
from quakelight.operators.alerts import estimate_percentile, build_score_summary
from quakelight.operators.features import build_reading_signals
from quakelight.plans.fleet import Fleet
from quakelight.sources.scratch import materialize


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned reading's per-site anomaly score, most anomalous signal and percentile-based alert level."""
    scored_df = materialize(
        anomaly.compute_anomaly_scores(
            build_reading_signals(Fleet(spark, data_dir).cleaned), READING_KEY
        )
    )
    score_summary = build_score_summary(scored_df, SITE_KEY, "anomaly_score")
    percentile_df = estimate_percentile(
        scored_df, score_summary, SITE_KEY, "anomaly_score"
    )
    return percentile_df.selectExpr(
        *scored_df.columns,
        "ml_percentile AS pct_more_unusual",
        "ml_level AS anomaly_level"
    )
