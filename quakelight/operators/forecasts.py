"""Validation, labeling and warning lead times for logged forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quakelight.domain import SITE_KEY, WARNING_CUTOFF
from quakelight.functions.columns import with_columns
from quakelight.functions.numbers import double
from quakelight.functions.times import hours_between
from quakelight.operators.intervals import aggregate_lookback
from quakelight.operators.labels import label_readings
from quakelight.operators.lookups import look_up
from quakelight.operators.series import SeriesSpec

FORECAST_SERIES = SeriesSpec((*SITE_KEY, "forecaster"), ("issued_at", "forecast_id"))

_IS_VALID_PROBABILITY = "probability BETWEEN 0 AND 1"


def get_valid_forecasts(
    forecast_log: DataFrame,
    columns: Sequence[str] = (*FORECAST_SERIES.keys, "issued_at"),
) -> DataFrame:
    """Return the id, ``columns`` and probability of forecasts with a probability in [0, 1], deduplicated."""
    return (
        forecast_log.where(_IS_VALID_PROBABILITY)
        .select("forecast_id", *columns, "probability")
        .distinct()
    )


def label_forecasts(forecasts: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``label``: 1 if any of ``events`` occurred within the forecast horizon, otherwise 0."""
    return with_columns(
        label_readings(forecasts, events, time="issued_at"), label="int(near_event)"
    ).drop("near_event")


def compute_warning_lead_times(forecast_log: DataFrame, events: DataFrame) -> DataFrame:
    """Summarize the forecasts covering each event, per forecaster at its site, with the lead time of the first warning."""
    forecasters_df = (
        forecast_log.where(_IS_VALID_PROBABILITY)
        .select(*FORECAST_SERIES.keys)
        .distinct()
    )
    event_forecasters_df = look_up(
        events.select("event_id", *SITE_KEY, "occurred_at"),
        forecasters_df,
        SITE_KEY,
        "inner",
    )
    aggregates = {
        "n_forecasts": ("sum", "1"),
        "max_probability": ("max", "probability"),
        "first_warning_at": (
            "min",
            f"IF(probability >= {double(WARNING_CUTOFF)}, issued_at, NULL)",
        ),
    }
    summary_df = aggregate_lookback(
        get_valid_forecasts(forecast_log),
        event_forecasters_df,
        FORECAST_SERIES,
        "occurred_at",
        aggregates,
        include_end=True,
    )
    lead_hours_expr = hours_between("first_warning_at", "occurred_at")
    return summary_df.selectExpr(
        "event_id",
        "forecaster",
        *SITE_KEY,
        *aggregates,
        f"{lead_hours_expr} AS lead_hours",
    )
