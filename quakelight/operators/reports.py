"""Aggregate tables for the monitoring charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quakelight.domain import SITE_KEY
from quakelight.errors import InputError
from quakelight.functions.columns import (
    with_columns,
    explode_rows,
    quoted,
    record,
    aggregate_by,
    text_literal,
)
from quakelight.functions.numbers import double_array, present
from quakelight.functions.times import to_date, month_start
from quakelight.operators.labels import is_significant_expr
from quakelight.operators.readings import get_measure_columns

# Quantiles that describe a sensor's operating range. Their relative rank error is at most 1 / RANGE_ACCURACY.
RANGE_QUANTILES = {"p02": 0.02, "p50": 0.5, "p75": 0.75, "p98": 0.98}
RANGE_ACCURACY = 2_000


def _unpivot_metrics(
    wide_df: DataFrame, id_columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot one struct column per metric into one row per metric."""
    rows = [{"metric": text_literal(name), "_fields": quoted(name)} for name in metrics]
    return explode_rows(wide_df, id_columns, rows).select(
        *id_columns, "metric", "_fields.*"
    )


def yearly_event_counts(events: DataFrame, keys: Sequence[str] = SITE_KEY) -> DataFrame:
    """Count events of any magnitude per calendar year. Years with no events are omitted."""
    return aggregate_by(
        with_columns(events, year="year(occurred_at)"),
        [*keys, "year"],
        event_count="count(*)",
    )


def metric_series(
    readings: DataFrame,
    keys: Sequence[str] = SITE_KEY,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot readings into one (``metric``, ``value``) row per reading and non-missing measure."""
    if unknown_metrics := sorted(
        set(metrics or ()) - set(get_measure_columns(readings))
    ):
        raise InputError(
            f"the readings have no measure {', '.join(unknown_metrics)}; choose from {get_measure_columns(readings)}"
        )
    rows = [
        {"metric": text_literal(name), "value": present(quoted(name))}
        for name in metrics or get_measure_columns(readings)
    ]
    long_df = explode_rows(readings, ["reading_id", *keys, "recorded_at"], rows).where(
        "value IS NOT NULL"
    )
    return long_df.select("reading_id", "metric", *keys, "recorded_at", "value")


def build_metric_overview(
    filled_readings: DataFrame, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Compute the daily and monthly min, max, mean, opening and closing value of each metric.

    Expects filled readings with a ``position`` column.
    """
    metrics = get_measure_columns(filled_readings)

    def daily_stats_expr(value_expr: str) -> str:
        return record(
            {
                "n": f"count({value_expr})",
                "low": f"min({value_expr})",
                "total": f"sum({value_expr})",
                "high": f"max({value_expr})",
                "opening": f"min_by({value_expr}, position)",
                "closing": f"max_by({value_expr}, position)",
            }
        )

    dated_df = with_columns(filled_readings, date=to_date("recorded_at"))
    wide_df = aggregate_by(
        dated_df,
        [*keys, "date"],
        **{name: daily_stats_expr(quoted(name)) for name in metrics},
    )
    grains = [
        {"grain": "'day'", "period_start": "date"},
        {"grain": "'month'", "period_start": month_start("date")},
    ]
    return aggregate_by(
        explode_rows(
            _unpivot_metrics(wide_df, [*keys, "date"], metrics).where("n > 0"),
            ["*"],
            grains,
        ),
        [*keys, "metric", "grain", "period_start"],
        n_readings="sum(n)",
        min_value="min(low)",
        mean_value="sum(total) / sum(n)",
        max_value="max(high)",
        opening_value="min_by(opening, date)",
        closing_value="max_by(closing, date)",
    )


def compute_operating_ranges(
    readings: DataFrame, metrics: Sequence[str], keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Compute each metric's exact count, min and max, plus approximate quantiles from mergeable sketches."""
    percentiles = double_array(RANGE_QUANTILES.values())

    def range_stats_expr(value_expr: str) -> str:
        return record(
            {
                "n_values": f"count({value_expr})",
                "min_value": f"min({value_expr})",
                "max_value": f"max({value_expr})",
                "_quantiles": f"percentile_approx({value_expr}, {percentiles}, {RANGE_ACCURACY})",
            }
        )

    wide_df = aggregate_by(
        readings,
        keys,
        **{name: range_stats_expr(present(quoted(name))) for name in metrics},
    )
    ranges_df = _unpivot_metrics(wide_df, keys, metrics).where("n_values > 0")
    quantile_exprs = {
        name: f"_quantiles[{index}]" for index, name in enumerate(RANGE_QUANTILES)
    }
    return with_columns(ranges_df, **quantile_exprs).drop("_quantiles")


def summarize_injection_and_seismicity(
    readings: DataFrame, events: DataFrame, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Join injection and seismicity statistics for every month that has a reading or an event."""
    month_keys = [*keys, "month"]
    injection_df = aggregate_by(
        with_columns(readings, month=month_start("recorded_at")),
        month_keys,
        n_readings="count(*)",
        inj_flow_mean=f"avg({present('inj_flow')})",
        inj_whp_max=f"max({present('inj_whp')})",
    )
    seismicity_df = aggregate_by(
        with_columns(events, month=month_start("occurred_at")),
        month_keys,
        n_events="count(*)",
        n_significant=f"count_if({is_significant_expr()})",
        magnitude_max=f"max({present('magnitude')})",
    )
    return injection_df.join(seismicity_df, month_keys, "full").fillna(
        0, ["n_readings", "n_events", "n_significant"]
    )
