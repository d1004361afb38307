"""Per-reading and daily feature engineering, shared by training and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quakelight.domain import SENSORS, SITE_KEY
from quakelight.functions.columns import (
    with_columns,
    explode_rows,
    quoted,
    aggregate_by,
    text_literal,
)
from quakelight.functions.numbers import double, finite, present
from quakelight.functions.times import to_date
from quakelight.operators.lookups import look_up
from quakelight.operators.readings import (
    COUNTER_STEPS,
    INJECTION_STEPS,
    get_counter_steps,
    fill_gaps,
    add_step_changes,
)
from quakelight.operators.rolling import (
    RollingSpec,
    add_daily_rolling_stats,
    add_reading_rolling_stats,
)
from quakelight.operators.series import (
    READING_SERIES,
    RunningAggregate,
    SeriesSpec,
    make_daily_series,
    add_running_aggregates,
)

# Daily statistics computed for each sensor, in model input order.
DAILY_STATISTICS = {
    "inj_flow": ("mean", "max", "std"),
    "inj_whp": ("mean", "max", "std"),
    "prod_flow": ("mean", "max", "std"),
    "prod_whp": ("mean", "max", "std"),
    "inj_temp": ("mean", "max"),
    "prod_temp": ("mean", "max"),
    "is_producing": ("mean",),
}
DAILY_COLUMNS = {
    f"{sensor}_{statistic}": (statistic, sensor)
    for sensor, statistics in DAILY_STATISTICS.items()
    for statistic in statistics
}
DAILY_STEPS = {step: f"{sensor}_mean" for step, sensor in INJECTION_STEPS.items()}

# Rolling window sizes in rows, keyed by their duration at one reading every five minutes.
ROLLING_WINDOW_ROWS = {"1h": 12, "6h": 72, "24h": 288, "48h": 576}

READING_BALANCE_EXPRS = {
    "pressure_diff": "inj_whp - prod_whp",
    "flow_imbalance": "inj_flow - prod_flow",
    "temp_diff": "prod_temp - inj_temp",
    "hydraulic_power": "inj_flow * inj_whp",
}


def _build_rolling_specs(sensor: str, *statistics: str) -> dict[str, RollingSpec]:
    return {
        f"{sensor}_{statistic}_{window}": RollingSpec(statistic, sensor, n_rows)
        for window, n_rows in ROLLING_WINDOW_ROWS.items()
        for statistic in statistics
    }


PRESSURE_ROLLING_SPECS = _build_rolling_specs("inj_whp", "mean", "std", "max")
FLOW_ROLLING_SPECS = _build_rolling_specs("inj_flow", "mean", "std")

# Features of the per-reading model, in model input order.
READING_FEATURES = (
    *(
        "inj_whp",
        "inj_whp_change",
        *PRESSURE_ROLLING_SPECS,
        "prod_whp",
        "pressure_diff",
    ),
    *(
        "inj_flow",
        "inj_flow_change",
        *FLOW_ROLLING_SPECS,
        "prod_flow",
        "flow_imbalance",
    ),
    *("temp_diff", *COUNTER_STEPS, "hydraulic_power"),
)


@dataclass(frozen=True)
class DailyFeatureSpec:
    """Model-specific daily features: differences between the wells, and the columns that get 7-day rolling statistics."""

    balances: dict[str, str]
    weekly: tuple[str, ...]

    @property
    def names(self) -> tuple[str, ...]:
        weekly_names = [
            f"{column}_7d_{statistic}"
            for column in self.weekly
            for statistic in ("max", "mean")
        ]
        return (*DAILY_COLUMNS, *self.balances, *weekly_names, *DAILY_STEPS)


THREE_DAY_FEATURES = DailyFeatureSpec(
    balances={
        "pressure_diff": "inj_whp_mean - prod_whp_mean",
        "flow_imbalance": "inj_flow_mean - prod_flow_mean",
        "temp_diff": "prod_temp_mean - inj_temp_mean",
    },
    weekly=("inj_whp_max", "flow_imbalance", "pressure_diff"),
)
ONE_DAY_FEATURES = DailyFeatureSpec(
    balances={
        "pressure_diff_mean": "inj_whp_mean - prod_whp_mean",
        "pressure_diff_max": "inj_whp_max - prod_whp_max",
        "flow_imbalance_mean": "inj_flow_mean - prod_flow_mean",
        "temp_diff_mean": "prod_temp_mean - inj_temp_mean",
    },
    weekly=("inj_whp_max", "inj_flow_max", "pressure_diff_max"),
)


def zero_fill(
    df: DataFrame, columns: Sequence[str], infinities: bool = False
) -> DataFrame:
    """Replace missing values with 0, as well as infinite values if ``infinities`` is set."""
    sanitize = finite if infinities else present
    return with_columns(
        df, **{name: f"coalesce({sanitize(quoted(name))}, 0D)" for name in columns}
    )


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``features``, an array of ``columns`` in the given order."""
    return with_columns(df, features=f"array({', '.join(map(quoted, columns))})")


def daily_stats(filled_df: DataFrame, keys: Sequence[str] = SITE_KEY) -> DataFrame:
    """Compute the reading count and the 17 sensor statistics for each date that has readings."""
    agg_exprs = {
        name: f"{statistic}({sensor})"
        for name, (statistic, sensor) in DAILY_COLUMNS.items()
    }
    return aggregate_by(
        with_columns(filled_df, date=to_date("recorded_at")),
        [*keys, "date"],
        n_readings="count(*)",
        **agg_exprs,
    )


def add_daily_balances(stats_df: DataFrame, spec: DailyFeatureSpec) -> DataFrame:
    """Add the differences between the injection and production wells to the daily statistics."""
    return with_columns(stats_df, **spec.balances)


def daily_features(
    stats_df: DataFrame, spec: DailyFeatureSpec, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Add balances, 7-day rolling statistics and day-over-day changes to :func:`daily_stats`, filling missing values with 0."""
    rolling_df = add_daily_rolling_stats(
        add_daily_balances(stats_df, spec), spec.weekly, keys
    )
    return zero_fill(
        add_step_changes(rolling_df, DAILY_STEPS, make_daily_series(keys)), spec.names
    )


def build_daily_serving_features(
    readings: DataFrame, series: SeriesSpec = READING_SERIES
) -> DataFrame:
    """Build the three-day model's daily features and ``n_readings`` for serving. Shutdown readings are included."""
    stats_df = daily_stats(fill_gaps(readings, series, SENSORS), series.keys)
    return daily_features(stats_df, THREE_DAY_FEATURES, series.keys)


def add_reading_balances(readings: DataFrame) -> DataFrame:
    """Add the differences between the two wells and the hydraulic power to each reading."""
    return with_columns(readings, **READING_BALANCE_EXPRS)


def reading_feature_names(readings: DataFrame) -> tuple[str, ...]:
    """Return the available per-reading feature names: 32, minus one for each counter the plant does not log."""
    missing_features = COUNTER_STEPS.keys() - get_counter_steps(readings).keys()
    return tuple(name for name in READING_FEATURES if name not in missing_features)


def build_reading_signals(
    filled_df: DataFrame, keys: Sequence[str] = SITE_KEY, keep: Sequence[str] = ()
) -> DataFrame:
    """Build per-reading features from gap-filled readings with a ``position`` column, leaving undefined values null.

    Rules are evaluated on these values, because an imputed 0 could violate a negative threshold.
    """
    steps = {**INJECTION_STEPS, **get_counter_steps(filled_df)}
    input_columns = dict.fromkeys(
        ["prod_whp", "prod_flow", "inj_temp", "prod_temp", *steps.values()]
    )
    rolling_specs = {
        **PRESSURE_ROLLING_SPECS,
        **FLOW_ROLLING_SPECS,
        **{step: RollingSpec("step", column, 2) for step, column in steps.items()},
    }
    passthrough_columns = ("reading_id", *keys, "recorded_at", *keep)
    rolling_df = add_reading_rolling_stats(
        filled_df.select(*passthrough_columns, "position", *input_columns),
        rolling_specs,
        keys,
    )
    return add_reading_balances(rolling_df).selectExpr(
        *passthrough_columns, *reading_feature_names(filled_df)
    )


def build_end_of_day_signals(
    readings: DataFrame, series: SeriesSpec = READING_SERIES
) -> DataFrame:
    """Compute :func:`build_reading_signals` for each date's last raw reading, limiting steps and windows to that date.

    Gaps are filled across the whole series. Only one reading per date is needed, so its windows reduce to plain aggregates.
    """
    day_keys = [*series.keys, "date"]
    dated_df = with_columns(readings, date=to_date(series.time))
    day_ends_df = add_running_aggregates(
        aggregate_by(dated_df, day_keys, n_readings="count(*)"),
        make_daily_series(series.keys),
        _end=RunningAggregate("sum", "n_readings"),
    )
    indexed_df = with_columns(
        look_up(fill_gaps(dated_df, series), day_ends_df, day_keys, "inner"),
        _back="_end - 1 - position",
    )

    def value_from_end(column: str, offset: int = 0) -> str:
        return f"max(IF(_back = {offset}, {column}, NULL))"

    steps = {**INJECTION_STEPS, **get_counter_steps(readings)}
    rolling_specs = {**PRESSURE_ROLLING_SPECS, **FLOW_ROLLING_SPECS}
    end_of_day_df = aggregate_by(
        indexed_df.where(f"_back < {max(ROLLING_WINDOW_ROWS.values())}"),
        [*day_keys, "n_readings"],
        **{name: value_from_end(name) for name in ("reading_id", *SENSORS)},
        **{
            step: f"{value_from_end(column)} - {value_from_end(column, 1)}"
            for step, column in steps.items()
        },
        **{
            name: f"{statistic}(IF(_back < {n_rows}, {column}, NULL))"
            for name, (statistic, column, n_rows) in rolling_specs.items()
        },
    )
    return add_reading_balances(end_of_day_df).select(
        *day_keys, "n_readings", "reading_id", *reading_feature_names(readings)
    )


def build_reading_features(
    filled_df: DataFrame, keys: Sequence[str] = SITE_KEY, keep: Sequence[str] = ()
) -> DataFrame:
    """Build model inputs from :func:`build_reading_signals`, replacing missing and infinite values with 0."""
    return zero_fill(
        build_reading_signals(filled_df, keys, keep),
        reading_feature_names(filled_df),
        infinities=True,
    )


def find_training_serving_skew(
    filled_df: DataFrame,
    spec: DailyFeatureSpec,
    keys: Sequence[str] = SITE_KEY,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return the daily feature values that change when gap-filled readings flagged ``in_shutdown`` are excluded."""
    variants_df = with_columns(
        filled_df,
        _training="explode(IF(in_shutdown, array(false), array(false, true)))",
    )
    variant_keys = (*keys, "_training")
    daily_df = assemble_features(
        daily_features(daily_stats(variants_df, variant_keys), spec, variant_keys),
        spec.names,
    )
    paired_df = aggregate_by(
        daily_df,
        [*keys, "date"],
        _trained="first(IF(_training, features, NULL), true)",
        _served="first(IF(_training, NULL, features), true)",
    )
    feature_rows = [
        {
            "feature": text_literal(name),
            "training_value": f"_trained[{index}]",
            "serving_value": f"_served[{index}]",
        }
        for index, name in enumerate(spec.names)
    ]
    comparison_df = explode_rows(
        paired_df.where("_trained != _served"), [*keys, "date"], feature_rows
    )
    return comparison_df.where(
        f"abs(training_value - serving_value) > {double(tolerance)}"
    )
