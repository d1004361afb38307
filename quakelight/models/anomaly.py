"""Unsupervised anomaly scoring for sensor readings.

Each signal is converted to a robust z-score using its median and interdecile range per site and operating state
(running or idle). This makes plants comparable and keeps an ordinary shutdown from being flagged. Z-scores are
soft-clipped at three standard deviations, and negative deviations get half weight. The highest scores therefore come
from pressure and flow rising together rather than from a single sensor glitch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quakelight.domain import SITE_KEY
from quakelight.functions.columns import with_columns, aggregate_by, text_literal
from quakelight.functions.numbers import double
from quakelight.operators.lookups import look_up
from quakelight.operators.shutdowns import IS_ACTIVE
from quakelight.sources.scratch import materialize

# Levels, sudden changes and sustained pressure. Volatility and longer trends are excluded because they peak after
# every restart.
ANOMALY_SIGNALS = (
    *("inj_whp", "inj_flow", "pressure_diff", "flow_imbalance", "temp_diff"),
    *("inj_whp_change", "inj_flow_change", "inj_whp_mean_1h"),
)

MAX_Z_SCORE = 3.0
NEGATIVE_DEVIATION_WEIGHT = 0.5

# Width of the middle 80% of a normal distribution, in standard deviations.
NORMAL_INTERDECILE_RANGE = 2.563
SKETCH_ACCURACY = 1000

# A signal whose spread at a site is below this threshold is treated as constant and gets a z-score of 0.
MIN_SPREAD = 1e-9


def compute_anomaly_scores(
    signals: DataFrame, id_cols: Sequence[str], keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Return each row's ``anomaly_score`` (typically about 1 or less) and the ``main_signal`` that deviates most."""
    readings = materialize(
        with_columns(signals, _running=IS_ACTIVE).select(
            *id_cols, "_running", *ANOMALY_SIGNALS
        )
    )
    z_scores = _robust_z_scores(readings, [*keys, "_running"])
    squares = [f"{name} * {name}" for name in ANOMALY_SIGNALS]
    when_clauses = " ".join(
        f"WHEN abs({name}) THEN {text_literal(name)}" for name in ANOMALY_SIGNALS
    )
    return with_columns(
        z_scores,
        _largest=f"greatest({', '.join(f'abs({name})' for name in ANOMALY_SIGNALS)})",
    ).selectExpr(
        *id_cols,
        f"sqrt(({' + '.join(squares)}) / {len(ANOMALY_SIGNALS)}) AS anomaly_score",
        f"CASE _largest {when_clauses} END AS main_signal",
    )


def _robust_z_scores(readings: DataFrame, group_cols: list[str]) -> DataFrame:
    """Replace each signal with its soft-clipped per-group robust z-score, down-weighted if negative and 0 if null."""
    quantile_exprs, z_score_exprs = {}, {}
    for name in ANOMALY_SIGNALS:
        quantile_exprs[f"_usual_{name}"] = (
            f"percentile_approx({name}, array(0.1D, 0.5D, 0.9D), {SKETCH_ACCURACY})"
        )
        spread = f"(_usual_{name}[2] - _usual_{name}[0]) / {double(NORMAL_INTERDECILE_RANGE)}"
        z_score = f"IF({spread} > {double(MIN_SPREAD)}, ({name} - _usual_{name}[1]) / ({spread}), 0)"
        z_score_exprs[name] = (
            f"coalesce({double(MAX_Z_SCORE)} * tanh({z_score} / {double(MAX_Z_SCORE)}), 0)"
        )
    clipped = with_columns(
        look_up(
            readings,
            materialize(aggregate_by(readings, group_cols, **quantile_exprs)),
            group_cols,
        ),
        **z_score_exprs,
    )
    return with_columns(
        clipped,
        **{
            name: f"IF({name} < 0, {double(NEGATIVE_DEVIATION_WEIGHT)}, 1) * {name}"
            for name in ANOMALY_SIGNALS
        },
    )
