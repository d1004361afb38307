"""Feature drift between the training period and the recent period of a series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quakelight.domain import SITE_KEY
from quakelight.functions.columns import explode_rows, aggregate_by, text_literal
from quakelight.functions.numbers import double

# Each distribution is approximated by this many evenly spaced quantiles from a mergeable sketch. The CDF error is at
# most half the quantile spacing plus the sketch error, and the distance error is at most twice that: 0.005.
NUM_QUANTILES = 400
SKETCH_ACCURACY = 800

# Differences within this tolerance are treated as rounding error.
EQUALITY_TOLERANCE = 1e-6


def compute_feature_drift(
    samples: DataFrame, feature_names: Sequence[str], keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Compare the rows with ``split`` 'train' against the remaining, recent rows, per series and ``feature``.

    Returns the count and mean of each split, and ``distance``, the Kolmogorov-Smirnov statistic (0 for identical
    distributions, 1 for non-overlapping ones). Series missing either split are dropped. Sketches are built map-side,
    so a high-volume site does not cause skew.
    """
    quantile_levels = f"array({', '.join(double((i + 0.5) / NUM_QUANTILES) for i in range(NUM_QUANTILES))})"
    agg_exprs, feature_rows = {}, []
    for name in feature_names:
        agg_exprs[f"_mean_{name}"] = f"avg({name})"
        agg_exprs[f"_quantiles_{name}"] = (
            f"percentile_approx({name}, {quantile_levels}, {SKETCH_ACCURACY})"
        )
        feature_rows.append(
            {
                "feature": text_literal(name),
                "mean": f"_mean_{name}",
                "quantiles": f"_quantiles_{name}",
            }
        )
    split_stats_df = explode_rows(
        aggregate_by(samples, [*keys, "split"], n="count(*)", **agg_exprs),
        [*keys, "split", "n"],
        feature_rows,
    )
    pivoted_df = aggregate_by(
        split_stats_df,
        [*keys, "feature"],
        train="first(IF(split = 'train', struct(n, mean, quantiles), NULL), true)",
        recent="first(IF(split = 'train', NULL, struct(n, mean, quantiles)), true)",
    )
    return pivoted_df.where("train IS NOT NULL AND recent IS NOT NULL").selectExpr(
        *keys,
        "feature",
        *(
            "train.n AS n_train",
            "recent.n AS n_recent",
            "train.mean AS train_mean",
            "recent.mean AS recent_mean",
        ),
        f"greatest({_max_cdf_gap_expr('train', 'recent')}, {_max_cdf_gap_expr('recent', 'train')}) / {double(NUM_QUANTILES)} AS distance",
    )


def _max_cdf_gap_expr(left_col: str, right_col: str) -> str:
    """Build SQL for the maximum amount by which the CDF of ``left_col`` exceeds that of ``right_col``, in quantiles."""
    increments = f"transform({left_col}.quantiles, value -> struct(value + {double(EQUALITY_TOLERANCE)} AS at, 1 AS step))"
    decrements = (
        f"transform({right_col}.quantiles, value -> struct(value AS at, -1 AS step))"
    )
    # Compute the maximum prefix sum by folding in descending order: add each step to the accumulator, floored at 0.
    return f"aggregate(sort_array(concat({increments}, {decrements}), false).step, 0, (lead, step) -> greatest(lead + step, 0))"
