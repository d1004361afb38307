"""Mergeable per-sensor statistics: count, mean, maximum and sum of squared deviations (M2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quakelight.functions.columns import with_columns, aggregate_by


def build_moment_aggregates(sensors: Sequence[str]) -> dict[str, str]:
    """Build SQL aggregates for ``n_readings`` and ``<sensor>_n``, ``_mean``, ``_max`` and ``_m2``. Nulls are skipped."""
    aggregates = {"n_readings": "count(*)"}
    for sensor in sensors:
        aggregates[f"{sensor}_n"] = f"count({sensor})"
        aggregates[f"{sensor}_mean"] = f"avg({sensor})"
        aggregates[f"{sensor}_max"] = f"max({sensor})"
        aggregates[f"{sensor}_m2"] = f"var_pop({sensor}) * count({sensor})"
    return aggregates


def merge_moments(
    parts: DataFrame, keys: Sequence[str], sensors: Sequence[str]
) -> DataFrame:
    """Merge partial moments by key, assuming few rows per key. Deviations use the pooled mean for numerical stability."""
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    pooled_means = {}
    aggregates = {"n_readings": "sum(n_readings)"}
    for sensor in sensors:
        count_col = f"{sensor}_n"
        mean_col = f"{sensor}_mean"
        pooled_means[f"_{mean_col}"] = (
            f"try_divide(sum({count_col} * {mean_col}) {window}, sum({count_col}) {window})"
        )
        aggregates[count_col] = f"sum({count_col})"
        aggregates[mean_col] = f"max(_{mean_col})"
        aggregates[f"{sensor}_max"] = f"max({sensor}_max)"
        aggregates[f"{sensor}_m2"] = (
            f"sum({sensor}_m2 + {count_col} * pow({mean_col} - _{mean_col}, 2))"
        )
    return aggregate_by(with_columns(parts, **pooled_means), keys, **aggregates)


def with_stddev(moments: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Add each sensor's sample standard deviation as ``<sensor>_std``, which is null for fewer than two values."""
    return with_columns(
        moments,
        **{
            f"{sensor}_std": f"IF({sensor}_n > 1, sqrt({sensor}_m2 / ({sensor}_n - 1)), NULL)"
            for sensor in sensors
        },
    )
