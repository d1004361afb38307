"""Feature standardisation using the mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelight.functions.columns import with_columns
from quakelight.functions.numbers import double, double_array

# A standard deviation below this fraction of the mean is only rounding error, so the feature is treated as constant.
ZERO_VARIANCE_TOLERANCE = 1e-12


class ScalingParams(NamedTuple):
    """The fitted mean (``center``) and standard deviation (``spread``) of each feature. Constant features get spread 1.

    Scaled features are passed to the forests in single precision, so that no split can separate two values that differ
    only because of floating-point summation order.
    """

    center: Sequence[float]
    spread: Sequence[float]

    @classmethod
    def from_moments(cls, mean: np.ndarray, stddev: np.ndarray) -> ScalingParams:
        is_constant = stddev <= ZERO_VARIANCE_TOLERANCE * np.maximum(np.abs(mean), 1)
        return cls(mean.tolist(), np.where(is_constant, 1.0, stddev).tolist())


def fit_scaling(samples: DataFrame) -> ScalingParams:
    """Fit scaling parameters on the ``features`` column. Requires at least one row.

    MLlib's StandardScaler is avoided because it uses the sample standard deviation.
    """
    summary = Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector("features")
    )
    count, mean, variance = samples.select(summary).collect()[0][0]
    return ScalingParams.from_moments(
        mean.toArray(), np.sqrt(variance.toArray() * (count - 1) / count)
    )


def scaled_vector(scaling: ScalingParams) -> Column:
    """Return the scaled ``features`` as an MLlib vector. MLlib rejects nulls, so a null array is mean-imputed."""
    center = double_array(scaling.center)
    spread = double_array(scaling.spread)
    scale_expr = f"(value, at) -> float((value - {center}[at]) / {spread}[at])"
    return array_to_vector(
        F.expr(f"transform(coalesce(features, {center}), {scale_expr})")
    )


def standardize(
    df: DataFrame, feature_names: Sequence[str], scaling: ScalingParams
) -> DataFrame:
    """Standardise individual feature columns. ``feature_names`` must be in the order used to fit ``scaling``."""
    feature_params = zip(feature_names, scaling.center, scaling.spread, strict=True)
    return with_columns(
        df,
        **{
            name: f"({name} - {double(center)}) / {double(spread)}"
            for name, center, spread in feature_params
        },
    )
