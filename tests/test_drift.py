"""Check feature drift against the exact two-sample Kolmogorov-Smirnov distance."""

import numpy as np
from pytest import approx

from quakelight.operators import drift
from quakelight.plans.features_sql import READING_RECIPE_FEATURES


def exact_ks_distance(first: np.ndarray, second: np.ndarray) -> float:
    def ecdf(values: np.ndarray, points: np.ndarray) -> np.ndarray:
        return np.searchsorted(np.sort(values), points, "right") / len(values)

    return max(
        0,
        *(
            (ecdf(a, a) - ecdf(b, a + 1e-6)).max()
            for a, b in ((first, second), (second, first))
        ),
    )


def test_drift_ignores_rounding_noise_and_measures_shift_across_partitions(spark):
    samples_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "1 AS site_id",
        "IF(id % 5 > 0, 'train', 'test') AS split",
        "7 + IF(split = 'test', 1e-9, 0) AS steady",
        "double(split = 'test') AS jumped",
        "rand(1) + IF(split = 'test', 0.25, 0) AS shifted",
    )
    distances = {
        row.feature: row.distance
        for row in drift.compute_feature_drift(
            samples_df, samples_df.columns[2:]
        ).collect()
    }
    assert distances == {"steady": 0, "jumped": 1, "shifted": approx(0.25, abs=0.01)}
