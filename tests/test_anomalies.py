"""Test unsupervised anomaly detection on readings. The sites and their faults are synthetic."""

from datetime import timedelta

import numpy as np

from quakelight.plans.anomalies import anomaly_scores
from quakelight.plans.samples import label_readings
from tests.support.odd_fleet import write_tables
from tests.support.rows import NAN, at, to_pandas

SPIKE, BLOCKAGE = 400, 1700


def test_spike_and_multivariate_outlier_score_highest_within_their_sites(
    spark, tmp_path
):
    rng, readings = np.random.default_rng(0), []
    for reading_id in range(2001):
        site_id = reading_id // 1000
        load = np.sin(reading_id / 15)
        pressure = (
            5
            + 40 * site_id
            + load
            + 8 * (reading_id == SPIKE)
            + 0.9 * (reading_id == BLOCKAGE)
        )
        readings.append(
            {
                "reading_id": reading_id,
                "site_id": site_id,
                "recorded_at": at("2023-01-01") + timedelta(hours=reading_id),
                "inj_whp": pressure + rng.normal(0, 0.03),
                "inj_flow": 30 + 3 * load + rng.normal(0, 0.1),
                "prod_whp": 1.0,
                "prod_flow": NAN,
            }
        )

    scores = to_pandas(
        anomaly_scores(
            spark, write_tables(tmp_path, telemetry=readings, shutdown_periods=[])
        )
    )

    scores = scores.set_index("reading_id", verify_integrity=True)
    assert len(scores) == len(readings) and np.isfinite(scores.anomaly_score).all()
    assert scores.groupby("site_id").anomaly_score.idxmax().tolist() == [
        SPIKE,
        BLOCKAGE,
        2000,
    ]
    assert scores.anomaly_level[[SPIKE, BLOCKAGE, 2000]].tolist() == [
        "RED",
        "RED",
        "GREEN",
    ]
    assert scores.main_signal[BLOCKAGE] == "inj_whp_change"
    assert 0.01 < (scores.anomaly_level == "RED").mean() < 0.03


def test_event_rate_increases_with_anomaly_level(spark, sample_fleet):
    data_dir = sample_fleet.replace("sf0.001", "sf0.01")
    readings = to_pandas(anomaly_scores(spark, data_dir)).merge(
        to_pandas(label_readings(spark, data_dir))
    )
    event_rates = readings.groupby("anomaly_level").near_event.mean()
    assert event_rates.RED >= event_rates.YELLOW > 3 * event_rates.GREEN
