"""Tables without rows give results without rows, or a clear refusal to train."""

from functools import partial

import pytest

from quakelight.errors import MissingClassError
from quakelight.jobs import evaluation, ingest, replays, reports, training, upserts
from quakelight.plans import anomalies, forecasts, rules, seismicity, telemetry
from quakelight.sources.schemas import SCHEMAS
from quakelight.sources.tables import read_table
from tests.support.rows import run_concurrently

# The queries and jobs that look at their data while they are planned, and so could trip over finding none.
EAGER_QUERIES = (
    anomalies.anomaly_scores,
    forecasts.forecast_traffic_lights,
    rules.point_in_time_thresholds,
    seismicity.event_swarms,
    telemetry.latest_reading,
    evaluation.walk_forward_backtest,
    ingest.ingest_catalogue_files,
    replays.incremental_daily_features,
    replays.stream_upload_ingest,
    reports.standardize_features,
    training.train_site_models,
    upserts.upsert_telemetry,
)


@pytest.fixture(scope="module")
def empty_fleet(spark, odd_fleet, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty_fleet")
    for name in SCHEMAS:
        read_table(spark, odd_fleet, name).limit(0).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def test_nothing_in_gives_nothing_out(spark, empty_fleet):
    def rows_of(query) -> list:
        return query(spark, empty_fleet).collect()

    results = run_concurrently(
        {query.__name__: partial(rows_of, query) for query in EAGER_QUERIES}
    )
    assert {name: rows.result() for name, rows in results.items()} == dict.fromkeys(
        results, []
    )


def test_training_on_nothing_says_why_it_cannot(spark, empty_fleet, tmp_path):
    with pytest.raises(MissingClassError, match="0 positive and 0 negative"):
        training.train_window_model(spark, empty_fleet, str(tmp_path))
