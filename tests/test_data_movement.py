"""Check that jobs over all readings avoid unnecessary shuffles and recomputation, using the synthetic fleet."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from quakelight.jobs.evaluation import recipe_comparison
from quakelight.jobs.training import build_reading_samples, build_window_samples
from quakelight.jobs.upserts import upsert_telemetry
from quakelight.jobs.upserts_sql import UPSERT_TELEMETRY
from quakelight.models.recipes import DAILY_RECIPE
from quakelight.operators.alerts import add_score_percentile
from quakelight.operators.lookups import look_up
from quakelight.plans.fleet import Fleet
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.plans import get_physical_plan
from tests.support.rows import collect_columns


def get_shuffled_columns(df) -> list[set[str]]:
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_large_catalogue_join_does_not_shuffle_reading_features(
    spark, odd_fleet, monkeypatch
):
    monkeypatch.setattr("quakelight.operators.lookups.BROADCAST_VALUES", 0)
    shuffles = get_shuffled_columns(build_reading_samples(Fleet(spark, odd_fleet), 0.5))
    assert shuffles and not any("features" in columns for columns in shuffles)


def test_large_catalogue_join_does_not_shuffle_window_features(spark, odd_fleet):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffles = get_shuffled_columns(
        build_window_samples(Fleet(session, odd_fleet), 0.17)
    )
    assert shuffles and not any("features" in columns for columns in shuffles)


def test_score_percentile_avoids_joining_full_history(spark, table):
    history_df = spark.range(1000).selectExpr("id / 1000 AS probability", "2L AS n")
    with patch("quakelight.operators.alerts.look_up", wraps=look_up) as look_up_spy:
        percentiles_df = add_score_percentile(
            table([(0.5,), (0.9905,)], "probability double"), history_df
        )
    assert look_up_spy.call_args.args[1].count() == 2
    assert collect_columns(percentiles_df, "probability")["ml_percentile"] == [
        49.9,
        0.9,
    ]


def test_initial_load_and_large_upsert_shuffle_once_per_write(
    spark, odd_fleet, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    shuffle_counts = []

    def write_and_count_shuffles(writer, path):
        if "/telemetry/" in path:
            shuffle_counts.append(len(get_shuffled_columns(writer._df)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_shuffles)
    monkeypatch.setattr("quakelight.sources.files.SMALL_BYTES", 0)
    for _ in range(2):
        stored_df = upsert_telemetry(spark, odd_fleet, str(tmp_path))
        with connect_duckdb(odd_fleet) as engine:
            assert_same_rows(
                stored_df.toArrow(), engine.sql(UPSERT_TELEMETRY).to_arrow_table()
            )
    assert shuffle_counts == [1, 1, 1]


def test_recipe_comparison_reuses_materialized_daily_stats(spark, odd_fleet):
    interrupt_patch = patch(
        "quakelight.jobs.evaluation.daily_samples", side_effect=InterruptedError
    )
    with interrupt_patch as mock_daily_samples, pytest.raises(InterruptedError):
        recipe_comparison(spark, odd_fleet, [DAILY_RECIPE])
    assert not any(
        "telemetry.parquet" in path
        for path in mock_daily_samples.call_args.args[0].inputFiles()
    )
