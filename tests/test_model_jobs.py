"""Test training, evaluation and warning jobs end to end, using small forests and the synthetic fleet."""

from dataclasses import replace
from datetime import date
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pytest import approx

from quakelight.jobs import evaluation, releases
from quakelight.jobs.ingest_sql import INGEST_TELEMETRY_FILES
from quakelight.jobs.upserts_sql import UPSERT_CATALOGUE, UPSERT_TELEMETRY
from quakelight.models.bundle import load_model
from quakelight.models.recipes import DAILY_RECIPE, READING_RECIPE, WINDOW_RECIPE
from quakelight.plans import features_sql
from quakelight.sources.store import Store
from tests.support.compare import connect_duckdb
from tests.support.rows import compute_roc_auc, to_pandas

SMALL_READING_RECIPE = replace(READING_RECIPE, trees=12, depth=5)
SMALL_DAILY_RECIPE = replace(DAILY_RECIPE, trees=12, depth=5)
SMALL_WINDOW_RECIPE = replace(WINDOW_RECIPE, trees=12, depth=5)
DAY_KEY = ["site_id", "date"]
CONFUSION_COLUMNS = ["tp", "fp", "fn", "tn"]
FOLDERS = ("reading", "daily", "window", "sites", "release", "alerts", "log")
SEVERITY = {"GREEN": 0, "YELLOW": 1, "RED": 2}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    return {name: str(tmp_path_factory.mktemp(name)) for name in FOLDERS}


@pytest.fixture
def engine(odd_fleet):
    with connect_duckdb(odd_fleet) as connection:
        yield connection


@pytest.fixture
def stated(engine):
    return lambda sql: engine.sql(sql).to_arrow_table().to_pandas()


@pytest.fixture
def scored_by_saved(spark, engine, folders):
    """Return a function that scores a SQL query's ``features`` with a saved model, adding an ``expected`` column."""

    def score(model_type: str, sql: str) -> pd.DataFrame:
        df = spark.createDataFrame(engine.sql(sql).to_arrow_table())
        return to_pandas(
            load_model(spark, folders[model_type]).forest.score(df, "expected")
        ).fillna({"expected": 0})

    return score


def join_and_assert_equal(
    actual_pdf: pd.DataFrame, expected_pdf: pd.DataFrame, join_key
) -> pd.DataFrame:
    """Join two DataFrames one-to-one, assert that their keys and shared columns match, and return the result."""
    joined_pdf = actual_pdf.merge(
        expected_pdf,
        on=join_key,
        how="outer",
        suffixes=("", "_stated"),
        validate="1:1",
        indicator=True,
    )
    assert (joined_pdf["_merge"] == "both").all()
    for name in (name for name in actual_pdf.columns if f"{name}_stated" in joined_pdf):
        assert joined_pdf[name].tolist() == joined_pdf[f"{name}_stated"].tolist(), name
    return joined_pdf


def assert_warnings(joined_pdf: pd.DataFrame) -> None:
    assert joined_pdf.event_probability.tolist() == approx(
        joined_pdf.expected.tolist(), abs=1e-12
    )
    assert (
        joined_pdf.warning_flag.tolist()
        == np.digitize(joined_pdf.expected, [0.3, 0.6]).tolist()
    )


def assert_traffic_lights(
    traffic_lights_pdf: pd.DataFrame, score_history: np.ndarray
) -> None:
    for row in traffic_lights_pdf.itertuples():
        pct_higher = 100 * (score_history > row.probability).sum() / len(score_history)
        assert row.ml_percentile == approx(pct_higher)
        assert SEVERITY[row.ml_level] == (
            int(pct_higher < 2) + int(pct_higher < 10)
        ) * (row.probability > score_history.min())
        assert row.final_level == max(row.rule_level, row.ml_level, key=SEVERITY.get)


def compute_confusion_counts(predictions: pd.Series, labels: pd.Series) -> list[int]:
    is_positive = labels.astype(bool)
    return [
        (predicted & actual).sum()
        for predicted in (predictions, ~predictions)
        for actual in (is_positive, ~is_positive)
    ]


READING_SAMPLES_SQL = f"""
SELECT reading_id, list_value(*COLUMNS(* EXCLUDE (reading_id, site_id, recorded_at))) AS features
FROM ({features_sql.READING_RECIPE_FEATURES})
"""


def replace_telemetry_view(engine, readings_sql: str) -> None:
    engine.execute(
        f"CREATE TABLE other AS SELECT *, NULL AS received_at, 0::DOUBLE AS ambient_temp FROM ({readings_sql})"
    )
    engine.execute("CREATE OR REPLACE VIEW telemetry AS FROM other")


def test_rejected_candidate_does_not_replace_current_release(
    spark, odd_fleet, tmp_path
):
    def retrain_with_scores(*f1_scores: float) -> str:
        metric_rows = [Row(*"abcdefgh", "f1")(*[0] * 8, score) for score in f1_scores]
        with patch("quakelight.jobs.releases.in_parallel", return_value=metric_rows):
            releases.retrain_and_promote(
                spark, odd_fleet, str(tmp_path), SMALL_WINDOW_RECIPE
            )
        return load_model(spark, str(tmp_path), "window").trained_at

    assert retrain_with_scores(0.5, 0.5) == retrain_with_scores(0.5, 0.4)
    decisions_df = (
        Store(spark, str(tmp_path))
        .read(releases.DECISIONS)
        .where("model = 'candidate'")
        .orderBy("decided_at")
    )
    assert [row.promoted for row in decisions_df.collect()] == [True, False]


def test_missing_model_is_trained_once_then_loaded(spark, odd_fleet, tmp_path):
    first, second = (
        evaluation.top_features(spark, odd_fleet, str(tmp_path)).collect()
        for _ in range(2)
    )
    assert first == second
    assert Store(spark, str(tmp_path)).version == 1
    assert load_model(spark, str(tmp_path)).forest.n_trees == 300
