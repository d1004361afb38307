"""Test daily and per-reading features, labels and windows against hand-computed values."""

from datetime import timedelta

import numpy as np
import pytest
from pytest import approx

from quakelight.operators.features import (
    ONE_DAY_FEATURES,
    READING_FEATURES,
    THREE_DAY_FEATURES,
    reading_feature_names,
    build_reading_features,
    build_daily_serving_features,
    zero_fill,
)
from quakelight.operators.labels import label_days, significant_events
from quakelight.operators.readings import fill_gaps
from quakelight.operators.rolling import RollingSpec, add_reading_rolling_stats
from quakelight.operators.windows import build_complete_windows, get_window_at
from quakelight.sources.tables import small_table
from tests.support.rows import NAN, at, collect_columns, make_events, make_readings


@pytest.fixture(scope="module")
def four_days(spark):
    """Return daily serving features for January 1, 2, 5 and 6, 2022."""
    timestamps = [
        f"2022-01-{day}"
        for day in (
            "01 08:00",
            "01 20:00",
            "02 08:00",
            "05 08:00",
            "05 20:00",
            "06 08:00",
        )
    ]
    return build_daily_serving_features(
        make_readings(spark, timestamps, inj_whp=[10, 14, 16, 18, 22, 8])
    )


def test_feature_sets_have_expected_sizes():
    feature_sets = (THREE_DAY_FEATURES.names, ONE_DAY_FEATURES.names, READING_FEATURES)
    assert [len(set(names)) for names in feature_sets] == [28, 29, 32]


def test_daily_rolling_windows_and_deltas_are_row_based(four_days):
    daily_features = collect_columns(four_days, "date")
    assert daily_features["inj_whp_mean"] == [12, 16, 20, 8]
    assert daily_features["inj_whp_std"] == approx([8**0.5, 0, 8**0.5, 0])
    assert daily_features["inj_whp_change"] == [0, 4, 4, -12]
    assert daily_features["inj_whp_max_7d_max"] == [14, 16, 22, 22]
    assert daily_features["inj_whp_max_7d_mean"] == approx([14, 15, 52 / 3, 15])


@pytest.mark.parametrize(
    ("magnitude", "labels"), [(0.5, [0, 1, 0, 0]), (0.17, [0, 1, 1, 1])]
)
def test_daily_labels_are_date_based(spark, four_days, magnitude, labels):
    events_df = make_events(
        spark,
        ("2022-01-04 23:59", 0.8),
        ("2022-01-06 00:00", 0.5),
        ("2022-01-01 12:00", NAN),
    )
    assert (
        collect_columns(
            label_days(four_days, significant_events(events_df, magnitude)), "date"
        )["has_event"]
        == labels
    )


def test_window_features_are_ordered_oldest_first(four_days):
    assert collect_columns(build_complete_windows(four_days, ["inj_whp_mean"]), "date")[
        "features"
    ] == [[12, 16, 20], [16, 20, 8]]


def test_window_request_matches_exact_date_or_returns_error_code(table, four_days):
    targets = [
        (1, at("2022-01-02")),
        (1, at("2022-01-03")),
        (1, at("2022-01-05 23:00")),
        (1, None),
        (2, None),
    ]
    rows = [(request_id, *target) for request_id, target in enumerate(targets)]
    requests_df = table(
        rows, "request_id bigint, site_id bigint, target_at timestamp_ntz"
    )
    responses = collect_columns(
        get_window_at(four_days, ["inj_whp_mean"], requests_df), "request_id"
    )
    assert responses["error"] == [
        "not_enough_days",
        "date_not_found",
        None,
        None,
        "no_data",
    ]
    assert responses["features"] == [None, None, [12, 16, 20], [16, 20, 8], None]


def test_reading_rolling_windows_span_12_to_576_rows(chunked_spark):
    timestamps = [at("2022-01-01") + timedelta(hours=hour) for hour in range(600)]
    readings_df = make_readings(chunked_spark, timestamps, inj_whp=list(range(1, 601)))
    last_row = (
        build_reading_features(fill_gaps(readings_df)).where("reading_id = 599").first()
    )
    windows = ("1h", "6h", "24h", "48h")
    assert [last_row[f"inj_whp_mean_{window}"] for window in windows] == approx(
        [594.5, 564.5, 456.5, 312.5]
    )
    assert [last_row[f"inj_whp_std_{window}"] for window in windows] == approx(
        [3.605551, 20.92845, 83.282651, 166.421153]
    )
    assert len(reading_feature_names(readings_df)) == 30


def test_rolling_std_is_unaffected_by_spike_outside_window(chunked_spark):
    values = np.random.default_rng(1).normal(1000, 0.001, 200)
    values[50], values[100:130] = 1e12, 7.1
    df = small_table(
        chunked_spark, list(enumerate(values)), "position bigint, value double"
    )
    rolling_std = collect_columns(
        add_reading_rolling_stats(
            df, {"std": RollingSpec("std", "value", 12)}, keys=()
        ),
        "position",
    )["std"]
    assert rolling_std[0] is None
    assert rolling_std[1:] == approx(
        [values[max(end - 11, 0) : end + 1].std(ddof=1) for end in range(1, 200)],
        rel=1e-7,
    )
    assert rolling_std[111:130] == [0] * 19


def test_zero_fill_replaces_infinities_only_when_enabled(table):
    df = table(
        list(enumerate([None, NAN, np.inf, -np.inf, 3])), "number int, value double"
    )
    assert collect_columns(zero_fill(df, ["value"]), "number")["value"] == [
        0,
        0,
        np.inf,
        -np.inf,
        3,
    ]
    assert collect_columns(zero_fill(df, ["value"], infinities=True), "number")[
        "value"
    ] == [0, 0, 0, 0, 3]
