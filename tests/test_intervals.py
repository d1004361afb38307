"""Test the 48-hour pre-event window boundaries, and lookback aggregates against a brute-force reference."""

import random
from datetime import timedelta
from itertools import pairwise

import pytest

from quakelight.operators.intervals import asof_join, aggregate_lookback
from quakelight.operators.labels import label_readings
from quakelight.operators.precursors import (
    compute_pre_event_profile,
    join_pre_event_readings,
)
from quakelight.operators.series import READING_SERIES
from quakelight.sources.tables import small_table
from tests.support.rows import at, collect_columns, make_events, make_readings

PROBES_SCHEMA = "probe int, site_id bigint, asked_at timestamp_ntz"


@pytest.fixture(scope="module")
def readings(spark):
    timestamps = [
        "2021-12-31 23:55",
        "2022-01-01 00:00",
        "2022-01-02 12:00",
        "2022-01-03 00:00",
        "2022-01-03 00:05",
    ]
    return make_readings(spark, timestamps, inj_whp=[99, 10, 13, 50, 7])


@pytest.fixture(scope="module")
def twin_events(spark):
    return make_events(spark, ("2022-01-03 00:00", 1.0), ("2022-01-03 00:00", 2.0))


def test_pre_event_window_excludes_event_timestamp(readings, twin_events):
    assert collect_columns(
        join_pre_event_readings(readings, twin_events), "event_id", "reading_id"
    )["reading_id"] == [1, 2, 1, 2]


def test_label_window_includes_event_timestamp(readings, twin_events):
    labels = collect_columns(label_readings(readings, twin_events), "reading_id")
    assert labels["near_event"] == [False, True, True, True, False]


def test_deltas_use_only_readings_within_pre_event_window(readings, twin_events):
    profiles = compute_pre_event_profile(readings, twin_events).collect()
    assert [
        (row.inj_whp_max, row.inj_whp_mean, row.inj_whp_change) for row in profiles
    ] == [(13, 11.5, 3)] * 2


def test_asof_join_matches_latest_row_within_inclusive_tolerance(table, readings):
    timestamps = [
        "2021-12-31 23:54",
        "2022-01-01 00:00",
        "2022-01-02 00:00",
        "2022-01-02 00:00:00.000001",
    ]
    probes_df = table(
        [(probe_id, 1, at(ts)) for probe_id, ts in enumerate(timestamps)], PROBES_SCHEMA
    )
    matched_df = asof_join(
        readings, probes_df, READING_SERIES, "asked_at", timedelta(hours=24)
    )
    assert collect_columns(matched_df, "probe")["inj_whp"] == [None, 10, 10, None]


@pytest.mark.parametrize("include_end", [False, True])
def test_lookback_aggregates_match_brute_force(chunked_spark, include_end):
    rng = random.Random(3)
    lookback = timedelta(hours=5)
    time_grid = [
        at("1969-12-31 15:00") + timedelta(hours=hour, microseconds=offset)
        for hour in range(20)
        for offset in (0, 1)
    ]
    timestamps = rng.choices(time_grid, k=700)
    values = rng.choices([None, *range(-500, 500, 7)], k=700)
    probes_df = small_table(
        chunked_spark,
        [(probe_id, 1, ts) for probe_id, ts in enumerate(time_grid)],
        PROBES_SCHEMA,
    )
    aggregates = {
        f"{name}_of": (name, "inj_whp") for name in ("sum", "min", "max", "max_step")
    }
    readings_df = make_readings(chunked_spark, timestamps, inj_whp=values)

    actual_rows = aggregate_lookback(
        readings_df,
        probes_df,
        READING_SERIES,
        "asked_at",
        aggregates,
        lookback,
        include_end,
    ).collect()

    assert len(actual_rows) == len(time_grid)
    sorted_readings = sorted(zip(timestamps, values), key=lambda reading: reading[0])
    for row in actual_rows:
        end = row.asked_at
        window_values = [
            value
            for ts, value in sorted_readings
            if end - lookback <= ts < end or (include_end and ts == end)
        ]
        non_null = [value for value in window_values if value is not None]
        deltas = [abs(current - previous) for previous, current in pairwise(non_null)]
        expected = (
            sum(non_null),
            min(non_null, default=None),
            max(non_null, default=None),
            max(deltas, default=None),
        )
        assert tuple(row[name] for name in aggregates) == expected
