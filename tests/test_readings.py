"""Test gap filling, shutdown exclusion and monthly activity against hand-computed values."""

from datetime import date, timedelta

from quakelight.operators.readings import (
    clean_readings,
    add_counter_rates,
    fill_gaps,
    get_latest_reading,
    get_recent_history,
)
from quakelight.operators.shutdowns import exclude_shutdowns, monthly_activity
from tests.support.rows import NAN, at, collect_columns, make_readings

PERIODS_SCHEMA = "site_id bigint, start_date date, end_date date"


def days(count: int) -> list:
    return [at("2023-01-01") + timedelta(days=offset) for offset in range(count)]


def test_fill_gaps_forward_fills_then_backfills_and_is_idempotent(spark):
    readings_df = make_readings(
        spark, days(6), inj_whp=[None, 2, NAN, None, 5, None], prod_whp=[None, NAN] * 3
    )
    filled = collect_columns(fill_gaps(readings_df), "position")
    assert filled["inj_whp"] == [2, 2, 2, 2, 5, 5]
    assert filled["prod_whp"] == [None] * 6
    assert collect_columns(fill_gaps(fill_gaps(readings_df)), "position") == filled


def test_shutdown_ends_at_start_of_end_date_inclusive(spark, table):
    readings_df = make_readings(
        spark,
        [
            "2023-09-30 23:55",
            "2023-10-01 00:00",
            "2023-11-30 00:00",
            "2023-11-30 00:05",
        ],
    )
    shutdowns_df = table([(1, date(2023, 10, 1), date(2023, 11, 30))], PERIODS_SCHEMA)
    assert collect_columns(
        exclude_shutdowns(readings_df, shutdowns_df, "recorded_at"), "reading_id"
    )["reading_id"] == [0, 3]


def test_forward_fill_uses_values_recorded_during_shutdown(spark, table):
    readings_df = make_readings(spark, days(3), inj_whp=[1, 7, None])
    shutdowns_df = table([(1, date(2023, 1, 2), date(2023, 1, 2))], PERIODS_SCHEMA)
    assert collect_columns(clean_readings(readings_df, shutdowns_df), "reading_id")[
        "inj_whp"
    ] == [1, 7]


def test_counter_reset_gives_negative_rate_and_missing_counter_is_skipped(spark):
    rates = collect_columns(
        add_counter_rates(make_readings(spark, days(3), cum_volume=[100, 104, 3])),
        "reading_id",
    )
    assert rates["volume_rate"] == [None, 4, -101]
    assert "energy_rate" not in rates


def test_latest_reading_needs_only_recent_days_and_gap_fill_sources(spark):
    readings_df = make_readings(
        spark,
        days(30),
        inj_whp=[3, 4, *[None] * 27, 9],
        inj_flow=[*range(10), *[NAN] * 20],
    )
    history_df = get_recent_history(readings_df, ["inj_whp", "inj_flow"], n_readings=2)
    assert collect_columns(history_df, "reading_id")["reading_id"] == [1, 9, 28, 29]
    latest = get_latest_reading(readings_df).first()
    assert (
        latest.inj_whp,
        latest.inj_whp_change,
        latest.inj_flow,
        latest.inj_flow_change,
    ) == (9, 5, 9, 0)


def test_low_flow_flag_uses_mean_rounded_half_to_even(spark):
    months = ["2023-01-01", "2023-02-01", "2023-03-01", "2023-04-01"]
    monthly = collect_columns(
        monthly_activity(
            make_readings(spark, months, inj_flow=[0.99, 0.996, NAN, 0.125])
        ),
        "month",
    )
    assert monthly["inj_flow_mean"] == [0.99, 1.0, None, 0.12]
    assert monthly["low_flow"] == [True, False, False, True]


def test_month_is_inactive_when_activity_is_strictly_below_10_percent(spark):
    timestamps = ["2023-01-01"] * 10 + ["2023-02-01"] * 11
    readings_df = make_readings(
        spark, timestamps, inj_flow=[5, *[0] * 19, 5], prod_flow=[NAN] * 21
    )
    assert collect_columns(monthly_activity(readings_df), "month")["inactive"] == [
        False,
        True,
    ]
