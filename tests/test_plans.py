"""Test physical plan properties that matter at scale, using a site with enough readings to be split into chunks."""

import re
from datetime import date, timedelta

import pytest

from quakelight.domain import SENSORS
from quakelight.operators.lookups import look_up
from quakelight.operators.readings import get_history_as_of
from quakelight.operators.shutdowns import exclude_shutdowns
from quakelight.plans import rules, seismicity, telemetry, uploads
from quakelight.plans.fleet import Fleet
from tests.support.plans import get_physical_plan
from tests.support.rows import at, collect_columns, make_readings


def test_chained_window_operations_shuffle_readings_once_by_chunk(
    chunked_spark, odd_fleet
):
    plan = get_physical_plan(telemetry.metric_series_overview(chunked_spark, odd_fleet))
    assert len(re.findall(r"hashpartitioning\(site_id#\d+L, _chunk_", plan)) == 1


def test_scans_prune_unused_columns(chunked_spark, odd_fleet):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*",
            get_physical_plan(rules.check_rules(chunked_spark, odd_fleet)),
        )
    )
    assert "inj_whp" in read_schemas
    assert not re.search("temp|cum_|received_at", read_schemas)


def test_magnitude_filter_is_pushed_down(spark, odd_fleet):
    assert "GreaterThan(magnitude,0.5)" in get_physical_plan(
        seismicity.significant_events(spark, odd_fleet)
    )


def test_lookup_uses_broadcast_when_small_and_skew_join_when_large(spark):
    session = spark.newSession()
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "100k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(0, 400_000, 1, 8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS payload"
    )

    for n_keys, strategy in {
        10: "BroadcastHashJoin",
        700_000: "SortMergeJoin(skew=true)",
    }.items():
        lookup_df = session.range(n_keys).selectExpr(
            "abs(id) AS key", "xxhash64(id) AS value"
        )
        joined_df = look_up(skewed_df, lookup_df.groupBy("key").max("value"), ["key"])
        assert joined_df.toArrow().num_rows == 400_000
        assert strategy in get_physical_plan(joined_df)


def test_small_input_exploded_to_millions_of_rows_is_not_broadcast(spark):
    exploded_df = spark.range(30).selectExpr(
        "explode(sequence(id * 100000, id * 100000 + 99999)) AS id"
    )
    joined_df = look_up(spark.range(-5, 5), exploded_df, ["id"], "left_semi")
    assert joined_df.toArrow().num_rows == 5 and "Broadcast" not in get_physical_plan(
        joined_df
    )


def test_open_ended_shutdowns_explode_only_over_input_date_range(spark):
    start = "DATE '2023-01-01'"
    shutdowns_df = spark.range(5000).selectExpr(
        "id AS site_id",
        f"{start} + int(id % 50) AS start_date",
        "DATE '9999-12-31' AS end_date",
    )
    readings_df = spark.range(5000).selectExpr(
        "id AS site_id", f"explode(sequence({start}, {start} + 39)) AS date"
    )
    filtered_df = exclude_shutdowns(
        readings_df.selectExpr("*", "to_timestamp_ntz(date) + INTERVAL 1 HOUR AS t"),
        shutdowns_df,
        "t",
    )
    assert filtered_df.count() == 100 * sum(min(days, 40) for days in range(50))
    assert str((date.max - date(1970, 1, 1)).days) not in get_physical_plan(filtered_df)


def test_cleaning_chunked_series_scans_readings_at_most_twice(chunked_spark, odd_fleet):
    fleet = Fleet(chunked_spark, odd_fleet)
    assert fleet.series.cuts and "position" in fleet.cleaned.columns
    assert (
        len(re.findall("ReadSchema: .*recorded_at", get_physical_plan(fleet.cleaned)))
        == 2
    )


def test_history_as_of_keeps_only_requested_days_and_gap_fill_sources(spark, table):
    pressures = [5.0 if day in (3, 20, 30, 80) else None for day in range(100)]
    readings_df = make_readings(
        spark,
        [at("2023-01-01") + timedelta(days=day) for day in range(100)],
        inj_whp=pressures,
    )
    requests_df = table([(1, date(2023, 3, 2)), (2, None)], "site_id bigint, date date")
    reading_ids = collect_columns(
        get_history_as_of(readings_df, SENSORS, requests_df, n_days=9), "reading_id"
    )["reading_id"]
    assert reading_ids == [0, 3, 30, 51, *range(52, 61), 99]
