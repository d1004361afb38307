"""Tests that running aggregates are independent of chunk boundaries and that chunking evens out skew."""

from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quakelight.operators.series import (
    FRAME_PRECEDING,
    CHUNK_ROWS_SETTING,
    MAX_CHUNKS,
    READING_SERIES,
    FRAME_THROUGH_CURRENT,
    FRAME_UNBOUNDED,
    RunningAggregate,
    SeriesSpec,
    get_chunk_size,
    add_running_aggregates,
)
from quakelight.sources.tables import read_table, small_table
from tests.support.plans import get_physical_plan
from tests.support.rows import collect_columns

WINDOW_FRAMES = {
    "before": FRAME_PRECEDING,
    "through": FRAME_THROUGH_CURRENT,
    "whole": FRAME_UNBOUNDED,
}
REFERENCE_AGGREGATES = {
    "sum": sum,
    "min": lambda values: min(values, default=None),
    "max": lambda values: max(values, default=None),
    "first": lambda values: values[0] if values else None,
    "last": lambda values: values[-1] if values else None,
}


def compute_expected_aggregates(values: list[int | None], index: int) -> dict:
    frames = {"before": values[:index], "through": values[: index + 1], "whole": values}
    aggregates = {
        f"{name}_{frame}": agg_func(
            [value for value in frame_values if value is not None]
        )
        for name, agg_func in REFERENCE_AGGREGATES.items()
        for frame, frame_values in frames.items()
    }
    return {**aggregates, "previous": values[index - 1] if index else None}


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    points=st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "it's \\"]),
            st.integers(-3, 3),
            st.none() | st.integers(-9, 9),
        ),
        min_size=25,
        max_size=60,
    ),
    rows_per_chunk=st.sampled_from([1, 3, 100]),
)
def test_running_aggregates_match_reference_for_any_chunk_size(
    spark, points, rows_per_chunk
):
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, rows_per_chunk)
    rows = [
        (key, time, number, value) for number, (key, time, value) in enumerate(points)
    ]
    df = small_table(session, rows, "key string, time int, number int, value int")
    aggregates = {
        f"{name}_{frame}": RunningAggregate(name, "value", WINDOW_FRAMES[frame])
        for name in REFERENCE_AGGREGATES
        for frame in WINDOW_FRAMES
    }

    result_df = add_running_aggregates(
        df,
        SeriesSpec(("key",), ("time", "number")),
        **aggregates,
        previous=RunningAggregate("lag", "value"),
    )

    actual = {row.number: row.asDict() for row in result_df.collect()}
    assert len(actual) == len(rows)
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        series = list(group)
        for index, row in enumerate(series):
            assert actual[row[2]] == dict(
                zip(df.columns, row)
            ) | compute_expected_aggregates([row[3] for row in series], index)


def test_skewed_key_with_identical_timestamps_is_split_across_chunks(spark):
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, 1000)
    skewed_df = session.range(30_000).selectExpr(
        "id AS reading_id",
        "IF(id < 10000, 0, id) AS site_id",
        "TIMESTAMP_NTZ '2023-01-01 00:00:00' AS recorded_at",
    )
    series = READING_SERIES.split(skewed_df)
    chunk_sizes = collect_columns(
        series.with_chunk(skewed_df).groupBy("site_id", series.chunk).count()
    )["count"]
    assert sum(chunk_sizes) == 30_000
    assert max(chunk_sizes) < 2000


def test_chunks_are_distributed_across_tasks_when_input_is_partitioned_by_key(spark):
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, 40)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    single_site_df = (
        session.range(2000)
        .selectExpr("id", "id DIV 5000 AS site")
        .repartition(8, "site")
    )
    numbered_df = add_running_aggregates(
        single_site_df,
        SeriesSpec(("site",), ("id",)),
        total=RunningAggregate("sum", "1"),
    )
    assert (
        len(
            set(
                collect_columns(
                    numbered_df.selectExpr("total", "spark_partition_id() AS task")
                )["task"]
            )
        )
        > 4
    )


def test_table_without_partition_keys_is_a_single_series(chunked_spark):
    totals_df = add_running_aggregates(
        chunked_spark.range(500),
        SeriesSpec((), ("id",)),
        total=RunningAggregate("sum", "id"),
    )
    assert collect_columns(totals_df, "id")["total"] == [
        n * (n + 1) // 2 for n in range(500)
    ]


def test_small_inputs_are_not_chunked(spark, odd_fleet):
    assert READING_SERIES.split(read_table(spark, odd_fleet, "telemetry")).cuts == ()


def test_chunk_count_is_bounded(spark):
    assert 10**13 / get_chunk_size(spark, 10**13) <= MAX_CHUNKS


@pytest.mark.parametrize("rows_per_chunk", [100, 5000])
def test_large_table_scales_task_count_and_reuses_one_shuffle(
    spark, monkeypatch, rows_per_chunk
):
    monkeypatch.setattr("quakelight.operators.series.TASK_ROWS", 100)
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, rows_per_chunk)
    df = session.range(2000).selectExpr("id", "IF(id < 1000, 0, id DIV 10) AS site")
    unsplit_series = SeriesSpec(("site",), ("id",))
    series = unsplit_series.split(df)

    chained_df = add_running_aggregates(
        add_running_aggregates(df, series, number=RunningAggregate("sum", "1")),
        series,
        length=RunningAggregate("max", "number", FRAME_UNBOUNDED),
    )

    actual = collect_columns(
        chained_df.selectExpr("*", "spark_partition_id() AS task"), "id"
    )
    assert actual["number"] == [*range(1, 1001), *[*range(1, 11)] * 100]
    assert actual["length"] == [1000] * 1000 + [10] * 1000
    assert len(set(actual["task"])) > 16
    assert series.cuts or get_physical_plan(chained_df).count(") Exchange") == 1
    assert add_running_aggregates(
        df, unsplit_series, number=RunningAggregate("sum", "1")
    ).columns == ["id", "site", "number"]
