"""Tests that restarts, reruns and incremental loads neither lose nor duplicate rows."""

import shutil
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from unittest.mock import patch

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from quakelight.domain import COORDINATES, MEASURES
from quakelight.jobs import (
    replays,
    replays_sql,
    reports,
    reports_sql,
    upserts,
    upserts_sql,
)
from quakelight.sources.store import PARTITION_DAYS_SETTING, Store
from quakelight.sources.tables import read_table
from quakelight.streaming.features import (
    DAILY_FEATURES,
    read_daily_features,
    update_daily_features,
)
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.odd_fleet import write_tables
from tests.support.rows import at, run_concurrently


class SimulatedCrash(Exception):
    """Raised to simulate a job failure in tests."""


@contextmanager
def stopped_at(fact: str, value=None, committed: bool = False):
    """Simulate a crash just before the commit that records metadata key `fact`, or just after if `committed`."""
    original_commit = Store.commit

    def commit_or_crash(store, **metadata):
        should_crash = fact in metadata and value in (None, metadata[fact])
        if committed or not should_crash:
            original_commit(store, **metadata)
        if should_crash:
            raise SimulatedCrash("stopped for the test")

    with patch.object(Store, "commit", commit_or_crash), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


@pytest.fixture
def expected(odd_fleet):
    return lambda sql: connect_duckdb(odd_fleet).sql(sql).to_arrow_table()


@pytest.fixture
def earlier_fleet(odd_fleet, tmp_path) -> str:
    """Return a copy of the synthetic fleet dataset with only the readings received by the end of 2022."""
    data_dir = shutil.copytree(odd_fleet, tmp_path / "earlier")
    early_readings = pq.read_table(f"{odd_fleet}/telemetry.parquet").filter(
        pc.field("received_at") < at("2023-01-01")
    )
    pq.write_table(early_readings, data_dir / "telemetry.parquet")
    return str(data_dir)


def test_telemetry_upsert_picks_up_new_readings(
    spark, earlier_fleet, odd_fleet, expected, tmp_path
):
    for data_dir in (earlier_fleet, odd_fleet):
        stored_df = upserts.upsert_telemetry(spark, data_dir, str(tmp_path / "store"))
    assert_same_rows(stored_df.toArrow(), expected(upserts_sql.UPSERT_TELEMETRY))


def test_incremental_replay_processes_only_new_rows(
    spark, earlier_fleet, odd_fleet, expected, tmp_path
):
    output_dir = str(tmp_path / "store")
    for data_dir in (earlier_fleet, odd_fleet, odd_fleet):
        runs_df = replays.stream_operating_runs(spark, data_dir, output_dir)
    assert_same_rows(runs_df.toArrow(), expected(replays_sql.OPERATING_RUNS))
    assert Store(spark, output_dir).facts["last_batch"] == 5


def test_backfilled_rows_with_old_arrival_times_are_not_lost(
    spark, odd_fleet, expected, tmp_path
):
    partial_fleet = shutil.copytree(odd_fleet, tmp_path / "partial")
    arrival_cols = {
        "telemetry": "received_at",
        "seismic_events": "received_at",
        "telemetry_files": "uploaded_at",
    }
    for table_name, arrival_col in arrival_cols.items():
        newest_first = pq.read_table(f"{odd_fleet}/{table_name}.parquet").sort_by(
            [(arrival_col, "descending")]
        )
        pq.write_table(newest_first[::2], partial_fleet / f"{table_name}.parquet")
    sql_by_job = {
        replays.stream_daily_stats: replays_sql.RAW_DAILY_STATS,
        replays.stream_day_labels: replays_sql.DAY_LABELS,
        replays.stream_upload_ingest: replays_sql.UPLOADED_READINGS,
        upserts.upsert_telemetry: upserts_sql.UPSERT_TELEMETRY,
        upserts.upsert_catalogue: upserts_sql.UPSERT_CATALOGUE,
    }

    def rerun(job) -> list[pa.Table]:
        output_dir = str(tmp_path / job.__name__)
        return [
            job(spark, str(data_dir), output_dir).toArrow()
            for data_dir in (partial_fleet, odd_fleet, odd_fleet)
        ][1:]

    for job, future in run_concurrently(
        {job: partial(rerun, job) for job in sql_by_job}
    ).items():
        for result in future.result():
            assert_same_rows(result, expected(sql_by_job[job]))


def test_detects_arrivals_at_or_before_watermark_and_same_size_nested_file_rewrite(
    spark, tmp_path
):
    write_tables(tmp_path, telemetry_files=[])
    partition_dir = tmp_path / "telemetry.parquet/year=2023/month=1"
    partition_dir.mkdir(parents=True)

    def write_reading(
        reading_id: int, pressure: float, seconds_earlier: int = 0
    ) -> int:
        timestamps = {"recorded_at": at("2023-01-01") + timedelta(hours=reading_id)}
        timestamps["received_at"] = at("2023-01-02") - timedelta(
            seconds=seconds_earlier
        )
        reading = {
            "reading_id": reading_id,
            "site_id": 1,
            **timestamps,
            **dict.fromkeys(MEASURES, pressure),
        }
        pq.write_table(
            pa.Table.from_pylist([reading]),
            partition_dir / f"{reading_id}.parquet",
            compression=None,
        )
        return (partition_dir / f"{reading_id}.parquet").stat().st_size

    def upsert_and_get_pressures() -> list[float]:
        return sorted(
            row.inj_whp
            for row in upserts.upsert_telemetry(
                spark, tmp_path, tmp_path / "store"
            ).collect()
        )

    def stream_and_count_readings() -> int:
        return (
            replays.stream_daily_stats(spark, str(tmp_path), str(tmp_path / "stats"))
            .first()
            .n_readings
        )

    write_reading(0, 1.0)
    assert (upsert_and_get_pressures(), stream_and_count_readings()) == ([1], 1)
    file_size = write_reading(1, 2.0)
    write_reading(2, 3.0, seconds_earlier=1)
    assert (upsert_and_get_pressures(), stream_and_count_readings()) == ([1, 2, 3], 3)
    assert write_reading(1, 1.5) == file_size
    assert upsert_and_get_pressures() == [1, 1.5, 3]


def test_feature_updates_are_idempotent_and_order_independent(
    spark, odd_fleet, expected, tmp_path
):
    readings_df = read_table(spark, odd_fleet, "telemetry")
    store = Store(spark, str(tmp_path))
    subset_df, remaining_df = (
        readings_df.where(f"pmod(hash(reading_id), 2) = {bucket}") for bucket in (0, 1)
    )
    for batch_df in (subset_df.union(subset_df), remaining_df, subset_df):
        update_daily_features(store, batch_df)
    assert_same_rows(
        read_daily_features(store).toArrow(), expected(replays_sql.SERVING_FEATURES)
    )


def test_late_readings_update_all_days_affected_by_gap_filling(spark, tmp_path):
    def make_reading(day: int, hour: int = 0, **overrides) -> dict:
        timestamp = at("2023-01-01") + timedelta(days=3 * day, hours=hour)
        return {
            "reading_id": 24 * day + hour,
            "site_id": 1,
            "recorded_at": timestamp,
            "received_at": timestamp,
        } | {
            **dict.fromkeys(MEASURES),
            "inj_flow": day % 5,
            **overrides,
        }

    batches = [
        [
            make_reading(0, inj_whp=1),
            make_reading(1, inj_whp=2),
            *map(make_reading, range(2, 30)),
        ],
        [make_reading(30)],
        [make_reading(15, hour=6, inj_whp=9)],
        [make_reading(31, prod_whp=4)],
    ]
    session = spark.newSession()
    session.conf.set(PARTITION_DAYS_SETTING, 10)
    store = Store(session, str(tmp_path / "store"))
    for batch_number, batch in enumerate(batches, start=1):
        batch_dir = tmp_path / str(batch_number)
        batch_dir.mkdir()
        cumulative_dir = write_tables(
            batch_dir, telemetry=sum(batches[:batch_number], [])
        )
        readings_df = read_table(session, cumulative_dir, "telemetry")
        dirs_before = (
            set(store.folders_of(DAILY_FEATURES.name)) if batch_number > 1 else set()
        )
        update_daily_features(
            store,
            readings_df.where(
                readings_df.reading_id.isin([row["reading_id"] for row in batch])
            ),
        )
        expected_features = (
            connect_duckdb(cumulative_dir)
            .sql(replays_sql.SERVING_FEATURES)
            .to_arrow_table()
        )
        assert_same_rows(read_daily_features(store).toArrow(), expected_features)
        if batch_number == 2:
            assert len(set(store.folders_of(DAILY_FEATURES.name)) - dirs_before) == 1


def test_events_join_to_readings_across_daily_partitions(spark, tmp_path):
    start = at("2023-01-01")
    session = spark.newSession()
    session.conf.set(PARTITION_DAYS_SETTING, 1)
    readings = [
        {"reading_id": i, "site_id": 1, "recorded_at": start + timedelta(hours=5 * i)}
        | {
            "received_at": start + timedelta(days=10 + i % 3),
            **dict.fromkeys(MEASURES, i % 7),
        }
        for i in range(30)
    ]
    events = [
        {
            "event_id": str(day),
            "site_id": 1,
            "occurred_at": start + timedelta(days=day, hours=12),
            "magnitude": 1,
        }
        | {
            "received_at": start + timedelta(days=20 - day),
            **dict.fromkeys(COORDINATES),
        }
        for day in range(9)
    ]
    data_dir = write_tables(tmp_path, telemetry=readings, seismic_events=events)
    expected_conditions = (
        connect_duckdb(data_dir).sql(replays_sql.PRE_EVENT_CONDITIONS).to_arrow_table()
    )
    assert_same_rows(
        replays.stream_pre_event_conditions(session, data_dir).toArrow(),
        expected_conditions,
    )


@pytest.mark.parametrize(
    ("job", "sql", "first_stage"),
    [
        (upserts.upsert_telemetry, upserts_sql.UPSERT_TELEMETRY, "feed_merged"),
        (upserts.upsert_catalogue, upserts_sql.UPSERT_CATALOGUE, "events_merged"),
        (
            upserts.relabel_after_revisions,
            upserts_sql.RELABEL_AFTER_REVISIONS,
            "labelled",
        ),
    ],
    ids=["telemetry", "catalogue", "labels"],
)
def test_merge_resumes_after_crash_and_is_idempotent(
    spark, odd_fleet, expected, tmp_path, job, sql, first_stage
):
    with stopped_at(first_stage, committed=True):
        job(spark, odd_fleet, str(tmp_path))
    for _ in range(2):
        assert_same_rows(job(spark, odd_fleet, str(tmp_path)).toArrow(), expected(sql))


def test_late_arriving_older_bulletin_does_not_overwrite_newer(
    spark, odd_fleet, expected, tmp_path
):
    bulletins = pq.read_table(f"{odd_fleet}/catalogue_files.parquet").sort_by(
        "uploaded_at"
    )
    for name, files in {"newer": bulletins[10:], "older": bulletins[:10]}.items():
        data_dir = shutil.copytree(odd_fleet, tmp_path / name)
        pq.write_table(files, data_dir / "catalogue_files.parquet")
        catalogue_df = upserts.upsert_catalogue(
            spark, str(data_dir), str(tmp_path / "store")
        )
    assert_same_rows(catalogue_df.toArrow(), expected(upserts_sql.UPSERT_CATALOGUE))


def test_dashboard_refresh_overwrites_previous_output(
    spark, odd_fleet, sample_fleet, expected, tmp_path
):
    for data_dir in (sample_fleet, odd_fleet):
        reports.dashboard_refresh(spark, data_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    assert_same_rows(
        store.read("site_summary").toArrow(), expected(reports_sql.DASHBOARD_SUMMARY)
    )
    assert_same_rows(
        store.read("clean_readings").toArrow(), expected(reports_sql.CLEAN_READINGS)
    )
