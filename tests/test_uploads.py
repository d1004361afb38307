"""Tests for parsing and ingesting uploaded files. All malformed input here is synthetic."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from quakelight.domain import SENSORS
from quakelight.functions.csv import split_fields
from quakelight.functions.numbers import parse_number
from quakelight.functions.times import parse_mixed_time
from quakelight.jobs.ingest import ingest_catalogue_files, ingest_telemetry_files
from quakelight.sources.landing import read_landing
from quakelight.sources.store import Store
from tests.support.rows import at, collect_columns

HEADER = ",".join(["recorded_at", *SENSORS])
VALUES = "1,2,3,4,5,6,true"


def evaluate_expression(table, build_expr, inputs) -> list:
    df = table(list(enumerate(inputs)), "number int, text string")
    return collect_columns(
        df.selectExpr("number", f"{build_expr('text')} AS result"), "number"
    )["result"]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('a1 ,"é;\\', max_size=6), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_writer_output(table, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_expression(table, split_fields, buffer.getvalue().splitlines())
        == records
    )


def test_parse_mixed_time_prefers_day_first_and_rejects_invalid_timestamps(table):
    expected = {
        "03/04/2022 5:06": at("2022-04-03 05:06"),
        "04/25/2022 10:00:01": at("2022-04-25 10:00:01"),
        "2022-04-03T1:02:03": at("2022-04-03 01:02:03"),
        "29/2/2024": at("2024-02-29"),
        **dict.fromkeys(
            [
                "31/02/2022",
                "2022-04-03 24:00",
                "2022-4-3",
                "3/4/2022T5:06",
                "2022-04-03 05:06Z",
                "now",
            ]
        ),
    }
    assert evaluate_expression(table, parse_mixed_time, expected) == list(
        expected.values()
    )


def test_parse_number_accepts_only_well_formed_finite_values(table):
    expected = {
        "+2.5310E+01": 25.31,
        "-.5": -0.5,
        "7.": 7,
        **dict.fromkeys(["1,5", "1f", "1e999", "inf", ".", "1 2"]),
    }
    assert evaluate_expression(table, parse_number, expected) == list(expected.values())


def test_valid_telemetry_is_loaded_once_and_invalid_input_is_quarantined(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "store")
    landing_dir.mkdir()
    lines = [
        f"{HEADER},shift",
        f"1/2/2023,{VALUES},night",
        "",
        f"soon,{VALUES},day",
        "1/2/2023,1",
    ]
    (landing_dir / "7_1_20230301T080000.csv").write_text("\r\n".join(lines))
    (landing_dir / "7_2_20230301T080000.csv").write_text(
        "recorded_at,pressure\n1/2/2023,4"
    )
    (landing_dir / "holiday photos.csv").write_text(f"{HEADER}\n1/2/2023,{VALUES}")
    assert (
        ingest_telemetry_files(spark, "unused", output_dir, str(landing_dir)).count()
        == 1
    )

    (landing_dir / "7_3_20230302T080000.5.csv").write_text(
        f"{HEADER}\n2023-02-02,{VALUES}"
    )
    loaded = collect_columns(
        ingest_telemetry_files(spark, "unused", output_dir, str(landing_dir)), "file_id"
    )

    store = Store(spark, output_dir)
    assert loaded["recorded_at"] == [at("2023-02-01"), at("2023-02-02")]
    assert collect_columns(store.read("telemetry_accepted"), "file_id")["extra"] == [
        [("shift", "night")],
        [],
    ]
    reasons = collect_columns(store.read("telemetry_quarantine"), "reason")["reason"]
    assert reasons == ["bad_file_name", "bad_shape", "bad_time", "missing_column"]


def test_one_invalid_value_rejects_entire_catalogue_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "store")
    landing_dir.mkdir()
    valid_csv = "magnitude,event_id,occurred_at\n0.7,a,2023-01-01T10:00:00.25\n"
    (landing_dir / "7_1_20230301T080000.csv").write_text(valid_csv)
    (landing_dir / "7_2_20230301T080000.csv").write_text(
        f"{valid_csv}strong,b,2023-01-01 11:00:00\n"
    )

    loaded = ingest_catalogue_files(
        spark, "unused", output_dir, str(landing_dir)
    ).collect()

    assert [tuple(row) for row in loaded] == [
        (1, 2, 7, "a", at("2023-01-01 10:00:00.25"), 0.7, None, None, None)
    ]
    quarantine = collect_columns(
        Store(spark, output_dir).read("catalogue_quarantine"), "line_no"
    )
    assert quarantine["reason"] == ["file_refused", "file_refused", "bad_number"]


def test_duplicate_file_loads_once_and_empty_file_is_quarantined_then_retried(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "store")
    csv_text = f"{HEADER}\n2023-02-02,{VALUES}"
    for subdir in ("monday", "resent"):
        (landing_dir / subdir).mkdir(parents=True)
        (landing_dir / subdir / "7_1_20230301T080000.csv").write_text(csv_text)
    (landing_dir / "7_2_20230301T080000.csv").touch()

    def ingest() -> tuple[list[int], list[tuple]]:
        loaded_ids = collect_columns(
            ingest_telemetry_files(spark, "unused", output_dir, str(landing_dir)),
            "file_id",
        )["file_id"]
        return (
            loaded_ids,
            Store(spark, output_dir)
            .read("telemetry_quarantine")
            .select("file_id", "reason")
            .collect(),
        )

    assert ingest() == ingest() == ([1], [(2, "empty")])
    (landing_dir / "7_2_20230301T080000.csv").write_text(csv_text)
    assert ingest() == ([1, 2], [(2, "empty")])


def test_already_ingested_files_are_not_reopened(spark, tmp_path):
    for file_id in (1, 2):
        (tmp_path / f"7_{file_id}_20230301T080000.csv").write_text(HEADER)
    files_df = read_landing(
        spark, str(tmp_path), known=spark.sql("SELECT 1L AS file_id")
    )
    (tmp_path / "7_1_20230301T080000.csv").unlink()
    assert {row.file_id for row in files_df.collect()} == {2}
