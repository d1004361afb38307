"""Test the command-line interface."""

import os
import shutil
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from quakelight.cli import main
from quakelight.errors import MissingClassError
from quakelight.jobs.replays_sql import DAY_LABELS, SITE_STATUS
from quakelight.plans.shutdowns_sql import LOW_FLOW_MONTHS
from tests.support.compare import assert_same_rows, connect_duckdb


def test_help_lists_queries_and_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["run", "--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert "train_window_model Cross-validate and save" in help_text
    assert "label_days Whether each operating day" in help_text


def test_job_output_tables_can_be_read_back(spark, odd_fleet, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    export_dir = str(tmp_path / "saved")
    assert (
        main(
            ["run", "shutdown_report", "--data", odd_fleet, "--output", store_dir],
            spark,
        )
        == 0
    )
    assert "active_share" in capsys.readouterr().out
    assert (
        main(["read", store_dir, "low_flow_months", "--save-to", export_dir], spark)
        == 0
    )
    assert_same_rows(
        pq.read_table(export_dir),
        connect_duckdb(odd_fleet).sql(LOW_FLOW_MONTHS).to_arrow_table(),
    )


def test_watch_processes_all_available_files(spark, odd_fleet, tmp_path):
    feeds_dir = tmp_path / "feeds"
    export_dir = str(tmp_path / "saved")
    command = [
        "watch",
        "day_labels",
        "--feeds",
        str(feeds_dir),
        "--data",
        odd_fleet,
        "--output",
        str(tmp_path / "store"),
    ]
    for feed in ("seismic_events", "telemetry"):
        (feeds_dir / feed).mkdir(parents=True)
    for feed, options in {
        "telemetry": [],
        "seismic_events": ["--save-to", export_dir],
    }.items():
        shutil.copy(f"{odd_fleet}/{feed}.parquet", feeds_dir / feed)
        assert main([*command, *options], spark) == 0
    assert_same_rows(
        pq.read_table(export_dir),
        connect_duckdb(odd_fleet).sql(DAY_LABELS).to_arrow_table(),
    )


def test_watch_ingests_file_with_old_modification_time(spark, odd_fleet, tmp_path):
    readings = pq.read_table(f"{odd_fleet}/telemetry.parquet")
    telemetry_dir = tmp_path / "telemetry"
    command = [
        "watch",
        "site_status",
        "--feeds",
        str(tmp_path),
        "--output",
        str(tmp_path / "store"),
    ]
    telemetry_dir.mkdir()
    pq.write_table(readings[:100], telemetry_dir / "fresh.parquet")
    main(command, spark)
    pq.write_table(readings[100:], telemetry_dir / "belated.parquet")
    os.utime(telemetry_dir / "belated.parquet", (10**9, 10**9))
    main([*command, "--save-to", str(tmp_path / "saved")], spark)
    assert_same_rows(
        pq.read_table(tmp_path / "saved"),
        connect_duckdb(odd_fleet).sql(SITE_STATUS).to_arrow_table(),
    )


def test_input_error_prints_message_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["run", "label_days", "--data", str(tmp_path)], spark) == 1
    assert capsys.readouterr().err.startswith("quakelight: input telemetry is missing")


def test_metrics_option_selects_plotted_measure(spark, odd_fleet, tmp_path, capsys):
    command = ["run", "metric_series", "--data", odd_fleet, "--metrics"]
    export_dir = str(tmp_path / "saved")
    assert main([*command, "inj_whp", "--save-to", export_dir], spark) == 0
    assert pq.read_table(export_dir)["metric"].unique().to_pylist() == ["inj_whp"]
    assert main([*command, "wind"], spark) == 1
    assert "no measure wind" in capsys.readouterr().err


def test_options_override_only_specified_training_settings(spark, odd_fleet):
    with patch(
        "quakelight.jobs.training.require_both_classes", side_effect=MissingClassError
    ) as mock_class_check:
        main(
            [
                "run",
                "train_daily_model",
                "--data",
                odd_fleet,
                "--min-magnitude",
                "0",
                "--max-samples",
                "500",
            ],
            spark,
        )
    training_config = mock_class_check.call_args.args[1]
    assert (
        training_config.min_magnitude,
        training_config.max_samples,
        training_config.trees,
        training_config.depth,
    ) == (0, 500, 300, 10)
