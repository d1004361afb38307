"""Tests for applying the shutdown calendar of a large synthetic fleet."""

from quakelight.operators.shutdowns import LARGE_CALENDAR_BLOCKS, mark_shutdowns
from tests.support.rows import collect_columns


def test_short_periods_across_many_sites_trigger_no_extra_scan_of_readings(spark):
    periods_df = spark.range(LARGE_CALENDAR_BLOCKS + 1).selectExpr(
        "id AS site_id",
        "DATE '2023-01-02' AS start_date",
        "DATE '2023-01-03' AS end_date",
    )
    days_df = spark.range(4).selectExpr(
        "id AS site_id", "DATE '2023-01-01' + int(id) AS date"
    )
    fail_on_scan_df = days_df.selectExpr(
        "site_id", "IF(site_id < 0, date, raise_error('scanned')) AS date"
    )
    assert mark_shutdowns(fail_on_scan_df, periods_df, "date").columns == [
        "site_id",
        "date",
        "in_shutdown",
    ]
    assert collect_columns(mark_shutdowns(days_df, periods_df, "date"), "date")[
        "in_shutdown"
    ] == [False, True, True, False]
