"""Test that calendar days round-trip through bitmask storage."""

from datetime import date, timedelta

from quakelight.domain import SENSORS
from quakelight.sources.store import Store
from quakelight.streaming.calendars import (
    SITE_CALENDARS,
    upsert_calendar_days,
    read_calendar_days,
)

DAYS_SCHEMA = "site_id bigint, date date, " + ", ".join(
    f"{sensor} boolean" for sensor in SENSORS
)


def make_day_row(site_id: int, epoch_day: int, *sensors: str) -> tuple:
    return (
        site_id,
        date(1970, 1, 1) + timedelta(days=epoch_day),
        *(sensor in sensors for sensor in SENSORS),
    )


def test_days_at_bitmask_boundaries_round_trip_with_merged_sensor_flags(
    spark, table, tmp_path
):
    store = Store(spark, str(tmp_path))
    boundary_rows = [
        make_day_row(1, epoch_day, "inj_flow") for epoch_day in (-64, -1, 0, 64)
    ]
    upsert_calendar_days(
        store,
        table(
            [
                *boundary_rows,
                make_day_row(1, 63, "inj_whp"),
                *(make_day_row(2, epoch_day) for epoch_day in range(640)),
            ],
            DAYS_SCHEMA,
        ),
    )
    upsert_calendar_days(
        store,
        table(
            [*boundary_rows, make_day_row(1, 63, "prod_whp"), make_day_row(1, 62)],
            DAYS_SCHEMA,
        ),
    )

    actual = read_calendar_days(
        store, table([(1,), (1,), (3,)], "site_id bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        [
            *boundary_rows,
            make_day_row(1, 62),
            make_day_row(1, 63, "inj_whp", "prod_whp"),
        ]
    )
    assert store.read(SITE_CALENDARS).count() == 3 + 10
