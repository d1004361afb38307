"""Generate a small synthetic fleet dataset covering every kind of edge case that the inputs allow.

Pressure and flow rise in the three days up to each significant event, so models have a signal to learn.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quakelight.domain import COORDINATES, COUNTERS, MEASURES, SENSORS
from quakelight.sources.schemas import SCHEMAS

NAN = float("nan")
START = datetime(2022, 11, 20)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

BUSY = 1
PATCHY = 2
IDLE = 3
LONE = 4
TWO_DAYS = 5
ANCIENT = -6
SILENT = 7

# Site ID -> (first reading time, sampling interval, number of readings).
LOGGING_SCHEDULES = {
    BUSY: (START, HOUR, 1500),
    PATCHY: (START, 5 * HOUR + TICK, 600),
    IDLE: (START, 8 * HOUR, 560),
    LONE: (START, HOUR, 1),
    TWO_DAYS: (START, HOUR, 30),
    ANCIENT: (datetime(1969, 12, 20), 3 * HOUR, 200),
}
MAIN_SHOCK_DAYS = (9, 22, 37, 51, 60, 78, 96, 115, 130, 175)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _main_shock_times(site_id: int) -> list[datetime]:
    start_time = LOGGING_SCHEDULES.get(site_id, (START,))[0]
    return [start_time + days * DAY + abs(site_id) * HOUR for days in MAIN_SHOCK_DAYS]


def _make_measurements(
    rng: random.Random, site_id: int, index: int, time: datetime
) -> dict[str, float | None]:
    surge = 3 * any(
        time.date() <= shock_time.date() <= (time + 2 * DAY).date()
        for shock_time in _main_shock_times(site_id)
    )
    is_running = not (
        site_id == IDLE and time.month in (12, 1, 4)
    ) and time.date() != date(2022, 12, 24)
    values = {
        "inj_flow": is_running * (30 + 2 * surge + rng.gauss(0, 1.5)) - 0.01,
        "inj_whp": 8 + surge + rng.gauss(0, 0.2),
        "inj_temp": 60 + rng.gauss(0, 1),
        "prod_flow": is_running * (29 + rng.gauss(0, 1)),
        "prod_whp": 1.5 + rng.gauss(0, 0.1),
        "prod_temp": 120 + rng.gauss(0, 1),
        "is_producing": float(is_running),
        "cum_volume": 100.0 * (index % 170),
        "cum_inj_energy": 1e6 + 250.0 * index,
        "ambient_temp": rng.gauss(5, 4),
    }
    measurements = {
        name: rng.choice([None, NAN]) if rng.random() < 0.06 else round(values[name], 3)
        for name in MEASURES
    }
    if site_id == BUSY and (index < 130 or 700 <= index < 950 or index >= 1400):
        measurements["prod_whp"] = None
    if site_id == BUSY and 300 <= index < 312:
        measurements["inj_flow"] = NAN
    if site_id == PATCHY:
        measurements.update(prod_flow=NAN, cum_inj_energy=None)
    if site_id == TWO_DAYS:
        measurements.update(inj_whp=None, inj_flow=NAN)
    return measurements


def _make_telemetry(rng: random.Random) -> list[dict]:
    rows = []
    for site_id, (start_time, interval, count) in LOGGING_SCHEDULES.items():
        for index in (index for index in range(count) if index % 400 < 370):
            time = start_time + index * interval
            n_copies = (
                250
                if (site_id, index) == (BUSY, 200)
                else 1 + (rng.random() < 0.04 or index == count - 1 > 0)
            )
            for _ in range(n_copies):
                received_at = (
                    time.replace(hour=23, minute=59) + rng.choice([0] * 9 + [40]) * DAY
                )
                base_fields = {
                    "site_id": site_id,
                    "recorded_at": time,
                    "received_at": received_at,
                }
                rows.append(base_fields | _make_measurements(rng, site_id, index, time))
    rng.shuffle(rows)
    return [
        {"reading_id": reading_id, **row}
        for reading_id, row in enumerate(rows, start=-50)
    ]


def _make_seismic_events(rng: random.Random) -> list[dict]:
    events = [
        (BUSY, datetime(2022, 12, 5) + offset, 1.1, 0, 0, 3000)
        for offset in (-TICK, 0 * TICK, TICK)
    ]
    for site_id in (BUSY, PATCHY, IDLE, ANCIENT, SILENT):
        for time in _main_shock_times(site_id):
            events += [
                (site_id, time, 1.4, 0, 0, 3000),
                (site_id, time, rng.choice([0.9, 0.5, 0.17]), 90, -120, 3000),
            ]
            events += [
                (site_id, time + 48 * HOUR, -0.1, 0, 150, 3000),
                (site_id, time + 96 * HOUR + TICK, NAN, 0, 150, 3000),
            ]
            for _ in range(25 if site_id == BUSY else 3):
                location = (
                    rng.randint(-400, 400),
                    rng.randint(-300, 300),
                    rng.choice([2950, 3000, 3100, None, NAN]),
                )
                magnitude = rng.choice([None, NAN, -0.4, 0.1, 0.17, 0.3, 0.5, 0.7])
                events.append(
                    (
                        site_id,
                        time + rng.randrange(0, 50_000_000_000) * TICK,
                        magnitude,
                        *location,
                    )
                )
    events += [
        (LONE, START + HOUR, 2.0, 0, 0, 3000),
        (TWO_DAYS, START + 30 * HOUR, 0.6, None, 0, 3000),
    ]
    rng.shuffle(events)
    columns = ("site_id", "occurred_at", "magnitude", *COORDINATES)
    return [
        {
            "event_id": f"{'eEé'[index % 3]}{index}",
            "received_at": event[1] + rng.choice([0, 0, 45]) * DAY,
        }
        | dict(zip(columns, event))
        for index, event in enumerate(events)
    ]


def _make_shutdown_periods() -> list[dict]:
    periods = [
        (BUSY, "2022-12-03", "2022-12-05"),
        (BUSY, "2022-12-03", "2022-12-05"),
        (BUSY, "2022-12-11", "2022-12-11"),
        (BUSY, "2022-12-30", "2023-01-02"),
        (BUSY, "2023-01-15", "2023-01-10"),
        (IDLE, "2022-12-01", "2023-01-31"),
        (IDLE, "2022-12-10", "2022-12-20"),
        (IDLE, "2023-01-31", "2023-02-01"),
        (PATCHY, "2022-01-01", "2022-11-22"),
        (ANCIENT, "1969-12-31", "1970-01-02"),
        (99, "2022-01-01", "2024-01-01"),
    ]
    return [
        {
            "site_id": site_id,
            "start_date": date.fromisoformat(start),
            "end_date": date.fromisoformat(end),
        }
        for site_id, start, end in periods
    ]


def _make_alert_limits() -> list[dict]:
    limits = [
        ("inj_whp", 10.625, 11.2),
        ("inj_flow", 38.0, NAN),
        ("pressure_diff", None, 9.875),
        ("flow_imbalance", 9.0, 8.0),
        ("inj_whp_change_rate", 0.5, 2.0),
        ("INJ_FLOW_CHANGE_RATE", -1.0, -1.0),
    ]
    return [dict(zip(("param", "yellow", "red"), limit)) for limit in limits]


def _make_warning_requests() -> list[dict]:
    target_times = [
        None,
        *(START + days * DAY + 13 * HOUR for days in (-1, 0, 1, 2, 8, 14, 40, 79, 500)),
    ]
    site_targets = [
        {"site_id": site_id, "target_at": target_at}
        for site_id in (*LOGGING_SCHEDULES, SILENT)
        for target_at in target_times
    ]
    requests = [
        {"request_id": request_id, "requested_at": START, **row}
        for request_id, row in enumerate(site_targets)
    ]
    return requests + requests[::9]


def _make_forecast_log(rng: random.Random) -> list[dict]:
    edge_case_probabilities = [
        None,
        NAN,
        -1.0,
        35.0,
        0.0,
        0.0,
        0.0,
        0.0,
        0.05,
        0.1,
        0.3,
        0.6,
        1.0,
    ]
    forecasts = []
    for site_id in (*LOGGING_SCHEDULES, SILENT):
        boundary_times = [
            shock_time - lead_time
            for shock_time in _main_shock_times(site_id)[:3]
            for lead_time in (0 * HOUR, 48 * HOUR, 48 * HOUR + TICK)
        ]
        random_times = [
            START + rng.randrange(24 * 70) * HOUR
            for _ in range(300 if site_id == BUSY else 25)
        ]
        for time in (*boundary_times, *random_times, START + DAY, START + DAY + TICK):
            probability = (
                rng.choice(edge_case_probabilities)
                if rng.random() < 0.3
                else round(rng.random() ** 2, 3)
            )
            forecasts.append(
                (
                    site_id,
                    rng.choice(["alder", "alder", "alder", "Alder"]),
                    time,
                    probability,
                )
            )
        forecasts += [(site_id, "flat", START, 0.2), (site_id, "broken", START, NAN)]
    columns = ("site_id", "forecaster", "issued_at", "probability")
    rows = [
        {
            "forecast_id": forecast_id,
            "fold": rng.choice([None, 1, 2, 5]),
            **dict(zip(columns, forecast)),
        }
        for forecast_id, forecast in enumerate(forecasts)
    ]
    return rows + rows[::11] + [rows[40]] * 60


def _make_uploads(rng: random.Random, csv_texts: list[str | None]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "site_id": (BUSY, BUSY, PATCHY, SILENT)[file_id % 4],
            "uploaded_at": START + rng.randrange(4) * (DAY + TICK),
            "csv_text": csv_text,
        }
        for file_id, csv_text in enumerate(
            [*csv_texts, *csv_texts[:2], None, "", "\n", "\N{BYTE ORDER MARK}"]
        )
    ]


def _make_csv(
    rng: random.Random,
    columns: list[str],
    records: list[dict],
    malformed_lines: list[str],
) -> str:
    rng.shuffle(columns)
    field_formats = ["{}", "{}", "{}", " {} ", '"{}"']
    lines = [
        ",".join(
            (
                '"a, ""b"""'
                if name == "note"
                else rng.choice(field_formats).format(record[name])
            )
            for name in columns
        )
        for record in records
    ]
    line_ending = rng.choice(["\n", "\r\n"])
    csv_text = line_ending.join(
        [",".join(columns), *lines, "", *malformed_lines, *lines[:1]]
    ) + rng.choice(["", line_ending])
    return rng.choice(["", "\N{BYTE ORDER MARK}"]) + csv_text


def _make_telemetry_files(rng: random.Random) -> list[dict]:
    # The unparseable timestamps and numbers are synthetic and should be rejected.
    invalid_timestamps = [
        "31/02/2023",
        "2022-11-31",
        "2022-11-21 24:00",
        "13/13/2022",
        "1/2/22",
        "2022-1-5",
        "NA",
        "0/1/2022",
    ]
    edge_case_numbers = [
        "",
        "N/A",
        "nan",
        "NULL",
        "+2.5310E+01",
        ".5",
        "7.",
        "high",
        "1f",
        "1e999",
        "Infinity",
        "0x1F",
        "٣",
    ]
    timestamp_formats = [
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%-H:%M",
        "%Y-%m-%d",
        "%-d/%-m/%Y %-H:%M",
        "%d/%m/%Y",
        "%m/%d/%Y %H:%M:%S",
    ]
    csv_texts = []
    for file_index in range(12):
        records = []
        for row_index in range([40, 25, 5, 0][file_index % 4] + file_index // 8):
            time = (START + (row_index + file_index) * 9 * HOUR).strftime(
                rng.choice(timestamp_formats)
            )
            record = {
                name: (
                    rng.choice(edge_case_numbers)
                    if rng.random() < 0.04
                    else rng.randint(1, 40)
                )
                for name in MEASURES
            }
            record["is_producing"] = rng.choice(["1", "0", "TRUE", "false", "1.0"])
            records.append(
                {
                    **record,
                    "recorded_at": (
                        rng.choice(invalid_timestamps) if rng.random() < 0.1 else time
                    ),
                }
            )
        columns = [
            "recorded_at",
            *SENSORS[2 * (file_index == 5) :],
            *COUNTERS[: file_index % 3],
            *["note"] * (file_index % 2),
        ]
        csv_texts.append(
            _make_csv(rng, columns, records, ["2022-11-21,1", " ", "1," * 15])
        )
    return _make_uploads(rng, csv_texts)


def _make_catalogue_files(rng: random.Random, events: list[dict]) -> list[dict]:
    # Each invalid field is synthetic and should cause its file to be rejected.
    invalid_fields = [
        {"occurred_at": "21/11/2022 10:00:00"},
        {"occurred_at": "2023-02-30 10:00:00"},
        {"magnitude": "felt"},
    ]
    invalid_fields += [
        {"event_id": "NA"},
        {"occurred_at": "2022-11-21T10:00:00.1234567"},
        {"occurred_at": "2022-11-21 10:00"},
    ]
    existing_event_ids = [
        event["event_id"] for event in events if event["magnitude"] == 1.4
    ]
    csv_texts = []
    for file_index in range(16):
        records = [
            {
                "event_id": rng.choice(
                    [*existing_event_ids, *(f"new{index}" for index in range(15))]
                ),
                "occurred_at": (
                    START + rng.randrange(24 * 100) * (HOUR + TICK)
                ).isoformat(rng.choice(" T")),
                "magnitude": rng.choice(["", "NaN", "-0.3", "0.5", "1.2e0"]),
                **{axis: rng.choice(["null", "120", "-3.5"]) for axis in COORDINATES},
            }
            for _ in range(8)
        ]
        if file_index >= 10:
            records[3].update(invalid_fields[file_index - 10])
        columns = [
            "event_id",
            "occurred_at",
            "note" if file_index == 8 else "magnitude",
            *COORDINATES[: file_index % 4],
        ]
        csv_texts.append(
            _make_csv(rng, columns, records, ["cut off"] * (file_index == 9))
        )
    return _make_uploads(rng, csv_texts)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write rows as Parquet input tables and return the folder path. Optional columns are written only if present."""
    for name, rows in tables.items():
        included_columns = set(SCHEMAS[name].required).union(*rows)
        column_types = SCHEMAS[name].types.items()
        schema = pa.schema(
            {
                column: ARROW_TYPES[sql_type]
                for column, sql_type in column_types
                if column in included_columns
            }
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_fleet(folder: Path, seed: int = 7) -> str:
    """Write all eight input tables of the synthetic fleet and return the folder path."""
    rng = random.Random(seed)
    events = _make_seismic_events(rng)
    return write_tables(
        folder,
        telemetry=_make_telemetry(rng),
        seismic_events=events,
        shutdown_periods=_make_shutdown_periods(),
        alert_limits=_make_alert_limits(),
        warning_requests=_make_warning_requests(),
        forecast_log=_make_forecast_log(rng),
        telemetry_files=_make_telemetry_files(rng),
        catalogue_files=_make_catalogue_files(rng, events),
    )
