"""Per-site calendar bitmasks, recording which dates have readings and which have a value for each sensor.

With only a few rows per site and year, this index lets a streaming job find the days affected by a late reading
without scanning the daily data. Bits are never cleared, so updates are idempotent.
"""

from pyspark.sql import DataFrame

from quakelight.domain import SENSORS, SITE_KEY
from quakelight.functions.columns import aggregate_by
from quakelight.sources.store import Store, Table

# One date per bit of a BIGINT.
SPAN_DAYS = 64

SITE_CALENDARS = Table("site_calendars", (*SITE_KEY, "span"), "span")


def upsert_calendar_days(store: Store, days: DataFrame) -> None:
    """Upsert ``days`` (site, date and one boolean flag per sensor) into the stored calendar bitmasks."""
    date_bit_expr = f"shiftleft(1L, pmod(unix_date(date), {SPAN_DAYS}))"
    masks = days.selectExpr(
        *SITE_KEY,
        f"int(floor(unix_date(date) / {SPAN_DAYS})) AS span",
        f"{date_bit_expr} AS dates",
        *(f"IF({sensor}, {date_bit_expr}, 0L) AS {sensor}" for sensor in SENSORS),
    )
    store.merge(SITE_CALENDARS, _merge_bitmasks(masks), _merge_bitmasks)


def read_calendar_days(store: Store, sites: DataFrame) -> DataFrame:
    """Return one row per recorded day of the given ``sites``. Bitmasks are exploded only after the shuffle by site."""
    masks = (
        store.read(SITE_CALENDARS)
        .join(sites, list(SITE_KEY), "left_semi")
        .repartition(*SITE_KEY)
    )
    set_bits = masks.selectExpr(
        "*", f"explode(sequence(0, {SPAN_DAYS - 1})) AS _bit"
    ).where("getbit(dates, _bit) = 1")
    return set_bits.selectExpr(
        *SITE_KEY,
        f"date_from_unix_date(span * {SPAN_DAYS} + _bit) AS date",
        *(f"getbit({sensor}, _bit) = 1 AS {sensor}" for sensor in SENSORS),
    )


def _merge_bitmasks(masks: DataFrame) -> DataFrame:
    return aggregate_by(
        masks,
        SITE_CALENDARS.key,
        **{name: f"bit_or({name})" for name in ("dates", *SENSORS)},
    )
