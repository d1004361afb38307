"""Apply the shutdown calendar, derive it from readings, and audit it against them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from quakelight.domain import SITE_KEY
from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.functions.numbers import double, present, round_half_even
from quakelight.functions.times import to_date, floor_div, month_start
from quakelight.operators.lookups import look_up
from quakelight.operators.series import SeriesSpec

# A reading is active when either well has positive flow.
IS_ACTIVE = f"coalesce({present('inj_flow')} > 0 OR {present('prod_flow')} > 0, false)"

# A day or month is idle below this fraction of active readings; injection is low below this mean flow, in L/s.
IDLE_FRACTION_THRESHOLD = 0.1
LOW_FLOW_THRESHOLD = 1.0

MONTHLY_MEAN_COLUMNS = ("inj_flow", "inj_whp", "prod_flow", "is_producing")

# Days per calendar lookup block, chosen so that a block's bitmap fits in one integer.
BLOCK_DAYS = 32

# A calendar that exceeds both block limits, total and per period, is first clipped to the input's date range. That
# costs a scan of the input dates, and gains little when the calendar is only large because there are many sites.
LARGE_CALENDAR_BLOCKS = 50_000
LARGE_CALENDAR_BLOCKS_PER_PERIOD = 8


def _block_index_expr(day_expr: str) -> str:
    return floor_div(day_expr, BLOCK_DAYS)


def _to_day_ranges(
    periods: DataFrame, keys: Sequence[str], bucketed_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the periods as epoch-day ranges, with an upper bound on their block count.

    Open-ended periods may run to the year 9999, so large calendars are clipped to the dates in ``bucketed_df``.
    """

    def count_blocks_and_periods(df: DataFrame) -> Row:
        block_count_expr = (
            f"{_block_index_expr('_end')} - {_block_index_expr('_start')} + 1"
        )
        return df.selectExpr(
            f"coalesce(sum({block_count_expr}), 0)", "count(*)"
        ).first()

    ranges_df = periods.where("start_date <= end_date").selectExpr(
        *keys, "unix_date(start_date) AS _start", "unix_date(end_date) AS _end"
    )
    n_blocks, n_periods = count_blocks_and_periods(ranges_df)
    if n_blocks <= max(
        LARGE_CALENDAR_BLOCKS, LARGE_CALENDAR_BLOCKS_PER_PERIOD * n_periods
    ):
        return ranges_df, n_blocks
    min_day, max_day = bucketed_df.selectExpr(
        "coalesce(min(_day), 0)", "coalesce(max(_day), 0)"
    ).first()
    clipped_df = with_columns(
        ranges_df,
        _start=f"greatest(_start, {min_day})",
        _end=f"least(_end, {max_day + 1})",
    ).where("_start <= _end")
    return clipped_df, count_blocks_and_periods(clipped_df)[0]


def _build_calendar_bitmaps(ranges_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build two bitmaps per series and block of days: covered midnights and fully covered days."""
    blocks_df = with_columns(
        ranges_df,
        _block=f"explode(sequence({_block_index_expr('_start')}, {_block_index_expr('_end')}))",
    )

    def bitmask_before(day_expr: str) -> str:
        return f"(shiftleft(1L, int(least(greatest({day_expr} - _block * {BLOCK_DAYS}, 0), {BLOCK_DAYS}))) - 1)"

    return aggregate_by(
        blocks_df,
        [*keys, "_block"],
        _midnights=f"bit_or({bitmask_before('_end + 1')} - {bitmask_before('_start')})",
        _whole_days=f"bit_or({bitmask_before('_end')} - {bitmask_before('_start')})",
    )


def mark_shutdowns(
    df: DataFrame, periods: DataFrame, time_column: str, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Add ``in_shutdown``: whether ``time_column`` is between a period's start 00:00 and end 00:00, inclusive.

    Dates are treated as midnight, so every listed day is flagged. The range check is an equi-join with at most
    one match per row, even when periods overlap or are duplicated.
    """
    bucketed_df = with_columns(
        with_columns(df, _day=f"unix_date({to_date(time_column)})"),
        _block=_block_index_expr("_day"),
    )
    ranges_df, max_blocks = _to_day_ranges(periods, keys, bucketed_df)
    joined_df = look_up(
        bucketed_df,
        _build_calendar_bitmaps(ranges_df, keys),
        [*keys, "_block"],
        at_most=max_blocks,
    )
    covers_day, covers_midnight = (
        f"getbit({bitmap}, pmod(_day, {BLOCK_DAYS})) = 1"
        for bitmap in ("_whole_days", "_midnights")
    )
    is_covered = f"{covers_day} OR ({covers_midnight} AND {time_column} = CAST({to_date(time_column)} AS TIMESTAMP_NTZ))"
    return with_columns(joined_df, in_shutdown=f"coalesce({is_covered}, false)").drop(
        "_day", "_block", "_midnights", "_whole_days"
    )


def exclude_shutdowns(
    df: DataFrame, periods: DataFrame, time_column: str, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Filter out rows that fall within a shutdown period of their series."""
    return (
        mark_shutdowns(df, periods, time_column, keys)
        .where("NOT in_shutdown")
        .drop("in_shutdown")
    )


def monthly_activity(readings: DataFrame, keys: Sequence[str] = SITE_KEY) -> DataFrame:
    """Aggregate raw readings by month: rounded means, ``active_share``, and the ``low_flow`` and ``inactive`` flags."""
    mean_exprs = {
        f"{name}_mean": round_half_even(f"avg({present(name)})", 2)
        for name in MONTHLY_MEAN_COLUMNS
    }
    monthly_df = aggregate_by(
        with_columns(readings, month=month_start("recorded_at")),
        [*keys, "month"],
        n_readings="count(*)",
        **mean_exprs,
        low_flow=f"coalesce({mean_exprs['inj_flow_mean']} < {double(LOW_FLOW_THRESHOLD)}, false)",
        active_share=f"count_if({IS_ACTIVE}) / count(*)",
    )
    return with_columns(
        monthly_df, inactive=f"active_share < {double(IDLE_FRACTION_THRESHOLD)}"
    )


def low_flow_months(monthly_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`monthly_activity` to months with low injection flow."""
    return monthly_df.where("low_flow").drop("low_flow")


def summarize_inactive_months(
    monthly_df: DataFrame, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Return the count, first and last of the inactive months, which need not be consecutive."""
    return aggregate_by(
        monthly_df,
        keys,
        n_months="count(*)",
        n_inactive="count_if(inactive)",
        first_inactive="min(IF(inactive, month, NULL))",
        last_inactive="max(IF(inactive, month, NULL))",
    )


def detect_periods(monthly_df: DataFrame, keys: Sequence[str] = SITE_KEY) -> DataFrame:
    """Derive a shutdown calendar with one period for each run of consecutive inactive months."""
    month_window = SeriesSpec(tuple(keys), ("month",)).window()
    runs_df = with_columns(
        monthly_df.where("inactive"),
        _run=f"add_months(month, -row_number() OVER ({month_window}))",
    )
    return aggregate_by(
        runs_df,
        [*keys, "_run"],
        start_date="min(month)",
        end_date="last_day(max(month))",
        n_months="count(*)",
        n_readings="sum(n_readings)",
    ).drop("_run")


def audit_calendar(
    readings: DataFrame, periods: DataFrame, keys: Sequence[str] = SITE_KEY
) -> DataFrame:
    """Return the days that were idle but not in the calendar, or in the calendar while the plant was running."""
    daily_df = aggregate_by(
        with_columns(readings, date=to_date("recorded_at")),
        [*keys, "date"],
        n_readings="count(*)",
        active_share=f"count_if({IS_ACTIVE}) / count(*)",
    )
    flagged_df = mark_shutdowns(daily_df, periods, "date", keys)
    mismatched_df = flagged_df.where(
        f"in_shutdown != (active_share < {double(IDLE_FRACTION_THRESHOLD)})"
    )
    return with_columns(
        mismatched_df,
        finding="IF(in_shutdown, 'listed_but_running', 'idle_not_listed')",
    ).drop("in_shutdown")
