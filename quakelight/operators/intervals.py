"""Range joins, as-of joins and lookback aggregates between a table of probe rows and a time series table."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from quakelight.domain import HORIZON, SITE_KEY
from quakelight.functions.columns import (
    with_columns,
    explode_rows,
    quoted,
    aggregate_by,
)
from quakelight.functions.times import (
    floor_div,
    interval,
    epoch_micros,
    time_bucket,
    to_micros,
)
from quakelight.operators.lookups import look_up
from quakelight.operators.series import (
    FRAME_PRECEDING,
    RunningAggregate,
    SeriesSpec,
    add_running_aggregates,
)
from quakelight.sources.files import is_small
from quakelight.sources.scratch import materialize

# Time buckets per lookback span. Joining on the bucket spreads a high-volume site's pairs across many tasks.
BUCKETS_PER_SPAN = 16


def lookback_range_join(
    df: DataFrame,
    probes: DataFrame,
    time_column: str,
    end: str,
    keys: Sequence[str] = SITE_KEY,
    span: timedelta = HORIZON,
) -> DataFrame:
    """Join each probe to the rows of ``df`` in the half-open interval ``[end - span, end)``.

    Use this only when the joined pairs are needed; :func:`aggregate_lookback` aggregates without producing them.
    """
    bucket_width = span / BUCKETS_PER_SPAN
    start = f"({end} - {interval(span)})"
    bucketed_probes = with_columns(
        probes,
        _slot=f"explode(sequence({time_bucket(start, bucket_width)}, {time_bucket(end, bucket_width)}))",
    )
    joined_df = with_columns(df, _slot=time_bucket(time_column, bucket_width)).join(
        bucketed_probes, [*keys, "_slot"]
    )
    return joined_df.where(f"{time_column} >= {start} AND {time_column} < {end}").drop(
        "_slot"
    )


def asof_join(
    df: DataFrame,
    probes: DataFrame,
    series: SeriesSpec,
    probe_time: str,
    max_age: timedelta,
) -> DataFrame:
    """Add to each probe the columns of the latest row at or before ``probe_time``, or nulls if none is within ``max_age``."""
    keys = series.keys
    columns = [name for name in df.columns if name not in series.keys]
    tagged_probes = probes.selectExpr(
        *keys, f"{probe_time} AS {series.time}", "true AS _asks", "struct(*) AS _probe"
    )
    tagged_probes = with_columns(tagged_probes, _tie="xxhash64(_probe)")
    union_series = SeriesSpec(keys, (series.time, "_asks", *series.order[1:], "_tie"))
    union_df, split_series = _union_rows_and_probes(
        with_columns(df, _asks="false"), series, tagged_probes, union_series
    )
    row_expr = f"IF(_asks, NULL, struct({', '.join(map(quoted, columns))}))"
    matched_df = add_running_aggregates(
        union_df, split_series, _match=RunningAggregate("last", row_expr)
    ).where("_asks")
    is_recent = f"_match.{series.time} >= {series.time} - {interval(max_age)}"
    return with_columns(matched_df, _match=f"IF({is_recent}, _match, NULL)").select(
        "_probe.*", "_match.*"
    )


def aggregate_lookback(
    df: DataFrame,
    probes: DataFrame,
    series: SeriesSpec,
    end: str,
    aggregates: Mapping[str, tuple[str, str]],
    span: timedelta = HORIZON,
    include_end: bool = False,
) -> DataFrame:
    """For each distinct probe, aggregate the rows of its series in the ``span`` before ``end``.

    Each aggregate is a (function, expression) pair. The function is sum, min, max, or max_step for the largest
    absolute change between consecutive values. The series must be ordered by a timestamp and an integer id.

    This avoids a range join. Pivots are fixed timestamps one span apart, so each probe's window contains exactly
    one and splits into a range on either side of it. Running aggregates computed outward from each pivot
    therefore cover all of its probes at once, and the cost is linear in the number of rows plus probes.
    """
    span_micros = to_micros(span) + include_end
    value_exprs = {
        f"_value_{name}": expression for name, (_, expression) in aggregates.items()
    }
    pivot_probes = _probes_around_pivots(
        probes, series.keys, f"({epoch_micros(end)} + {int(include_end)})", span_micros
    )
    pivot_keys = [*series.keys, "_pivot"]
    pivot_rows = _rows_around_pivots(
        with_columns(df, **value_exprs), series, list(value_exprs), span_micros
    )
    pruned_rows = look_up(
        pivot_rows, pivot_probes.select(*pivot_keys).distinct(), pivot_keys, "left_semi"
    )
    if series.cuts != () and not is_small(pruned_rows):
        # Sizing and splitting the series scan these rows several times, and they are small relative to their source.
        pruned_rows = materialize(pruned_rows)
    union_df, outward_series = _union_rows_and_probes(
        pruned_rows,
        series,
        pivot_probes,
        SeriesSpec((*pivot_keys, "_side"), ("_distance", "_asks", "_tie")),
    )

    lag_aggs, running_aggs, final_aggs = {}, {}, {}
    for name, (function, _) in aggregates.items():
        value_column = f"_value_{name}"
        if function == "max_step":
            lag_aggs[f"_previous_{name}"] = RunningAggregate(
                "last", value_column, FRAME_PRECEDING
            )
            running_aggs[name] = RunningAggregate(
                "max", f"abs({value_column} - _previous_{name})"
            )
            nearest_column = f"_nearest_{name}"
            running_aggs[nearest_column] = RunningAggregate("first", value_column)
            step_across_pivot = f"IF(count({nearest_column}) = 2, max({nearest_column}) - min({nearest_column}), NULL)"
            final_aggs[name] = f"greatest(max({name}), {step_across_pivot})"
        else:
            running_aggs[name] = RunningAggregate(function, value_column)
            final_aggs[name] = f"{function}({name})"
    if lag_aggs:
        union_df = add_running_aggregates(union_df, outward_series, **lag_aggs)
    partials_df = add_running_aggregates(
        union_df, outward_series, **running_aggs
    ).where("_asks")
    return aggregate_by(partials_df, ["_probe"], **final_aggs).select(
        "_probe.*", *final_aggs
    )


def _union_rows_and_probes(
    df: DataFrame, series: SeriesSpec, probes: DataFrame, union_series: SeriesSpec
) -> tuple[DataFrame, SeriesSpec]:
    """Return the union of rows and probes with its split series spec. If ``series`` is known to be short, only probes are sized."""
    union_df = df.unionByName(probes, allowMissingColumns=True)
    return union_df, union_series.split(
        union_df.where("_asks") if series.cuts == () else union_df
    )


def _rows_around_pivots(
    df: DataFrame, series: SeriesSpec, value_columns: Sequence[str], span_micros: int
) -> DataFrame:
    """Emit each row twice: for the preceding pivot in time order, and for the next pivot in reverse order."""
    time_column, id_column = series.order
    bucketed_df = with_columns(
        df,
        _slot=floor_div(epoch_micros(time_column), span_micros),
        _offset=f"pmod({epoch_micros(time_column)}, {span_micros}L)",
    )
    sides = [
        {
            "_pivot": "_slot",
            "_side": "1",
            "_distance": "_offset",
            "_tie": f"bigint({id_column})",
        },
        {
            "_pivot": "_slot + 1",
            "_side": "-1",
            "_distance": f"{span_micros}L - _offset",
            "_tie": f"~bigint({id_column})",
        },
    ]
    return explode_rows(
        bucketed_df, [*series.keys, *value_columns, "false AS _asks"], sides
    )


def _probes_around_pivots(
    probes: DataFrame, keys: Sequence[str], end_micros: str, span_micros: int
) -> DataFrame:
    """Emit each probe twice, once per side of its pivot, with the distance from the pivot to that window boundary."""
    bucketed_df = with_columns(
        probes,
        _probe="struct(*)",
        _pivot=floor_div(end_micros, span_micros),
        _offset=f"pmod({end_micros}, {span_micros}L)",
    )
    sides = [
        {"_side": "1", "_distance": "_offset - 1"},
        {"_side": "-1", "_distance": f"{span_micros}L - _offset"},
    ]
    return explode_rows(
        bucketed_df,
        [*keys, "_pivot", "_probe", "true AS _asks", "xxhash64(_probe) AS _tie"],
        sides,
    )
