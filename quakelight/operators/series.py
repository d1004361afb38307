"""Skew-tolerant running aggregates over ordered series of any length.

A plain window sends a whole series to one task, and one busy site can hold a third of all readings. Long series are
therefore range-partitioned into chunks at sampled cut points, and the window runs within each chunk. Separately, every
chunk is pre-aggregated to one summary row before any shuffle; accumulating those rows gives each chunk its carryover
from the others. Cut points only affect parallelism: results do not depend on where they fall.

    numbered_df = add_running_aggregates(
        readings,
        READING_SERIES,
        position=RunningAggregate("sum", "1", FRAME_PRECEDING),
        peak=RunningAggregate("max", "inj_whp"),
    )
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quakelight.domain import SITE_KEY
from quakelight.functions.columns import (
    with_columns,
    with_columns_once,
    quoted,
    aggregate_by,
    text_literal,
)
from quakelight.session import required_shuffle_partitions
from quakelight.sources.files import is_small

CHUNK_ROWS_SETTING = "spark.quakelight.chunkRows"
MIN_CHUNK_ROWS = 25_000
MAX_CHUNK_ROWS = 2_000_000
CHUNKS_PER_CORE = 8
SAMPLES_PER_CHUNK = 32

# The chunk size grows to stay within this limit, which bounds the collected cut points and the broadcast summaries.
MAX_CHUNKS = 65_536

# Approximate number of rows a task can sort without spilling, even on a small executor.
TASK_ROWS = 500_000

_UNBOUNDED_PARTITIONS = 2**24
_JSON_OPTIONS = """map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"""

# Window frames for a running aggregate, relative to the current row of its series.
FRAME_PRECEDING = "UNBOUNDED PRECEDING AND 1 PRECEDING"
FRAME_THROUGH_CURRENT = "UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_UNBOUNDED = "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class RunningAggregate(NamedTuple):
    """A running aggregate: the sum, min, max, first or last of the non-null values in ``frame``, or the lag.

    A sum over no values is 0. The lag is the previous row's value, even if it is null.
    """

    function: Literal["sum", "min", "max", "first", "last", "lag"]
    value: str
    frame: str = FRAME_THROUGH_CURRENT

    def over(self, window: str) -> str:
        """Return the aggregate as a SQL window expression."""
        if self.function == "lag":
            return f"lag({self.value}) OVER ({window})"
        nulls_clause = " IGNORE NULLS" if self.function in ("first", "last") else ""
        window_expr = f"{self.function}({self.value}){nulls_clause} OVER ({window} ROWS BETWEEN {self.frame})"
        return f"coalesce({window_expr}, 0)" if self.function == "sum" else window_expr

    def of_chunk(self, sort_key: str) -> str:
        """Return the SQL aggregate that summarizes a whole chunk of unsorted rows, using ``sort_key`` for order."""
        sort_key_if_not_null = f"IF(({self.value}) IS NULL, NULL, {sort_key})"
        order_dependent_exprs = {
            "first": f"min_by({self.value}, {sort_key_if_not_null})",
            "last": f"max_by({self.value}, {sort_key_if_not_null})",
            "lag": f"max_by({self.value}, {sort_key})",
        }
        return order_dependent_exprs.get(
            self.function, f"{self.function}({self.value})"
        )

    def continued(self, chunk_result: str, carryover: str, is_chunk_start: str) -> str:
        """Return the SQL expression that merges ``chunk_result`` and ``carryover`` into the series-wide result."""
        if self.function == "lag":
            return f"IF({is_chunk_start}, {carryover}, {chunk_result})"
        if self.frame == FRAME_UNBOUNDED:
            return f"coalesce({carryover}, {chunk_result})"
        return {
            "sum": f"{chunk_result} + coalesce({carryover}, 0)",
            "min": f"least({chunk_result}, {carryover})",
            "max": f"greatest({chunk_result}, {carryover})",
            "first": f"coalesce({carryover}, {chunk_result})",
            "last": f"coalesce({chunk_result}, {carryover})",
        }[self.function]


def get_chunk_size(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the target rows per chunk, derived from ``total_rows`` unless set in the session config."""
    even_chunk_size = total_rows // (
        CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    chunk_size = spark.conf.get(CHUNK_ROWS_SETTING, None) or min(
        max(even_chunk_size, MIN_CHUNK_ROWS), MAX_CHUNK_ROWS
    )
    return max(int(chunk_size), math.ceil(total_rows / MAX_CHUNKS))


@dataclass(frozen=True)
class SeriesSpec:
    """Defines one series per distinct value of the non-null ``keys``, sorted by ``order`` (time column first).

    ``cuts`` is None until :meth:`split` has profiled a table. Pass ``()`` for series known to be short.
    ``partitions`` is set when a table is too large to rely on Spark's shuffle partition count.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[Row, ...] | None = None
    partitions: int | None = None

    @property
    def time(self) -> str:
        return self.order[0]

    @cached_property
    def chunk(self) -> str:
        """The chunk column name, which includes a hash so that different cut points get different columns."""
        return f"_chunk_{zlib.crc32(repr(self).encode()):08x}"

    def window(self, *extra_keys: str) -> str:
        """Return the SQL window spec for each series, further partitioned by any ``extra_keys``."""
        keys = ", ".join((*self.keys, *extra_keys))
        partition_clause = f"PARTITION BY {keys} " if keys else ""
        return f"{partition_clause}ORDER BY {', '.join(self.order)}"

    def split(self, df: DataFrame) -> SeriesSpec:
        """Profile ``df`` and choose cut points for its long series.

        The result is also valid for tables derived from ``df``. Steps that use the same split spec share one
        shuffle and one sort, through the chunk column that they leave in their output.
        """
        if self.cuts is not None:
            return self
        spark = df.sparkSession
        if not spark.conf.get(CHUNK_ROWS_SETTING, None) and is_small(df):
            return replace(self, cuts=())
        total_rows, max_series_rows = (
            aggregate_by(df, self.keys, n="count(*)")
            .selectExpr("sum(n)", "max(n)")
            .collect()[0]
        )
        chunk_size = get_chunk_size(spark, total_rows or 0)
        partitioned_spec = replace(
            self,
            partitions=required_shuffle_partitions(spark, total_rows or 0, TASK_ROWS),
        )
        if (max_series_rows or 0) <= 2 * chunk_size:
            return replace(partitioned_spec if self.keys else self, cuts=())
        columns = (*self.keys, *self.order)
        stride = min(chunk_size, SAMPLES_PER_CHUNK)
        sample_df = df.selectExpr(*columns).sample(stride / chunk_size, seed=0)
        cuts_df = with_columns(
            sample_df, _rank=f"row_number() OVER ({self.window()})"
        ).where(f"_rank % {stride} = 0")
        sort_key_json = (
            f"to_json(struct({', '.join(columns)}), {_JSON_OPTIONS}) AS _place"
        )
        return replace(
            partitioned_spec,
            cuts=tuple(
                cuts_df.orderBy(*columns)
                .selectExpr(*self.keys, sort_key_json)
                .collect()
            ),
        )

    def may_be_cut(self) -> Column:
        """Return a pushdown-friendly predicate that matches all rows of chunked series, and possibly others."""
        predicates = [
            F.col(key).isin(list({cut[key] for cut in self.cuts})) for key in self.keys
        ]
        return reduce(and_, predicates, F.lit(True))

    def with_chunk(self, df: DataFrame) -> DataFrame:
        """Add the chunk column: the number of cut points at or before the row.

        Uses an unrolled binary search with one step per bit. Series without cut points skip it and get chunk 0.
        """
        if self.chunk in df.columns:
            return df
        columns = (*self.keys, *self.order)
        dtypes = dict(df.dtypes)
        cuts_schema = (
            "array<struct<"
            + ", ".join(f"{name} {dtypes[name]}" for name in columns)
            + ">>"
        )
        search_df = df.withColumn("_passed", F.when(self.may_be_cut(), 0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints_json = (
                "["
                + ",".join(
                    cut["_place"] for cut in self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
                )
                + "]"
            )
            midpoint_expr = f"get(from_json({text_literal(midpoints_json)}, '{cuts_schema}', {_JSON_OPTIONS}), _passed)"
            next_index_expr = f"2 * _passed + IF({midpoint_expr} <= struct({', '.join(columns)}), 1, 0)"
            search_df = with_columns(
                search_df, _passed=f"IF(_passed IS NULL, NULL, {next_index_expr})"
            )
        return with_columns_once(
            search_df, **{self.chunk: "coalesce(_passed, 0)"}
        ).drop("_passed")


READING_SERIES = SeriesSpec(SITE_KEY, ("recorded_at", "reading_id"))


def make_daily_series(
    keys: Sequence[str] = SITE_KEY, newest_first: bool = False
) -> SeriesSpec:
    """Return a spec for series with one row per date. These are always short, so they are never chunked."""
    return SeriesSpec(tuple(keys), ("date DESC" if newest_first else "date",), cuts=())


def add_running_aggregates(
    df: DataFrame, series: SeriesSpec, /, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate, computed over each row's series."""
    if series.cuts is None:
        series = series.split(df)
        return add_running_aggregates(df, series, **aggregates).drop(series.chunk)
    is_partitioned = series.chunk in df.columns
    if not series.cuts:
        if series.partitions and not is_partitioned:
            df = with_columns(
                df.repartition(series.partitions, *series.keys), **{series.chunk: "0"}
            )
        return with_columns(
            df, **{name: agg.over(series.window()) for name, agg in aggregates.items()}
        )

    chunked_df = series.with_chunk(df)
    window = series.window(series.chunk)
    chunk_results_df = with_columns(
        chunked_df if is_partitioned else _prepare_chunk_shuffle(chunked_df, series),
        _opens_chunk=f"row_number() OVER ({window}) = 1",
        **{f"_own_{name}": agg.over(window) for name, agg in aggregates.items()},
    )
    joined_df = chunk_results_df.join(
        F.broadcast(_compute_chunk_carryover(chunked_df, series, aggregates)),
        [*series.keys, series.chunk],
        "left",
    )
    output_exprs = {name: quoted(name) for name in chunked_df.columns}
    for name, agg in aggregates.items():
        output_exprs[name] = agg.continued(
            quoted(f"_own_{name}"), quoted(f"_carried_{name}"), "_opens_chunk"
        )
    return joined_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in output_exprs.items())
    )


def _prepare_chunk_shuffle(chunked_df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Ensure that rows are shuffled by chunk before a window is applied."""
    if series.partitions:
        return chunked_df.repartition(series.partitions, *series.keys, series.chunk)
    # Spark would skip the shuffle if the rows are already partitioned by the keys alone, which would defeat chunking.
    # Coalescing to more partitions than exist moves no data, but clears the plan's known output partitioning.
    return chunked_df.coalesce(_UNBOUNDED_PARTITIONS)


def _compute_chunk_carryover(
    chunked_df: DataFrame, series: SeriesSpec, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute each chunk's carryover from the rest of its series. Returns at most two rows per cut point."""
    aggregates = {f"_carried_{name}": agg for name, agg in aggregates.items()}
    long_series_df = with_columns(
        chunked_df.where(series.may_be_cut()),
        _place=f"struct({', '.join(series.order)})",
    )
    summaries_df = aggregate_by(
        long_series_df,
        [series.chunk, *series.keys],
        **{name: agg.of_chunk("_place") for name, agg in aggregates.items()},
    )
    carryover_aggregates = {
        name: RunningAggregate(
            agg.function,
            quoted(name),
            FRAME_UNBOUNDED if agg.frame == FRAME_UNBOUNDED else FRAME_PRECEDING,
        )
        for name, agg in aggregates.items()
    }
    chunk_series = SeriesSpec(series.keys, (series.chunk,), cuts=())
    return (
        add_running_aggregates(
            summaries_df,
            chunk_series,
            _chunks=RunningAggregate("sum", "1", FRAME_UNBOUNDED),
            **carryover_aggregates,
        )
        .where("_chunks > 1")
        .drop("_chunks")
    )
