"""Rolling statistics over the last n rows of a series. Window frames are row-based, so they span gaps in time."""

from collections.abc import Mapping, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from quakelight.domain import SITE_KEY
from quakelight.functions.columns import with_columns
from quakelight.operators.series import get_chunk_size, make_daily_series

# Number of daily rows in a weekly window.
WEEK_ROWS = 7


class RollingSpec(NamedTuple):
    """A statistic of a column over the last ``rows`` rows: mean, sample std, max or ``step`` (last minus first)."""

    statistic: str
    column: str
    rows: int


def add_daily_rolling_stats(
    daily_df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = SITE_KEY,
    window_size: int = WEEK_ROWS,
) -> DataFrame:
    """Add rolling ``<column>_<window_size>d_max`` and ``_mean`` columns to daily rows. Partial windows are included."""
    window_spec = f"{make_daily_series(keys).window()} ROWS BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW"
    return with_columns(
        daily_df,
        **{
            f"{column}_{window_size}d_{statistic}": f"{statistic}({column}) OVER ({window_spec})"
            for column in columns
            for statistic in ("max", "mean")
        },
    )


def add_reading_rolling_stats(
    readings: DataFrame,
    specs: Mapping[str, RollingSpec],
    keys: Sequence[str] = SITE_KEY,
) -> DataFrame:
    """Add rolling statistics to readings that have a ``position`` column. Partial windows are included.

    Spark's sliding windows re-aggregate the whole frame for every row, which is too slow for frames of
    hundreds of rows. Instead, each series is partitioned into blocks of bounded size, each with a copy of the
    lookback rows it needs, and every block is processed in linear time.
    """
    block_size = get_chunk_size(readings.sparkSession)
    lookback = max(spec.rows for spec in specs.values()) - 1
    blocks_df = with_columns(
        readings,
        _block=f"explode(sequence(position DIV {block_size}, (position + {lookback}) DIV {block_size}))",
    )
    schema = StructType(
        [*readings.schema, *(StructField(name, DoubleType()) for name in specs)]
    )

    def process_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        in_block_mask = (
            block["position"].to_numpy() // block_size == block["_block"].to_numpy()
        )
        get_stats = cache(
            lambda column, window_size: _compute_rolling_stats(
                block[column].to_numpy(), window_size
            )
        )
        result = block.drop_columns("_block")
        for name, (statistic, column, window_size) in specs.items():
            result = result.append_column(
                name,
                pa.array(get_stats(column, window_size)[statistic], from_pandas=True),
            )
        return result.filter(in_block_mask)

    return blocks_df.groupBy(*keys, "_block").applyInArrow(process_block, schema)


def _compute_rolling_stats(
    values: np.ndarray, window_size: int
) -> dict[str, np.ndarray]:
    """Compute statistics for the trailing window at each value, ignoring NaN.

    Values are reshaped into tiles of ``window_size``, so each window is a suffix of one tile plus a prefix of the
    next. Sums only include values inside the window, so an outlier causes no rounding error in later windows.
    """
    tiles = np.pad(
        values, (window_size, -len(values) % window_size), constant_values=np.nan
    ).reshape(-1, window_size)
    reversed_suffixes = np.pad(
        tiles[:-1, :0:-1], ((0, 0), (1, 0)), constant_values=np.nan
    )
    n_prefix, mean_prefix, m2_prefix, max_prefix = _cumulative_moments(tiles[1:])
    n_suffix, mean_suffix, m2_suffix, max_suffix = (
        moment[:, ::-1] for moment in _cumulative_moments(reversed_suffixes)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        n = n_prefix + n_suffix
        delta = mean_suffix - mean_prefix
        suffix_weight = n_suffix / n
        m2 = m2_prefix + m2_suffix + delta * delta * n_prefix * suffix_weight
        statistics = {
            "mean": mean_prefix + delta * suffix_weight,
            "std": np.sqrt(np.maximum(m2, 0) / (n - 1)),
            "max": np.fmax(max_prefix, max_suffix),
            "step": values - tiles.ravel()[1 : len(values) + 1],
        }
    return {name: result.ravel()[: len(values)] for name, result in statistics.items()}


def _cumulative_moments(tiles: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the count, mean, sum of squared deviations (M2) and maximum of every prefix of every tile."""
    valid_mask = ~np.isnan(tiles)
    shift = np.nan_to_num(
        np.take_along_axis(tiles, valid_mask.argmax(axis=1)[:, None], axis=1)
    )
    offsets = np.where(valid_mask, tiles - shift, 0.0)
    count = valid_mask.cumsum(axis=1)
    offset_sum = offsets.cumsum(axis=1)
    mean_offset = offset_sum / np.maximum(count, 1)
    m2 = (offsets * offsets).cumsum(axis=1) - offset_sum * mean_offset
    return count, shift + mean_offset, m2, np.fmax.accumulate(tiles, axis=1)
