"""Joining rows with potentially skewed keys to a lookup table that has few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.sources.files import is_small
from quakelight.sources.scratch import materialize

# Maximum size of a broadcast table, in rows times columns.
BROADCAST_VALUES = 2_000_000

# Bloom filter sizing: bits per key, 64-bit words per block, and the maximum number of blocks.
BLOOM_BITS_PER_KEY = 32
BLOOM_WORDS = 8
SIEVE_LINES = BROADCAST_VALUES // BLOOM_WORDS


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    at_most: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` without sending all rows of a hot key to a single task.

    The table is broadcast only if both its source data and its row count are small, since a small file can expand to
    millions of rows. Rows are counted unless the caller passes a guaranteed upper bound as ``at_most``.

    Any other table is materialized and sort-merge joined. Both sides then come directly from a shuffle, which adaptive
    query execution requires to split skewed partitions; it would not split them after an aggregate on the same keys.
    """
    is_materialized = not is_small(table)
    table = materialize(table) if is_materialized else table
    if (
        is_small(table)
        and (table.count() if at_most is None else at_most) * len(table.columns)
        <= BROADCAST_VALUES
    ):
        return rows.join(F.broadcast(table), list(on), how)
    return rows.join(
        (table if is_materialized else materialize(table)).hint("merge"), list(on), how
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches for ``keys_df``.

    Each key sets one bit in a broadcast Bloom filter of bounded size. As the filter saturates, the first result gains
    false positives, but the second never contains a matching row.
    """
    aligned_keys_df = keys_df.to(rows.select(*on).schema)
    n_blocks = min(
        aligned_keys_df.count() * BLOOM_BITS_PER_KEY // (64 * BLOOM_WORDS) + 1,
        SIEVE_LINES,
    )
    bit_index_expr = f"pmod(xxhash64({', '.join(on)}), {n_blocks * BLOOM_WORDS * 64})"
    position_exprs = {
        "_line": f"_spot DIV {64 * BLOOM_WORDS}",
        "_word": f"int(_spot DIV 64 % {BLOOM_WORDS})",
    }

    def add_bit_position(df: DataFrame) -> DataFrame:
        return with_columns(
            with_columns(df, _spot=bit_index_expr),
            **position_exprs,
            _bit="shiftleft(1L, int(_spot % 64))",
        )

    word_exprs = ", ".join(
        f"bit_or(IF(_word = {word}, _bit, 0L))" for word in range(BLOOM_WORDS)
    )
    bloom_filter_df = materialize(
        aggregate_by(
            add_bit_position(aligned_keys_df), ["_line"], _words=f"array({word_exprs})"
        )
    )
    joined_df = add_bit_position(rows).join(
        F.broadcast(bloom_filter_df), "_line", "left"
    )
    may_match = F.expr("(_words[_word] & _bit) <=> _bit")
    return joined_df.where(may_match).select(*rows.columns), joined_df.where(
        ~may_match
    ).select(*rows.columns)
