"""Extract the main text of web pages using line-block text density.

After markup is stripped, an article appears as a dense run of long lines, while boilerplate appears as short,
scattered lines. Line lengths are summed over a sliding window. A segment starts where that sum rises above zero and
ends where it returns to zero, and is kept as main text if its peak is high enough.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelight.llm.batches import Ragged, iter_text_slices
from quakelight.llm.markup import PageLines, extract_page_lines
from quakelight.llm.tables import let_bind, repartition_if_small, with_struct_fields

BLOCK_SEPARATOR = "\n\n"

_PAGE_LINES_TYPE = pa.struct(
    zip(
        PageLines._fields,
        (pa.list_(pa.string()), pa.list_(pa.int32()), pa.bool_(), pa.int32()),
    )
)


def extract_main_text(
    pages: DataFrame, window: int = 3, min_chars: int = 80, min_peak_ratio: float = 0.4
) -> DataFrame:
    """Add the main ``text`` extracted from the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by a
    blank line. A segment is kept if any ``window`` of its lines has at least ``min_chars`` characters and at least
    ``min_peak_ratio`` times as many as the page's densest window. The densest segment (including ties) and the one
    containing the headline are always kept, so short articles are not lost. Inside an article explicitly marked up by
    the page, all text is kept. A null page, or one with no main text, yields an empty string.
    """
    if window < 1:
        raise ValueError("the window must hold at least one line")

    @F.arrow_udf(
        "texts array<string>, lengths array<int>, marked boolean, headline int"
    )
    def strip_markup(html: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_lines_batch(chunk, window) for _, chunk in iter_text_slices(html)]
        )

    def extract_dense_text(lines: Column) -> Column:
        def select_lines(window_sums: Column) -> Column:
            peak = F.array_max(window_sums)
            threshold_expr = F.when(lines["marked"], 1).otherwise(
                F.least(peak, F.greatest(F.lit(min_chars), peak * min_peak_ratio))
            )
            return let_bind(
                threshold_expr,
                lambda threshold: _select_dense_lines(
                    lines, window_sums, window, threshold
                ),
            )

        blocks = F.array_remove(
            let_bind(_window_sums(lines["lengths"], window), select_lines), ""
        )
        return F.array_join(blocks, BLOCK_SEPARATOR)

    def with_length(text: Column) -> Column:
        return F.struct(
            text.alias("text"), F.char_length(text).cast("bigint").alias("n_chars")
        )

    return with_struct_fields(
        repartition_if_small(pages),
        let_bind(let_bind(strip_markup("html"), extract_dense_text), with_length),
    )


def _extract_lines_batch(pages: Ragged, window: int) -> pa.StructArray:
    return pa.array(
        [
            extract_page_lines(row.tobytes().decode("utf-8-sig", "replace"), window)
            for row in pages.rows()
        ],
        _PAGE_LINES_TYPE,
    )


def _window_sums(lengths: Column, window: int) -> Column:
    """Sum the lengths in the window starting at each line. The first sum is 0 because pages start with blank lines."""

    def sum_window(length: Column, index: Column) -> Column:
        return sum(
            (
                F.coalesce(F.get(lengths, index + offset), F.lit(0))
                for offset in range(1, window)
            ),
            length,
        )

    return F.transform(lengths, sum_window)


def _select_dense_lines(
    lines: Column, window_sums: Column, window: int, threshold: Column
) -> Column:
    """Return the lines of each segment that has a window sum of at least ``threshold`` or contains the headline."""

    def find_boundaries(offset: int) -> Column:
        def index_if_boundary(window_sum: Column, index: Column) -> Column:
            return F.when(
                (window_sum > 0)
                & (F.coalesce(F.get(window_sums, index + offset), F.lit(0)) == 0),
                index,
            )

        return F.array_compact(F.transform(window_sums, index_if_boundary))

    def select_segment_lines(start: Column, end: Column) -> Column:
        # In the first non-empty window, only the last line contains text.
        first_line = start + window - 1
        peak = F.array_max(F.slice(window_sums, start + 1, end - start + 1))
        is_main_text = (peak >= threshold) | lines["headline"].between(first_line, end)
        return F.slice(
            lines["texts"],
            first_line + 1,
            F.when(is_main_text, end - first_line + 1).otherwise(0),
        )

    return F.flatten(
        F.zip_with(find_boundaries(-1), find_boundaries(1), select_segment_lines)
    )
