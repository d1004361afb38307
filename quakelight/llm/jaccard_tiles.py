"""Filter and verify candidate pairs between two blocks of shingle sets."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quakelight.llm.batches import Ragged, concat_ranges
from quakelight.llm.words import mix64
from quakelight.operators.components import find_component_roots

# Number of shingle columns per chunk when multiplying incidence matrices.
MATRIX_COLUMNS = 4096


def link_tiles(tiles: DataFrame, threshold: Fraction, num_orderings: int) -> DataFrame:
    """Return the linked document count and smallest reachable id for each linked set within each tile."""

    def link_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(
            tile.sort_by("doc_id").combine_chunks().to_batches()[0],
            threshold,
            num_orderings,
        )

    return tiles.groupBy("low", "high").applyInArrow(
        link_tile, "doc_id bigint, root bigint, n_links bigint"
    )


def prefix_candidates(
    sets: Ragged,
    prefix_lengths: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    num_orderings: int,
) -> np.ndarray:
    """Return a mask of the ``left`` and ``right`` row pairs that share a prefix shingle under every ordering.

    The first ordering is the input order. Each subsequent ordering sorts the shingles by a different hash.
    """
    row_indices = sets.owners()
    in_prefix = concat_ranges(sets.lengths) < prefix_lengths[row_indices]
    candidates = np.ones((len(left), len(right)), bool)
    for ordering in range(num_orderings):
        sorted_shingles = (
            sets.values[np.lexsort((mix64(sets.values + ordering), row_indices))]
            if ordering
            else sets.values
        )
        candidates &= (
            _intersection_sizes(
                sets._replace(values=sorted_shingles).where(in_prefix), left, right
            )
            > 0
        )
    return candidates


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` row with each ``right`` row. Not valid for self-pairs."""
    sort_order = np.argsort(sets.values)
    shingles = sets.values[sort_order]
    equals_previous = np.append(False, shingles[1:] == shingles[:-1])[: len(shingles)]
    is_shared = equals_previous | np.roll(equals_previous, -1)
    rows = sets.owners()[sort_order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    num_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, num_columns, MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sets.bounds) - 1, min(num_columns - start, MATRIX_COLUMNS)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _find_tile_edges(
    tile: pa.RecordBatch, threshold: Fraction, num_orderings: int
) -> pa.Table:
    column_names = ("doc_id", "n_shingles", "copies", "prefix", "block", "low", "high")
    doc_ids, sizes, copies, prefix_lengths, block, low, high = (
        tile[name].to_numpy() for name in column_names
    )
    shingle_lists = tile["shingles"]
    sets = Ragged.of_lengths(
        shingle_lists.flatten().to_numpy().view(np.uint64),
        np.diff(shingle_lists.offsets.to_numpy()),
    )
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)

    candidates = prefix_candidates(sets, prefix_lengths, left, right, num_orderings)
    if low[0] == high[0]:
        candidates = np.triu(candidates, 1)
    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left = left[left_mask]
    right = right[right_mask]
    candidates = candidates[left_mask][:, right_mask]

    overlaps = _intersection_sizes(sets, left, right)
    union_sizes = sizes[left, None] + sizes[right] - overlaps
    rows, columns = np.nonzero(
        candidates
        & (overlaps * threshold.denominator >= union_sizes * threshold.numerator)
    )
    src = np.append(left[rows], right[columns])
    dst = np.append(right[columns], left[rows])
    n_links = np.bincount(src, copies[dst], len(doc_ids)).astype(np.int64)
    roots = doc_ids[find_component_roots(len(doc_ids), left[rows], right[columns])]
    is_linked = n_links > 0
    return pa.table(
        {
            "doc_id": doc_ids[is_linked],
            "root": roots[is_linked],
            "n_links": n_links[is_linked],
        }
    )
