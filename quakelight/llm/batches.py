"""Convert Arrow text batches to flat NumPy arrays, so tasks can avoid Python loops over words or characters."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Keep slices small enough for their intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**18
SLICE_ROWS = 4096


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously: row ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> list[np.ndarray]:
        """Return each row as a view of ``values``."""
        offsets = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        counts = np.zeros(len(self.bounds) - 1, np.int64)
        non_empty = self.lengths > 0
        counts[non_empty] = np.add.reduceat(
            mask, self.bounds[:-1][non_empty], dtype=np.int32
        )
        return counts

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by ``mask``, preserving the number of rows."""
        return Ragged.of_lengths(self.values[mask], self.count_where(mask))

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def as_binary(self) -> pa.BinaryArray:
        """Return each row's bytes as a zero-copy Arrow binary array."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each length ``n``: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_ragged_bytes(array: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> Ragged:
    """Return the bytes of a string or binary column, viewed as ``dtype``. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if not len(array):
        return Ragged(np.empty(0, dtype), np.zeros(1, np.int64))
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, Ragged]]:
    """Yield ``(row slice, UTF-8 bytes)`` for chunks of whole texts. A text over ``max_bytes`` gets its own slice."""
    data, offsets = to_ragged_bytes(texts)
    start = 0
    while start < len(texts):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        end = min(max(max_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end), Ragged(
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        start = end


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once, including their first occurrences."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    mask = np.zeros(len(keys), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices + 1]] = True
    return mask
