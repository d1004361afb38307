"""Token ids as NumPy matrices that a trainer can memory-map, packed with the best-fit decreasing algorithm.

Only documents longer than the context are split, and no tokens are dropped. Each matrix is three ``.npy`` files:

- ``input_ids``: one row per sequence, as uint16 if the vocabulary fits and uint32 otherwise.
- ``cu_seqlens``: the start offset of each segment in the flattened matrix, plus the final end offset, as expected by
  variable-length attention. A row's padding is a separate segment.
- ``position_resets``: one bit per token, set where the position id resets to 0.
"""

import io
import zlib
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from quakelight.llm.batches import lengths_to_offsets, concat_ranges
from quakelight.llm.pools import POOL_TOKENS, Segment, TokenPool, map_pools
from quakelight.llm.task_files import create_output_dir, create_file, open_file
from quakelight.llm.tokens import TokenizerFile

INDEX_FOLDER = "index"

_ARRAY_NAMES = ("input_ids", "cu_seqlens", "position_resets")
_INDEX_SCHEMA = pa.schema(
    {
        "matrix": pa.string(),
        "row": pa.int32(),
        "n_tokens": pa.int32(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "doc_starts": pa.list_(pa.int64()),
        "ids_crc32": pa.int64(),
    }
)


class TokenMatrix(NamedTuple):
    """The trainer inputs for one matrix; ``position_ids`` has the same shape as ``input_ids``."""

    input_ids: np.ndarray
    cu_seqlens: np.ndarray
    position_ids: np.ndarray


def write_token_matrices(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    separator_id: int,
    context_length: int = 2048,
    padding_id: int = 0,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Write all documents, each followed by the separator, as packed matrices in a new ``folder``; return the index.

    The index is written last, as Parquet, with one row per sequence: its ``matrix`` and ``row``, ``n_tokens`` and
    ``cu_seqlens`` excluding padding, each segment's source (``doc_ids``, ``doc_starts``), and the CRC-32 of its token
    ids as little-endian uint32s.

    Null or empty text yields just the separator. Every row is written, including those with a null or duplicate id.
    Segments of equal length are placed in pool order. An empty table produces an empty index and no matrices.
    """
    if context_length < 1:
        raise ValueError("the context must hold at least one token")
    spark = docs.sparkSession
    folder = create_output_dir(spark, folder)
    max_token_id = max(
        *Tokenizer.from_str(tokenizer.definition).get_vocab().values(),
        separator_id,
        padding_id,
    )
    id_dtype = "<u2" if max_token_id < 2**16 else "<u4"

    def write_shard(
        shard_id: int, pools: Iterator[TokenPool]
    ) -> Iterator[pa.RecordBatch]:
        for pool_index, pool in enumerate(pools):
            name = f"part-{shard_id:07d}-{pool_index:04d}"
            rows = best_fit_decreasing(pool.pieces(context_length), context_length)
            input_ids = np.full((len(rows), context_length), padding_id, id_dtype)
            index = [
                _fill_row(input_ids, row, pool, segments) | {"matrix": name}
                for row, segments in enumerate(rows)
            ]
            _save_matrix(f"{folder}/{name}", input_ids, rows)
            yield pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)

    schema = from_arrow_schema(_INDEX_SCHEMA)
    index_folder = f"{folder}/{INDEX_FOLDER}"
    map_pools(
        docs, tokenizer, separator_id, write_shard, schema.toDDL(), pool_tokens
    ).write.parquet(index_folder)
    return spark.read.schema(schema).parquet(index_folder)


def load_token_matrix(folder: str, matrix_name: str) -> TokenMatrix:
    """Load one matrix listed in the index, reconstructing ``position_ids`` from the reset bitmap."""

    def load_array(name: str) -> np.ndarray:
        with open_file(f"{folder}/{matrix_name}.{name}.npy") as stream:
            return np.load(io.BytesIO(stream.read()))

    input_ids, cu_seqlens, resets = map(load_array, _ARRAY_NAMES)
    starts = np.flatnonzero(np.unpackbits(resets, axis=1, count=input_ids.shape[1]))
    return TokenMatrix(
        input_ids,
        cu_seqlens,
        concat_ranges(np.diff(starts, append=input_ids.size)).reshape(input_ids.shape),
    )


class _FreeSpaceTree:
    """Rows bucketed by free space, indexed by a segment tree that stores the maximum free space of each subtree."""

    def __init__(self, context_length: int):
        self._leaves = 2 ** context_length.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(context_length + 1)]

    def add(self, row: int, free_space: int) -> None:
        self._rows[free_space].append(row)
        self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit row for ``length`` tokens and return it with its free space, or None if no row fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        row = self._rows[free_space].pop()
        self._refresh(free_space)
        return row, free_space

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        largest = free_space if self._rows[free_space] else 0
        while node and self._largest[node] != largest:
            self._largest[node] = largest
            node, largest = node // 2, max(largest, self._largest[node ^ 1])


def best_fit_decreasing(
    segments: list[Segment], context_length: int
) -> list[list[Segment]]:
    """Place each segment, longest first, in the fullest row that fits it, found in logarithmic time."""
    rows, tree = [], _FreeSpaceTree(context_length)
    for segment in sorted(segments, key=lambda segment: -segment.length):
        row, free_space = tree.take_tightest(segment.length) or (
            len(rows),
            context_length,
        )
        if row == len(rows):
            rows.append([])
        rows[row].append(segment)
        tree.add(row, free_space - segment.length)
    return rows


def _fill_row(
    input_ids: np.ndarray, row: int, pool: TokenPool, segments: list[Segment]
) -> dict:
    """Copy the segments' tokens into one row of ``input_ids``, and return that row's index entry."""
    tokens = np.concatenate(
        [pool.tokens_of(segment) for segment in segments], dtype="<u4"
    )
    input_ids[row, : len(tokens)] = tokens
    return {
        "row": row,
        "n_tokens": len(tokens),
        "cu_seqlens": [0, *accumulate(segment.length for segment in segments)],
        "doc_ids": [pool.doc_ids[segment.document] for segment in segments],
        "doc_starts": [segment.start for segment in segments],
        "ids_crc32": zlib.crc32(tokens),
    }


def _save_matrix(
    path_prefix: str, input_ids: np.ndarray, rows: list[list[Segment]]
) -> None:
    segment_lengths = []
    for row in rows:
        lengths = [segment.length for segment in row]
        segment_lengths += [*lengths, input_ids.shape[1] - sum(lengths)]
    cu_seqlens = lengths_to_offsets(
        [length for length in segment_lengths if length]
    ).astype("<i4")
    resets = np.zeros(input_ids.shape, bool)
    resets.flat[cu_seqlens[:-1]] = True
    for name, values in zip(
        _ARRAY_NAMES, (input_ids, cu_seqlens, np.packbits(resets, axis=1))
    ):
        with create_file(f"{path_prefix}.{name}.npy") as stream:
            np.save(stream, values)
