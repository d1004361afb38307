"""Shuffle documents deterministically into pools: sets of tokenized documents that one task can pack in memory."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelight.llm.batches import Ragged
from quakelight.llm.tables import use_small_batches
from quakelight.llm.tokens import CachingEncoder, TokenizerFile

SHARD_BYTES = 64 * 2**20
POOL_TOKENS = 2**22
POOL_DOCUMENTS = 2**17

# A small corpus is still split into up to this many shards, as long as each gets a few thousand documents.
MIN_SHARDS = 8
MIN_SHARD_BYTES = 4 * 2**20


class Segment(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` of the pool's document at index ``document``."""

    document: int
    start: int
    length: int


class TokenPool(NamedTuple):
    """Document ids and their token arrays, each ending with the separator token."""

    doc_ids: list[int | None]
    tokens: list[np.ndarray]

    def pieces(self, max_length: int) -> list[Segment]:
        """Return one segment per document, splitting those over ``max_length`` into full segments and a remainder."""
        return [
            Segment(doc_index, start, min(max_length, len(tokens) - start))
            for doc_index, tokens in enumerate(self.tokens)
            for start in range(0, len(tokens), max_length)
        ]

    def tokens_of(self, segment: Segment) -> np.ndarray:
        return self.tokens[segment.document][
            segment.start : segment.start + segment.length
        ]


def map_pools(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    separator_id: int,
    pack_fn: Callable[[int, Iterator[TokenPool]], Iterable[pa.RecordBatch]],
    schema: str,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Call ``pack_fn`` once per shard, with the shard id and an iterator over its pools.

    Documents are partitioned and sorted by a hash of id and text. This mixes sources, spreads out groups of duplicates,
    and makes the pools independent of input partitioning, cluster size and task retries.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    total_bytes = texts.selectExpr(
        "coalesce(sum(octet_length(text)), 0) + 64 * count(*)"
    ).first()[0]
    num_shards = max(
        math.ceil(total_bytes / SHARD_BYTES),
        min(MIN_SHARDS, math.ceil(total_bytes / MIN_SHARD_BYTES)),
        1,
    )

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_fn(
            TaskContext.get().partitionId(),
            _iter_pools(batches, tokenizer, separator_id, pool_tokens),
        )

    shuffled = texts.withColumn("lot", F.xxhash64("doc_id", "text")).repartition(
        num_shards, "lot"
    )
    return (
        shuffled.sortWithinPartitions("lot", "doc_id")
        .drop("lot")
        .mapInArrow(pack_shard, schema)
    )


def _iter_pools(
    batches: Iterator[pa.RecordBatch],
    tokenizer: TokenizerFile,
    separator_id: int,
    pool_tokens: int,
):
    encoder = CachingEncoder(tokenizer)
    pool = TokenPool([], [])
    num_tokens = 0
    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        for rows, ids in encoder.encode(batch["text"]):
            terminated_ids = Ragged.of_lengths(
                np.insert(ids.values, ids.bounds[1:], separator_id), ids.lengths + 1
            )
            for doc_id, tokens in zip(doc_ids[rows], terminated_ids.rows()):
                pool.doc_ids.append(doc_id)
                pool.tokens.append(tokens)
                num_tokens += len(tokens)
                if num_tokens >= pool_tokens or len(pool.tokens) >= POOL_DOCUMENTS:
                    yield pool
                    pool, num_tokens = TokenPool([], []), 0
    if num_tokens:
        yield pool
