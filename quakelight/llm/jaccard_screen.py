"""Lossless prefilter for the Jaccard join that counts the shingles unique to each document.

A document can only match another if few of its shingles are missing from it. Most documents have far more unique
shingles than that, and the low end of the hash range is enough to show it. All documents use the same hash cutoff, so
a shingle seen once below it is unique in the corpus. A hash collision can only hide a unique shingle, so it may cause
a false positive but never a false negative.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quakelight.functions.columns import aggregate_by
from quakelight.llm.batches import (
    Ragged,
    to_ragged_bytes,
    is_duplicated,
    iter_text_slices,
)
from quakelight.llm.words import shingle_sets

# Approximate number of shingles a task keeps in memory, both when partitioning and when counting a bucket.
HELD_SHINGLES = 3_000_000
MIN_BUCKETS = 256


def count_unique_shingles(
    texts: DataFrame, shingle_words: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return ``n_own`` per ``doc_id``, a lower bound on the number of its shingles that occur in no other row.

    ``total_shingles`` is the corpus-wide shingle count. Shingles are packed for the shuffle at four bytes each, in one
    row per task and bucket. A shingle repeated within a task is shuffled once and without its document ids, so
    frequent passages do not skew their buckets.
    """
    sample_fraction = min(2 * (1 - threshold), 1)
    buckets = max(
        MIN_BUCKETS, math.ceil(total_shingles * sample_fraction / HELD_SHINGLES)
    )
    partition_fn = partial(
        _partition_shingles,
        shingle_words=shingle_words,
        last_hash=int(sample_fraction * (2**64 - 1)),
        buckets=buckets,
    )
    packets = texts.mapInArrow(
        partition_fn, "bucket bigint, single binary, owners binary, repeated binary"
    )
    counts = packets.groupBy("bucket").applyInArrow(
        _count_unique_in_bucket, "doc_id bigint, n_own bigint"
    )
    return aggregate_by(counts, ["doc_id"], n_own="sum(n_own)")


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, last_hash: int, buckets: int
):
    keys, doc_ids, num_buffered = [], [], 0
    for batch in batches:
        batch_ids = batch["doc_id"].to_numpy()
        for rows, texts in iter_text_slices(batch["text"]):
            sets = shingle_sets(texts, shingle_words)
            sampled = sets.where(sets.values <= last_hash)
            keys.append(
                ((sampled.values >> 32) % buckets << 32) | (sampled.values & 0xFFFFFFFF)
            )
            doc_ids.append(np.repeat(batch_ids[rows], sampled.lengths))
            num_buffered += len(sampled.values)
            if num_buffered >= HELD_SHINGLES:
                yield _pack_buckets(np.concatenate(keys), np.concatenate(doc_ids))
                keys, doc_ids, num_buffered = [], [], 0
    if num_buffered:
        yield _pack_buckets(np.concatenate(keys), np.concatenate(doc_ids))


def _pack_buckets(keys: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
    """Pack ``keys`` into one row per bucket. Each key is a bucket id followed by the low 32 bits of the shingle hash."""
    is_repeated = is_duplicated(keys)
    repeated_keys = np.unique_counts(keys[is_repeated]).values
    # Preserve input order within each bucket so the document ids compress well.
    indices = np.flatnonzero(~is_repeated).view(np.uint64)
    indices = np.sort((keys[indices] >> 32 << 32) | indices) & 0xFFFFFFFF
    singleton_keys = keys[indices]
    buckets = np.flatnonzero(np.bincount((keys >> 32).view(np.int64)))

    def split_by_bucket(values: np.ndarray, sorted_keys: np.ndarray) -> pa.BinaryArray:
        starts = np.searchsorted((sorted_keys >> 32).view(np.int64), buckets)
        return Ragged(values, np.append(starts, len(values))).as_binary()

    return pa.record_batch(
        {
            "bucket": buckets,
            "single": split_by_bucket(singleton_keys.astype(np.uint32), singleton_keys),
            "owners": split_by_bucket(doc_ids[indices], singleton_keys),
            "repeated": split_by_bucket(repeated_keys.astype(np.uint32), repeated_keys),
        }
    )


def _count_unique_in_bucket(packets: pa.Table) -> pa.Table:
    singleton_keys, repeated_keys = (
        to_ragged_bytes(packets[name], np.uint32).values
        for name in ("single", "repeated")
    )
    is_shared = is_duplicated(np.concatenate([singleton_keys, repeated_keys]))[
        : len(singleton_keys)
    ]
    doc_ids, counts = np.unique_counts(
        to_ragged_bytes(packets["owners"], np.int64).values[~is_shared]
    )
    return pa.table({"doc_id": doc_ids, "n_own": counts})
