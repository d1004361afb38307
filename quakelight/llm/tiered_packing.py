"""Hierarchical packing: sequences of several context sizes, grouped into load-balanced training steps.

Attention cost is quadratic in length, so short documents are cheaper in short sequences. Each document is routed to
the smallest tier that fits it. Tiers are packed from longest to shortest, and leftover space is filled from the
shorter tiers. Sequences of the same tier and similar cost then form a step, so that no device becomes a straggler.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quakelight.llm.batches import Ragged
from quakelight.llm.pools import POOL_TOKENS, Segment, TokenPool, map_pools
from quakelight.llm.tokens import TokenizerFile

TIERS = (512, 1024, 2048)

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "tier",
    "step_id",
    "device",
)
_SCHEMA = (
    ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS) + ", token_ids binary"
)
_IDS_PER_SHARD = 2**32


def pack_in_tiers(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    separator_id: int,
    tiers: Sequence[int] = TIERS,
    devices: int = 8,
    max_padding: int = 0,
    pool_tokens: int = POOL_TOKENS,
) -> DataFrame:
    """Pack each document's tokens and a trailing separator, so that every token belongs to exactly one segment.

    Returns one row per segment: ``doc_id``, ``start``, ``length`` and ``doc_tokens`` locate it in its document;
    ``sequence_id`` and ``offset`` in a sequence of ``tier`` tokens; ``step_id`` and ``device`` in the training
    schedule, where each device's token budget per step is the largest tier. ``token_ids`` holds little-endian uint32s.

    Free space above ``max_padding`` that fits no whole document is filled by splitting one, so by default only the last
    sequence of a pool is not full. Null or empty text yields just the separator. Every row is packed, including those
    with a null or duplicate id. Documents of equal length are taken in pool order.
    """
    tiers = sorted(set(tiers))
    if not tiers or min(tiers[0], devices) < 1 or max_padding < 0:
        raise ValueError(
            "tiers and devices must be positive, and max_padding not negative"
        )

    def pack_shard(
        shard_id: int, pools: Iterator[TokenPool]
    ) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(shard_id * _IDS_PER_SHARD)
        step_ids = count(shard_id * _IDS_PER_SHARD)
        for pool in pools:
            for tier, sequences in fill_tiers(
                pool.pieces(tiers[-1]), tiers, max_padding
            ).items():
                steps = balance_steps(sequences, devices, tiers[-1] // tier)
                yield _build_segment_batch(pool, tier, steps, sequence_ids, step_ids)

    return map_pools(docs, tokenizer, separator_id, pack_shard, _SCHEMA, pool_tokens)


class _PendingSegments:
    """Segments that have not been packed yet, indexed by length."""

    def __init__(self, segments: Iterable[Segment]):
        self.lengths: list[int] = []
        self._by_length: dict[int, list[Segment]] = defaultdict(list)
        for segment in segments:
            self.add(segment)

    def add(self, segment: Segment) -> None:
        if not self._by_length[segment.length]:
            insort(self.lengths, segment.length)
        self._by_length[segment.length].append(segment)

    def take_longest(self, max_length: int) -> Segment | None:
        """Remove and return the longest segment of at most ``max_length`` tokens, or None if there is none."""
        index = bisect_right(self.lengths, max_length) - 1
        if index < 0:
            return None
        bucket = self._by_length[self.lengths[index]]
        if len(bucket) == 1:
            del self.lengths[index]
        return bucket.pop()

    def cut_shortest(self, length: int) -> Segment:
        """Split off and return the first ``length`` tokens of the shortest segment, leaving the remainder pending."""
        segment = self.take_longest(self.lengths[0])
        self.add(
            Segment(segment.document, segment.start + length, segment.length - length)
        )
        return segment._replace(length=length)


def fill_tiers(
    segments: list[Segment], tiers: Sequence[int], max_padding: int = 0
) -> dict[int, list[list[Segment]]]:
    """Pack segments into sequences and return them by tier. ``tiers`` must be in ascending order.

    The longest pending segment starts a sequence in the smallest tier that fits it. The remaining space is filled
    greedily with the longest segments that fit, so those of the same tier come before those of shorter tiers.
    """
    pending = _PendingSegments(reversed(segments))
    packed = defaultdict(list)
    while pending.lengths:
        tier = tiers[bisect_left(tiers, pending.lengths[-1])]
        sequence, free_space = [], tier
        while segment := pending.take_longest(free_space):
            sequence.append(segment)
            free_space -= segment.length
        if free_space > max_padding and pending.lengths:
            sequence.append(pending.cut_shortest(free_space))
        packed[tier].append(sequence)
    return packed


def attention_cost(sequence: Iterable[Segment]) -> int:
    """Return the sum of squared segment lengths, since tokens attend only within their own segment."""
    return sum(segment.length**2 for segment in sequence)


def balance_steps(
    sequences: list[list[Segment]], devices: int, per_device: int
) -> list[list[tuple[int, list[Segment]]]]:
    """Group sequences of similar cost into steps of (device, sequence) pairs, assigning devices in snake order."""
    ranked = sorted(sequences, key=attention_cost, reverse=True)
    step_size = devices * per_device
    snake_order = [*range(devices), *reversed(range(devices))] * per_device
    return [
        list(zip(snake_order, ranked[start : start + step_size]))
        for start in range(0, len(ranked), step_size)
    ]


def _build_segment_batch(
    pool: TokenPool,
    tier: int,
    steps: list,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
):
    rows, tokens = [], []
    for step, step_id in zip(steps, step_ids):
        for (device, sequence), sequence_id in zip(step, sequence_ids):
            offset = 0
            for segment in sequence:
                doc_id = pool.doc_ids[segment.document]
                doc_tokens = len(pool.tokens[segment.document])
                rows.append(
                    (
                        doc_id,
                        segment.start,
                        segment.length,
                        doc_tokens,
                        sequence_id,
                        offset,
                        tier,
                        step_id,
                        device,
                    )
                )
                tokens.append(pool.tokens_of(segment))
                offset += segment.length
    columns = {
        name: pa.array(values, pa.int64())
        for name, values in zip(_NUMERIC_COLUMNS, zip(*rows))
    }
    token_ids = Ragged.of_lengths(
        np.concatenate(tokens, dtype="<u4"), columns["length"].to_numpy()
    )
    return pa.record_batch({**columns, "token_ids": token_ids.as_binary()})
