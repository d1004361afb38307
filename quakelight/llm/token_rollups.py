"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

counts = count_tokens(new_documents, [tokenizer])
TokenRollup(spark, "totals").apply("crawl-07", to_insert_deltas(counts))
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelight.errors import InputError
from quakelight.functions.columns import quoted, aggregate_by
from quakelight.llm.batches import Ragged
from quakelight.llm.tables import checkpoint, repartition_if_small
from quakelight.llm.tokens import CachingEncoder, TokenizerFile
from quakelight.sources.scratch import scratch_scope
from quakelight.sources.store import Store, Table
from quakelight.sources.tables import small_table

KEYS = ("source", "lang", "tokenizer")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

TOTALS = Table("token_totals")
CHANGES = Table("token_changes")
BATCHES = Table("token_batches")

_SCHEMA = ", ".join(
    [*(f"{key} string" for key in KEYS), *(f"{measure} bigint" for measure in MEASURES)]
)


def count_tokens(docs: DataFrame, tokenizers: Sequence[TokenizerFile]) -> DataFrame:
    """Return one row per document and ``tokenizer`` version, replacing ``text`` with ``n_bytes`` and ``n_tokens``.

    Null text is treated as empty. Store the result to avoid re-tokenizing a document when it is deleted or updated.
    """

    @F.arrow_udf("array<bigint>")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = [CachingEncoder(tokenizer) for tokenizer in tokenizers]
        for texts in batches:
            counts = [
                np.concatenate([ids.lengths for _, ids in encoder.encode(texts)])
                for encoder in encoders
            ]
            yield Ragged.of_lengths(
                np.stack(counts, axis=1).ravel(), [len(encoders)] * len(texts)
            ).as_lists()

    versions = F.array(*(F.lit(tokenizer.version) for tokenizer in tokenizers))
    n_bytes = (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes")
    )
    replaced_cols = ("text", "tokenizer", "n_bytes", "n_tokens")
    passthrough_cols = [
        quoted(name) for name in docs.columns if name.lower() not in replaced_cols
    ]
    counts = F.inline(F.arrays_zip(versions, count_tokens_udf("text"))).alias(
        "tokenizer", "n_tokens"
    )
    return repartition_if_small(docs).select(*passthrough_cols, n_bytes, counts)


def to_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that add :func:`count_tokens` rows to the totals. Rows are not deduplicated."""
    return _to_signed_deltas(counts, 1)


def to_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas that subtract :func:`count_tokens` rows from the totals."""
    return _to_signed_deltas(counts, -1)


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas that replace old counts with new ones, even if a document's source or language changes."""
    return to_delete_deltas(before).unionByName(to_insert_deltas(after))


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    key_exprs = (f"CAST({key} AS STRING) AS {key}" for key in KEYS)
    measure_exprs = (
        f"{sign}L * coalesce({measure}, 0) AS {measure}" for measure in MEASURES[1:]
    )
    return counts.selectExpr(*key_exprs, f"{sign}L AS n_docs", *measure_exprs)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums = aggregate_by(
        deltas, KEYS, **{measure: f"sum({measure})" for measure in MEASURES}
    )
    return sums.where(" OR ".join(f"{measure} != 0" for measure in MEASURES))


class TokenRollup:
    """Token totals stored at ``path``. A null source or language is a valid grouping key."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_bytes`` and ``n_tokens`` for every non-empty group."""
        return self._read(Store(self.spark, self.path), TOTALS, _SCHEMA)

    def changes(self) -> DataFrame:
        """Return the change log: the net delta per ``batch_id`` and group. These rows sum to the totals."""
        return self._read(
            Store(self.spark, self.path), CHANGES, f"{_SCHEMA}, batch_id string"
        )

    def apply(self, batch_id: str | int, deltas: DataFrame) -> bool:
        """Apply a batch of signed deltas idempotently. Return False if ``batch_id`` was already applied.

        The totals and the batch id are committed atomically, so a batch can be retried after any failure, as
        ``foreachBatch`` does. Ids need not be increasing, and an empty batch still records its id. A batch that
        subtracts more than a group contains is rejected entirely. Cost scales with the batch size and the number of
        groups, not with the corpus size.
        """
        store = Store(self.spark, self.path)
        batch_id = str(batch_id)
        if (
            store.has(BATCHES)
            and not store.read(BATCHES).where(F.col("batch_id") == batch_id).isEmpty()
        ):
            return False
        with scratch_scope(self.spark):
            net_deltas = checkpoint(_sum_deltas(deltas))
            totals = store.replace(
                TOTALS,
                _sum_deltas(self._read(store, TOTALS, _SCHEMA).unionByName(net_deltas)),
            )
            if invalid_row := totals.where(
                "n_docs <= 0 OR n_bytes < 0 OR n_tokens < 0"
            ).first():
                raise InputError(
                    f"batch {batch_id} deletes what was never inserted, leaving {invalid_row.asDict()}"
                )
            store.append(CHANGES, net_deltas.withColumn("batch_id", F.lit(batch_id)))
            store.append(
                BATCHES, small_table(self.spark, [(batch_id,)], "batch_id string")
            )
        store.commit()
        return True

    def _read(self, store: Store, table: Table, schema: str) -> DataFrame:
        return (
            store.read(table)
            if store.has(table)
            else small_table(self.spark, [], schema)
        )
