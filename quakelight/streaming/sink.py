"""An exactly-once ``foreachBatch`` sink that applies micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quakelight.sources.scratch import scratch_scope
from quakelight.sources.store import Store

UpdateFn = Callable[[Store, DataFrame], None]


def apply_batch(
    store: Store, update_fn: UpdateFn, batch_df: DataFrame, batch_id: int
) -> None:
    """Commit a micro-batch's changes together with its batch ID, unless that batch is already committed."""
    if batch_id <= store.facts.get("last_batch", -1):
        # Stateful queries only save state when a batch is evaluated, so a retried batch must still be executed.
        batch_df.write.format("noop").mode("append").save()
        return
    with scratch_scope(store.spark):
        update_fn(store, batch_df)
        store.commit(last_batch=batch_id)


def build_store_writer(
    stream_df: DataFrame, path: str, update_fn: UpdateFn
) -> DataStreamWriter:
    """Build a stream writer that updates the store at ``path``. The caller sets the trigger and starts it.

    The checkpoint is kept inside the store, so restarting on the same path resumes the query. Use one store per stream.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(Store(stream_df.sparkSession, path), update_fn, batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{path}/_checkpoint"
    )
