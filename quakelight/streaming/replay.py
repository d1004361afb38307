"""Replay stored tables through a streaming job in arrival order, for backfills and catch-up runs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quakelight.functions.columns import with_columns
from quakelight.functions.numbers import double_array
from quakelight.functions.times import epoch_micros
from quakelight.session import MANY_FILES_SETTINGS, default_settings
from quakelight.sources.files import StoragePath, file_stream_reader
from quakelight.sources.landing import read_landing, read_landing_stream, write_landing
from quakelight.sources.store import Store

DEFAULT_NUM_DELIVERIES = 3


@dataclass(frozen=True)
class Archive:
    """Historical rows to replay as Parquet files, with a unique ``key`` column and an ``arrival`` timestamp column."""

    rows: DataFrame
    key: str
    arrival: str = "received_at"

    def stage(
        self, folder: StoragePath, num_deliveries: int, landing_dir: StoragePath
    ) -> None:
        """Stage all rows whose keys are not in ``landing_dir``, however old, as deliveries of roughly equal size."""
        is_first_run = not landing_dir.names()
        new_rows = (
            self.rows
            if is_first_run
            else self.rows.join(self.read(landing_dir), self.key, "left_anti")
        )
        arrival_micros = epoch_micros(self.arrival)
        quantiles = double_array(i / num_deliveries for i in range(num_deliveries))
        boundaries = new_rows.selectExpr(
            f"percentile_approx({arrival_micros}, {quantiles}, 100)"
        ).first()[0]
        if boundaries:
            delivery_expr = " + ".join(
                [
                    "0",
                    *(
                        f"int({arrival_micros} > {boundary}L)"
                        for boundary in boundaries[1:]
                    ),
                ]
            )
            self.write(with_columns(new_rows, delivery=delivery_expr), folder)
        elif is_first_run:
            # An empty file still triggers a micro-batch, which creates the job's tables.
            (folder / "delivery=0/empty").create("")

    def write(self, df: DataFrame, folder: StoragePath) -> None:
        df.write.partitionBy("delivery").parquet(folder.path)

    def read(self, folder: StoragePath) -> DataFrame:
        return folder.spark.read.schema(self.rows.schema).parquet(
            folder.path, recursiveFileLookup=True
        )

    def watch(self, folder: StoragePath) -> DataFrame:
        return (
            file_stream_reader(folder.spark)
            .schema(self.rows.schema)
            .parquet(folder.path, recursiveFileLookup=True)
        )


@dataclass(frozen=True)
class UploadArchive(Archive):
    """Uploads to replay as their original CSV files. Empty files are written as a blank line so the stream sees them."""

    key: str = "file_id"
    arrival: str = "uploaded_at"

    def write(self, df: DataFrame, folder: StoragePath) -> None:
        write_landing(
            df, folder.path, subfolder="concat('delivery=', delivery)", if_empty="\n"
        )

    def read(self, folder: StoragePath) -> DataFrame:
        return read_landing(folder.spark, folder.path)

    def watch(self, folder: StoragePath) -> DataFrame:
        return read_landing_stream(folder.spark, folder.path)


def replay(
    archives: Sequence[Archive],
    build_writer: Callable[..., DataStreamWriter],
    path: str,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> Store:
    """Run ``build_writer(*streams, path)`` over the rows not yet replayed to ``path`` and return the resulting store.

    Each delivery is moved into the stream's source directories as a unit, then the query runs from its checkpoint
    until it has caught up. An interrupted replay resumes with the deliveries that are still staged.
    """
    spark = archives[0].rows.sparkSession
    replay_state = Store(spark, f"{path}/_replay")
    feeds = {f"feed-{i}": archive for i, archive in enumerate(archives)}
    if not replay_state.facts.get("staged"):
        staging_dir = replay_state.new_folder("staged")
        for name, archive in feeds.items():
            (replay_state.location / name).make_folder()
            archive.stage(
                replay_state.location / f"{staging_dir}/{name}",
                num_deliveries,
                replay_state.location / name,
            )
        replay_state.commit(staged=staging_dir, deliveries=num_deliveries)

    streams = [
        archive.watch(replay_state.location / name) for name, archive in feeds.items()
    ]
    writer = build_writer(*streams, path).trigger(availableNow=True)
    for delivery in range(replay_state.facts["deliveries"]):
        for name in feeds:
            staged_path = (
                replay_state.location
                / f"{replay_state.facts['staged']}/{name}/delivery={delivery}"
            )
            if staged_path.exists():
                staged_path.publish_as(
                    replay_state.location / f"{name}/{replay_state.version}-{delivery}"
                )
        with default_settings(spark, MANY_FILES_SETTINGS):
            writer.start().awaitTermination()
    replay_state.commit(staged=None)
    return Store(spark, path)
