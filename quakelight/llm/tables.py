"""Helpers for reading the corpus tables and materializing intermediate results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quakelight.errors import InputError
from quakelight.session import default_settings
from quakelight.sources.files import StoragePath, estimate_input_bytes
from quakelight.sources.scratch import materialize

# A table this small is often a single row group, which would be processed by a single task.
SMALL_TABLE_BYTES = 32 * 2**20

# By default a Python task receives 64 MB of text per batch, of which the JVM and Python each hold several copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "6m"

_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the Parquet tables ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    path = f"{data_dir}/{table}.parquet"
    if not StoragePath(spark, path).exists():
        raise InputError(
            f"input {table} is missing: {data_dir} holds no {table}.parquet"
        )
    return spark.read.parquet(path)


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size, unless the session already configures one.

    Spark reads the setting at execution time, so it is not restored afterwards.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Prepare for expensive per-row work: use small Arrow batches, and repartition only if the table is small."""
    use_small_batches(df.sparkSession)
    if estimate_input_bytes(df) > SMALL_TABLE_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, and clean up its shuffle files to free disk space on the executors."""
    with default_settings(df.sparkSession, _WRITE_CONF):
        return materialize(df)


def let_bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into top-level columns, replacing existing columns of the same name.

    The struct passes through a generator, so that downstream filters reuse it instead of recomputing it.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.drop(*field_names).select("*", F.inline(F.array(struct_col)))
