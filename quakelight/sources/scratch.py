"""Scratch storage under the cluster's shared checkpoint directory."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quakelight.sources.files import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope_dir: ContextVar[StoragePath | None] = ContextVar(
    "scratch_scope", default=None
)
_app_scratch_dirs: dict[tuple[str, str], StoragePath] = {}


def get_workspace_dir(spark: SparkSession) -> str:
    """Return this library's subdirectory of the checkpoint directory. Local mode falls back to the warehouse."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
            )
        shared_dir = spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared_dir.rstrip('/')}/quakelight"


def _get_app_scratch_dir(spark: SparkSession) -> StoragePath:
    cache_key = (spark.sparkContext.applicationId, get_workspace_dir(spark))
    if cache_key not in _app_scratch_dirs:
        _app_scratch_dirs[cache_key] = StoragePath(
            spark, get_workspace_dir(spark)
        ).folder_until_exit()
    return _app_scratch_dirs[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up with the enclosing :func:`scratch_scope` or else at application exit."""
    return f"{(_scratch_scope_dir.get() or _get_app_scratch_dir(spark)).path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's scratch data on exit, so that long-running streams do not accumulate it."""
    with StoragePath(spark, get_workspace_dir(spark)).temporary_folder() as temp_dir:
        token = _scratch_scope_dir.set(temp_dir)
        try:
            yield
        finally:
            _scratch_scope_dir.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet files and read it back, so that it is computed only once.

    The files survive executor loss, allow column pruning, and give Spark accurate size statistics,
    so the result is broadcast in a join only if it is small enough.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
