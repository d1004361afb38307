"""Locate, read and validate the input tables in a data directory.

A table is ``<table>.parquet`` or ``<table>.csv``, as a file or directory. A store named ``<table>`` takes precedence
over both, so job output written there, such as a derived shutdown calendar, becomes the input of all other jobs.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quakelight.errors import InputError
from quakelight.sources.exports import read_export
from quakelight.sources.files import (
    StoragePath,
    file_stream_reader,
    estimate_input_bytes,
)
from quakelight.sources.schemas import SCHEMAS
from quakelight.sources.store import Store

# Approximate maximum size of a Parquet row group. Each row group is read by a single task.
ROW_GROUP_BYTES = 128 * 2**20


def locate_table(spark: SparkSession, data_dir: str, table: str) -> Store | StoragePath:
    """Return the store or path that contains an input table."""
    store = Store(spark, f"{data_dir}/{table}")
    if table in store.table_names:
        return store
    for extension in ("parquet", "csv"):
        location = StoragePath(spark, f"{data_dir}/{table}.{extension}")
        if location.exists():
            return location
    raise InputError(
        f"input {table} is missing: {data_dir} holds neither {table}.parquet nor {table}.csv"
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw input table and validate its schema."""
    source = locate_table(spark, data_dir, table)
    if isinstance(source, Store):
        return SCHEMAS[table].check(source.read(table), table)
    if source.path.endswith(".csv"):
        return read_export(spark, source.path, table)
    return SCHEMAS[table].check(spark.read.parquet(source.path), table)


def read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream an input table from Parquet files, which must be fully written before being moved into ``folder``."""
    schema_ddl = ", ".join(
        f"{name} {sql_type}" for name, sql_type in SCHEMAS[table].types.items()
    )
    return (
        file_stream_reader(spark)
        .schema(schema_ddl)
        .parquet(folder, recursiveFileLookup=True)
    )


def spread(df: DataFrame, sort_columns: Sequence[str] = ()) -> DataFrame:
    """Repartition a DataFrame that may be too small to use all cores, ahead of expensive per-row work.

    If ``sort_columns`` is given, range-partition by those columns and sort within each partition.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_input_bytes(df) >= num_cores * ROW_GROUP_BYTES:
        return df
    return (
        df.repartitionByRange(num_cores, *sort_columns).sortWithinPartitions(
            *sort_columns
        )
        if sort_columns
        else df.repartition(num_cores)
    )


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Using Arrow embeds them in the query plan as a local relation."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
