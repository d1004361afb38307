"""Crash-safe result tables, stored as Parquet directories and tracked by a versioned commit log.

Data files are immutable. A transaction writes new directories and then one small commit file listing the current
ones, so readers see a consistent snapshot across all of a job's tables. A merge rewrites only the affected
partitions (copy-on-write). A small merge writes only its own rows, as a patch applied at read time (merge-on-read).
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quakelight.errors import InputError
from quakelight.functions.columns import with_columns
from quakelight.operators.lookups import split_by_bloom_filter
from quakelight.session import required_shuffle_partitions
from quakelight.sources.files import (
    StoragePath,
    estimate_input_bytes,
    is_small,
    estimate_input_bytes_or_zero,
)
from quakelight.sources.scratch import materialize

log = logging.getLogger(__name__)

# Partition granularity for new tables. If unset, a larger cluster gets finer partitions.
PARTITION_DAYS_SETTING = "spark.quakelight.partitionDays"
PARTITION_BUCKETS_SETTING = "spark.quakelight.partitionBuckets"
CORE_DAYS_PER_PARTITION = 1024

# Compact a partition once appends have fragmented it into more than this many directories.
MAX_FOLDERS = 64

# Write a merge as a patch only if it is below this fraction of the affected data and each partition is under the patch limit.
MAX_PATCH_FRACTION = 0.1
MAX_PATCHES = 8

# Updates of at least this fraction of the affected data are merged by union and reduce instead of a join.
BULK_MERGE_FRACTION = 0.02

# Approximate Parquet bytes that one task can sort without spilling, even on a small executor.
TASK_BYTES = 8 * 2**20

# Reduces a DataFrame to one row per key. Rows whose key is already unique must pass through unchanged.
Reducer = Callable[[DataFrame, Sequence[str]], DataFrame]

_LAYER_COLUMN = "_layer"
_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class Table(NamedTuple):
    """A table definition: the merge ``key`` and a ``partition`` expression that must depend only on the key."""

    name: str
    key: tuple[str, ...] = ()
    partition: str | None = None


def partition_by_time(time_column: str) -> str:
    """Return a partition expression for equal-width date ranges, so that a batch touches few partitions."""
    return f"floor(unix_date(date({time_column})) / {{days}})"


def partition_by_hash(column: str) -> str:
    """Return a hash partition expression, for a column with no useful ordering."""
    return f"pmod(xxhash64({column}), {{buckets}})"


class Store:
    """A snapshot of a store's latest commit, plus this instance's uncommitted changes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = StoragePath(spark, path)
        self.version = self._latest_version()
        manifest = (
            json.loads(self._commit_file(self.version).read_text())
            if self.version
            else {}
        )
        self.facts: dict[str, Any] = manifest.get("facts", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def fingerprint(self) -> str:
        """Return a short digest that changes with every commit."""
        return self._commit_file(self.version).fingerprint()

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def read(self, table: Table | str, near: DataFrame | None = None) -> DataFrame:
        """Read a table. If ``near`` is given, prune to the partitions that its rows map to."""
        name = table if isinstance(table, str) else table.name
        if name not in self._tables:
            raise InputError(
                f"{self.location.path} has no table {name}; its tables are {self.table_names}"
            )
        return self._read_parts(
            name,
            self._tables[name]["parts"] if near is None else self._parts_of(name, near),
        )

    def replace(self, table: Table | str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return it as read back from storage."""
        table = Table(table) if isinstance(table, str) else table
        self._tables.pop(table.name, None)
        self.append(table, rows)
        return self.read(table)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows without checking for existing keys. The first write sets the schema and partitioning."""
        if not self.has(table):
            self._create(table, rows.schema)
        self._list(table, self._write(table.name, rows))

    def merge(
        self,
        table: Table,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``updates``, replacing stored rows with matching keys or applying ``merge_fn`` to the union of both."""
        if not self.has(table):
            self.append(table, updates)
            return
        updates = materialize(updates)
        self._join_in(table, updates, self._parts_of(table.name, updates), merge_fn)

    def merge_versions(
        self, table: Table, versions: DataFrame, reducer: Reducer
    ) -> None:
        """Upsert row ``versions``, using ``reducer`` to deduplicate the new and stored rows by key.

        An initial load or a large batch uses one shuffle to both co-locate duplicate keys and lay out the output files.
        Nearly all stored rows without a new version bypass the shuffle and are rewritten by the task that reads them.
        """
        if not self.has(table):
            self._create(table, reducer(versions, table.key).schema)
            rows = self._reduced(table, versions, reducer)
        else:
            updates = materialize(reducer(versions, table.key))
            partitions = self._parts_of(table.name, updates)
            if is_small(updates) or estimate_input_bytes(
                updates
            ) < BULK_MERGE_FRACTION * self._bytes_of(table.name, partitions):
                self._join_in(
                    table, updates, partitions, lambda df: reducer(df, table.key)
                )
                return
            maybe_matched, unmatched = split_by_bloom_filter(
                self._take_out(table.name, partitions), updates, table.key
            )
            deduplicated = self._reduced(
                table, maybe_matched.unionByName(updates), reducer
            )
            rows = deduplicated.unionByName(self._with_part(table.name, unmatched))
        self._list(table, self._write_as_dealt(table.name, rows))

    def folders_of(self, *names: str) -> list[str]:
        """Return the current data directories of the named tables, relative to the store root."""
        listings = [
            self._tables[name].get(kind, {})
            for name in names
            for kind in ("parts", "patches")
        ]
        return [
            folder
            for listing in listings
            for folders in listing.values()
            for folder in folders
        ]

    def new_folder(self, name: str) -> str:
        """Return a unique, unused path relative to the store root."""
        return f"{name}/v{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def commit(self, **facts: Any) -> None:
        """Atomically commit all changes and the ``facts`` metadata. Fails if another writer committed first."""
        self.facts.update(facts)
        temp_file = self.location / f"_commits/draft-{uuid.uuid4().hex}"
        temp_file.create(json.dumps({"tables": self._tables, "facts": self.facts}))
        temp_file.publish_as(self._commit_file(self.version + 1))
        self.version += 1
        log.info(
            "committed version %d of %s: %s",
            self.version,
            self.location.path,
            ", ".join(self.table_names),
        )

    def _create(self, table: Table, schema: StructType) -> None:
        self._tables[table.name] = {
            "schema": schema.jsonValue(),
            "by": self._partitioning(table),
            "parts": {},
        }

    def _list(self, table: Table, new_paths: dict[str, str]) -> None:
        """Register newly written directories in the table metadata and compact fragmented partitions."""
        metadata = self._tables[table.name]
        for partition, path in new_paths.items():
            metadata["parts"].setdefault(partition, []).append(path)
        if fragmented := [
            partition
            for partition in new_paths
            if len(metadata["parts"][partition]) > MAX_FOLDERS
        ]:
            self.append(table, self._take_out(table.name, fragmented))

    def _with_part(self, name: str, rows: DataFrame) -> DataFrame:
        partition_expr = self._tables[name]["by"]
        return (
            with_columns(rows, **{_PARTITION_COLUMN: partition_expr})
            if partition_expr
            else rows
        )

    def _reduced(
        self, table: Table, versions: DataFrame, reducer: Reducer
    ) -> DataFrame:
        """Reduce to one row per key, clustered by table partition into tasks of bounded size."""
        if not self._tables[table.name]["by"]:
            return reducer(versions, table.key)
        key = (_PARTITION_COLUMN, *table.key)
        with_partition = self._with_part(table.name, versions)
        num_tasks = required_shuffle_partitions(
            self.spark, estimate_input_bytes_or_zero(versions), TASK_BYTES
        )
        return reducer(
            (
                with_partition.repartitionByRange(num_tasks, *key)
                if num_tasks
                else with_partition.repartitionByRange(*key)
            ),
            key,
        )

    def _join_in(
        self,
        table: Table,
        updates: DataFrame,
        partitions: list[str],
        merge_fn: Callable[[DataFrame], DataFrame] | None,
    ) -> None:
        """Upsert materialized ``updates`` by joining their keys against the affected partitions."""
        if not partitions:
            return
        key = list(table.key)
        existing = self._read_parts(table.name, partitions)
        updated_keys = updates.select(*key)
        is_patch = self._take_patches(table.name, partitions) and estimate_input_bytes(
            updates
        ) < MAX_PATCH_FRACTION * estimate_input_bytes(existing)
        if merge_fn:
            updates = merge_fn(
                existing.join(updated_keys, key, "left_semi").unionByName(updates)
            )
        if is_patch:
            self._patch(table, updates.to(existing.schema))
        else:
            unchanged = self._take_out(table.name, partitions).join(
                updated_keys, key, "left_anti"
            )
            self.append(table, unchanged.unionByName(updates))

    def _bytes_of(self, name: str, partitions: list[str]) -> int:
        return estimate_input_bytes(self._read_parts(name, partitions))

    def _partitioning(self, table: Table) -> str | None:
        num_cores = self.spark.sparkContext.defaultParallelism
        days = self.spark.conf.get(PARTITION_DAYS_SETTING, None) or max(
            CORE_DAYS_PER_PARTITION // num_cores, 1
        )
        buckets = self.spark.conf.get(PARTITION_BUCKETS_SETTING, None) or num_cores
        return table.partition and table.partition.format(
            days=int(days), buckets=int(buckets)
        )

    def _parts_of(self, name: str, rows: DataFrame) -> list[str]:
        """Collect the distinct partitions that ``rows`` map to: at most one per date or hash bucket."""
        partition_expr = self._tables[name]["by"]
        if not partition_expr:
            return [_DEFAULT_PARTITION]
        return [
            f"{_PARTITION_COLUMN}={value}"
            for (value,) in rows.selectExpr(partition_expr).distinct().collect()
        ]

    def _write(self, name: str, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new directory and return the relative path of each partition."""
        if partition_expr := self._tables[name]["by"]:
            rows = with_columns(rows, **{_PARTITION_COLUMN: partition_expr}).hint(
                "rebalance", _PARTITION_COLUMN
            )
        return self._write_as_dealt(name, rows)

    def _write_as_dealt(self, name: str, rows: DataFrame) -> dict[str, str]:
        """Write without a shuffle, for rows that already have the partition column and are clustered by it."""
        partition_expr = self._tables[name]["by"]
        folder = self.new_folder(name)
        target = self.location / folder
        if not partition_expr:
            rows.write.parquet(target.path)
            return {_DEFAULT_PARTITION: folder}
        rows.write.partitionBy(_PARTITION_COLUMN).parquet(target.path)
        return {
            partition: f"{folder}/{partition}"
            for partition in target.names()
            if partition.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _take_patches(self, name: str, partitions: list[str]) -> bool:
        """Return whether all the given partitions exist and are under the patch limit."""
        patches = self._tables[name].get("patches", {})
        return all(
            partition in self._tables[name]["parts"]
            and len(patches.get(partition, [])) < MAX_PATCHES
            for partition in partitions
        )

    def _patch(self, table: Table, rows: DataFrame) -> None:
        metadata = self._tables[table.name]
        metadata.update(key=list(table.key), layers=metadata.get("layers", 0) + 1)
        for partition, path in self._write(
            table.name, with_columns(rows, **{_LAYER_COLUMN: f"{metadata['layers']}L"})
        ).items():
            metadata.setdefault("patches", {}).setdefault(partition, []).append(path)

    def _paths(self, name: str, kind: str, partitions: Iterable[str]) -> list[str]:
        listing = self._tables[name].get(kind, {})
        return [
            f"{self.location.path}/{folder}"
            for partition in partitions
            for folder in listing.get(partition, [])
        ]

    def _read_parts(self, name: str, partitions: Iterable[str]) -> DataFrame:
        """Read partitions, taking each key's rows from the latest patch containing it, or else from the base files."""
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        base_rows = self.spark.read.schema(schema).parquet(
            *self._paths(name, "parts", partitions)
        )
        if not (patch_paths := self._paths(name, "patches", partitions)):
            return base_rows
        patches = self.spark.read.schema(schema.add(_LAYER_COLUMN, "long")).parquet(
            *patch_paths
        )
        ranked = with_columns(
            patches,
            _rank=f"rank() OVER (PARTITION BY {', '.join(metadata['key'])} ORDER BY {_LAYER_COLUMN} DESC)",
        )
        unpatched = base_rows.join(patches, metadata["key"], "left_anti")
        return (
            ranked.where("_rank = 1").select(*base_rows.columns).unionByName(unpatched)
        )

    def _take_out(self, name: str, partitions: list[str]) -> DataFrame:
        """Remove partitions from the table metadata and return their rows. The data files are not deleted."""
        rows = self._read_parts(name, partitions)
        for partition in partitions:
            self._tables[name]["parts"].pop(partition, None)
            self._tables[name].get("patches", {}).pop(partition, None)
        return rows

    def _commit_file(self, version: int) -> StoragePath:
        return self.location / f"_commits/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no directory listing is needed."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )


def overwrite_table(rows: DataFrame, path: str, table: Table | str) -> DataFrame:
    """Overwrite one table in the store at ``path``, commit, and return the table as read back from storage."""
    store = Store(rows.sparkSession, path)
    stored = store.replace(table, rows)
    store.commit()
    return stored
