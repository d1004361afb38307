"""Tests for atomic table commits and scratch space cleanup."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from quakelight.errors import ConflictError, InputError
from quakelight.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_workspace_dir,
)
from quakelight.sources.store import Store, Table
from tests.support.rows import collect_columns

AMOUNTS = Table("amounts", ("key",), "key DIV 10")
AMOUNTS_SCHEMA = "key int, amount bigint"


@pytest.fixture
def path(spark, table, tmp_path) -> str:
    store = Store(spark, str(tmp_path))
    store.replace(AMOUNTS, table([(1, 10), (2, 20), (-15, 30)], AMOUNTS_SCHEMA))
    store.commit(stage="first")
    return str(tmp_path)


def amounts(spark, path) -> list[int]:
    return collect_columns(Store(spark, path).read(AMOUNTS), "key")["amount"]


def test_changes_are_invisible_until_committed(spark, table, path):
    store = Store(spark, path)
    store.merge(AMOUNTS, table([(2, 21), (40, 40)], AMOUNTS_SCHEMA))
    assert amounts(spark, path) == [30, 10, 20]
    store.commit(stage="second")
    assert amounts(spark, path) == [30, 10, 21, 40]
    assert Store(spark, path).facts == {"stage": "second"}


def test_merge_rewrites_only_affected_partitions(spark, table, path):
    store = Store(spark, path)
    dirs_before = set(store.folders_of(AMOUNTS.name))
    store.merge(
        AMOUNTS,
        table([(2, 1)], AMOUNTS_SCHEMA),
        lambda df: df.groupBy("key").sum("amount").toDF("key", "amount"),
    )
    store.commit()
    assert amounts(spark, path) == [30, 10, 21]
    assert len(dirs_before & set(store.folders_of(AMOUNTS.name))) == 1


def test_small_merges_write_only_changed_rows_until_compaction(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("quakelight.sources.store.MAX_PATCHES", 2)
    large_table = AMOUNTS._replace(partition="key % 2")
    store = Store(spark, str(tmp_path))
    store.replace(
        large_table, spark.range(40_000).selectExpr("int(id) AS key", "id AS amount")
    )
    rows_written = []
    for merge_count, key in enumerate((4, 6, 40_000), start=1):
        dirs_before = set(store.folders_of(large_table.name))
        changes_df = table([(2, 1), (key, 100)], AMOUNTS_SCHEMA)
        store.merge(
            large_table,
            changes_df,
            lambda df: df.groupBy("key").sum("amount").toDF("key", "amount"),
        )
        store.commit()
        store = Store(spark, str(tmp_path))
        (new_dir,) = set(store.folders_of(large_table.name)) - dirs_before
        rows_written.append(spark.read.parquet(str(tmp_path / new_dir)).count())
        assert store.read(large_table).where("key = 2").collect() == [
            (2, 2 + merge_count)
        ]
        assert (
            store.read(large_table).groupBy().sum("amount").first()[0]
            == sum(range(40_000)) + 101 * merge_count
        )
    assert (
        rows_written == [2, 2, 20_001] and len(store.folders_of(large_table.name)) == 2
    )


def test_small_appends_are_compacted(spark, table, path, monkeypatch):
    monkeypatch.setattr("quakelight.sources.store.MAX_FOLDERS", 2)
    store = Store(spark, path)
    for key in (3, 4):
        store.append(AMOUNTS, table([(key, key)], AMOUNTS_SCHEMA))
    store.commit()
    assert amounts(spark, path) == [30, 10, 20, 3, 4]
    assert len(store.folders_of(AMOUNTS.name)) == 2


def test_failed_write_leaves_table_unchanged(spark, path):
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "IF(id = 3, raise_error('stopped'), id) AS amount"
    )
    with pytest.raises(Exception, match="stopped"):
        Store(spark, path).replace(AMOUNTS, failing_df)
    assert amounts(spark, path) == [30, 10, 20]


def test_concurrent_commit_raises_conflict_error(spark, path):
    first_writer = Store(spark, path)
    second_writer = Store(spark, path)
    first_writer.commit(winner="first")
    with pytest.raises(ConflictError):
        second_writer.commit(winner="second")


def test_store_opens_at_latest_version(spark, path):
    for version in range(2, 11):
        Store(spark, path).commit(number=version)
        assert (
            Store(spark, path).version == Store(spark, path).facts["number"] == version
        )


def test_empty_table_keeps_schema_and_unknown_table_raises(spark, table, path):
    store = Store(spark, path)
    assert collect_columns(store.replace(AMOUNTS, table([], AMOUNTS_SCHEMA))) == {
        "key": [],
        "amount": [],
    }
    with pytest.raises(InputError, match="no table other"):
        store.read("other")


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(uri.removeprefix("file:"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(conf={CHECKPOINT_SETTING: "hdfs://shared/checkpoints/"})
    cluster_session.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    assert get_workspace_dir(cluster_session) == "hdfs://shared/checkpoints/quakelight"
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_workspace_dir(cluster_session)
