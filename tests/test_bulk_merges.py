"""Test that bulk loads and upserts shuffle few rows and keep task size bounded, using synthetic versioned rows."""

from unittest.mock import Mock

import pytest

from quakelight.functions.columns import aggregate_by
from quakelight.operators import lookups
from quakelight.sources.files import estimate_input_bytes
from quakelight.sources.scratch import materialize
from quakelight.sources.store import Store, Table, partition_by_hash

VERSIONS = Table("versions", ("id",), partition_by_hash("id"))


def highest(rows, key):
    return aggregate_by(rows, key, version="max(version)")


@pytest.mark.parametrize("stored_as", [VERSIONS, VERSIONS._replace(partition=None)])
def test_large_upsert_skips_aggregation_for_most_unaffected_rows(
    spark, tmp_path, monkeypatch, stored_as
):
    monkeypatch.setattr("quakelight.sources.files.SMALL_BYTES", 0)
    store = Store(spark, str(tmp_path))
    reducer_spy = Mock(wraps=highest)
    store.merge_versions(
        stored_as,
        spark.range(5000).selectExpr("nullif(id, 0) AS id", "1 AS version"),
        highest,
    )
    updates_df = spark.range(0, 5500, 10).selectExpr(
        "nullif(id, 0) AS id", "IF(id % 20 = 0, 2, 0) AS version"
    )

    store.merge_versions(stored_as, updates_df, reducer_spy)

    expected = {row_id or None: 1 for row_id in range(5000)}
    expected |= {
        row_id: max(version, expected.get(row_id, 0))
        for row_id, version in updates_df.collect()
    }
    stored_rows = store.read(stored_as).collect()
    assert len(stored_rows) == len(expected) and dict(stored_rows) == expected
    assert reducer_spy.call_args.args[0].count() < 1500


def test_large_load_uses_more_partitions_than_session_default(
    spark, tmp_path, monkeypatch
):
    rows = materialize(spark.range(5000).selectExpr("id", "1 AS version"))
    reducer_spy = Mock(wraps=highest)
    monkeypatch.setattr(
        "quakelight.sources.store.TASK_BYTES", estimate_input_bytes(rows) // 20
    )
    Store(spark, str(tmp_path)).merge_versions(VERSIONS, rows, reducer_spy)
    assert reducer_spy.call_args.args[0].rdd.getNumPartitions() >= 20


def test_undersized_bloom_filter_preserves_rows_and_has_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "SIEVE_LINES", 1)
    split_dfs = lookups.split_by_bloom_filter(
        spark.range(3000), spark.range(0, 3000, 7).selectExpr("int(id) AS id"), ["id"]
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(3000))
    assert unmatched_ids and all(row_id % 7 for row_id in unmatched_ids)
