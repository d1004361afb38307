"""Tests for assigning synthetic daily samples to cross-validation folds."""

import pyarrow.parquet as pq

from quakelight.domain import DAY_KEY
from quakelight.models import validation
from quakelight.models.recipes import WINDOW_RECIPE
from quakelight.operators.splits import assign_stratified_folds
from tests.support.rows import collect_columns


def test_materialize_folds_preserves_assignments_and_sorts_files_by_site_and_date(
    spark,
):
    samples_df = spark.range(600).selectExpr(
        "id % 6 AS site_id",
        "DATE '2023-01-01' + int(id DIV 6) AS date",
        "int(id % 7 = 0) AS label",
    )
    folds_df = validation.materialize_folds(samples_df, "label", WINDOW_RECIPE)
    assert collect_columns(folds_df, *DAY_KEY) == collect_columns(
        assign_stratified_folds(samples_df, "label", DAY_KEY), *DAY_KEY
    )
    for path in folds_df.inputFiles():
        day_keys = [
            (row["site_id"], row["date"]) for row in pq.read_table(path).to_pylist()
        ]
        assert day_keys == sorted(day_keys)
