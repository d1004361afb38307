"""Test metrics, threshold tuning and sample splits against hand-computed values."""

import pytest
from pytest import approx

from quakelight.operators import metrics, splits
from quakelight.plans.samples import stratified_folds
from quakelight.plans.samples_sql import LABEL_DAYS
from tests.support.compare import assert_same_rows, connect_duckdb
from tests.support.rows import collect_columns, make_readings

SCORED_SCHEMA = "probability double, label int"


@pytest.fixture(scope="module")
def scored(table):
    return table(
        [
            (0.9, 1),
            (0.6, 1),
            (0.3, 0),
            (0.25, 1),
            (0.1, 0),
            (0.05, 0),
            (0.02, 0),
            (0.0, 0),
        ],
        SCORED_SCHEMA,
    )


def test_metrics_at_warning_threshold(scored):
    row = metrics.enrichment(
        metrics.add_classification_metrics(metrics.confusion_matrix(scored))
    ).first()
    assert (row.tp, row.fp, row.fn, row.tn) == (2, 1, 1, 4)
    assert (row.accuracy, row.precision, row.recall, row.f1, row.enrichment) == approx(
        (0.75, *[2 / 3] * 3, 16 / 9)
    )


def test_undefined_metrics_are_zero(table):
    row = metrics.enrichment(
        metrics.add_classification_metrics(
            metrics.confusion_matrix(table([], SCORED_SCHEMA))
        )
    ).first()
    assert set(row) == {0}


def test_f1_ties_resolve_to_lowest_threshold(scored):
    sweep_df = metrics.sweep_thresholds(scored)
    assert collect_columns(sweep_df, "cutoff")["f1"] == approx(
        [2 / 3, 0.75, 6 / 7, 6 / 7, 6 / 7, 2 / 3]
    )
    assert metrics.select_best_threshold(sweep_df).first().cutoff == 0.15


def test_uses_fallback_threshold_when_no_true_positives(table):
    sweep_df = metrics.sweep_thresholds(table([(0.01, 1), (0.2, 0)], SCORED_SCHEMA))
    assert metrics.select_best_threshold(sweep_df).first().cutoff == 0.1


def test_pooled_fold_metrics_are_micro_averaged(table):
    folds_df = table(
        [(1, 1, 0, 0, 0), (2, 1, 8, 0, 0)],
        "fold int, tp bigint, fp bigint, fn bigint, tn bigint",
    )
    pooled_df = metrics.add_classification_metrics(metrics.add_pooled_fold(folds_df))
    assert collect_columns(pooled_df, "fold")["precision"] == approx([0.2, 1, 1 / 9])


@pytest.mark.parametrize(
    ("weighting", "weights"), [("ratio", [1, 5 / 3]), ("balanced", [0.8, 4 / 3])]
)
def test_class_weights_balance_both_classes(scored, weighting, weights):
    weighted_df = splits.add_class_weights(
        scored,
        "label",
        splits.compute_class_balance(scored, "label").first(),
        weighting,
    )
    assert collect_columns(weighted_df.select("label", "weight").distinct(), "label")[
        "weight"
    ] == approx(weights)


@pytest.mark.parametrize(("count", "n_train"), [(1, 0), (9, 7)])
def test_train_size_rounds_down_even_with_tied_timestamps(spark, count, n_train):
    split_df = splits.chronological_split(make_readings(spark, ["2022-01-01"] * count))
    assert collect_columns(split_df, "reading_id")["split"] == ["train"] * n_train + [
        "test"
    ] * (count - n_train)


def test_folds_are_balanced_randomized_and_independent_of_partitioning(
    spark, chunked_spark, odd_fleet
):
    folds = stratified_folds(spark, odd_fleet).toArrow()
    labelled_days = connect_duckdb(odd_fleet).sql(LABEL_DAYS).to_arrow_table()
    assert_same_rows(
        folds.drop_columns("fold"), labelled_days.drop_columns("has_event_low")
    )
    assert_same_rows(stratified_folds(chunked_spark, odd_fleet).toArrow(), folds)
    for _, class_pdf in (
        folds.to_pandas().sort_values(["site_id", "date"]).groupby("has_event")
    ):
        fold_sizes = class_pdf.fold.value_counts()
        assert sorted(fold_sizes.index) == [1, 2, 3, 4, 5]
        assert fold_sizes.max() - fold_sizes.min() <= 1
        assert (class_pdf.fold.diff() % 5).value_counts(normalize=True).max() < 0.4
