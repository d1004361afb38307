"""Test fitting, scoring, saving and loading forests on synthetic samples whose first feature determines the label."""

import re
from dataclasses import astuple, replace
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pytest import approx

from quakelight.errors import MissingClassError, ModelError
from quakelight.models.bundle import ModelBundle, load_model, save_model
from quakelight.models.forest import fit_forest
from quakelight.models.recipes import DAILY_RECIPE, READING_RECIPE, WINDOW_RECIPE
from quakelight.models.scaling import fit_scaling, standardize
from quakelight.models.site_forests import (
    fit_site_forests,
    fit_site_scalings,
    score_by_site,
)
from quakelight.models.validation import cross_validate
from quakelight.operators.features import assemble_features
from quakelight.operators.splits import compute_class_balance, sample_by_class
from quakelight.sources.scratch import materialize
from tests.support.plans import get_physical_plan
from tests.support.rows import compute_roc_auc, collect_columns, to_pandas

RECIPE = replace(DAILY_RECIPE, trees=12, depth=6)
FEATURE_NAMES = ("signal", "noise", "more_noise", "constant")


def make_synthetic_samples(
    table, seed: int, site: int = 1, outcome=lambda features: features[0] > 0.8
):
    rows = []
    for day, features in enumerate(
        np.random.default_rng(seed).normal(size=(400, 3)).tolist()
    ):
        rows.append(
            (
                site,
                date(2022, 1, 1) + timedelta(days=day),
                [*features, 5.0],
                int(outcome(features)),
            )
        )
    return table(rows, "site_id bigint, date date, features array<double>, label int")


@pytest.fixture(scope="module")
def samples(table):
    return make_synthetic_samples(table, seed=1)


@pytest.fixture(scope="module")
def forest(samples):
    return fit_forest(samples, RECIPE)


def predict_probabilities(forest, df) -> list[float | None]:
    return collect_columns(forest.score(df), "date")["probability"]


def test_scaling_uses_population_std_and_maps_constants_to_zero(table):
    df = table([(1, 0.1), (2, 0.1), (3, 0.1)], "a double, b double")
    scaled = collect_columns(
        standardize(df, ["a", "b"], fit_scaling(assemble_features(df, ["a", "b"]))), "a"
    )
    assert scaled == {"a": approx([-1.224745, 0, 1.224745]), "b": approx([0, 0, 0])}


def test_forest_generalizes_to_unseen_samples(table, forest):
    scored_pdf = to_pandas(forest.score(make_synthetic_samples(table, seed=2)))
    assert compute_roc_auc(scored_pdf.probability, scored_pdf.label) > 0.98
    assert forest.n_trees == RECIPE.trees
    importances = forest.importances()
    assert (
        importances[0] > 0.7 and importances[-1] == 0 and sum(importances) == approx(1)
    )


def test_recipes_have_expected_hyperparameters():
    assert astuple(READING_RECIPE) == (
        "reading",
        0.5,
        500,
        15,
        10,
        "ratio",
        1,
        42,
        50_000,
    )
    assert astuple(DAILY_RECIPE) == (
        "daily",
        0.5,
        300,
        10,
        2,
        "balanced",
        1,
        42,
        100_000,
    )
    assert astuple(WINDOW_RECIPE) == (
        "window",
        0.17,
        300,
        12,
        2,
        "balanced",
        3,
        42,
        100_000,
    )


def test_subforests_use_distinct_seeds_and_are_averaged_without_python_udfs(table):
    noisy_df = make_synthetic_samples(
        table,
        seed=3,
        outcome=lambda features: features[0] + np.sin(99 * features[1]) > 0.5,
    )
    forest = fit_forest(noisy_df, replace(RECIPE, trees=77, depth=3))
    assert [subforest.getNumTrees for subforest in forest.groves] == [39, 38]
    assert len({subforest.getSeed() for subforest in forest.groves}) == 2
    assert "Python" not in get_physical_plan(forest.score(noisy_df.repartition(2)))
    for row in forest.score(noisy_df).take(5):
        scaled = (
            (np.array(row.features) - forest.scaling.center) / forest.scaling.spread
        ).astype(np.float32)
        probabilities = [
            subforest.predictProbability(Vectors.dense(scaled))[1]
            for subforest in forest.groves
        ]
        assert row.probability == approx(
            np.average(probabilities, weights=[39, 38]), abs=1e-12
        )


def test_subforests_score_sequentially_within_task_without_shuffle(samples, forest):
    subforests = [
        forest.groves[0].copy().setRawPredictionCol(f"_votes_{i}") for i in range(3)
    ]
    tripled_forest = replace(forest, groves=subforests)
    df = materialize(samples)
    plan = get_physical_plan(tripled_forest.score(df))
    assert plan.count(") Sort") == 2 and "Exchange" not in plan
    assert predict_probabilities(tripled_forest, df) == approx(
        predict_probabilities(forest, df), abs=1e-12
    )


def test_unscaled_features_are_pruned_from_sort_between_subforests(samples, forest):
    subforests = [
        forest.groves[0].copy().setRawPredictionCol(f"_votes_{i}") for i in range(2)
    ]
    plan = get_physical_plan(
        replace(forest, groves=subforests).score(materialize(samples)).drop("features")
    )
    (sort_input,) = re.findall(r"\) Sort.*\nInput \[\d+\]: \[(.*)\]", plan)
    assert "features" not in re.findall(r"(\w+)#", sort_input)


@pytest.mark.parametrize(("size", "expected"), [(40, [20, 20]), (300, [200, 100])])
def test_sample_by_class_balances_classes_or_keeps_entire_minority_class(
    spark, size, expected
):
    labelled_df = spark.range(5000).selectExpr("id", "int(id % 50 = 0) AS label")
    balance = compute_class_balance(labelled_df, "label").first()
    sampled_dfs = (
        sample_by_class(df, "label", ["id"], balance, size)
        for df in (labelled_df, labelled_df.coalesce(1))
    )
    first, second = (collect_columns(sampled_df, "id") for sampled_df in sampled_dfs)
    assert first == second and np.bincount(first["label"]).tolist() == expected


def test_downsampled_fit_uses_all_samples_for_scaling_and_scoring(samples, forest):
    downsampled_forest = fit_forest(samples, replace(RECIPE, max_samples=60))
    scored_pdf = to_pandas(downsampled_forest.score(samples))
    assert (
        downsampled_forest.scaling == forest.scaling
        and downsampled_forest.n_trees == RECIPE.trees
    )
    assert (
        len(scored_pdf) == 400
        and compute_roc_auc(scored_pdf.probability, scored_pdf.label) > 0.95
    )


def test_fitting_and_scoring_do_not_depend_on_partitioning(samples, forest):
    assert predict_probabilities(
        fit_forest(samples.repartition(5), RECIPE), samples.repartition(3)
    ) == predict_probabilities(forest, samples)


def test_null_features_produce_null_probability(samples, forest):
    partly_null_df = samples.selectExpr(
        "date", "IF(label = 1, features, NULL) AS features"
    )
    labels = collect_columns(samples, "date")["label"]
    assert predict_probabilities(forest, partly_null_df) == [
        score if label else None
        for score, label in zip(predict_probabilities(forest, samples), labels)
    ]
    assert set(
        predict_probabilities(forest, partly_null_df.where("features IS NULL"))
    ) == {None}


@pytest.mark.parametrize("kept", ["label = 0", "label = 1", "false"])
def test_training_requires_both_classes(samples, kept):
    with pytest.raises(MissingClassError, match="needs both classes"):
        fit_forest(samples.where(kept), RECIPE)


def test_cross_validation_does_not_leak_held_out_samples(table):
    random_labels_df = make_synthetic_samples(
        table, seed=4, outcome=lambda features: np.sin(1e6 * features[0]) > 0
    )
    held_out_pdf = to_pandas(cross_validate(random_labels_df, RECIPE))
    assert len(held_out_pdf) == held_out_pdf.date.nunique() == 400
    assert 0.38 < compute_roc_auc(held_out_pdf.probability, held_out_pdf.label) < 0.62


def test_site_forests_are_trained_independently(table, samples):
    def make_fleet_samples(seed: int):
        inverted_df = make_synthetic_samples(
            table, seed, site=2, outcome=lambda features: features[0] < -0.8
        )
        all_negative_df = make_synthetic_samples(
            table, seed, site=3, outcome=lambda features: False
        )
        return (
            make_synthetic_samples(table, seed)
            .union(inverted_df)
            .union(all_negative_df)
        )

    def fit(df):
        scalings_df = fit_site_scalings(df, FEATURE_NAMES)
        return scalings_df, fit_site_forests(df, scalings_df, RECIPE)

    def collect_first_site_nodes(forests_df):
        return collect_columns(forests_df.where("site_id = 1"), "tree", "node")

    scalings_df, forests_df = fit(make_fleet_samples(seed=1))
    scores_by_site = dict(
        list(
            to_pandas(
                score_by_site(make_fleet_samples(seed=2), scalings_df, forests_df)
            ).groupby("site_id")
        )
    )
    assert all(
        compute_roc_auc(scores_by_site[site].probability, scores_by_site[site].label)
        > 0.98
        for site in (1, 2)
    )
    assert scores_by_site[3].probability.isna().all()
    assert collect_first_site_nodes(forests_df) == collect_first_site_nodes(
        fit(samples)[1]
    )


def test_site_forests_do_not_depend_on_tree_batching(samples, monkeypatch):
    scalings_df = fit_site_scalings(samples, FEATURE_NAMES)
    single_batch_nodes = collect_columns(
        fit_site_forests(samples, scalings_df, replace(RECIPE, depth=3)), "tree", "node"
    )
    monkeypatch.setattr("quakelight.models.site_forests.GROVE_DRAWS", 1000)
    assert (
        collect_columns(
            fit_site_forests(samples, scalings_df, replace(RECIPE, depth=3)),
            "tree",
            "node",
        )
        == single_batch_nodes
    )


def test_site_forests_do_not_materialize_sample_tree_cross_product(
    samples, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr("quakelight.models.site_forests.materialize", materialize_spy)
    fit_site_forests(
        samples, fit_site_scalings(samples, FEATURE_NAMES), replace(RECIPE, depth=2)
    )
    assert max(df.count() for df in materialized_dfs) == samples.count()


def test_saved_bundle_loads_intact_after_failed_overwrite(
    spark, samples, forest, tmp_path
):
    saved = ModelBundle(
        forest, FEATURE_NAMES, cutoff=0.15, tables={"limits": spark.range(3)}
    )
    save_model(saved, str(tmp_path))
    failing_df = spark.range(3).selectExpr(
        "IF(id = 2, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        save_model(
            replace(saved, cutoff=0.9, tables={"limits": failing_df}), str(tmp_path)
        )

    loaded = load_model(spark, str(tmp_path), "daily")

    assert (loaded.recipe, loaded.feature_names, loaded.cutoff) == (
        RECIPE,
        FEATURE_NAMES,
        0.15,
    )
    assert (loaded.trained_at, loaded.forest.scaling) == (
        saved.trained_at,
        forest.scaling,
    )
    assert loaded.tables["limits"].count() == 3
    assert predict_probabilities(loaded.forest, samples) == predict_probabilities(
        forest, samples
    )


def test_load_model_rejects_missing_mismatched_or_incomplete_model(
    spark, forest, tmp_path
):
    with pytest.raises(ModelError, match="no saved model"):
        load_model(spark, str(tmp_path))
    save_model(ModelBundle(forest, FEATURE_NAMES), str(tmp_path))
    with pytest.raises(
        ModelError, match="holds a daily model, but a window model is needed"
    ):
        load_model(spark, str(tmp_path), "window")
    next(tmp_path.rglob("part-*.parquet")).write_bytes(b"")
    with pytest.raises(ModelError, match="incomplete"):
        load_model(spark, str(tmp_path))
