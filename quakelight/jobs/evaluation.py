"""Model evaluation jobs: performance metrics, feature importance and save/load round-trip checks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import DAY_KEY, LOW_MAGNITUDE, SIGNIFICANT_MAGNITUDE, SITE_KEY
from quakelight.functions.columns import (
    with_columns,
    explode_rows,
    aggregate_by,
    text_literal,
)
from quakelight.functions.numbers import double
from quakelight.functions.times import to_date
from quakelight.jobs.locations import resolve_output_dir
from quakelight.jobs.training import (
    daily_samples,
    fold_metrics,
    build_reading_samples,
    load_or_train_window_model,
    build_window_samples,
)
from quakelight.models import importance
from quakelight.models.bundle import ModelBundle, load_model, save_model
from quakelight.models.forest import fit_forest
from quakelight.models.parallel import in_parallel
from quakelight.models.recipes import (
    DAILY_RECIPE,
    READING_RECIPE,
    WINDOW_RECIPE,
    Recipe,
)
from quakelight.models.validation import (
    cross_validate,
    materialize_folds,
    score_out_of_fold,
    score_walk_forward,
)
from quakelight.operators.alerts import add_binary_decision
from quakelight.operators.features import THREE_DAY_FEATURES
from quakelight.operators.lookups import look_up
from quakelight.operators.metrics import (
    CONFUSION_COUNT_COLUMNS,
    SCORE_COLUMNS,
    add_classification_metrics,
    confusion_matrix,
    unpivot_fold_metrics,
)
from quakelight.operators.series import make_daily_series
from quakelight.operators.splits import chronological_split
from quakelight.plans.fleet import Fleet
from quakelight.sources.scratch import materialize
from quakelight.sources.store import Store

# Absolute tolerance for comparing predicted probabilities.
SCORE_TOLERANCE = 1e-12


def _in_sample_metrics(
    fleet: Fleet, bundle: ModelBundle, min_magnitude: float
) -> DataFrame:
    samples = build_window_samples(fleet, min_magnitude, bundle.feature_names)
    totals = with_columns(
        confusion_matrix(bundle.forest.score(samples)),
        n_samples="tp + fp + fn + tn",
        n_positive="tp + fn",
    )
    return add_classification_metrics(totals.where("n_samples > 0")).selectExpr(
        "n_samples",
        "n_positive",
        "100D * n_positive / n_samples AS event_pct",
        *CONFUSION_COUNT_COLUMNS,
        "accuracy",
        *SCORE_COLUMNS,
    )


def _rank_features(bundle: ModelBundle) -> DataFrame:
    ranked = importance.rank_features(importance.importance_by_feature(bundle.inputs()))
    return with_columns(ranked, in_top_20="importance_rank <= 20")


def _get_validation_metrics(fleet: Fleet, bundle: ModelBundle) -> DataFrame:
    """Return the per-fold metrics saved with the model, or run cross-validation if none were saved."""
    if "metrics" in bundle.tables:
        return bundle.tables["metrics"]
    samples = materialize(
        build_window_samples(fleet, bundle.recipe.min_magnitude, bundle.feature_names)
    )
    return fold_metrics(cross_validate(samples, bundle.recipe))


def evaluate_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    min_magnitude: float = SIGNIFICANT_MAGNITUDE,
) -> DataFrame:
    """Evaluate the saved three-day model on all historical windows. The metrics are in-sample and thus optimistic."""
    fleet = Fleet(spark, data_dir)
    return _in_sample_metrics(
        fleet, load_or_train_window_model(fleet, model_dir), min_magnitude
    )


def model_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rebuild the dashboard tables for the saved three-day model and return its settings and in-sample metrics."""
    fleet = Fleet(spark, data_dir)
    store = Store(spark, resolve_output_dir(spark, output))
    bundle = load_or_train_window_model(fleet, model_dir)
    model_card = _in_sample_metrics(fleet, bundle, SIGNIFICANT_MAGNITUDE).selectExpr(
        f"TIMESTAMP_NTZ '{bundle.trained_at}' AS trained_at",
        f"{bundle.forest.n_trees} AS n_trees",
        f"{bundle.recipe.depth} AS max_depth",
        f"{len(bundle.feature_names)} AS n_daily_features",
        f"{len(bundle.forest.scaling.center)} AS n_inputs",
        f"{double(bundle.cutoff)} AS cutoff",
        "*",
    )
    saved_model_card = store.replace("model_card", model_card)
    store.replace("feature_importance", _rank_features(bundle))
    store.replace(
        "fold_metrics",
        unpivot_fold_metrics(_get_validation_metrics(fleet, bundle), ["fold"]),
    )
    store.commit()
    return saved_model_card


def cross_validate_windows(
    spark: SparkSession, data_dir: str, recipe: Recipe = WINDOW_RECIPE
) -> DataFrame:
    """Return the out-of-fold predicted probability for each three-day sample."""
    samples = materialize(
        build_window_samples(Fleet(spark, data_dir), recipe.min_magnitude)
    )
    predictions = add_binary_decision(cross_validate(samples, recipe))
    return predictions.selectExpr(
        *DAY_KEY, "label AS has_event", "fold", "probability", "warned"
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, recipe: Recipe = WINDOW_RECIPE
) -> DataFrame:
    """Backtest the three-day model, retraining it at the start of every quarter."""
    samples = materialize(
        build_window_samples(Fleet(spark, data_dir), recipe.min_magnitude)
    )
    return add_binary_decision(score_walk_forward(samples, recipe)).withColumnRenamed(
        "label", "has_event"
    )


def recipe_comparison(
    spark: SparkSession,
    data_dir: str,
    recipes: Sequence[Recipe] = (READING_RECIPE, DAILY_RECIPE, WINDOW_RECIPE),
) -> DataFrame:
    """Compare the three model types on the same chronological train/test split of each site's days."""
    fleet = Fleet(spark, data_dir)
    fleet.cleaned_days = materialize(fleet.cleaned_days)
    windows = materialize(build_window_samples(fleet, SIGNIFICANT_MAGNITUDE))
    test_days = materialize(
        chronological_split(windows.drop("features"), make_daily_series()).where(
            "split = 'test'"
        )
    )
    test_start_dates = aggregate_by(test_days, SITE_KEY, _first_test_day="min(date)")
    sample_builders = {
        "reading": lambda: with_columns(
            build_reading_samples(fleet, SIGNIFICANT_MAGNITUDE),
            date=to_date("recorded_at"),
        ),
        "daily": lambda: daily_samples(fleet.labelled_days()),
        "window": lambda: windows,
    }

    def evaluate_recipe(recipe: Recipe) -> DataFrame:
        samples = materialize(
            look_up(sample_builders[recipe.name](), test_start_dates, SITE_KEY, "inner")
        )
        forest = fit_forest(samples.where("date < _first_test_day"), recipe)
        daily_scores = aggregate_by(
            forest.score(samples.where("date >= _first_test_day")),
            DAY_KEY,
            probability="max(probability)",
        )
        metrics = add_classification_metrics(
            confusion_matrix(daily_scores.join(test_days, list(DAY_KEY)))
        )
        total_exprs = ("tp + fp + fn + tn AS n_days", "tp + fn AS n_positive")
        return materialize(
            metrics.selectExpr(
                f"{text_literal(recipe.name)} AS recipe",
                *total_exprs,
                *CONFUSION_COUNT_COLUMNS,
                *SCORE_COLUMNS,
            )
        )

    return reduce(DataFrame.unionByName, in_parallel(spark, evaluate_recipe, recipes))


def magnitude_cutoff_comparison(
    spark: SparkSession,
    data_dir: str,
    magnitudes: Sequence[float] = (LOW_MAGNITUDE, SIGNIFICANT_MAGNITUDE),
    recipe: Recipe = WINDOW_RECIPE,
) -> DataFrame:
    """Cross-validate the three-day model for every pair of training and test magnitude thresholds.

    All models use the same folds, stratified jointly on all labels.
    """
    fleet = Fleet(spark, data_dir)
    label_columns = {
        magnitude: f"_label_{index}"
        for index, magnitude in enumerate(sorted(set(magnitudes)))
    }
    samples = fleet.windows_with_labels(
        {label: magnitude for magnitude, label in label_columns.items()}
    ).drop("first_date")
    samples_with_strata = materialize(
        with_columns(samples, _stratum=" + ".join(label_columns.values()))
    )
    samples_with_folds = materialize_folds(samples_with_strata, "_stratum", recipe)
    test_labels = [
        {"test_magnitude": double(magnitude), "label": label}
        for magnitude, label in label_columns.items()
    ]

    def score_for_magnitude(magnitude: float) -> DataFrame:
        predictions = score_out_of_fold(
            with_columns(samples_with_folds, label=label_columns[magnitude]), recipe
        )
        return explode_rows(
            predictions,
            [f"{double(magnitude)} AS train_magnitude", "probability"],
            test_labels,
        )

    group_keys = ["train_magnitude", "test_magnitude"]
    counts = confusion_matrix(
        reduce(DataFrame.unionByName, map(score_for_magnitude, label_columns)),
        group_keys,
    )
    total_exprs = ("tp + fp + fn + tn AS n_samples", "tp + fn AS n_positive")
    return add_classification_metrics(counts).selectExpr(
        *group_keys, *total_exprs, *CONFUSION_COUNT_COLUMNS, *SCORE_COLUMNS
    )


def window_feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the 28 daily features by their importance in the saved three-day model, aggregated over the window."""
    return _rank_features(load_or_train_window_model(Fleet(spark, data_dir), model_dir))


def top_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the ten most important inputs of the saved three-day model, by feature and day offset."""
    inputs = load_or_train_window_model(Fleet(spark, data_dir), model_dir).inputs()
    return importance.top_features(inputs.select("feature", "day_offset", "importance"))


def model_bundle_roundtrip(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    recipe: Recipe = WINDOW_RECIPE,
) -> DataFrame:
    """Fit, save and reload the three-day model, then return its metadata and the number of scores that changed."""
    samples = materialize(
        build_window_samples(Fleet(spark, data_dir), recipe.min_magnitude)
    )
    original = ModelBundle(fit_forest(samples, recipe), THREE_DAY_FEATURES.names)
    path = resolve_output_dir(spark, model_dir)
    save_model(original, path)
    loaded = load_model(spark, path)
    scores = loaded.forest.score(original.forest.score(samples, "before"), "after")
    n_scored, n_changed = scores.selectExpr(
        "count(*)", f"count_if(abs(before - after) > {SCORE_TOLERANCE})"
    ).collect()[0]
    return with_columns(
        loaded.inputs().drop("importance"),
        n_trees=f"{loaded.forest.n_trees}",
        max_depth=f"{loaded.recipe.depth}",
        trained_at=f"TIMESTAMP_NTZ '{loaded.trained_at}'",
        n_scored=f"{n_scored}L",
        n_changed=f"{n_changed}L",
    )
