"""Jobs that train, validate and save models from raw readings and events."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import DAY_KEY, SITE_KEY
from quakelight.functions.columns import aggregate_by
from quakelight.functions.numbers import double
from quakelight.jobs.locations import resolve_model_dir, resolve_output_dir
from quakelight.models.bundle import ModelBundle, model_exists, load_model, save_model
from quakelight.models.forest import fit_forest, require_both_classes
from quakelight.models.importance import importance_by_feature, top_features
from quakelight.models.parallel import in_parallel
from quakelight.models.recipes import (
    DAILY_RECIPE,
    READING_RECIPE,
    WINDOW_RECIPE,
    Recipe,
)
from quakelight.models.scaling import fit_scaling
from quakelight.models.scores import SCORE_KEY, with_score_key
from quakelight.models.site_forests import (
    fit_site_forests,
    fit_site_scalings,
    score_by_site,
)
from quakelight.models.validation import cross_validate
from quakelight.operators import metrics
from quakelight.operators.alerts import build_score_histogram
from quakelight.operators.features import (
    ONE_DAY_FEATURES,
    THREE_DAY_FEATURES,
    assemble_features,
    reading_feature_names,
    build_reading_features,
)
from quakelight.operators.labels import label_readings
from quakelight.operators.limits import event_day_thresholds, event_thresholds
from quakelight.operators.metrics import CONFUSION_COUNT_COLUMNS, SCORE_COLUMNS
from quakelight.operators.quality import exclusion_audit
from quakelight.operators.splits import chronological_split
from quakelight.plans.fleet import Fleet
from quakelight.sources.scratch import materialize
from quakelight.sources.store import Store, Table, partition_by_hash
from quakelight.sources.tables import spread

log = logging.getLogger(__name__)

SITE_SCALINGS = Table("site_scalings", SITE_KEY, partition_by_hash("site_id"))
SITE_FORESTS = Table("site_forests", SITE_KEY, partition_by_hash("site_id"))


def build_window_samples(
    fleet: Fleet,
    min_magnitude: float,
    feature_names: Sequence[str] = THREE_DAY_FEATURES.names,
) -> DataFrame:
    """Build labelled samples for the three-day model."""
    return fleet.labelled_windows(min_magnitude, feature_names).selectExpr(
        *DAY_KEY, "features", "has_event AS label"
    )


def daily_samples(labelled_days: DataFrame) -> DataFrame:
    """Build labelled samples for the one-day model."""
    return assemble_features(labelled_days, ONE_DAY_FEATURES.names).selectExpr(
        *DAY_KEY, "features", "has_event AS label"
    )


def build_reading_samples(fleet: Fleet, min_magnitude: float) -> DataFrame:
    """Build labelled samples for the per-reading model, with a chronological ``split`` column.

    Readings are labelled before features are added, so feature columns are never shuffled and rows stay in time order.
    """
    labelled = label_readings(
        chronological_split(fleet.cleaned, fleet.series),
        fleet.significant(min_magnitude),
    )
    features = build_reading_features(labelled, keep=["split", "near_event"])
    assembled = assemble_features(features, reading_feature_names(fleet.readings))
    return assembled.selectExpr(
        *SITE_KEY,
        "recorded_at",
        "reading_id",
        "split",
        "features",
        "int(near_event) AS label",
    )


def _with_report_tables(bundle: ModelBundle, **tables: DataFrame) -> ModelBundle:
    importances = importance_by_feature(bundle.inputs()).select("feature", "importance")
    return replace(
        bundle,
        tables={
            **tables,
            "importances": importances,
            "top_features": top_features(importances),
        },
    )


def fold_metrics(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics from out-of-fold predictions, per fold and pooled as fold 0."""
    counts = metrics.add_pooled_fold(
        metrics.confusion_matrix(predictions, ["fold"])
    ).orderBy("fold")
    return metrics.enrichment(metrics.add_classification_metrics(counts))


def _validate_and_fit(
    samples: DataFrame, feature_names: Sequence[str], recipe: Recipe
) -> tuple[DataFrame, ModelBundle]:
    """Return per-fold and pooled cross-validation metrics, and the final model fitted concurrently on all samples."""
    class_balance = require_both_classes(samples, recipe)
    predictions, forest = in_parallel(
        samples.sparkSession,
        lambda fit: fit(samples, recipe),
        [cross_validate, fit_forest],
    )
    total_exprs = (
        f"{class_balance.n_samples}L AS n_samples",
        f"{class_balance.n_positive}L AS n_positive",
    )
    return fold_metrics(predictions).selectExpr(
        "fold", *total_exprs, *CONFUSION_COUNT_COLUMNS, *SCORE_COLUMNS, "enrichment"
    ), ModelBundle(forest, feature_names)


def _save_and_report(
    fleet: Fleet, bundle: ModelBundle, model_dir: str | None
) -> DataFrame:
    path = resolve_model_dir(fleet, bundle.recipe, model_dir)
    save_model(bundle, path)
    store = Store(fleet.spark, path)
    if log.isEnabledFor(logging.INFO):
        _log_training_summary(store, bundle)
    return store.read("metrics")


def _log_training_summary(store: Store, bundle: ModelBundle) -> None:
    """Log the small report tables saved with a model, and fleet-wide totals of the rows excluded by shutdowns."""
    reports = {
        name: store.read(name)
        for name in ("cutoffs", "top_features")
        if name in bundle.tables
    }
    if "exclusions" in bundle.tables:
        reports["exclusions"] = store.read("exclusions").drop(*SITE_KEY).groupBy().sum()
    for name, df in reports.items():
        log.info(
            "%s of the %s model:\n%s",
            name,
            bundle.recipe.name,
            df.toPandas().to_string(index=False),
        )


def train_window_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    recipe: Recipe = WINDOW_RECIPE,
) -> DataFrame:
    """Cross-validate and save the three-day model. Returns the metrics of each fold, and pooled as fold 0."""
    fleet = Fleet(spark, data_dir)
    samples = materialize(build_window_samples(fleet, recipe.min_magnitude))
    report, bundle = _validate_and_fit(samples, THREE_DAY_FEATURES.names, recipe)
    return _save_and_report(
        fleet, _with_report_tables(bundle, metrics=report), model_dir
    ).drop("enrichment")


def train_daily_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    recipe: Recipe = DAILY_RECIPE,
) -> DataFrame:
    """Cross-validate and save the one-day model with its daily limits. Returns metrics per fold, pooled as 0."""
    fleet = Fleet(spark, data_dir)
    days = materialize(fleet.labelled_days(recipe.min_magnitude))
    report, bundle = _validate_and_fit(
        daily_samples(days), ONE_DAY_FEATURES.names, recipe
    )
    bundle_with_reports = _with_report_tables(
        bundle, metrics=report, limits=event_day_thresholds(days)
    )
    return _save_and_report(fleet, bundle_with_reports, model_dir)


def train_reading_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    recipe: Recipe = READING_RECIPE,
) -> DataFrame:
    """Train and save both traffic-light layers: rule thresholds, and a per-reading model with its score histogram.

    The model is trained on each site's earlier readings, up to the recipe's ``max_samples``. All later readings form
    the test split, which is used both to tune the decision threshold and to compute the returned metrics.
    """
    fleet = Fleet(spark, data_dir)
    samples = materialize(build_reading_samples(fleet, recipe.min_magnitude))
    train_df = samples.where("split = 'train'")
    class_balance = require_both_classes(train_df, recipe)
    # Fitting uses one core per sub-forest, so compute the rule thresholds concurrently on the remaining cores.
    tasks = [
        lambda: fit_forest(train_df, recipe, fit_scaling(samples)),
        lambda: materialize(event_thresholds(fleet.profiles)),
    ]
    forest, limits = in_parallel(spark, lambda task: task(), tasks)
    # Score in time order for CPU cache locality: consecutive readings follow similar paths through the trees.
    sorted_samples = with_score_key(spread(samples, [*SITE_KEY, "recorded_at"]))
    scored = materialize(
        forest.score(sorted_samples).select(*SCORE_KEY, "split", "label", "probability")
    )

    test_df = scored.where("split = 'test'")
    sweep = materialize(metrics.sweep_thresholds(test_df))
    best = metrics.enrichment(metrics.select_best_threshold(sweep)).collect()[0]
    report = metrics.positive_score_stats(test_df).selectExpr(
        f"{class_balance.n_samples}L AS n_train",
        f"{class_balance.n_positive}L AS n_train_positive",
        "n_scored AS n_test",
        "n_positive AS n_test_positive",
        f"{double(class_balance.ratio)} AS event_weight",
        f"{double(best.cutoff)} AS cutoff",
        *[f"{best[name]}L AS {name}" for name in CONFUSION_COUNT_COLUMNS],
        *[f"{double(best[name])} AS {name}" for name in (*SCORE_COLUMNS, "enrichment")],
        "* EXCEPT (n_scored, n_positive)",
    )
    bundle = _with_report_tables(
        ModelBundle(forest, reading_feature_names(fleet.readings), best.cutoff),
        metrics=report,
        cutoffs=sweep,
        limits=limits,
        score_history=build_score_histogram(scored),
        scores=scored.select(*SCORE_KEY, "probability"),
        exclusions=exclusion_audit(fleet.readings, fleet.events, fleet.periods),
    )
    return _save_and_report(fleet, bundle, model_dir)


def train_site_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    recipe: Recipe = WINDOW_RECIPE,
) -> DataFrame:
    """Train and save a three-day model for each site that has both classes. Return in-sample confusion counts."""
    samples = materialize(
        build_window_samples(Fleet(spark, data_dir), recipe.min_magnitude)
    )
    store = Store(spark, resolve_output_dir(spark, model_dir))
    scalings = store.replace(
        SITE_SCALINGS, fit_site_scalings(samples, THREE_DAY_FEATURES.names)
    )
    forests = store.replace(SITE_FORESTS, fit_site_forests(samples, scalings, recipe))
    store.commit()
    count_exprs = {
        name: f"IF(count(probability) > 0, {expr}, NULL)"
        for name, expr in metrics.confusion_count_exprs().items()
    }
    return aggregate_by(
        score_by_site(samples, scalings, forests),
        SITE_KEY,
        n_samples="count(*)",
        n_positive="count_if(label = 1)",
        trained="count(probability) > 0",
        **count_exprs,
    )


def load_site_models(sites: DataFrame, model_dir: str) -> tuple[DataFrame, ...]:
    """Load the saved scalings and forests for the sites in ``sites``, in the form :func:`score_by_site` expects."""
    store = Store(sites.sparkSession, model_dir)
    site_keys = sites.select(*SITE_KEY).distinct()
    tables = (store.read(table, near=sites) for table in (SITE_SCALINGS, SITE_FORESTS))
    return tuple(table.join(site_keys, list(SITE_KEY), "left_semi") for table in tables)


def load_or_train_window_model(
    fleet: Fleet, model_dir: str | None = None
) -> ModelBundle:
    """Load the saved three-day model, or fit and save one without cross-validation if none exists."""
    path = resolve_model_dir(fleet, WINDOW_RECIPE, model_dir)
    if model_exists(fleet.spark, path):
        return load_model(fleet.spark, path, WINDOW_RECIPE.name)
    samples = materialize(build_window_samples(fleet, WINDOW_RECIPE.min_magnitude))
    bundle = ModelBundle(fit_forest(samples, WINDOW_RECIPE), THREE_DAY_FEATURES.names)
    save_model(bundle, path)
    return bundle


def load_or_train_reading_model(
    fleet: Fleet, model_dir: str | None = None
) -> ModelBundle:
    """Load the saved per-reading model, training and saving it first if none exists."""
    path = resolve_model_dir(fleet, READING_RECIPE, model_dir)
    if not model_exists(fleet.spark, path):
        train_reading_model(fleet.spark, fleet.data_dir, path)
    return load_model(fleet.spark, path, READING_RECIPE.name)
