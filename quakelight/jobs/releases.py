"""Retrain on corrected data and promote the new model only if it matches or beats the baseline."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from quakelight.domain import LEAD_DAYS, SITE_KEY
from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.jobs.locations import resolve_output_dir
from quakelight.jobs.training import build_window_samples
from quakelight.jobs.upserts import upsert_catalogue, upsert_telemetry
from quakelight.models.bundle import ModelBundle, stage_model
from quakelight.models.forest import fit_forest, require_both_classes
from quakelight.models.parallel import in_parallel
from quakelight.models.recipes import WINDOW_RECIPE, Recipe
from quakelight.operators.features import THREE_DAY_FEATURES
from quakelight.operators.lookups import look_up
from quakelight.operators.metrics import (
    CONFUSION_COUNT_COLUMNS,
    add_classification_metrics,
    confusion_matrix,
)
from quakelight.operators.series import make_daily_series
from quakelight.operators.splits import chronological_split
from quakelight.plans.fleet import Fleet
from quakelight.sources.scratch import materialize
from quakelight.sources.store import Store, Table
from quakelight.sources.tables import small_table

DECISIONS = Table("release_decisions")

_COUNT_COLUMNS = (
    "n_train",
    "n_train_positive",
    "n_test",
    "n_test_positive",
    *CONFUSION_COUNT_COLUMNS,
)
_DECISION_SCHEMA = f"model string, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}, f1 double, promoted boolean"


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    recipe: Recipe = WINDOW_RECIPE,
) -> DataFrame:
    """Retrain the three-day model on corrected data and promote it to ``model_dir`` unless its F1 regresses.

    The baseline is trained on the original data and the candidate on the data with all uploads and bulletins upserted.
    Both are evaluated on the last 20% of each site's corrected days. If the candidate's F1 is at least the baseline's,
    it is refitted on all corrected days. The decision and any promoted model are committed atomically, so the previous
    release stays active until the commit, and remains active if the candidate is rejected.
    """
    fleet = Fleet(spark, data_dir)
    output_dir = resolve_output_dir(spark, model_dir)
    # The corrected store has one reading per site and timestamp, so reading_id is not needed as a tiebreaker.
    readings = with_columns(
        upsert_telemetry(spark, data_dir, f"{output_dir}/corrected"), reading_id="0L"
    )
    events = upsert_catalogue(spark, data_dir, f"{output_dir}/corrected")
    original_samples = materialize(build_window_samples(fleet, recipe.min_magnitude))
    corrected_samples = materialize(
        build_window_samples(fleet.with_feeds(readings, events), recipe.min_magnitude)
    )
    test_samples = materialize(
        chronological_split(corrected_samples, make_daily_series()).where(
            "split = 'test'"
        )
    )
    test_start_dates = aggregate_by(test_samples, SITE_KEY, _first_test="min(date)")

    def train_and_evaluate(samples: DataFrame) -> Row:
        """Fit and evaluate a model. To avoid leakage, training label windows end before the site's test period."""
        before_test = look_up(samples, test_start_dates, SITE_KEY, "inner").where(
            f"date_add(date, {LEAD_DAYS}) < _first_test"
        )
        train_samples = before_test.select(*samples.columns)
        class_balance = require_both_classes(train_samples, recipe)
        metrics = add_classification_metrics(
            confusion_matrix(fit_forest(train_samples, recipe).score(test_samples))
        )
        count_exprs = (
            f"{class_balance.n_samples}L",
            f"{class_balance.n_positive}L",
            "tp + fp + fn + tn",
            "tp + fn",
        )
        return metrics.selectExpr(*count_exprs, *CONFUSION_COUNT_COLUMNS, "f1").first()

    baseline, candidate = in_parallel(
        spark, train_and_evaluate, [original_samples, corrected_samples]
    )
    promoted = candidate.f1 >= baseline.f1
    decision = small_table(
        spark,
        [("baseline", *baseline, False), ("candidate", *candidate, promoted)],
        _DECISION_SCHEMA,
    )

    store = Store(spark, output_dir)
    if promoted:
        stage_model(
            store,
            ModelBundle(
                fit_forest(corrected_samples, recipe), THREE_DAY_FEATURES.names
            ),
        )
    store.append(
        DECISIONS,
        with_columns(
            decision,
            decided_at=f"TIMESTAMP_NTZ '{datetime.now(UTC):%Y-%m-%d %H:%M:%S}'",
        ),
    )
    store.commit()
    return decision
