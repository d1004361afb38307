"""Out-of-sample scoring with cross-validation and walk-forward backtesting."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from quakelight.domain import DAY_KEY, FOLDS, LEAD_DAYS, SITE_KEY
from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.models.forest import fit_forest, require_both_classes
from quakelight.models.parallel import in_parallel
from quakelight.models.recipes import Recipe
from quakelight.models.scaling import fit_scaling
from quakelight.operators.splits import assign_stratified_folds
from quakelight.sources.scratch import materialize


def cross_validate(samples: DataFrame, recipe: Recipe, folds: int = FOLDS) -> DataFrame:
    """Cross-validate daily samples, replacing ``features`` with the stratified ``fold`` and held-out ``probability``.

    Adjacent days overlap and fall into different folds, so results are optimistic; see :func:`score_walk_forward`.
    """
    return score_out_of_fold(
        materialize_folds(samples, "label", recipe, folds), recipe, folds
    )


def materialize_folds(
    samples: DataFrame, stratify_col: str, recipe: Recipe, folds: int = FOLDS
) -> DataFrame:
    """Assign each daily sample a stratified ``fold`` and materialize the result, sorted by site and date.

    Every fit rereads this data. Adjacent days overlap, so in this order they compress better and follow similar paths
    through the trees, which improves CPU cache locality.
    """
    folds_df = assign_stratified_folds(
        samples, stratify_col, DAY_KEY, folds, recipe.seed
    )
    return materialize(folds_df.repartition(*SITE_KEY).sortWithinPartitions(*DAY_KEY))


def score_out_of_fold(
    folds_df: DataFrame, recipe: Recipe, folds: int = FOLDS
) -> DataFrame:
    """Score each ``fold`` with a forest fitted on the other folds, replacing ``features`` with ``probability``."""
    require_both_classes(folds_df, recipe)
    scaling = fit_scaling(folds_df)

    def score_fold(fold: int) -> DataFrame:
        forest = fit_forest(folds_df.where(f"fold != {fold}"), recipe, scaling)
        return materialize(
            forest.score(folds_df.where(f"fold = {fold}")).drop("features")
        )

    return reduce(
        DataFrame.unionByName,
        in_parallel(folds_df.sparkSession, score_fold, range(1, folds + 1)),
    )


def score_walk_forward(samples: DataFrame, recipe: Recipe) -> DataFrame:
    """Score each calendar quarter of daily samples with a model fitted only on labels known before it began.

    The ``probability`` is null for quarters whose training data is missing a class.
    """
    with_quarters_df = with_columns(
        samples,
        quarter_start="trunc(date, 'quarter')",
        _settled_in=f"trunc(date_add(date, {LEAD_DAYS}), 'quarter')",
    )
    # Safe to collect: at most two rows per quarter.
    counts = aggregate_by(
        with_quarters_df,
        ["quarter_start", "_settled_in"],
        n="count(*)",
        positive="sum(label)",
    ).collect()

    def score_quarter(quarter_start: date) -> DataFrame:
        train_counts = [row for row in counts if row["_settled_in"] < quarter_start]
        n_train = sum(row.n for row in train_counts)
        n_positive = sum(row.positive for row in train_counts)
        test_df = with_quarters_df.where(
            f"quarter_start = DATE '{quarter_start}'"
        ).drop("_settled_in")
        test_df = with_columns(
            test_df, n_train=f"{n_train}L", n_train_positive=f"{n_positive}L"
        )
        if not 0 < n_positive < n_train:
            return with_columns(test_df.drop("features"), probability="double(NULL)")
        train_df = with_quarters_df.where(
            f"_settled_in < DATE '{quarter_start}'"
        ).select(*samples.columns)
        return materialize(fit_forest(train_df, recipe).score(test_df).drop("features"))

    quarter_starts = sorted({row.quarter_start for row in counts}, reverse=True) or [
        date.min
    ]
    return reduce(
        DataFrame.unionByName,
        in_parallel(samples.sparkSession, score_quarter, quarter_starts),
    )
