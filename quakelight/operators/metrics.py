"""Binary classification metrics. A scored DataFrame has a ``probability`` and a 0/1 ``label``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakelight.domain import CUTOFF_GRID, FALLBACK_CUTOFF, WARNING_CUTOFF
from quakelight.functions.columns import with_columns, explode_rows, aggregate_by
from quakelight.functions.numbers import double, ratio
from quakelight.operators.series import (
    FRAME_PRECEDING,
    FRAME_UNBOUNDED,
    RunningAggregate,
    SeriesSpec,
    add_running_aggregates,
)
from quakelight.sources.scratch import materialize

CONFUSION_COUNT_COLUMNS = ("tp", "fp", "fn", "tn")
SCORE_COLUMNS = ("precision", "recall", "f1")

# Fold number assigned to the row that pools all folds.
POOLED_FOLD = 0


def confusion_count_exprs(cutoff: float = WARNING_CUTOFF) -> dict[str, str]:
    """Return aggregate expressions for the four confusion matrix counts."""
    predicted_positive = f"probability >= {double(cutoff)}"
    return {
        "tp": f"count_if({predicted_positive} AND label = 1)",
        "fp": f"count_if({predicted_positive} AND label = 0)",
        "fn": f"count_if(NOT {predicted_positive} AND label = 1)",
        "tn": f"count_if(NOT {predicted_positive} AND label = 0)",
    }


def confusion_matrix(
    scored_df: DataFrame, by: Sequence[str] = (), cutoff: float = WARNING_CUTOFF
) -> DataFrame:
    """Count true and false positives and negatives, predicting positive at or above ``cutoff``."""
    return aggregate_by(scored_df, by, **confusion_count_exprs(cutoff))


def add_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, F1 and the false alarm rate to confusion counts; 0 where undefined."""
    return with_columns(
        counts_df,
        accuracy=ratio("tp + tn", "tp + fp + fn + tn"),
        precision=ratio("tp", "tp + fp"),
        recall=ratio("tp", "tp + fn"),
        f1=ratio("2 * tp", "2 * tp + fp + fn"),
        false_alarm_rate=ratio("fp", "fp + tn"),
    )


def enrichment(counts_df: DataFrame) -> DataFrame:
    """Add ``enrichment`` (lift), the precision divided by the base rate; 0 where undefined."""
    return with_columns(
        counts_df,
        enrichment=ratio(ratio("tp", "tp + fp"), ratio("tp + fn", "tp + fp + fn + tn")),
    )


def add_pooled_fold(
    counts_df: DataFrame,
    by: Sequence[str] = (),
    fold_column: str = "fold",
    pooled_fold: int | str = POOLED_FOLD,
) -> DataFrame:
    """Return per-fold confusion counts plus their sum as ``pooled_fold``, so that pooled scores are micro-averaged."""
    exploded_df = counts_df.withColumn(
        fold_column, F.explode(F.array(fold_column, F.lit(pooled_fold)))
    )
    return aggregate_by(
        exploded_df,
        [*by, fold_column],
        **{name: f"sum({name})" for name in CONFUSION_COUNT_COLUMNS},
    )


def unpivot_fold_metrics(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot precision, recall and F1 into (``metric``, ``score``) rows for charting."""
    return metrics_df.unpivot(list(by), list(SCORE_COLUMNS), "metric", "score")


def sweep_thresholds(
    scored_df: DataFrame, by: Sequence[str] = (), grid: Sequence[float] = CUTOFF_GRID
) -> DataFrame:
    """Compute confusion counts and metrics at each ``cutoff`` in ``grid``, in a single pass over the scores."""
    count_exprs, cutoff_rows = {}, []
    for index, cutoff in enumerate(grid):
        count_exprs.update(
            {
                f"{name}_{index}": expression
                for name, expression in confusion_count_exprs(cutoff).items()
            }
        )
        cutoff_rows.append(
            {
                "cutoff": double(cutoff),
                **{name: f"{name}_{index}" for name in CONFUSION_COUNT_COLUMNS},
            }
        )
    return add_classification_metrics(
        explode_rows(aggregate_by(scored_df, by, **count_exprs), by, cutoff_rows)
    )


def select_best_threshold(
    sweep_df: DataFrame, by: Sequence[str] = (), fallback: float = FALLBACK_CUTOFF
) -> DataFrame:
    """Return the sweep row with the highest F1. Ties go to the lowest cutoff, or to ``fallback`` if every F1 is 0."""
    struct_fields = ", ".join(name for name in sweep_df.columns if name not in by)
    sort_key = f"struct(f1, f1 = 0 AND cutoff = {double(fallback)}, -cutoff)"
    return aggregate_by(
        sweep_df, by, _best=f"max_by(struct({struct_fields}), {sort_key})"
    ).select(*by, "_best.*")


def positive_score_stats(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row counts and the min, mean and max probability of rows with a positive label."""
    agg_exprs = {
        f"positive_{name}": f"{name}(IF(label = 1, probability, NULL))"
        for name in ("min", "mean", "max")
    }
    return aggregate_by(
        scored_df,
        by,
        n_scored="count(*)",
        n_positive="count_if(label = 1)",
        **agg_exprs,
    )


def precision_recall_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and metrics using each distinct probability as the ``cutoff``."""
    label_counts_df = aggregate_by(
        with_columns(scored_df, cutoff="probability"),
        [*by, "cutoff"],
        _positive="count_if(label = 1)",
        _negative="count_if(label = 0)",
    )
    cumulative_df = add_running_aggregates(
        materialize(label_counts_df),
        SeriesSpec(tuple(by), ("cutoff",)),
        fn=RunningAggregate("sum", "_positive", FRAME_PRECEDING),
        tn=RunningAggregate("sum", "_negative", FRAME_PRECEDING),
        _positives=RunningAggregate("sum", "_positive", FRAME_UNBOUNDED),
        _negatives=RunningAggregate("sum", "_negative", FRAME_UNBOUNDED),
    )
    counts_df = cumulative_df.selectExpr(
        *by, "cutoff", "_positives - fn AS tp", "_negatives - tn AS fp", "fn", "tn"
    )
    return add_classification_metrics(counts_df)


def area_under_roc(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC AUC as ``auc``, counting tied scores as half; null unless both classes are present."""
    label_counts_df = aggregate_by(
        scored_df,
        [*by, "probability"],
        _positive="count_if(label = 1)",
        _negative="count_if(label = 0)",
    )
    cumulative_df = add_running_aggregates(
        materialize(label_counts_df),
        SeriesSpec(tuple(by), ("probability",)),
        _beaten=RunningAggregate("sum", "_negative", FRAME_PRECEDING),
    )
    return aggregate_by(
        cumulative_df,
        by,
        n_positive="sum(_positive)",
        n_negative="sum(_negative)",
        auc="try_divide(sum(_positive * (_beaten + _negative / 2)), double(sum(_positive)) * sum(_negative))",
    )
