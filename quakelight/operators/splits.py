"""Train/test splits, cross-validation folds and class imbalance handling for labelled samples."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from quakelight.domain import FOLDS, SEED
from quakelight.functions.columns import with_columns, aggregate_by
from quakelight.functions.numbers import double
from quakelight.operators.readings import POSITION_AGGREGATE
from quakelight.operators.series import (
    READING_SERIES,
    FRAME_UNBOUNDED,
    RunningAggregate,
    SeriesSpec,
    add_running_aggregates,
)

TRAIN_PERCENT = 80


def chronological_split(
    df: DataFrame,
    series: SeriesSpec = READING_SERIES,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Add ``split``: 'train' for the first ``train_percent`` of each series, rounded down, and 'test' for the rest."""
    indexed_df = add_running_aggregates(
        df,
        series,
        _index=POSITION_AGGREGATE,
        _length=RunningAggregate("sum", "1", FRAME_UNBOUNDED),
    )
    split_expr = f"IF(_index < _length * {train_percent} DIV 100, 'train', 'test')"
    return with_columns(indexed_df, split=split_expr).drop("_index", "_length")


def assign_stratified_folds(
    df: DataFrame,
    label: str,
    id_columns: Sequence[str],
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a 1-based ``fold``. Each class is ordered by a hash of ``id_columns`` and assigned round-robin.

    Fold sizes within a class differ by at most one, and they do not depend on how the input is partitioned.
    """
    hashed_df = with_columns(df, _shuffle=f"xxhash64({seed}, {', '.join(id_columns)})")
    indexed_df = add_running_aggregates(
        hashed_df,
        SeriesSpec((label,), ("_shuffle", *id_columns)),
        _index=POSITION_AGGREGATE,
    )
    return with_columns(indexed_df, fold=f"int(_index % {n_folds}) + 1").drop(
        "_shuffle", "_index"
    )


def compute_class_balance(
    df: DataFrame, label: str, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, percentage and balancing weight of both classes. Undefined values are null."""
    counts_df = aggregate_by(
        df,
        group_columns,
        n_samples=f"count({label})",
        n_positive=f"count_if(int({label}) = 1)",
        n_negative=f"count_if(int({label}) = 0)",
    )
    return with_columns(
        counts_df,
        positive_pct="try_divide(100D * n_positive, n_samples)",
        negative_pct="try_divide(100D * n_negative, n_samples)",
        ratio="try_divide(n_negative, n_positive)",
        positive_weight="try_divide(n_samples, 2 * n_positive)",
        negative_weight="try_divide(n_samples, 2 * n_negative)",
    )


def sample_by_class(
    df: DataFrame,
    label: str,
    id_columns: Sequence[str],
    class_balance: Row,
    sample_size: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample ``sample_size`` rows: half from each class, or all of the minority class if it has fewer.

    ``class_balance`` is the :func:`compute_class_balance` row for ``df``. The rows with the lowest hash of
    ``id_columns`` are taken from each class, so the sample is deterministic. A hash threshold with a small safety
    margin filters out the other rows before the sort.
    """
    n_positive = min(
        class_balance.n_positive,
        max(sample_size // 2, sample_size - class_balance.n_negative),
    )
    hashed_df = with_columns(
        df,
        _lot=f"pmod(xxhash64({seed}, {', '.join(id_columns)}), {2**53}) / {double(2**53)}",
    )

    def sample_class(label_value: int, n_requested: int, n_available: int) -> DataFrame:
        threshold = (n_requested + 10 * math.sqrt(n_requested) + 50) / max(
            n_available, 1
        )
        return (
            hashed_df.where(
                f"int({label}) = {label_value} AND _lot < {double(threshold)}"
            )
            .orderBy("_lot")
            .limit(n_requested)
        )

    sample_df = sample_class(1, n_positive, class_balance.n_positive).union(
        sample_class(0, sample_size - n_positive, class_balance.n_negative)
    )
    return sample_df.drop("_lot")


def add_class_weights(
    df: DataFrame, label: str, class_balance: Row, weighting: str
) -> DataFrame:
    """Add ``weight``, given the :func:`compute_class_balance` row for the training set.

    Both schemes give the classes equal total weight: 'ratio' keeps negatives at 1, 'balanced' has a mean weight of 1.
    """
    weights_by_scheme = {
        "ratio": (class_balance.ratio, 1.0),
        "balanced": (class_balance.positive_weight, class_balance.negative_weight),
    }
    positive_weight, negative_weight = weights_by_scheme[weighting]
    return with_columns(
        df,
        weight=f"IF(int({label}) = 1, {double(positive_weight)}, {double(negative_weight)})",
    )
