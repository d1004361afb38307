"""A class-weighted random forest over standardised features, trained and applied with MLlib.

Trees are independent, so a forest is trained as several sub-forests in parallel; a single fit would leave the cluster
idle between tree levels. The recipe alone determines the sub-forests, their seeds and their partitioning, and it caps
the number of training samples. This bounds both training cost and model size, and the same samples produce the same
forest on any cluster.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quakelight.errors import MissingClassError
from quakelight.models.parallel import in_parallel
from quakelight.models.recipes import Recipe
from quakelight.models.scaling import ScalingParams, fit_scaling, scaled_vector
from quakelight.operators.splits import (
    compute_class_balance,
    add_class_weights,
    sample_by_class,
)
from quakelight.sources.scratch import materialize

MAX_TREES_PER_SUBFOREST = 75
SAMPLES_PER_PARTITION = 100_000

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_SCALED_FEATURES_COL = "_scaled"
_HAS_FEATURES_COL = "_has_features"


@dataclass(frozen=True)
class Forest:
    """An ensemble of fitted sub-forests (``groves``) and their feature scaling parameters."""

    spark: SparkSession
    recipe: Recipe
    scaling: ScalingParams
    groves: Sequence[RandomForestClassificationModel]

    @property
    def n_trees(self) -> int:
        return sum(subforest.getNumTrees for subforest in self.groves)

    def importances(self) -> list[float]:
        """Return normalised impurity-based feature importances, averaged over the trees; all 0 if no tree splits."""
        totals = sum(
            subforest.getNumTrees * subforest.featureImportances.toArray()
            for subforest in self.groves
        )
        return (totals / (totals.sum() or 1.0)).tolist()

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the predicted event probability for each row, or null where ``features`` is null.

        The full forest does not fit in the CPU cache, so each sub-forest scores a whole partition before the next runs.
        The rows buffered in between exclude the unscaled features, unless the caller uses them downstream.
        """
        scaled_df = df.withColumns(
            {
                _SCALED_FEATURES_COL: scaled_vector(self.scaling),
                _HAS_FEATURES_COL: F.col("features").isNotNull(),
            }
        )
        initial_df = self.groves[0].transform(scaled_df)
        predictions_df = reduce(
            lambda acc, subforest: subforest.transform(_buffer_partitions(acc)),
            self.groves[1:],
            initial_df,
        )
        raw_prediction_cols = [
            subforest.getRawPredictionCol() for subforest in self.groves
        ]
        probability = (
            sum(vector_to_array(F.col(name))[1] for name in raw_prediction_cols)
            / self.n_trees
        )
        return predictions_df.withColumn(
            output_col, F.when(F.col(_HAS_FEATURES_COL), probability)
        ).drop(_SCALED_FEATURES_COL, _HAS_FEATURES_COL, *raw_prediction_cols)

    def save(self, folder: str) -> None:
        """Save the sub-forests to a new folder."""
        indices = range(len(self.groves))
        in_parallel(
            self.spark,
            lambda index: self.groves[index].save(f"{folder}/grove-{index}"),
            indices,
        )


def _buffer_partitions(df: DataFrame) -> DataFrame:
    """Buffer each partition in full, preserving row order. Streams cannot be buffered and are returned unchanged."""
    if df.isStreaming:
        return df
    return (
        df.withColumn("_turn", F.monotonically_increasing_id())
        .sortWithinPartitions("_turn")
        .drop("_turn")
    )


def load_forest(
    spark: SparkSession, folder: str, recipe: Recipe, scaling: ScalingParams
) -> Forest:
    """Load a forest written by :meth:`Forest.save`."""
    return Forest(
        spark,
        recipe,
        scaling,
        _load_subforests(spark, folder, len(_subforest_sizes(recipe))),
    )


@lru_cache(maxsize=2)
def _load_subforests(
    spark: SparkSession, folder: str, count: int
) -> list[RandomForestClassificationModel]:
    """Load the sub-forests. Saved forests are immutable, so the result is cached across jobs in a session."""
    paths = [f"{folder}/grove-{index}" for index in range(count)]
    return in_parallel(spark, RandomForestClassificationModel.load, paths)


def require_both_classes(samples: DataFrame, recipe: Recipe) -> Row:
    """Return the class balance of ``samples``, raising :class:`MissingClassError` if either class is absent."""
    balance = compute_class_balance(samples, "label").collect()[0]
    if not (balance.n_positive and balance.n_negative):
        raise MissingClassError(
            f"cannot train the {recipe.name} model: it needs both classes, but has "
            f"{balance.n_positive} positive and {balance.n_negative} negative samples"
        )
    return balance


def _subforest_sizes(recipe: Recipe) -> list[int]:
    return [
        len(trees)
        for trees in np.array_split(
            range(recipe.trees), math.ceil(recipe.trees / MAX_TREES_PER_SUBFOREST)
        )
    ]


def fit_forest(
    samples: DataFrame, recipe: Recipe, scaling: ScalingParams | None = None
) -> Forest:
    """Fit a forest on up to ``recipe.max_samples`` samples. If ``scaling`` is omitted, it is fitted on all samples."""
    balance = require_both_classes(samples, recipe)
    scaling = scaling or fit_scaling(samples)
    key_cols = [name for name in samples.columns if name != "features"]
    if balance.n_samples > recipe.max_samples:
        samples = materialize(
            sample_by_class(
                samples, "label", key_cols, balance, recipe.max_samples, recipe.seed
            )
        )
        balance = require_both_classes(samples, recipe)
    num_partitions = math.ceil(recipe.max_samples / SAMPLES_PER_PARTITION)
    partitioned_df = samples.repartition(
        num_partitions, *key_cols
    ).sortWithinPartitions(*key_cols)
    train_df = add_class_weights(
        partitioned_df, "label", balance, recipe.weighting
    ).select(
        scaled_vector(scaling).alias(_SCALED_FEATURES_COL),
        F.col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        "weight",
    )
    sizes = _subforest_sizes(recipe)

    def fit_subforest(index: int) -> RandomForestClassificationModel:
        classifier = RandomForestClassifier(
            featuresCol=_SCALED_FEATURES_COL,
            weightCol="weight",
            rawPredictionCol=f"_votes_{index}",
            numTrees=sizes[index],
            maxDepth=recipe.depth,
            minInstancesPerNode=recipe.min_leaf,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            maxMemoryInMB=512,
            # MLlib adds the partition index to the seed, so space the seeds to keep bootstrap samples independent.
            seed=recipe.seed + index * num_partitions,
        )
        return classifier.fit(train_df).setProbabilityCol("").setPredictionCol("")

    train_df.persist()
    try:
        train_df.count()
        return Forest(
            samples.sparkSession,
            recipe,
            scaling,
            in_parallel(samples.sparkSession, fit_subforest, range(len(sizes))),
        )
    finally:
        train_df.unpersist()
