"""Queries for training sample labels, class balance and dataset splits."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import LOW_MAGNITUDE, READING_KEY
from quakelight.functions.columns import with_columns, text_literal
from quakelight.operators import labels, splits
from quakelight.operators.windows import build_complete_windows
from quakelight.plans.fleet import Fleet
from quakelight.sources.scratch import materialize


def label_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each operating day has an event on it or within two days, at both magnitude cut-offs."""
    fleet = Fleet(spark, data_dir)
    labelled_df = labels.label_days(fleet.operating_days, fleet.significant())
    return labels.label_days(
        labelled_df, fleet.significant(LOW_MAGNITUDE), label="has_event_low"
    )


def label_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each operating reading by whether a significant event follows within 48 hours."""
    fleet = Fleet(spark, data_dir)
    return labels.label_readings(fleet.operating_readings, fleet.significant()).select(
        *READING_KEY, "near_event"
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and balancing class weights for each of the three models."""
    labelled_days = materialize(label_days(spark, data_dir))
    balance_by_recipe = {
        "reading": splits.compute_class_balance(
            label_readings(spark, data_dir), "near_event"
        ),
        "daily": splits.compute_class_balance(labelled_days, "has_event"),
        "window": splits.compute_class_balance(
            build_complete_windows(labelled_days, names=()), "has_event_low"
        ),
    }
    balance_dfs = [
        balance.selectExpr(f"{text_literal(recipe)} AS recipe", "*")
        for recipe, balance in balance_by_recipe.items()
    ]
    return reduce(DataFrame.unionByName, balance_dfs)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each site's labelled readings chronologically into a class-weighted training set and a test set."""
    fleet = Fleet(spark, data_dir)
    split_df = splits.chronological_split(fleet.operating_readings, fleet.series)
    samples = materialize(
        labels.label_readings(split_df, fleet.significant()).select(
            *READING_KEY, "split", "near_event"
        )
    )
    train_balance = splits.compute_class_balance(
        samples.where("split = 'train'"), "near_event"
    ).collect()[0]
    weighted_df = splits.add_class_weights(
        samples, "near_event", train_balance, "ratio"
    )
    return with_columns(weighted_df, weight="IF(split = 'train', weight, NULL)")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign the labelled operating days to five folds, stratified by label."""
    fleet = Fleet(spark, data_dir)
    labelled_days = materialize(
        labels.label_days(fleet.operating_days, fleet.significant())
    )
    return splits.assign_stratified_folds(
        labelled_days, "has_event", ("site_id", "date")
    )
