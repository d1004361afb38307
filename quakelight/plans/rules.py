"""Queries that learn operating limits and evaluate readings and days against limits."""

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import READING_KEY
from quakelight.operators import limits, rules
from quakelight.operators.features import add_reading_balances
from quakelight.operators.labels import label_readings
from quakelight.operators.readings import INJECTION_STEPS, add_step_changes
from quakelight.plans.fleet import Fleet
from quakelight.sources.scratch import materialize


def check_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's alert level and violations under the fleet's configured limits."""
    fleet = Fleet(spark, data_dir)
    levels_df = rules.check_rules(fleet.rule_inputs, fleet.table("alert_limits"))
    return levels_df.select(*READING_KEY, "rule_level", "violations")


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive yellow and red readings under the configured limits into episodes for operator review."""
    fleet = Fleet(spark, data_dir)
    episodes = rules.alert_episodes(
        rules.check_rules(fleet.rule_inputs, fleet.table("alert_limits")), fleet.series
    )
    return episodes.selectExpr("first_reading_id", "* EXCEPT (first_reading_id)")


def event_day_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each site's daily limits from the days on and just before its significant events."""
    return limits.event_day_thresholds(Fleet(spark, data_dir).labelled_days())


def point_in_time_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's limits as of each significant event, using only earlier events."""
    return limits.point_in_time_thresholds(Fleet(spark, data_dir).profiles)


def approx_fleet_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate limits from the events of all sites, as a cold-start default for sites with no events."""
    return limits.fleet_thresholds(Fleet(spark, data_dir).profiles)


def learned_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each site's learned limits, reporting how often a significant event followed each alert level."""
    fleet = Fleet(spark, data_dir)
    learned_limits = materialize(limits.event_thresholds(fleet.profiles))
    rule_inputs = add_reading_balances(
        add_step_changes(fleet.cleaned, INJECTION_STEPS, fleet.series)
    )
    return rules.level_outcomes(
        label_readings(
            rules.check_learned_rules(rule_inputs, learned_limits), fleet.significant()
        )
    )


def daily_rule_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operating day's alert level under its site's learned daily limits."""
    rule_columns = [rule.value for rule in rules.DAILY_RULES]
    daily_df = materialize(
        Fleet(spark, data_dir)
        .labelled_days()
        .select("site_id", "date", "has_event", *rule_columns)
    )
    levels_df = rules.check_learned_rules(
        daily_df, limits.event_day_thresholds(daily_df), rules.DAILY_RULES
    )
    return levels_df.select("site_id", "date", "rule_level", "violated", "has_limits")
