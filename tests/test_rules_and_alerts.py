"""Tests for the rule-based and model-based traffic light alert levels, using hand-computed cases."""

from quakelight.operators import alerts
from tests.support.rows import collect_columns

LIMITS_SCHEMA = "param string, yellow double, red double"


def test_flag_and_decision_thresholds_are_inclusive(table):
    scored_df = table([(0.29,), (0.3,), (0.59,), (0.6,), (None,)], "probability double")
    actual = collect_columns(
        alerts.warning_flag(alerts.add_binary_decision(scored_df)), "probability"
    )
    assert actual["warned"] == [0, 1, 1, 1, None]
    assert actual["warning_flag"] == [0, 1, 1, 2, None]


def test_ml_level_flags_top_two_and_ten_percent_of_historical_scores(table):
    histogram = alerts.build_score_histogram(
        table([(i / 100,) for i in range(1, 101)], "probability double")
    )
    scored_df = table(
        [(0.0,), (0.9,), (0.91,), (0.98,), (0.99,), (2.0,)], "probability double"
    )
    actual = collect_columns(
        alerts.add_score_percentile(scored_df, histogram), "probability"
    )
    assert actual["ml_percentile"] == [100, 10, 9, 2, 1, 0]
    assert actual["pct_below"] == [0, 89, 90, 97, 98, 100]
    assert actual["ml_level"] == ["GREEN", "GREEN", "YELLOW", "YELLOW", "RED", "RED"]


def test_identical_scores_trigger_no_alerts(table):
    ranked_df = alerts.add_score_percentile(table([(0.0,)] * 5, "probability double"))
    assert collect_columns(ranked_df)["ml_level"] == ["GREEN"] * 5


def test_advice_uses_most_severe_level_and_includes_details(table):
    levels_df = table(
        [
            (0, "RED", "GREEN", 50.0, ["inj_whp: 2.00 > 1.00"]),
            (1, "GREEN", "RED", 1.25, []),
            (2, "GREEN", "YELLOW", 5.0, []),
            (3, "GREEN", "GREEN", 80.0, []),
        ],
        "number int, rule_level string, ml_level string, ml_percentile double, violations array<string>",
    )
    actual = collect_columns(
        alerts.add_alert_advice(alerts.combine_levels(levels_df)), "number"
    )
    assert actual["final_level"] == ["RED", "RED", "YELLOW", "GREEN"]
    assert actual["action"] == [
        alerts.ADVICE_BY_LEVEL[level].action for level in actual["final_level"]
    ]
    assert actual["details"] == [
        ["inj_whp: 2.00 > 1.00"],
        ["Model alert: 1.2% of past model scores were higher"],
        ["Rules: GREEN", "Model: YELLOW", "5.0% of past model scores were higher"],
        ["80.0% of past model scores were higher"],
    ]
