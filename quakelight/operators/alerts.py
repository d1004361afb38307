"""Derive warning flags, traffic-light alert levels and operator advice from model probabilities."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from quakelight.domain import SEVERE_CUTOFF, WARNING_CUTOFF
from quakelight.functions.columns import (
    with_columns,
    with_columns_once,
    aggregate_by,
    string_array,
    text_literal,
)
from quakelight.functions.numbers import double, double_array, format_fixed_point
from quakelight.operators.lookups import look_up
from quakelight.operators.series import (
    FRAME_PRECEDING,
    FRAME_UNBOUNDED,
    RunningAggregate,
    SeriesSpec,
    add_running_aggregates,
)
from quakelight.sources.scratch import materialize

# The model's alert level is red for the top 2% of historical scores and yellow for the top 10%.
RED_PERCENTILE = 2
YELLOW_PERCENTILE = 10

# Number of evenly spaced quantiles stored per score history. They rank a score to within a quarter of a percentile.
SUMMARY_POINTS = 250
SUMMARY_ACCURACY = 2_000


class AlertAdvice(NamedTuple):
    """The guidance shown to operators for one alert level."""

    symbol: str
    action: str
    checklist: tuple[str, ...]


ADVICE_BY_LEVEL = {
    "RED": AlertAdvice(
        "🔴",
        "Evacuate the hazardous areas now.",
        (
            "Evacuate all workers from hazardous areas",
            "Halt injection once that is safe",
            "Notify the plant's management",
            "Start the emergency response",
        ),
    ),
    "YELLOW": AlertAdvice(
        "🟡",
        "Take care and postpone hazardous work.",
        (
            "Reduce risky work to what cannot wait",
            "Monitor pressure and flow more often",
            "Brief workers on the evacuation routes",
            "Review the operating parameters",
            "Prepare for an escalation to red",
        ),
    ),
    "GREEN": AlertAdvice(
        "🟢",
        "Continue operating as usual.",
        ("Continue the planned work", "Keep monitoring as usual"),
    ),
}


def add_binary_decision(
    scored_df: DataFrame, cutoff: float = WARNING_CUTOFF
) -> DataFrame:
    """Add ``warned``: 1 if the probability is at least ``cutoff``, 0 if it is lower, and null if it is null."""
    return with_columns(scored_df, warned=f"int(probability >= {double(cutoff)})")


def warning_flag(
    scored_df: DataFrame, probability_col: str = "probability"
) -> DataFrame:
    """Add ``warning_flag``: 0 for low risk, 1 for a warning, 2 for a severe warning."""
    indicator_exprs = [
        f"int({probability_col} >= {double(cutoff)})"
        for cutoff in (WARNING_CUTOFF, SEVERE_CUTOFF)
    ]
    return with_columns(scored_df, warning_flag=" + ".join(indicator_exprs))


def detect_flag_changes(flagged_df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return the first row of each series and every row whose ``warning_flag`` differs from ``previous_flag``."""
    lagged_df = add_running_aggregates(
        flagged_df, series, previous_flag=RunningAggregate("lag", "warning_flag")
    )
    return lagged_df.where("warning_flag IS DISTINCT FROM previous_flag")


def build_score_histogram(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows (``n``) for each distinct probability in each group."""
    return aggregate_by(scored_df, [*by, "probability"], n="count(*)")


def add_score_percentile(
    scored_df: DataFrame, histogram_df: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact percentile rank of each probability in a histogram from :func:`build_score_histogram`.

    The histogram defaults to that of ``scored_df``. Adds the percentages of its scores strictly below (``pct_below``)
    and above (``ml_percentile``), and ``ml_level``. Only distinct probabilities are ranked, so any number of ties
    takes one row, and only the probabilities present in ``scored_df`` are joined back.
    """
    join_keys = [*by, "probability"]
    if histogram_df is None:
        counts_df = with_columns(build_score_histogram(scored_df, by), _asked="true")
    else:
        combined_df = histogram_df.unionByName(
            scored_df.selectExpr(*join_keys, "0L AS n")
        )
        counts_df = aggregate_by(
            combined_df, join_keys, n="sum(n)", _asked="bool_or(n = 0)"
        )
    ranked_df = add_running_aggregates(
        materialize(counts_df),
        SeriesSpec(tuple(by), ("probability",)),
        _below=RunningAggregate("sum", "n", FRAME_PRECEDING),
        _total=RunningAggregate("sum", "n", FRAME_UNBOUNDED),
    )
    percentiles_df = ranked_df.where("_asked").selectExpr(
        *join_keys,
        "try_divide(100D * _below, _total) AS pct_below",
        "try_divide(100D * (_total - _below - n), _total) AS ml_percentile",
    )
    return ml_level(
        look_up(scored_df, percentiles_df, join_keys), is_lowest="pct_below = 0"
    )


def build_score_summary(
    scored_df: DataFrame, by: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Summarise each group's scores in one fixed-size row of count, minimum and approximate quantiles."""
    quantile_levels = double_array(
        (i + 0.5) / SUMMARY_POINTS for i in range(SUMMARY_POINTS)
    )
    return aggregate_by(
        scored_df,
        by,
        n_scores="count(*)",
        lowest=f"min({score_col})",
        quantiles=f"percentile_approx({score_col}, {quantile_levels}, {SUMMARY_ACCURACY})",
    )


def estimate_percentile(
    scored_df: DataFrame,
    summary_df: DataFrame,
    by: Sequence[str],
    score_col: str = "probability",
) -> DataFrame:
    """Estimate ``ml_percentile`` and ``ml_level`` by binary search over quantiles from :func:`build_score_summary`."""
    search_df = with_columns(look_up(scored_df, summary_df, by), _passed="0")
    for bit in reversed(range(SUMMARY_POINTS.bit_length())):
        next_rank = f"_passed + {2**bit}"
        search_df = with_columns(
            search_df,
            _passed=f"IF(get(quantiles, {next_rank} - 1) <= {score_col}, {next_rank}, _passed)",
        )
    ranked_df = with_columns_once(
        search_df,
        ml_percentile=f"100D * ({SUMMARY_POINTS} - _passed) / {SUMMARY_POINTS}",
    )
    return ml_level(ranked_df, is_lowest=f"{score_col} <= lowest").drop(
        "n_scores", "lowest", "quantiles", "_passed"
    )


def ml_level(ranked_df: DataFrame, is_lowest: str = "false") -> DataFrame:
    """Add the model's alert level from ``ml_percentile``. The lowest score is green even if nearly all scores tie."""
    return with_columns(
        ranked_df,
        ml_level=f"""CASE WHEN {is_lowest} THEN 'GREEN'
                          WHEN ml_percentile < {RED_PERCENTILE} THEN 'RED'
                          WHEN ml_percentile < {YELLOW_PERCENTILE} THEN 'YELLOW'
                          ELSE 'GREEN' END""",
    )


def combine_levels(df: DataFrame) -> DataFrame:
    """Add ``final_level``, the more severe of ``rule_level`` and ``ml_level``."""
    return with_columns(
        df,
        final_level="""CASE WHEN 'RED' IN (rule_level, ml_level) THEN 'RED'
                            WHEN 'YELLOW' IN (rule_level, ml_level) THEN 'YELLOW'
                            ELSE 'GREEN' END""",
    )


def add_alert_advice(
    alerts_df: DataFrame, advice: Mapping[str, AlertAdvice] = ADVICE_BY_LEVEL
) -> DataFrame:
    """Add the ``symbol``, ``action`` and ``checklist`` of each ``final_level``, and ``details`` that explain it."""

    def build_case_expr(exprs_by_level: Mapping[str, str]) -> str:
        cases = " ".join(
            f"WHEN {text_literal(level)} THEN {expr}"
            for level, expr in exprs_by_level.items()
        )
        return f"CASE final_level {cases} END"

    percentile_message = f"concat({format_fixed_point('ml_percentile', 1)}, '% of past model scores were higher')"
    details = {
        "RED": f"IF(size(violations) > 0, violations, array(concat('Model alert: ', {percentile_message})))",
        "YELLOW": f"array(concat('Rules: ', rule_level), concat('Model: ', ml_level), {percentile_message})",
        "GREEN": f"array({percentile_message})",
    }
    return with_columns(
        alerts_df,
        symbol=build_case_expr(
            {level: text_literal(entry.symbol) for level, entry in advice.items()}
        ),
        action=build_case_expr(
            {level: text_literal(entry.action) for level, entry in advice.items()}
        ),
        checklist=build_case_expr(
            {level: string_array(entry.checklist) for level, entry in advice.items()}
        ),
        details=build_case_expr(details),
    )
