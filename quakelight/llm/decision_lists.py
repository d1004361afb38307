"""Decision lists learned by sequential covering with reduced-error pruning.

A rule is a conjunction of threshold conditions. It is grown on two thirds of the examples until it has no false
positives, then pruned to the prefix that performs best on the held-out third. The examples it covers are removed and
the next rule is learned from the remainder, until a rule fails to generalize to the held-out examples.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """The predicate ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Mapping[str, Column]):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}"


class Rule(NamedTuple):
    """A conjunction of conditions, with counts of the examples it is the first to match and the positives among them."""

    conditions: tuple[Condition, ...]
    covered: int
    correct: int

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules in evaluation order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(
                _matches_all(rule.conditions, features), str(rule)
            )
        return case_expr


def learn_decision_list(
    features: Features,
    is_target: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that predict ``is_target``. Examples must be in random order. Ties go to the earlier feature."""
    rules = []
    while len(rules) < max_rules and is_target.any():
        rank_in_class = np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target))
        held_out = rank_in_class % 3 == 0
        unpruned = _grow_rule(
            _rows(features, ~held_out), is_target[~held_out], max_conditions
        )
        conditions = _prune_rule(
            unpruned, _rows(features, held_out), is_target[held_out]
        )
        if not conditions:
            break
        covered = _matches_all(conditions, features)
        rules.append(
            Rule(conditions, int(covered.sum()), int(is_target[covered].sum()))
        )
        features = _rows(features, ~covered)
        is_target = is_target[~covered]
    return DecisionList(tuple(rules))


def _rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _matches_all(conditions, features):
    return reduce(and_, (condition.holds(features) for condition in conditions))


def _grow_rule(
    features: Features, is_target: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    conditions = []
    while len(conditions) < max_conditions and (
        condition := _find_best_condition(features, is_target)
    ):
        conditions.append(condition)
        covered = condition.holds(features)
        features = _rows(features, covered)
        is_target = is_target[covered]
    return tuple(conditions)


def _find_best_condition(features: Features, is_target: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL information gain, or None if no condition has a positive gain."""
    best = None
    best_gain = 1e-9
    n_examples = len(is_target)
    n_positive = is_target.sum()
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1]) + 1
        if not len(splits) or not n_positive:
            continue
        positives_below = np.cumsum(is_target[order])[splits - 1]
        for above, true_positives, n_covered in (
            (True, n_positive - positives_below, n_examples - splits),
            (False, positives_below, splits),
        ):
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / n_covered * n_examples / n_positive
            )
            if gains.max() > best_gain:
                split = splits[gains.argmax()]
                best = Condition(
                    name,
                    above,
                    _round_threshold(sorted_values[split - 1], sorted_values[split]),
                )
                best_gain = gains.max()
    return best


def _round_threshold(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        float(low),
    )


def _prune_rule(
    conditions: tuple[Condition, ...], features: Features, is_target: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix that maximizes true minus false positives, or an empty tuple if none beats chance."""
    best, best_margin = (), 0
    for length in range(1, len(conditions) + 1):
        covered_labels = is_target[_matches_all(conditions[:length], features)]
        margin = 2 * covered_labels.sum() - len(covered_labels)
        if margin > max(best_margin, math.sqrt(len(covered_labels))):
            best, best_margin = conditions[:length], margin
    return best
