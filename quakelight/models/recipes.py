"""Training configurations for the three risk models."""

from dataclasses import dataclass

from quakelight.domain import LOW_MAGNITUDE, SEED, SIGNIFICANT_MAGNITUDE, WINDOW_DAYS


@dataclass(frozen=True)
class Recipe:
    """A model's prediction target, number of rows per input, and random forest hyperparameters.

    A leaf has at least ``min_leaf`` samples. Training uses at most ``max_samples`` labelled rows, selected by
    deterministic stratified sampling; scaling, counts, metrics and the score history always cover all rows.
    """

    name: str
    min_magnitude: float
    trees: int
    depth: int
    min_leaf: int
    weighting: str = "balanced"
    stacked_rows: int = 1
    seed: int = SEED
    max_samples: int = 100_000


READING_RECIPE = Recipe(
    "reading",
    SIGNIFICANT_MAGNITUDE,
    trees=500,
    depth=15,
    min_leaf=10,
    weighting="ratio",
    max_samples=50_000,
)
DAILY_RECIPE = Recipe("daily", SIGNIFICANT_MAGNITUDE, trees=300, depth=10, min_leaf=2)
WINDOW_RECIPE = Recipe(
    "window", LOW_MAGNITUDE, trees=300, depth=12, min_leaf=2, stacked_rows=WINDOW_DAYS
)
