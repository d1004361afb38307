"""Save and load a trained model and the artifacts needed for inference as a single bundle."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import WARNING_CUTOFF
from quakelight.errors import ConflictError, ModelError
from quakelight.models.forest import Forest, load_forest
from quakelight.models.recipes import Recipe
from quakelight.models.scaling import ScalingParams
from quakelight.sources.store import Store
from quakelight.sources.tables import small_table


def _utc_timestamp() -> str:
    return datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")


@dataclass(frozen=True)
class ModelBundle:
    """A trained forest, the ordered feature names of one stacked row, and ``tables`` such as limits and metrics."""

    forest: Forest
    feature_names: Sequence[str]
    cutoff: float = WARNING_CUTOFF
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    trained_at: str = field(default_factory=_utc_timestamp)

    @property
    def recipe(self) -> Recipe:
        return self.forest.recipe

    def inputs(self) -> DataFrame:
        """Return one row per model input with its day offset, feature name, scaling parameters and importance."""
        offsets = range(1 - self.recipe.stacked_rows, 1)
        input_keys = [
            (offset, name) for offset in offsets for name in self.feature_names
        ]
        input_stats = zip(
            input_keys, *self.forest.scaling, self.forest.importances(), strict=True
        )
        return small_table(
            self.forest.spark,
            [
                (position, *key, *stats)
                for position, (key, *stats) in enumerate(input_stats)
            ],
            "position int, day_offset int, feature string, center double, spread double, importance double",
        )


def stage_model(store: Store, bundle: ModelBundle) -> None:
    """Stage a model in ``store``. It becomes the current version on the next commit."""
    forest_dir = store.new_folder("forest")
    bundle.forest.save((store.location / forest_dir).path)
    for name, table in bundle.tables.items():
        store.replace(name, table)
    store.facts["model"] = {
        "recipe": asdict(bundle.recipe),
        "forest": forest_dir,
        "feature_names": list(bundle.feature_names),
        "scaling": bundle.forest.scaling._asdict(),
        "cutoff": bundle.cutoff,
        "tables": list(bundle.tables),
        "trained_at": bundle.trained_at,
        "bytes": {
            folder: (store.location / folder).size()
            for folder in (forest_dir, *store.folders_of(*bundle.tables))
        },
    }


def save_model(bundle: ModelBundle, path: str) -> None:
    """Atomically save a new model version at ``path``. Any previous version stays current until the commit."""
    store = Store(bundle.forest.spark, path)
    stage_model(store, bundle)
    try:
        store.commit()
    except ConflictError:
        # A concurrent training job committed first. Versions are independent, so it is safe to retry as the next one.
        save_model(bundle, path)


def model_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a model has been committed at ``path``."""
    return "model" in Store(spark, path).facts


def load_model(
    spark: SparkSession, path: str, recipe_name: str | None = None
) -> ModelBundle:
    """Load the latest version from its saved files, validating that it is complete and matches any ``recipe_name``."""
    store = Store(spark, path)
    if "model" not in store.facts:
        raise ModelError(f"no saved model at {path}")
    metadata = store.facts["model"]
    if "forest" not in metadata:
        raise ModelError(
            f"the model at {path} was saved before version 0.3; train it again"
        )
    recipe = Recipe(**metadata["recipe"])
    if recipe_name not in (None, recipe.name):
        raise ModelError(
            f"{path} holds a {recipe.name} model, but a {recipe_name} model is needed"
        )
    for folder, expected_size in metadata["bytes"].items():
        if (store.location / folder).size() != expected_size:
            raise ModelError(
                f"the model at {path} is incomplete: {folder} does not hold what was saved"
            )
    return ModelBundle(
        load_forest(
            spark,
            (store.location / metadata["forest"]).path,
            recipe,
            ScalingParams(**metadata["scaling"]),
        ),
        tuple(metadata["feature_names"]),
        metadata["cutoff"],
        {name: store.read(name) for name in metadata["tables"]},
        metadata["trained_at"],
    )
