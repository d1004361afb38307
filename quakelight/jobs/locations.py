"""Default output and model directories for jobs."""

import uuid
from dataclasses import astuple

from pyspark.sql import SparkSession

from quakelight import __version__
from quakelight.models.recipes import Recipe
from quakelight.plans.fleet import Fleet
from quakelight.sources.scratch import get_workspace_dir

TRAINING_INPUTS = ("telemetry", "seismic_events", "shutdown_periods")


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a unique path in the shared workspace."""
    return output or f"{get_workspace_dir(spark)}/results/{uuid.uuid4().hex}"


def resolve_model_dir(fleet: Fleet, recipe: Recipe, model_dir: str | None) -> str:
    """Return ``model_dir`` if set, otherwise a workspace path keyed by version, recipe and input fingerprint."""
    if model_dir:
        return model_dir
    recipe_key = "-".join(map(str, astuple(recipe)))
    return f"{get_workspace_dir(fleet.spark)}/models/{__version__}/{recipe_key}/{fleet.fingerprint(*TRAINING_INPUTS)}"
