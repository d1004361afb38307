"""Command-line interface: ``quakelight run``, ``quakelight watch`` and ``quakelight read``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from quakelight import jobs, plans
from quakelight.errors import QuakelightError
from quakelight.jobs.live import LIVE_TABLES, watch
from quakelight.session import build_session
from quakelight.sources.store import Store

# Job parameters exposed as CLI options.
JOB_OPTIONS = {
    "output": {"help": "the store that keeps the job's tables"},
    "model_dir": {"help": "where the model is saved"},
    "landing": {"help": "the folder of uploaded CSV files"},
    "on_date": {
        "help": "the date asked about, as yyyy-MM-dd",
        "type": date.fromisoformat,
    },
    "metrics": {"help": "the measures to return", "nargs": "+"},
    "magnitudes": {
        "help": "the magnitude cut-offs to compare",
        "nargs": "+",
        "type": float,
    },
    "min_magnitude": {"help": "count only events above this magnitude", "type": float},
}

# Recipe fields exposed as CLI options for jobs that take a recipe.
RECIPE_OPTIONS = {
    "min_magnitude": {"help": "learn from events above this magnitude", "type": float},
    "max_samples": {
        "help": "the most labelled rows that a pooled forest learns from",
        "type": int,
    },
}

FunctionRegistry = dict[str, Callable[..., DataFrame]]


def discover_entry_points(module: ModuleType) -> FunctionRegistry:
    """Return a module's queries and jobs by name: public functions that take ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if _parameter_names(function)[:2] == ["spark", "data_dir"]
    }


def get_entry_points() -> FunctionRegistry:
    """Return all queries and jobs in the ``plans`` and ``jobs`` packages, sorted by name."""
    entry_points = {}
    for package in (plans, jobs):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            entry_points |= discover_entry_points(importlib.import_module(module.name))
    return dict(sorted(entry_points.items()))


def _parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    provided_args = {
        name: value for name, value in vars(arguments).items() if value is not None
    }
    parameters = inspect.signature(arguments.function).parameters
    options = {
        name: provided_args[name]
        for name in JOB_OPTIONS.keys() & parameters.keys() & provided_args.keys()
    }
    if "recipe" in parameters:
        overrides = {
            name: provided_args[name]
            for name in RECIPE_OPTIONS.keys() & provided_args.keys()
        }
        options["recipe"] = replace(parameters["recipe"].default, **overrides)
    return arguments.function(spark, arguments.data, **options)


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    data_dir = arguments.data or arguments.feeds
    writer = watch(
        spark,
        arguments.table,
        arguments.feeds,
        arguments.output,
        data_dir,
        arguments.model_dir,
    )
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    writer.trigger(**trigger).start().awaitTermination()
    return LIVE_TABLES[arguments.table].read(Store(spark, arguments.output))


def _read(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    store = Store(spark, arguments.store)
    return (
        LIVE_TABLES[arguments.table].read(store)
        if arguments.table in LIVE_TABLES
        else store.read(arguments.table)
    )


def build_parser(functions: FunctionRegistry) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--save-to",
        help="a new folder for the whole result as Parquet; otherwise its start is shown",
    )
    common.add_argument("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(
        "quakelight", description="Early warning of induced seismicity."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run_commands = commands.add_parser(
        "run", help="run a query or a job"
    ).add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = run_commands.add_parser(
            name, parents=[common], help=summary, description=docstring
        )
        command.add_argument("--data", required=True, help="the folder of input tables")
        options = {
            option: JOB_OPTIONS[option]
            for option in _parameter_names(function)
            if option in JOB_OPTIONS
        }
        for option, kwargs in (
            options | RECIPE_OPTIONS
            if "recipe" in _parameter_names(function)
            else options
        ).items():
            command.add_argument(f"--{option.replace('_', '-')}", **kwargs)
        command.set_defaults(action=_run, function=function)

    command = commands.add_parser(
        "watch", parents=[common], help="keep a live table current from watched folders"
    )
    command.add_argument("table", choices=LIVE_TABLES)
    command.add_argument(
        "--feeds",
        required=True,
        help="holds the folders telemetry, seismic_events and uploads",
    )
    command.add_argument(
        "--output",
        required=True,
        help="the store that keeps the table and its checkpoint",
    )
    command.add_argument(
        "--data", help="the folder of limits, shutdown calendar and training inputs"
    )
    command.add_argument("--model-dir", **JOB_OPTIONS["model_dir"])
    command.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; otherwise catch up once",
    )
    command.set_defaults(action=_watch)

    command = commands.add_parser(
        "read", parents=[common], help="read a table that a job has stored"
    )
    command.add_argument("store", help="a job's output or model folder")
    command.add_argument("table")
    command.set_defaults(action=_read)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    functions: FunctionRegistry | None = None,
) -> int:
    """Run one command and return its exit code. ``functions`` overrides the entry points available to ``run``."""
    arguments = build_parser(functions or get_entry_points()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quakelight").setLevel(logging.INFO)
    try:
        result = arguments.action(spark or build_session(), arguments)
    except QuakelightError as error:
        print(f"quakelight: {error}", file=sys.stderr)
        return 1
    if arguments.save_to:
        result.write.parquet(arguments.save_to)
    else:
        result.show(arguments.rows, truncate=100)
    return 0
