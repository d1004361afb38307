"""Helpers for inspecting Spark query plans."""

import contextlib
import io

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
