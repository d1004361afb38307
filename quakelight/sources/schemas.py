"""Input table schemas: required and optional columns and their types."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from quakelight.domain import COORDINATES, MEASURES, SENSORS
from quakelight.errors import InputError
from quakelight.functions.columns import with_columns

TIMESTAMP_TYPE = "timestamp_ntz"

# Source types that may be cast to each declared type, such as a boolean flag to double.
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "float", "boolean"),
}


@dataclass(frozen=True)
class Schema:
    """Expected column types by name. Column order is ignored, and undeclared columns are allowed."""

    required: dict[str, str]
    optional: dict[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        return {**self.required, **self.optional}

    def check(self, df: DataFrame, source_name: str) -> DataFrame:
        """Validate ``df`` and cast it to the declared types, or raise one ``InputError`` listing all violations."""
        actual_types = dict(df.dtypes)
        mismatches = {
            column: expected
            for column, expected in self.types.items()
            if actual_types.get(column, expected) != expected
        }
        errors = [
            f"column {column} is missing"
            for column in self.required
            if column not in actual_types
        ]
        errors += [
            f"column {column} is {actual_types[column]}, not {expected}"
            for column, expected in mismatches.items()
            if actual_types[column] not in COMPATIBLE_TYPES.get(expected, ())
        ]
        if errors:
            raise InputError(f"{source_name}: {'; '.join(errors)}")
        casts = {
            column: f"CAST({column} AS {expected})"
            for column, expected in mismatches.items()
        }
        return with_columns(df, **casts) if casts else df


_UPLOAD_SCHEMA = Schema(
    {
        "file_id": "bigint",
        "site_id": "bigint",
        "uploaded_at": TIMESTAMP_TYPE,
        "csv_text": "string",
    },
    {"file_name": "string"},
)

SCHEMAS = {
    "telemetry": Schema(
        {
            "reading_id": "bigint",
            "site_id": "bigint",
            "recorded_at": TIMESTAMP_TYPE,
            **dict.fromkeys(SENSORS, "double"),
        },
        {
            "received_at": TIMESTAMP_TYPE,
            **{name: "double" for name in MEASURES if name not in SENSORS},
        },
    ),
    "seismic_events": Schema(
        {
            "event_id": "string",
            "site_id": "bigint",
            "occurred_at": TIMESTAMP_TYPE,
            "magnitude": "double",
        },
        {"received_at": TIMESTAMP_TYPE, **dict.fromkeys(COORDINATES, "double")},
    ),
    "shutdown_periods": Schema(
        {"site_id": "bigint", "start_date": "date", "end_date": "date"},
        {"reason": "string"},
    ),
    "alert_limits": Schema(
        {"param": "string", "yellow": "double", "red": "double"},
        {"unit": "string", "site_id": "bigint"},
    ),
    "warning_requests": Schema(
        {"request_id": "bigint", "site_id": "bigint", "target_at": TIMESTAMP_TYPE},
        {"requested_at": TIMESTAMP_TYPE},
    ),
    "forecast_log": Schema(
        {
            "forecast_id": "bigint",
            "site_id": "bigint",
            "forecaster": "string",
            "issued_at": TIMESTAMP_TYPE,
            "fold": "int",
            "probability": "double",
        }
    ),
    "telemetry_files": _UPLOAD_SCHEMA,
    "catalogue_files": _UPLOAD_SCHEMA,
}
