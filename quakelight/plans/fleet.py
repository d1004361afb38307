"""Access to a directory of input tables and the intermediate DataFrames shared by queries and jobs."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quakelight.domain import LOW_MAGNITUDE, SIGNIFICANT_MAGNITUDE, SITE_KEY
from quakelight.operators.features import (
    ONE_DAY_FEATURES,
    THREE_DAY_FEATURES,
    DailyFeatureSpec,
    daily_features,
    daily_stats,
    add_reading_balances,
)
from quakelight.operators.labels import label_days, significant_events
from quakelight.operators.precursors import compute_pre_event_profile
from quakelight.operators.readings import INJECTION_STEPS, clean_readings, fill_gaps
from quakelight.operators.series import READING_SERIES, SeriesSpec
from quakelight.operators.shutdowns import exclude_shutdowns
from quakelight.operators.windows import get_reading_dates, build_complete_windows
from quakelight.sources.tables import locate_table, read_table, spread


class Fleet:
    """Lazily load input tables, so the data directory only needs the tables that the current query uses."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def with_feeds(self, readings: DataFrame, events: DataFrame) -> "Fleet":
        """Return a new Fleet on the same directory with readings and events overridden, e.g. by corrected data."""
        fleet = Fleet(self.spark, self.data_dir)
        fleet.readings, fleet.events = readings, events
        return fleet

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def uploads(self, name: str) -> DataFrame:
        """Read a table of uploaded files, partitioned so that parsing uses all cores."""
        return spread(self.table(name))

    def fingerprint(self, *tables: str) -> str:
        """Return a fingerprint of the current contents of the given input tables."""
        return "-".join(
            locate_table(self.spark, self.data_dir, name).fingerprint()
            for name in tables
        )

    @cached_property
    def readings(self) -> DataFrame:
        return self.table("telemetry")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("seismic_events")

    @cached_property
    def periods(self) -> DataFrame:
        return self.table("shutdown_periods")

    @cached_property
    def series(self) -> SeriesSpec:
        """The per-site series spec, with chunking computed once so that all window operations share one shuffle."""
        return READING_SERIES.split(self.readings)

    @cached_property
    def rule_inputs(self) -> DataFrame:
        """All readings, gap-filled, with the balance and step-change columns that the alert rules check."""
        return add_reading_balances(
            fill_gaps(self.readings, self.series, steps=INJECTION_STEPS)
        )

    @cached_property
    def cleaned(self) -> DataFrame:
        """Gap-filled readings outside shutdowns, with a ``position`` column. Used as model training data."""
        return clean_readings(self.readings, self.periods, self.series)

    @cached_property
    def operating_readings(self) -> DataFrame:
        """Raw readings outside shutdowns."""
        return exclude_shutdowns(self.readings, self.periods, "recorded_at")

    @cached_property
    def operating_days(self) -> DataFrame:
        return get_reading_dates(self.operating_readings)

    @cached_property
    def operating_events(self) -> DataFrame:
        return exclude_shutdowns(self.events, self.periods, "occurred_at")

    def significant(self, min_magnitude: float = SIGNIFICANT_MAGNITUDE) -> DataFrame:
        """Return the significant events outside shutdowns."""
        return significant_events(self.operating_events, min_magnitude)

    @cached_property
    def profiles(self) -> DataFrame:
        """Summary of the operating conditions before each significant event."""
        return compute_pre_event_profile(self.cleaned, self.significant(), self.series)

    @cached_property
    def cleaned_days(self) -> DataFrame:
        """Daily statistics of the cleaned readings."""
        return daily_stats(self.cleaned)

    def training_days(self, feature_spec: DailyFeatureSpec) -> DataFrame:
        """Compute daily features from the cleaned readings."""
        return daily_features(self.cleaned_days, feature_spec).drop("n_readings")

    def labelled_days(self, min_magnitude: float = SIGNIFICANT_MAGNITUDE) -> DataFrame:
        """Return the one-day model's features with the ``has_event`` label."""
        return label_days(
            self.training_days(ONE_DAY_FEATURES), self.significant(min_magnitude)
        )

    def labelled_windows(
        self,
        min_magnitude: float = LOW_MAGNITUDE,
        feature_names: Sequence[str] = THREE_DAY_FEATURES.names,
    ) -> DataFrame:
        """Return the three-day model's ``features`` with the ``has_event`` label."""
        return self.windows_with_labels({"has_event": min_magnitude}, feature_names)

    def windows_with_labels(
        self,
        magnitude_by_label: Mapping[str, float],
        feature_names: Sequence[str] = THREE_DAY_FEATURES.names,
    ) -> DataFrame:
        """Return the three-day model's ``features`` with one label column per magnitude threshold.

        Labels are added to the narrow daily rows first, which avoids shuffling the windows and keeps them in time order.
        """
        daily_df = self.cleaned_days
        for label, magnitude in magnitude_by_label.items():
            daily_df = label_days(daily_df, self.significant(magnitude), label=label)
        windows = build_complete_windows(
            daily_features(daily_df, THREE_DAY_FEATURES), feature_names
        )
        return windows.select(
            *SITE_KEY, "date", "first_date", "features", *magnitude_by_label
        )
