"""Column groups and default settings shared across the warning system."""

from datetime import timedelta

SITE_KEY = ("site_id",)
DAY_KEY = ("site_id", "date")
READING_KEY = ("reading_id", "site_id", "recorded_at")

# Telemetry columns. Every logger reports the sensors; the counters and ambient temperature are optional.
SENSORS = (
    "inj_flow",
    "inj_whp",
    "inj_temp",
    "prod_flow",
    "prod_whp",
    "prod_temp",
    "is_producing",
)
COUNTERS = ("cum_volume", "cum_inj_energy")
MEASURES = (*SENSORS, *COUNTERS, "ambient_temp")
HYDRAULICS = ("inj_flow", "inj_whp", "prod_flow", "prod_whp")
COORDINATES = ("east_m", "north_m", "depth_m")

# Events strictly above this magnitude are significant. The three-day model also trains on smaller events.
SIGNIFICANT_MAGNITUDE = 0.5
LOW_MAGNITUDE = 0.17

# Prediction horizon: elapsed time for readings, calendar days for daily rows.
HORIZON = timedelta(hours=48)
LEAD_DAYS = 2

# Readings older than this are stale and no longer reflect the state of a plant.
MAX_READING_AGE = timedelta(hours=24)

# Number of daily rows in one input window of the three-day model.
WINDOW_DAYS = 3

# Probability thresholds (inclusive) for a warning and a severe warning.
WARNING_CUTOFF = 0.3
SEVERE_CUTOFF = 0.6

# Candidate thresholds for tuning, and the fallback used when none of them detects an event.
CUTOFF_GRID = (0.05, 0.1, 0.15, 0.2, 0.25, 0.3)
FALLBACK_CUTOFF = 0.1

FOLDS = 5
SEED = 42
