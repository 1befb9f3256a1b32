"""Domain constants and types for vegetation health monitoring."""

from typing import NamedTuple

FOREST = "forest"
VEGETATION = "vegetation"
# Order sets routing precedence: a file name containing both words is routed to forest.
COLLECTIONS = (FOREST, VEGETATION)

# A reading is usable only if more than this percentage of its region was observed.
MIN_AVAILABILITY = 40.0

# Growing season bounds in ISO weeks, inclusive.
SEASON_FIRST_WEEK = 20
SEASON_LAST_WEEK = 30

PARQUET_MEDIA_TYPE = "application/vnd.apache.parquet"
# The publisher overwrites files whose name contains this marker; all other files are immutable.
CURRENT_MARKER = "_current_"

# A series is one region's time series in one collection; a pass is one satellite overpass of it.
SERIES_KEY = ("collection", "region")
PASS_KEY = (*SERIES_KEY, "obs_time")


class HealthClass(NamedTuple):
    """A category on the health scale. ``slug`` is its identifier in column names."""

    rank: int
    slug: str
    name: str
    colour: str


# Health classes from worst to best with their chart colours, followed by the index thresholds
# between adjacent classes.
HEALTH_CLASSES = (
    HealthClass(1, "severe", "Severe stress", "#7f0000"),
    HealthClass(2, "poor", "Poor / dry", "#d7301f"),
    HealthClass(3, "normal", "Near-normal", "#fdae61"),
    HealthClass(4, "good", "Good", "#66bd63"),
    HealthClass(5, "healthy", "Very healthy", "#1a9850"),
)
CLASS_THRESHOLDS = (20, 40, 60, 80)

SEVERE_BELOW, STRESSED_BELOW = CLASS_THRESHOLDS[:2]
STRESSED_CLASSES = HEALTH_CLASSES[:2]
