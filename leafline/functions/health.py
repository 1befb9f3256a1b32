"""Column expressions for the vegetation health index (VHI) and regional data availability."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafline.domain import (
    CLASS_THRESHOLDS,
    COLLECTIONS,
    HEALTH_CLASSES,
    MIN_AVAILABILITY,
)


def is_monitored_collection() -> Column:
    """Match rows that belong to a monitored collection."""
    return F.col("collection").isin(*COLLECTIONS)


def has_sufficient_availability(min_availability: float = MIN_AVAILABILITY) -> Column:
    """Match rows whose availability is strictly above the threshold or NaN. Nulls are excluded.

    Spark already orders NaN above every number, but Parquet statistics omit NaN, so pushing down
    the comparison alone could skip row groups that contain it.
    """
    availability = F.col("availability_percentage")
    return (availability > min_availability) | F.isnan(availability)


def nan_to_null(value: Column | str) -> Column:
    """Convert NaN to null so that aggregates ignore it."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_present(value: Column | str) -> Column:
    """Match values that are neither null nor NaN."""
    return nan_to_null(value).isNotNull()


def settled(mean: Column | str) -> Column:
    """Round a mean to 9 decimals so that summation order does not affect threshold comparisons."""
    return F.round(mean, 9)


def clip_to_vhi_range(value: Column) -> Column:
    """Clip a value to the nominal VHI range [0, 100], preserving nulls."""
    return F.when(value < 0, 0.0).when(value > 100, 100.0).otherwise(value)


def replace_infinities(value: Column) -> Column:
    """Replace infinities with the nearest VHI bound, leaving other values unchanged."""
    return F.when(F.abs(value) == math.inf, clip_to_vhi_range(value)).otherwise(value)


def class_rank(vhi: Column) -> Column:
    """Return the class rank from 1 (worst) to 5. Null and NaN fall through to rank 5."""
    rank_expr = F.when(vhi < CLASS_THRESHOLDS[0], 1)
    for rank, threshold in enumerate(CLASS_THRESHOLDS[1:], start=2):
        rank_expr = rank_expr.when(vhi < threshold, rank)
    return rank_expr.otherwise(len(HEALTH_CLASSES))


def class_columns(rank: Column) -> dict[str, Column]:
    """Return the ``vhi_class`` and ``colour`` columns for a class rank."""
    return {
        "vhi_class": F.element_at(
            F.lit([health_class.name for health_class in HEALTH_CLASSES]), rank
        ),
        "colour": F.element_at(
            F.lit([health_class.colour for health_class in HEALTH_CLASSES]), rank
        ),
    }


def crossed_thresholds(
    start: Column, end: Column, thresholds: Sequence[float] = CLASS_THRESHOLDS
) -> Column:
    """Return the thresholds strictly between two values, ordered from ``start`` to ``end``."""
    low = F.least(start, end)
    high = F.greatest(start, end)
    crossed = F.filter(F.lit(sorted(thresholds)), lambda t: (t > low) & (t < high))
    return F.when(end < start, F.reverse(crossed)).otherwise(crossed)
