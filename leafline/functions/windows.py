"""Window specifications partitioned by series.

Intended for daily or weekly means. These have one row per series and period, so window partitions
stay small regardless of how many observations a region has.
"""

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

from leafline.domain import SERIES_KEY


def series_window(order_col: str, keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``order_col``."""
    return Window.partitionBy(*keys).orderBy(order_col)


def day_range_window(
    date_col: str, start: int, end: int, keys: Sequence[str] = SERIES_KEY
) -> WindowSpec:
    """Return a series window spanning ``start`` to ``end`` calendar days from the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start, end)
    )


def up_to_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_current(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)
