"""Pushdown filters that limit scans of a large table to the ranges affected by a small update."""

from functools import reduce
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_VALUES = 50_000
MAX_RANGES = 32


def build_date_filter(df: DataFrame) -> Column:
    """Call ``build_pushdown_filter`` on the ``date`` column."""
    return build_pushdown_filter(df, "date")


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches every value of ``column`` in ``df``.

    The dates, integers or strings are covered by a few ranges that exclude the widest gaps, so a
    late file does not trigger a scan of all data since its pass. If the table is sorted by the
    column, Parquet skips data outside those ranges. With more than ``MAX_VALUES`` distinct values,
    the predicate is always true.
    """
    is_date = dict(df.dtypes)[column] == "date"
    distinct_df = df.select(F.unix_date(column) if is_date else column).distinct()
    collected = [value for (value,) in distinct_df.take(MAX_VALUES + 1)]
    if len(collected) > MAX_VALUES:
        return F.lit(True)
    values = sorted(value for value in collected if value is not None)
    gaps = [
        (_distance(*pair), *pair)
        for pair in zip(values, values[1:])
        if _distance(*pair)
    ]
    top_gaps = sorted(gaps, reverse=True)[: MAX_RANGES - 1]
    bounds = sorted(
        [*values[:1], *values[-1:], *(value for gap in top_gaps for value in gap[1:])]
    )
    literals = [
        F.date_from_unix_date(F.lit(bound)) if is_date else F.lit(bound)
        for bound in bounds
    ]
    ranges = map(F.col(column).between, literals[::2], literals[1::2])
    return reduce(or_, ranges, F.isnull(column) if None in collected else F.lit(False))


def _distance(lower: int | str, upper: int | str) -> float:
    """Return the gap size between two values. Strings with a longer common prefix are closer."""
    if isinstance(lower, str):
        return 1 / (1 + len(commonprefix([lower, upper])))
    return upper - lower - 1
