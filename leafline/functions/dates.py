"""Date and time expressions. Timestamps are naive UTC and independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafline.domain import SEASON_FIRST_WEEK, SEASON_LAST_WEEK

EPOCH = dt.date(1970, 1, 1)
MICROS_PER_HOUR = 3_600_000_000


def timestamp_ntz_literal(value: dt.date | dt.datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, both ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def before_year(year: int, column: str = "date") -> Column:
    """Match dates before ``year``, using a comparison that supports Parquet predicate pushdown."""
    return F.col(column) < F.lit(f"{year:04d}-01-01").cast("date")


def in_year(year: int, column: str = "date") -> Column:
    """Match dates in the given calendar year."""
    return ~before_year(year, column) & before_year(year + 1, column)


def in_season(column: str = "date") -> Column:
    """Match dates in the growing season of any year."""
    return F.weekofyear(column).between(SEASON_FIRST_WEEK, SEASON_LAST_WEEK)


def in_season_of(year: int, column: str = "date") -> Column:
    """Match dates in the growing season of ``year``. Supports Parquet predicate pushdown."""
    last_sunday = iso_monday(year, SEASON_LAST_WEEK) + dt.timedelta(days=6)
    return F.col(column).between(iso_monday(year, SEASON_FIRST_WEEK), last_sunday)


def monday_of(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def iso_year(monday: Column | str) -> Column:
    """Return the ISO year of the week starting on ``monday``, i.e. the year of its Thursday."""
    return F.year(F.date_add(monday, 3))


def iso_monday(year: int, week: int) -> dt.date:
    """Return the first day of an ISO week."""
    return dt.date.fromisocalendar(year, week, 1)


def monday_bounds(year: int) -> tuple[dt.date, dt.date]:
    """Return the first and last Monday of a calendar year."""
    first = dt.date(year, 1, 7)
    last = dt.date(year, 12, 31)
    return first - dt.timedelta(first.weekday()), last - dt.timedelta(last.weekday())


def mondays_in_year(year: int) -> Column:
    """Return an array of all Mondays in a calendar year."""
    first, last = monday_bounds(year)
    return F.expr(
        f"transform(sequence(0, {(last - first).days}, 7), n -> date'{first}' + n)"
    )
