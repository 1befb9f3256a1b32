"""Aggregate raw observations into the timeline, and the timeline into daily and weekly means.

Every step uses partial aggregation before the shuffle, so a heavily skewed region is reduced to
one row per pass in the first stage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.domain import COLLECTIONS, MIN_AVAILABILITY, PASS_KEY, SERIES_KEY
from leafline.functions.dates import monday_bounds, monday_of
from leafline.functions.health import (
    class_columns,
    class_rank,
    is_present,
    is_monitored_collection,
    has_sufficient_availability,
    settled,
)


def filter_monitored_readings(observations: DataFrame) -> DataFrame:
    """Filter observations to the monitored collections and rename ``region_nr`` to ``region``."""
    return observations.filter(is_monitored_collection()).withColumnRenamed(
        "region_nr", "region"
    )


def filter_usable_readings(
    observations: DataFrame, min_availability: float = MIN_AVAILABILITY
) -> DataFrame:
    """Return the monitored readings that meet the availability threshold."""
    return filter_monitored_readings(observations).filter(
        has_sufficient_availability(min_availability)
    )


def with_calendar(passes: DataFrame) -> DataFrame:
    """Add the ``date`` and ``day_of_year`` (1 to 366, without leap adjustment) of each pass."""
    date = F.col("obs_time").cast("date")
    return passes.withColumns({"date": date, "day_of_year": F.dayofyear(date)})


def build_timeline(
    observations: DataFrame,
    *extra_aggs: Column,
    min_availability: float = MIN_AVAILABILITY
) -> DataFrame:
    """Aggregate observations to one row per collection, region and pass with its mean ``vhi``.

    Null regions and times form their own groups, and rows are not deduplicated. ``vhi`` is null if
    all values are null and NaN if any is NaN. ``extra_aggs`` are additional per-pass aggregates.
    """
    # This is the largest shuffle in most jobs, so encode the collection as a boolean to shrink it.
    first, second = COLLECTIONS
    passes = (
        filter_usable_readings(observations, min_availability)
        .withColumn("collection", F.col("collection").eqNullSafe(first))
        .groupBy(*PASS_KEY)
        .agg(F.avg("vhi_mean").alias("vhi"), *extra_aggs)
        .withColumn("collection", F.when(F.col("collection"), first).otherwise(second))
    )
    return with_calendar(passes)


def filter_by_collection(df: DataFrame, collection: str) -> DataFrame:
    """Return the rows that belong to ``collection``."""
    return df.filter(F.col("collection") == collection)


def filter_valid_values(timeline: DataFrame) -> DataFrame:
    """Drop timeline rows with a missing region, date or ``vhi``."""
    return timeline.filter(
        F.isnotnull("region") & F.isnotnull("date") & is_present("vhi")
    )


def daily_means(timeline: DataFrame) -> DataFrame:
    """Average each series' valid values per ``date``."""
    by_day = filter_valid_values(timeline).groupBy(*SERIES_KEY, "date")
    return by_day.agg(settled(F.avg("vhi")).alias("vhi"))


def weekly_means(timeline: DataFrame) -> DataFrame:
    """Average each series' valid values per week, from Monday (``week_start``) to Sunday."""
    by_week = filter_valid_values(timeline).groupBy(
        *SERIES_KEY, monday_of("date").alias("week_start")
    )
    return by_week.agg(settled(F.avg("vhi")).alias("vhi"))


def weekly_means_for_year(timeline: DataFrame, year: int) -> DataFrame:
    """Compute the means of weeks that start in ``year``, reading only the dates in those weeks."""
    first_monday, last_monday = monday_bounds(year)
    return weekly_means(
        timeline.filter(
            F.col("date").between(first_monday, F.date_add(F.lit(last_monday), 6))
        )
    )


def classify_passes(timeline: DataFrame) -> DataFrame:
    """Assign each pass a health class. Missing values get the top class and ``is_missing``."""
    return (
        timeline.select(
            *PASS_KEY, "vhi", class_rank(settled("vhi")).alias("class_rank")
        )
        .withColumns(class_columns(F.col("class_rank")))
        .withColumn("is_missing", ~is_present("vhi"))
    )


def roll_up(timeline: DataFrame) -> DataFrame:
    """Roll up count, mean, min and max to each ``grain``: month, year, region and collection."""
    levels = [*SERIES_KEY, "year", "month"]
    monthly_stats = (
        filter_valid_values(timeline)
        .groupBy(
            *SERIES_KEY, F.year("date").alias("year"), F.month("date").alias("month")
        )
        .agg(
            F.count("vhi").alias("n"),
            F.sum("vhi").alias("total"),
            F.min("vhi").alias("low"),
            F.max("vhi").alias("high"),
        )
    )
    # grouping_id sets one bit per rolled-up level; the grand total gets a null grain.
    grain = F.get(F.lit(levels[::-1]), F.bit_count(F.grouping_id()))
    return (
        monthly_stats.rollup(*levels)
        .agg(
            grain.alias("grain"),
            F.sum("n").alias("n_values"),
            (F.sum("total") / F.sum("n")).alias("mean_vhi"),
            F.min("low").alias("min_vhi"),
            F.max("high").alias("max_vhi"),
        )
        .filter(F.isnotnull("grain"))
        .select("grain", *levels, "n_values", "mean_vhi", "min_vhi", "max_vhi")
    )
