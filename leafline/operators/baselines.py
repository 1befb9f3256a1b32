"""Historical percentile baselines per series, and comparisons of the report year against them.

Years are calendar years while weeks are ISO week numbers, so the last days of December can fall in
week 1 of their own year. Percentiles are computed over individual passes, never over weekly means.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.domain import PASS_KEY, SERIES_KEY
from leafline.functions.dates import before_year, in_season, in_year
from leafline.functions.health import nan_to_null, settled
from leafline.operators.joins import null_safe_join
from leafline.operators.percentiles import (
    exact_percentiles,
    leave_one_fold_out_percentiles,
)
from leafline.operators.timeline import filter_valid_values, weekly_means_for_year
from leafline.sources.scratch import enable_exchange_reuse, materialize

Band = tuple[int, int]

# Percentile bands from the widest to the narrowest.
ALL_BANDS: tuple[Band, ...] = ((10, 90), (20, 80), (30, 70), (40, 60))
OUTER_BAND = ALL_BANDS[:1]
INNER_BANDS = ALL_BANDS[2:]

DAY_KEY = (*SERIES_KEY, "day_of_year")
WEEK_KEY = (*SERIES_KEY, "week_of_year")

_TOLERANCE = 1e-9


def band_edges(bands: Sequence[Band]) -> list[int]:
    """Return the percentile bounds of ``bands`` in ascending order."""
    return sorted(edge for band in bands for edge in band)


def with_week_of_year(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add the ISO week number of a date column."""
    return df.withColumn("week_of_year", F.weekofyear(date_col))


def daily_baseline(
    timeline: DataFrame, year: int, bands: Sequence[Band] = OUTER_BAND
) -> DataFrame:
    """Compute percentiles per series and day of year over the years before ``year``."""
    history = timeline.filter(before_year(year)).select(*DAY_KEY, "vhi")
    return exact_percentiles(history, DAY_KEY, "vhi", band_edges(bands), SERIES_KEY)


def weekly_baseline(
    timeline: DataFrame, year: int, bands: Sequence[Band] = ALL_BANDS
) -> DataFrame:
    """Compute percentiles per series and ISO week number over the years before ``year``."""
    history = with_week_of_year(timeline.filter(before_year(year))).select(
        *WEEK_KEY, "vhi"
    )
    return exact_percentiles(history, WEEK_KEY, "vhi", band_edges(bands), SERIES_KEY)


def compute_weekly_means_for_year(timeline: DataFrame, year: int) -> DataFrame:
    """Average ``vhi`` per series and ISO week of ``year``; null if all values are null or NaN."""
    passes = with_week_of_year(timeline.filter(in_year(year)))
    return passes.groupBy(*WEEK_KEY).agg(F.avg(nan_to_null("vhi")).alias("vhi"))


def compare_days_to_baseline(timeline: DataFrame, year: int) -> DataFrame:
    """Join each pass of ``year`` to the outer band for its day of year (null without history)."""
    timeline = enable_exchange_reuse(timeline.filter(before_year(year + 1)))
    return null_safe_join(
        timeline.filter(in_year(year)), daily_baseline(timeline, year), DAY_KEY, "left"
    )


def compare_weeks_to_baseline(
    timeline: DataFrame, year: int, bands: Sequence[Band] = ALL_BANDS
) -> DataFrame:
    """Return each week of ``year`` with its baseline percentiles (null without history).

    The year's mean and the earlier years' percentiles come from one aggregation, without a join.
    """
    passes = with_week_of_year(timeline.filter(before_year(year + 1)))
    weeks = exact_percentiles(
        passes.select(*WEEK_KEY, "date", "vhi"),
        WEEK_KEY,
        F.when(before_year(year), F.col("vhi")),
        band_edges(bands),
        SERIES_KEY,
        vhi=F.avg(F.when(in_year(year), nan_to_null("vhi"))),
        is_reported=F.bool_or(in_year(year)),
    )
    return weeks.filter("is_reported").drop("is_reported", "n_values")


def unpivot_bands(df: DataFrame, bands: Sequence[Band]) -> DataFrame:
    """Unpivot percentile columns to one row per band: ``band``, ``band_low`` and ``band_high``."""
    stack_args = ", ".join(f"'{low}-{high}', p{low}, p{high}" for low, high in bands)
    stacked = df.selectExpr(
        "*", f"stack({len(bands)}, {stack_args}) as (band, band_low, band_high)"
    )
    return stacked.drop(*(f"p{edge}" for edge in band_edges(bands)))


def baseline_bands(timeline: DataFrame, year: int) -> DataFrame:
    """Union the daily and weekly baselines in long format, distinguished by ``grain``."""

    def to_long_format(
        baseline: DataFrame, grain: str, bands: Sequence[Band]
    ) -> DataFrame:
        return unpivot_bands(baseline, bands).selectExpr(
            *SERIES_KEY,
            f"'{grain}' as grain",
            f"{grain}_of_year as period_no",
            "band",
            "n_values",
            "band_low",
            "band_high",
        )

    timeline = enable_exchange_reuse(timeline.filter(before_year(year)))
    daily_bands = to_long_format(daily_baseline(timeline, year), "day", OUTER_BAND)
    return daily_bands.unionByName(
        to_long_format(weekly_baseline(timeline, year), "week", ALL_BANDS)
    )


def compare_seasons_to_baseline(
    timeline: DataFrame, only_year: int | None = None
) -> DataFrame:
    """Return each year's season weeks with inner bands computed from the preceding years."""
    season = timeline.filter(F.isnotnull("region") & in_season()).select(
        *PASS_KEY, "date", "vhi"
    )
    passes = with_week_of_year(materialize(season))
    report_passes = passes if only_year is None else passes.filter(in_year(only_year))
    weeks = report_passes.select(*WEEK_KEY, F.year("date").alias("year")).distinct()
    # A pass matches its own year and each later one, so join fan-out is at most one row per year.
    years_earlier = F.col("year") - F.year("date")
    return exact_percentiles(
        null_safe_join(passes, weeks, WEEK_KEY).filter(years_earlier >= 0),
        [*SERIES_KEY, "year", "week_of_year"],
        F.when(years_earlier > 0, F.col("vhi")),
        band_edges(INNER_BANDS),
        SERIES_KEY,
        vhi=F.avg(F.when(years_earlier == 0, nan_to_null("vhi"))),
    ).withColumnRenamed("n_values", "n_history")


def cross_validate_bands(
    timeline: DataFrame, year: int, tolerance: float = 1e-6
) -> DataFrame:
    """Compute leave-one-year-out band coverage of each series' weekly means before ``year``.

    A mean counts as outside if it misses its band by more than ``tolerance``. Infinite values and
    weeks with no data in any other year are excluded.
    """
    history = filter_valid_values(timeline.filter(before_year(year))).filter(
        F.abs("vhi") < math.inf
    )
    values = with_week_of_year(history).withColumn("year", F.year("date"))
    held_out = leave_one_fold_out_percentiles(
        values, WEEK_KEY, "year", "vhi", band_edges(ALL_BANDS), SERIES_KEY
    )
    is_below = F.col("band_low") - F.col("vhi") > tolerance
    is_above = F.col("vhi") - F.col("band_high") > tolerance
    return (
        unpivot_bands(held_out.filter("n_values > 0"), ALL_BANDS)
        .groupBy(*SERIES_KEY, "band")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if(is_below).alias("n_below"),
            F.count_if(is_above).alias("n_above"),
            (F.count_if(~is_below & ~is_above) / F.count("*")).alias("coverage"),
            F.avg(F.col("band_high") - F.col("band_low")).alias("mean_width"),
        )
    )


def find_band_breaches(timeline: DataFrame, year: int) -> DataFrame:
    """Return passes of ``year`` outside their day's outer band, flagging record highs and lows."""
    timeline = enable_exchange_reuse(timeline.filter(before_year(year + 1)))
    baseline = daily_baseline(timeline, year, [(0, 100), *OUTER_BAND])
    vhi = F.col("vhi")

    def classify_breach(low_col: str, high_col: str) -> Column:
        is_below = F.col(low_col) - vhi > _TOLERANCE
        is_above = vhi - F.col(high_col) > _TOLERANCE
        return F.when(is_below, "below").when(is_above, "above")

    return (
        null_safe_join(
            filter_valid_values(timeline.filter(in_year(year))), baseline, DAY_KEY
        )
        .select(
            *PASS_KEY,
            "vhi",
            F.col("n_values").alias("n_history"),
            "p10",
            "p90",
            classify_breach("p10", "p90").alias("side"),
            classify_breach("p0", "p100").isNotNull().alias("is_record"),
        )
        .filter(F.isnotnull("side"))
    )


def score_weeks(timeline: DataFrame, year: int) -> DataFrame:
    """Compute the z-score and percentile rank of each weekly mean of ``year`` against history."""
    weeks = with_week_of_year(weekly_means_for_year(timeline, year), "week_start")
    history = with_week_of_year(
        filter_valid_values(timeline.filter(before_year(year)))
    ).select(*WEEK_KEY, settled("vhi").alias("past"))
    # A week number occurs at most twice in a year, so each historical row joins at most twice.
    keys = [*SERIES_KEY, "week_start"]
    scores = (
        null_safe_join(history, weeks, WEEK_KEY)
        .groupBy(*keys)
        .agg(
            F.count("past").alias("n_history"),
            F.avg("past").alias("history_mean"),
            F.when(F.min("past") < F.max("past"), F.stddev_samp("past")).alias(
                "spread"
            ),
            F.avg(F.expr("50 + 50 * sign(vhi - past)")).alias("percentile_rank"),
        )
    )
    return weeks.join(scores, keys, "left").select(
        *keys,
        "vhi",
        F.zeroifnull("n_history").alias("n_history"),
        "history_mean",
        F.try_divide(F.col("vhi") - F.col("history_mean"), "spread").alias("z_score"),
        "percentile_rank",
    )
