"""Weekly series as linear segments, split where they cross a health class threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.domain import CLASS_THRESHOLDS, HEALTH_CLASSES, SERIES_KEY
from leafline.functions.dates import in_season, in_season_of
from leafline.functions.health import class_rank, crossed_thresholds, settled
from leafline.functions.windows import series_window
from leafline.operators.baselines import compute_weekly_means_for_year
from leafline.operators.timeline import weekly_means


def pair_with_next(points: DataFrame, keys: Sequence[str], x_col: str) -> DataFrame:
    """Add ``<x_col>_end`` and ``vhi_end`` from the next point in the same series.

    Pairs can span gaps in ``x_col``. Pairs with a null value at either end are dropped.
    """
    window = series_window(x_col, keys)
    return points.withColumns(
        {
            f"{x_col}_end": F.lead(x_col).over(window),
            "vhi_end": F.lead("vhi").over(window),
        }
    ).filter("vhi is not null and vhi_end is not null")


def split_at_thresholds(
    pairs: DataFrame,
    keys: Sequence[str],
    thresholds: Sequence[float] = CLASS_THRESHOLDS,
) -> DataFrame:
    """Split each pair of weeks at threshold crossings and classify each segment by its midpoint."""
    start, end = F.col("vhi"), F.col("vhi_end")
    first_week = F.col("week_of_year")
    last_week = F.col("week_of_year_end")
    segments = pairs.withColumn(
        "cuts", crossed_thresholds(start, end, thresholds)
    ).withColumn("piece_no", F.explode(F.sequence(F.lit(1), F.size("cuts") + 1)))
    # The first segment has no left cut point, and the last has no right cut point.
    left_cut, right_cut = (
        F.get("cuts", F.col("piece_no") - offset) for offset in (2, 1)
    )
    left_vhi = F.coalesce(left_cut, start)
    right_vhi = F.coalesce(right_cut, end)

    def interpolate_week(threshold: Column) -> Column:
        # If the start value is infinite, place every crossing at the end of the pair.
        fraction = F.nanvl(F.try_divide(threshold - start, end - start), F.lit(1.0))
        return first_week + fraction * (last_week - first_week)

    return segments.select(
        *keys,
        first_week.alias("pair_week"),
        "piece_no",
        F.coalesce(interpolate_week(left_cut), first_week).alias("week_of_year"),
        F.coalesce(interpolate_week(right_cut), last_week).alias("week_of_year_end"),
        left_vhi.alias("vhi"),
        right_vhi.alias("vhi_end"),
        class_rank((left_vhi + right_vhi) / 2).alias("class_rank"),
    )


def build_season_segments(timeline: DataFrame, year: int) -> DataFrame:
    """Build classified segments from each series' weekly means in the growing season of ``year``.

    Both ends of a pair must be in season, so out-of-season weeks are filtered out first.
    """
    weeks = compute_weekly_means_for_year(
        timeline.filter(in_season_of(year)), year
    ).withColumn("vhi", settled("vhi"))
    return split_at_thresholds(
        pair_with_next(weeks, SERIES_KEY, "week_of_year"), SERIES_KEY
    )


def sum_weeks_by_class(timeline: DataFrame) -> DataFrame:
    """Sum the interpolated weeks spent in each health class, per series and season."""
    season_keys = [*SERIES_KEY, "year"]
    weeks = weekly_means(timeline.filter(in_season())).withColumns(
        {"year": F.year("week_start"), "week_of_year": F.weekofyear("week_start")}
    )
    segments = split_at_thresholds(
        pair_with_next(weeks, season_keys, "week_of_year"), season_keys
    )
    duration_aggs = (
        F.expr(
            f"sum(if(class_rank = {health_class.rank}, week_of_year_end - week_of_year, 0))"
            f" as {health_class.slug}_weeks"
        )
        for health_class in HEALTH_CLASSES
    )
    span = F.max("week_of_year_end") - F.min("week_of_year")
    return segments.groupBy(*season_keys).agg(
        span.cast("int").alias("span_weeks"), *duration_aggs
    )


def find_crossings(weekly: DataFrame) -> DataFrame:
    """Return one row for each class threshold strictly between two consecutive weekly means."""
    pairs = pair_with_next(weekly, SERIES_KEY, "week_start")
    threshold = F.explode(crossed_thresholds(F.col("vhi"), F.col("vhi_end")))
    return pairs.withColumn("threshold", threshold).selectExpr(
        *SERIES_KEY,
        "week_start",
        "threshold",
        "week_start_end as next_week_start",
        "vhi",
        "vhi_end",
        "if(vhi_end < vhi, 'down', 'up') as direction",
        "(threshold - vhi) / (vhi_end - vhi) * datediff(week_start_end, week_start) as days_after",
    )
