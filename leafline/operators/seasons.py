"""Comparisons across years and collections: rankings, analog years, trends and lag correlation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.domain import FOREST, SERIES_KEY, VEGETATION
from leafline.functions import kernels
from leafline.functions.dates import before_year, in_season, iso_year
from leafline.functions.health import settled
from leafline.functions.windows import series_window, before_current, day_range_window
from leafline.operators.timeline import filter_valid_values, weekly_means

MIN_ANALOG_WEEKS = 6
MIN_CORRELATION_PAIRS = 3


def rank_seasons(timeline: DataFrame) -> DataFrame:
    """Rank each series' growing seasons by ascending mean VHI and add the previous year's mean."""
    seasons = (
        filter_valid_values(timeline.where(in_season()))
        .groupBy(*SERIES_KEY, F.year("date").alias("year"))
        .agg(F.count("*").alias("n_values"), settled(F.avg("vhi")).alias("season_vhi"))
    )
    year_window = series_window("year")
    is_record_low = F.col("season_vhi") < F.min("season_vhi").over(
        before_current(year_window)
    )
    return seasons.withColumns(
        {
            "n_years": F.count("*").over(Window.partitionBy(*SERIES_KEY)).cast("int"),
            "worst_rank": F.rank().over(series_window("season_vhi")),
            "previous_vhi": F.max("season_vhi").over(year_window.rangeBetween(-1, -1)),
            "is_record_low": F.coalesce(is_record_low, F.lit(False)),
        }
    )


def find_analog_years(timeline: DataFrame, year: int, top: int = 3) -> DataFrame:
    """Find each series' ``top`` prior years closest to ``year`` by RMSE of in-season weekly VHI."""
    weeks = weekly_means(
        timeline.where(in_season() & before_year(year + 1))
    ).withColumns({"year": F.year("week_start"), "week": F.weekofyear("week_start")})
    is_report_year = F.col("year") == year
    week_window = Window.partitionBy(*SERIES_KEY, "week")
    difference = F.col("vhi") - F.max(F.when(is_report_year, F.col("vhi"))).over(
        week_window
    )
    # Repartition by series so the comparison, aggregation and ranking share a single shuffle.
    distances = (
        weeks.repartition(*SERIES_KEY)
        .withColumn("difference", difference)
        .where(~is_report_year)
        .groupBy(*SERIES_KEY, "year")
        .agg(
            F.count("difference").cast("int").alias("n_weeks"),
            F.expr("round(sqrt(avg(difference * difference)), 6) as distance"),
        )
        .where(F.col("n_weeks") >= MIN_ANALOG_WEEKS)
    )
    rank_window = Window.partitionBy(*SERIES_KEY).orderBy("distance", F.desc("year"))
    return (
        distances.withColumn("analog_rank", F.row_number().over(rank_window))
        .where(F.col("analog_rank") <= top)
        .select(*SERIES_KEY, "analog_rank", "year", "n_weeks", "distance")
    )


def seasonal_kendall(weekly: DataFrame) -> DataFrame:
    """Compute the seasonal Kendall statistic and Sen's slope (per year) for each series.

    A series has at most 53 weekly means per year. Pairwise slopes are aggregated inside the UDF
    and are never materialized as rows.
    """
    trend_udf = F.pandas_udf(
        kernels.seasonal_trends, "n_pairs long, kendall_s long, sen_slope double"
    )
    point = F.struct(
        iso_year("week_start").alias("year"),
        F.weekofyear("week_start").alias("week"),
        "vhi",
    )
    return (
        weekly.groupBy(*SERIES_KEY)
        .agg(F.collect_list(point).alias("points"))
        .where("size(array_distinct(points.week)) < size(points)")
        .select(
            *SERIES_KEY,
            trend_udf("points.year", "points.week", "points.vhi").alias("trend"),
        )
        .select(*SERIES_KEY, "trend.*")
    )


def lagged_correlation(weekly: DataFrame, max_lag_weeks: int = 4) -> DataFrame:
    """Correlate each region's weekly vegetation means with its forest means ``lag_weeks`` later."""
    pivoted = (
        weekly.repartition("region")
        .groupBy("region", "week_start")
        .agg(
            F.expr(f"max(vhi) filter (where collection = '{FOREST}') as forest"),
            F.expr(
                f"max(vhi) filter (where collection = '{VEGETATION}') as vegetation"
            ),
        )
    )
    lag_structs = (
        F.struct(
            F.lit(lag).alias("lag_weeks"),
            F.max("forest")
            .over(day_range_window("week_start", 7 * lag, 7 * lag, keys=["region"]))
            .alias("forest"),
        )
        for lag in range(-max_lag_weeks, max_lag_weeks + 1)
    )
    is_defined = F.expr(
        f"count(*) >= {MIN_CORRELATION_PAIRS}"
        " and min(forest) < max(forest) and min(vegetation) < max(vegetation)"
    )
    correlation = F.try_divide(
        F.covar_pop("forest", "vegetation"),
        F.stddev_pop("forest") * F.stddev_pop("vegetation"),
    )
    return (
        pivoted.select("region", "vegetation", F.array(*lag_structs).alias("lagged"))
        .select("region", "vegetation", F.inline("lagged"))
        .where("forest is not null and vegetation is not null")
        .groupBy("region", "lag_weeks")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("forest").alias("forest_mean"),
            F.avg("vegetation").alias("vegetation_mean"),
            F.when(is_defined, correlation).alias("correlation"),
        )
    )
