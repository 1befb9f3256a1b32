"""Approximate aggregates using mergeable sketches, for groups too large to sort or collect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.domain import SERIES_KEY
from leafline.functions.dates import before_year
from leafline.functions.windows import series_window
from leafline.operators.baselines import ALL_BANDS, band_edges, with_week_of_year
from leafline.operators.timeline import filter_usable_readings, filter_valid_values

# Guarantees a rank error of at most 0.1 percent.
PERCENTILE_ACCURACY = 1000
# A KLL sketch of at most about 20 KB, with a rank error of about 0.35 percent at 99% confidence.
KLL_SIZE = 800
# An HLL sketch of 2^14 registers, with a standard error of 0.8 percent.
HLL_BITS = 14


def pooled_weekly_percentiles(timeline: DataFrame, year: int) -> DataFrame:
    """Estimate percentiles per collection and ISO week from all regions' data before ``year``."""
    percents = band_edges(ALL_BANDS)
    estimates = F.percentile_approx(
        "vhi", [p / 100 for p in percents], PERCENTILE_ACCURACY
    )
    return (
        with_week_of_year(filter_valid_values(timeline.filter(before_year(year))))
        .groupBy("collection", "week_of_year")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .selectExpr("*", *(f"estimates[{i}] as p{p}" for i, p in enumerate(percents)))
        .drop("estimates")
    )


def summarise_years(timeline: DataFrame) -> DataFrame:
    """Compute the count, min, max and KLL quantile sketch of VHI per series and calendar year."""
    return (
        filter_valid_values(timeline)
        .groupBy(*SERIES_KEY, F.year("date").alias("year"))
        .agg(
            F.count("*").alias("n_values"),
            F.min("vhi").alias("min_vhi"),
            F.max("vhi").alias("max_vhi"),
            F.kll_sketch_agg_double("vhi", KLL_SIZE).alias("sketch"),
        )
    )


def merge_summaries(summaries: DataFrame, period_years: int = 5) -> DataFrame:
    """Merge yearly summaries to estimate percentiles over a trailing ``period_years`` window."""
    trailing_window = series_window("year").rangeBetween(1 - period_years, 0)
    merged = summaries.select(
        *SERIES_KEY,
        F.col("year").alias("last_year"),
        F.sum("n_values").over(trailing_window).alias("n_values"),
        F.min("min_vhi").over(trailing_window).alias("min_vhi"),
        F.max("max_vhi").over(trailing_window).alias("max_vhi"),
        F.kll_merge_agg_double("sketch", KLL_SIZE)
        .over(trailing_window)
        .alias("sketch"),
    )
    estimates = (
        f"kll_sketch_get_quantile_double(sketch, {p / 100}d) p{p}" for p in (10, 50, 90)
    )
    return merged.selectExpr("*", *estimates).drop("sketch")


def estimate_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct files, regions and region-days per collection by month, year and overall.

    Usable readings are sketched once per month; yearly and overall counts union those HLL sketches.
    """
    date = F.col("obs_time").cast("date")
    metric_cols = {
        "n_files": ["file_name"],
        "n_regions": ["region"],
        "n_region_days": ["region", date],
    }
    monthly_sketches = (
        filter_usable_readings(observations)
        .filter("region is not null and obs_time is not null")
        .groupBy("collection", F.trunc(date, "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(F.xxhash64(*columns), HLL_BITS).alias(name)
                for name, columns in metric_cols.items()
            ),
        )
    )
    periods_expr = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', null)"
    return (
        monthly_sketches.selectExpr("*", f"{periods_expr} as (grain, period_start)")
        .groupBy("collection", "grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metric_cols
            ),
        )
    )
