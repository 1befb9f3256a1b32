"""Queries that compare current values with historical baselines."""

from pyspark.sql import DataFrame, SparkSession

from leafline.functions.dates import before_year
from leafline.jobs.history import StoredBaseline, backfill_season_comparison
from leafline.operators import baselines, seasons, sketches
from leafline.plans.common import (
    REPORT_YEAR,
    load_timeline,
    load_weekly,
    resolve_output_dir,
)
from leafline.sources.scratch import materialize
from leafline.sources.tables import replace_table


def weekly_vs_history(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare the weekly means of all series, mapped or not, with eight historical percentiles."""
    return baselines.compare_weeks_to_baseline(load_timeline(spark, data_dir), year)


def percentile_bands(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Write each series' historical baseline as daily and weekly bands in long format."""
    bands = baselines.baseline_bands(load_timeline(spark, data_dir), year)
    return replace_table(bands, f"{resolve_output_dir(spark, output)}/percentile_bands")


def baseline_rollover(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Add the completed year to the stored daily baseline and report how the bands changed."""
    timeline = materialize(load_timeline(spark, data_dir).filter(before_year(year + 1)))
    baseline = StoredBaseline(
        spark, f"{resolve_output_dir(spark, output)}/daily_baseline"
    )
    baseline.create(timeline, year)
    return baseline.roll_over(timeline, year + 1)


def season_chart_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    only_year: int | None = None,
) -> DataFrame:
    """Backfill each year's season comparison, using only prior years as its baseline."""
    path = f"{resolve_output_dir(spark, output)}/season_history"
    return backfill_season_comparison(load_timeline(spark, data_dir), path, only_year)


def daily_band_breaches(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List the passes outside their day's historical band and flag record highs and lows."""
    return baselines.find_band_breaches(load_timeline(spark, data_dir), year)


def band_cross_validation(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Cross-validate the historical bands' coverage of weekly means, one year at a time."""
    return baselines.cross_validate_bands(load_timeline(spark, data_dir), year)


def weekly_anomalies(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each week's z-score and percentile rank against its history."""
    return baselines.score_weeks(load_timeline(spark, data_dir), year)


def season_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' growing seasons from worst to best, with a year-over-year comparison."""
    return seasons.rank_seasons(load_timeline(spark, data_dir))


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure long-term greening or browning with the seasonal Kendall test and Sen's slope."""
    return seasons.seasonal_kendall(load_weekly(spark, data_dir))


def analog_years(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find, per series, the three prior years whose season is most similar to that of ``year``."""
    return seasons.find_analog_years(load_timeline(spark, data_dir), year)


def forest_vegetation_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lagged correlation of forest health with vegetation health."""
    return seasons.lagged_correlation(load_weekly(spark, data_dir))


def approx_pooled_percentiles(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate weekly percentiles over all regions, as a baseline for those without history."""
    return sketches.pooled_weekly_percentiles(load_timeline(spark, data_dir), year)


def yearly_summary_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, period_years: int = 5
) -> DataFrame:
    """Write a compact summary per series and year, then merge them into multi-year percentiles."""
    summaries = sketches.summarise_years(load_timeline(spark, data_dir))
    stored = replace_table(
        summaries, f"{resolve_output_dir(spark, output)}/yearly_summaries"
    )
    return sketches.merge_summaries(stored, period_years)
