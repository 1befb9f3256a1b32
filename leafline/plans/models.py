"""Queries that fit a model and apply it."""

from pyspark.sql import DataFrame, SparkSession

from leafline.domain import SEASON_LAST_WEEK
from leafline.functions.dates import iso_monday
from leafline.models import curves, forecast, profiles
from leafline.models.disturbances import detect_change_points
from leafline.models.imputation import impute_forest_vhi
from leafline.models.modes import compute_leading_modes
from leafline.models.outlook import forecast_outlook_bands
from leafline.operators.stress import project_classes
from leafline.plans.common import (
    REPORT_YEAR,
    load_daily,
    load_tiles,
    load_timeline,
    load_weekly,
)


def seasonal_curve_fit(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Fit a smooth seasonal baseline to each series, covering days without observations too."""
    return curves.fit_seasonal_curves(load_timeline(spark, data_dir), year)


def weekly_curve_smoothing(
    spark: SparkSession, data_dir: str, stiffness: float = 10
) -> DataFrame:
    """Smooth weekly values per series and year to reduce noise and fill cloud gaps."""
    return curves.smooth_weekly_curves(load_weekly(spark, data_dir), stiffness)


def class_outlook(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Forecast class probabilities per series for the eight weeks after the season."""
    return project_classes(
        load_weekly(spark, data_dir), iso_monday(year, SEASON_LAST_WEEK)
    )


def four_week_forecast(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Forecast weekly VHI four weeks ahead with a model trained on earlier years."""
    return forecast.forecast_weeks(load_weekly(spark, data_dir), year, lead=4)


def stress_onset_risk(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Predict the probability that a currently unstressed region becomes stressed next week."""
    return forecast.predict_stress_onset(load_weekly(spark, data_dir), year)


def season_outlook_bands(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, as_of_week: int = 24
) -> DataFrame:
    """Forecast calibrated bands for the rest of the season, to plot with the historical bands."""
    return forecast_outlook_bands(load_weekly(spark, data_dir), year, as_of_week)


def forest_gap_imputation(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Impute missing daily forest VHI from the vegetation collection."""
    return impute_forest_vhi(load_daily(spark, data_dir), year)


def similar_regions(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find each region's five nearest neighbours by forest season, regardless of location."""
    return profiles.find_similar_regions(load_timeline(spark, data_dir), year)


def region_profile_clusters(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Group regions into four clusters by their typical seasonal forest profile."""
    return profiles.cluster_profiles(load_timeline(spark, data_dir), year)


def anomaly_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two leading modes of variability in forest anomalies."""
    return compute_leading_modes(load_weekly(spark, data_dir))


def disturbance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent drops in forest VHI, controlling for season, trend and shared drought."""
    return detect_change_points(
        load_weekly(spark, data_dir), load_tiles(spark, data_dir)
    )
