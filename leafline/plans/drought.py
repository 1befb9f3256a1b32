"""Queries for temporal and spatial analysis of vegetation stress."""

from pyspark.sql import DataFrame, SparkSession

from leafline.operators import segments, spatial, stress
from leafline.operators.timeline import weekly_means_for_year
from leafline.plans.common import REPORT_YEAR, load_tiles, load_timeline, load_weekly


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when each weekly series crosses a class threshold."""
    return segments.find_crossings(load_weekly(spark, data_dir))


def time_in_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weeks spent in each health class per series and season."""
    return segments.sum_weeks_by_class(load_timeline(spark, data_dir))


def stress_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each series' runs of consecutive stressed weeks, with duration, severity and outcome."""
    return stress.find_spells(load_weekly(spark, data_dir))


def stress_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of stress spells, accounting for censoring by cloud cover."""
    return stress.spell_survival(stress.find_spells(load_weekly(spark, data_dir)))


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-to-week transitions between health classes."""
    return stress.count_transitions(load_weekly(spark, data_dir))


def worst_regions_weekly(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """List the mapped regions with the lowest VHI in each week."""
    return stress.find_worst_regions(
        load_weekly(spark, data_dir), load_tiles(spark, data_dir), top
    )


def stress_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly region counts per health class and the share of stressed regions."""
    return stress.count_regions_by_class(load_weekly(spark, data_dir))


def neighbour_contrast(
    spark: SparkSession, data_dir: str, min_shortfall: float = 20
) -> DataFrame:
    """Find weeks when a region is far below its neighbours (local damage vs widespread drought)."""
    weekly = load_weekly(spark, data_dir)
    tiles = load_tiles(spark, data_dir)
    return spatial.find_local_lows(weekly, tiles, min_shortfall)


def stress_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each week's stressed regions into connected components on the tile map."""
    weekly = load_weekly(spark, data_dir)
    tiles = load_tiles(spark, data_dir)
    return spatial.summarise_clusters(
        spatial.label_patches(weekly, tiles, through_time=False)
    )


def drought_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify drought events as connected components of stressed cells across space and time."""
    weekly = load_weekly(spark, data_dir)
    tiles = load_tiles(spark, data_dir)
    return spatial.summarise_events(
        spatial.label_patches(weekly, tiles, through_time=True)
    )


def tile_gap_fill(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Fill gaps in each weekly map by imputing cloud-covered tiles from their neighbours."""
    weekly = weekly_means_for_year(load_timeline(spark, data_dir), year)
    return spatial.fill_weekly_maps(weekly, load_tiles(spark, data_dir), year)
