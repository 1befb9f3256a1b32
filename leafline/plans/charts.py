"""Queries that build the datasets for the tile charts."""

from pyspark.sql import DataFrame, SparkSession

from leafline.jobs.report import run_report
from leafline.operators import charts
from leafline.operators.tiles import map_coverage
from leafline.plans.common import (
    REPORT_YEAR,
    load_tiles,
    load_timeline,
    resolve_output_dir,
)
from leafline.sources.tables import replace_table
from leafline.sources.timeline_store import store_timeline


def daily_chart(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare each tile's forest passes with the 10th and 90th percentiles of prior years."""
    return charts.build_daily_table(
        load_timeline(spark, data_dir), load_tiles(spark, data_dir), year
    )


def weekly_chart(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compare each tile's weekly forest means with eight percentiles of prior years."""
    return charts.build_weekly_table(
        load_timeline(spark, data_dir), load_tiles(spark, data_dir), year
    )


def season_chart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish each tile's weekly forest health for the season, with the two inner bands."""
    table = charts.build_season_table(
        load_timeline(spark, data_dir), load_tiles(spark, data_dir), year
    )
    return replace_table(table, f"{resolve_output_dir(spark, output)}/season_chart")


def classified_chart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish each tile's forest series for the season as line segments coloured by class."""
    timeline = load_timeline(spark, data_dir)
    tiles = load_tiles(spark, data_dir)
    table = charts.build_classified_table(timeline, tiles, year)
    return replace_table(table, f"{resolve_output_dir(spark, output)}/classified_chart")


def report_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Publish both chart tables from one stored timeline and return a summary per tile."""
    output = resolve_output_dir(spark, output)
    store_timeline(load_timeline(spark, data_dir), f"{output}/timeline")
    return run_report(
        spark, f"{output}/timeline", output, year, load_tiles(spark, data_dir)
    )


def class_counts_complete(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count each tile's chart segments per health class, including zero counts."""
    timeline = load_timeline(spark, data_dir)
    tiles = load_tiles(spark, data_dir)
    return charts.count_pieces_by_class(
        charts.build_classified_table(timeline, tiles, year), tiles
    )


def region_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every region, flagging regions without a tile and tiles without data."""
    return map_coverage(load_timeline(spark, data_dir), load_tiles(spark, data_dir))
