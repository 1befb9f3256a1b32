"""Queries for ingestion and data quality checks."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leafline.jobs import intake
from leafline.jobs.refresh import trace_refresh
from leafline.operators import daily, quality
from leafline.operators.sketches import estimate_coverage
from leafline.plans.common import (
    REPORT_YEAR,
    TIMELINE_COLUMNS,
    load_daily,
    load_observations,
    load_tiles,
    resolve_output_dir,
)
from leafline.sources.inputs import read_input


def layout_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the tile layout from manually maintained text files, rejecting all other lines."""
    lines = read_input(spark, data_dir, "layout_lines")
    return intake.ingest_layout(lines, resolve_output_dir(spark, output))


def text_timeline_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the timeline from legacy string-typed files, quarantining unparseable rows."""
    raw_df = read_input(spark, data_dir, "text_observations")
    timeline = intake.ingest_text_observations(
        raw_df, resolve_output_dir(spark, output)
    )
    return timeline.select(*TIMELINE_COLUMNS, "n_rows")


def observation_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split observations into clean and quarantined rows and report each file's failed rules."""
    observations = load_observations(spark, data_dir)
    tiles = load_tiles(spark, data_dir)
    return intake.validate_observations(
        observations, tiles, resolve_output_dir(spark, output)
    )


def observation_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact small files into an archive partitioned by collection and year, and verify it."""
    observations = load_observations(spark, data_dir)
    return intake.compact_observations(observations, resolve_output_dir(spark, output))


def observation_lineage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Trace every observation and report the stage at which each region's rows are dropped."""
    return trace_refresh(spark, data_dir, resolve_output_dir(spark, output), year)


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files with duplicate content, which the timeline double-counts."""
    return quality.find_duplicate_files(load_observations(spark, data_dir))


def publication_lag(
    spark: SparkSession, data_dir: str, late_hours: float = 72
) -> DataFrame:
    """Compute publication lag and the number of late observations per month."""
    return quality.monthly_publication_lag(
        load_observations(spark, data_dir), late_hours
    )


def availability_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the availability threshold affects the size and VHI level of each series."""
    return quality.sweep_availability(load_observations(spark, data_dir))


def coverage_gaps(
    spark: SparkSession, data_dir: str, longer_than: int = 14
) -> DataFrame:
    """Find long gaps per series, distinguishing unusable observations from missing deliveries."""
    return daily.find_gaps(load_observations(spark, data_dir), longer_than)


def timeline_spikes(
    spark: SparkSession, data_dir: str, min_jump: float = 25
) -> DataFrame:
    """Flag spikes relative to neighbouring days, typical of unmasked clouds and fill values."""
    return daily.find_spikes(load_daily(spark, data_dir), min_jump)


def stuck_readings(spark: SparkSession, data_dir: str, min_days: int = 5) -> DataFrame:
    """Find runs of identical daily values, which suggest a stale upstream product."""
    return daily.find_stuck_runs(load_daily(spark, data_dir), min_days)


def silent_series(
    spark: SparkSession,
    data_dir: str,
    longer_than: int = 30,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Find series with no recent values, which checks for gaps between values cannot detect."""
    return quality.find_silent_series(
        load_observations(spark, data_dir), longer_than, as_of
    )


def republished_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passes republished with different values, which the timeline averages together."""
    return quality.find_republished_passes(load_observations(spark, data_dir))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct files, regions and region-days with usable data by month, year and total."""
    return estimate_coverage(load_observations(spark, data_dir))
