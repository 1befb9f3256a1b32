"""Queries that replay an input table through a streaming job and return the job's final table."""

from pyspark.sql import DataFrame, SparkSession

from leafline.functions.dates import in_year
from leafline.plans.common import (
    REPORT_YEAR,
    load_observations,
    load_timeline,
    resolve_output_dir,
)
from leafline.sources.inputs import read_input
from leafline.streaming.alerts import StressAlerts
from leafline.streaming.files import CurrentFiles, ReadingDeduplicator, FetchQueue
from leafline.streaming.monitors import AvailabilityMonitor, MissingCounterpartMonitor
from leafline.streaming.replay import replay
from leafline.streaming.timelines import LiveSeasonLines, LiveTimeline, LiveWeeks


def stream_timeline(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the timeline incrementally as observation files arrive, including late files."""
    job = LiveTimeline(spark, resolve_output_dir(spark, output))
    return replay(job, load_observations(spark, data_dir))


def stream_weekly_vs_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Update the year's weekly means incrementally and compare them to a static historical band."""
    job = LiveWeeks(spark, resolve_output_dir(spark, output), year)
    job.store_baseline(load_timeline(spark, data_dir))
    return replay(
        job, load_observations(spark, data_dir).filter(in_year(year, "obs_time"))
    )


def stream_classified_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Update the classified season lines, retracting segments invalidated by late data."""
    job = LiveSeasonLines(spark, resolve_output_dir(spark, output), year)
    return replay(
        job, load_observations(spark, data_dir).filter(in_year(year, "obs_time"))
    )


def stream_fetch_queue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a download queue from catalog pages as they arrive."""
    stored_files = read_input(spark, data_dir, "stored_files")
    job = FetchQueue(spark, resolve_output_dir(spark, output), stored_files)
    return replay(job, read_input(spark, data_dir, job.source))


def stream_current_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep only the latest version of each current file as downloads arrive."""
    job = CurrentFiles(spark, resolve_output_dir(spark, output))
    return replay(job, read_input(spark, data_dir, job.source))


def stream_stress_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert on severe stress and clear it only once the region is back to normal."""
    job = StressAlerts(spark, resolve_output_dir(spark, output))
    return replay(job, load_observations(spark, data_dir))


def stream_observation_dedup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each reading exactly once, dropping duplicates from republished and current files."""
    job = ReadingDeduplicator(spark, resolve_output_dir(spark, output))
    return replay(job, load_observations(spark, data_dir))


def stream_availability_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the usable fraction in sliding weekly windows, quarantining late or misdated rows."""
    job = AvailabilityMonitor(spark, resolve_output_dir(spark, output))
    return replay(job, load_observations(spark, data_dir))


def stream_missing_counterparts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_hours_apart: float = 24,
) -> DataFrame:
    """Match the two collections and report passes whose counterpart is late or missing."""
    job = MissingCounterpartMonitor(
        spark, resolve_output_dir(spark, output), max_hours_apart
    )
    return replay(job, load_observations(spark, data_dir))
