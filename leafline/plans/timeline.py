"""Queries that build, export and update the timeline, and derive daily series from it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leafline.domain import SERIES_KEY
from leafline.functions.dates import timestamp_ntz_literal
from leafline.jobs.refresh import publish_timeline, run_refresh
from leafline.jobs.timeline_updates import IncrementalTimeline, RevisableTimeline
from leafline.operators import daily
from leafline.operators.revisions import build_value_history
from leafline.operators.status import build_weekly_status
from leafline.operators.timeline import build_timeline, classify_passes, roll_up
from leafline.plans.common import (
    REPORT_YEAR,
    TIMELINE_COLUMNS,
    load_daily,
    load_observations,
    load_tiles,
    load_timeline,
    resolve_output_dir,
)
from leafline.sources.csv_export import read_numbered_exports
from leafline.sources.inputs import read_input
from leafline.sources.mirror import lay_out_mirror, read_mirror
from leafline.sources.tables import replace_table
from leafline.sources.timeline_store import store_timeline

SECOND_LOAD_START_DATE = dt.date(2024, 7, 1)


def timeline_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and store the timeline of mean VHI per collection, region and pass from a mirror."""
    output = resolve_output_dir(spark, output)
    lay_out_mirror(load_observations(spark, data_dir), f"{output}/mirror")
    timeline = build_timeline(read_mirror(spark, f"{output}/mirror"))
    return store_timeline(timeline, f"{output}/timeline").select(*TIMELINE_COLUMNS)


def timeline_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each collection's timeline as sorted CSV and report each day's first line number."""
    output = resolve_output_dir(spark, output)
    publish_timeline(load_observations(spark, data_dir), output)
    first_line = F.min("line_no").over(Window.partitionBy(*SERIES_KEY, "date"))
    return read_numbered_exports(spark, f"{output}/exports").select(
        "collection", first_line.alias("first_line"), *TIMELINE_COLUMNS[1:]
    )


def refresh_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync the mirror, rebuild the timeline from its files and export it, tolerating failures."""
    return run_refresh(spark, data_dir, resolve_output_dir(spark, output))


def timeline_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load_from: dt.date = SECOND_LOAD_START_DATE,
) -> DataFrame:
    """Merge new and late-arriving files into a stored timeline and return the changed passes."""
    observations = load_observations(spark, data_dir)
    is_new = F.col("published_at") >= timestamp_ntz_literal(second_load_from)
    timeline = IncrementalTimeline(
        spark, f"{resolve_output_dir(spark, output)}/timeline"
    )
    timeline.create(observations.filter(~is_new))
    return timeline.merge_load(observations.filter(is_new), load_no=1)


def timeline_current_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each current file's latest download into a stored timeline and return the changes."""
    timeline = RevisableTimeline(spark, resolve_output_dir(spark, output))
    timeline.create(load_observations(spark, data_dir))
    return timeline.apply_downloads(
        read_input(spark, data_dir, "current_fetches"), load_no=1
    )


def current_revision_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the revision history of each region's value across downloads of the current files."""
    history = build_value_history(read_input(spark, data_dir, "current_fetches"))
    return replace_table(
        history, f"{resolve_output_dir(spark, output)}/revision_history"
    )


def timeline_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a health class, class rank and colour to each pass."""
    return classify_passes(load_timeline(spark, data_dir))


def timeline_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the timeline by month, with subtotals by year, region and collection."""
    return roll_up(load_timeline(spark, data_dir))


def timeline_gap_fill(
    spark: SparkSession, data_dir: str, max_gap_days: int = 14
) -> DataFrame:
    """Resample each series to daily frequency by interpolating across short cloud gaps."""
    return daily.interpolate_gaps(load_daily(spark, data_dir), max_gap_days)


def rolling_vhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30-day and 90-day mean VHI over irregularly spaced dates."""
    return daily.with_rolling_means(load_daily(spark, data_dir))


def region_status_as_of(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build a point-in-time status map for each Monday, using only data published by then."""
    return build_weekly_status(
        load_observations(spark, data_dir), load_tiles(spark, data_dir), year
    )
