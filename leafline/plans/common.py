"""Input loaders and defaults shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from leafline.operators.catalog import parse_pages
from leafline.operators.tiles import label_tiles
from leafline.operators.timeline import build_timeline, daily_means, weekly_means
from leafline.sources.inputs import read_input
from leafline.sources.scratch import new_scratch_dir, materialize

REPORT_YEAR = 2024

# Columns of the published timeline; the stored table also has the timestamp of each pass.
TIMELINE_COLUMNS = ("collection", "region", "date", "day_of_year", "vhi")


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new scratch directory."""
    return output or new_scratch_dir(spark, "output")


def load_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw observations."""
    return read_input(spark, data_dir, "observations")


def load_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timeline lazily, so downstream filters on its keys are pushed down to the scan."""
    return build_timeline(load_observations(spark, data_dir))


def load_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily means of all series."""
    return daily_means(load_timeline(spark, data_dir))


def load_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly means of all series."""
    return weekly_means(load_timeline(spark, data_dir))


def load_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled tile map."""
    return label_tiles(read_input(spark, data_dir, "region_tiles"))


def scan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the catalog pages lazily, for plans that use them once."""
    return parse_pages(read_input(spark, data_dir, "catalog_pages"))


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and materialize the catalog pages, for plans that reuse them."""
    return materialize(scan_pages(spark, data_dir))
