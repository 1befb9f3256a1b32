"""Report job that builds the tables for the two published charts from the stored timeline."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leafline.domain import FOREST
from leafline.operators.charts import (
    build_classified_table,
    build_season_table,
    summarise_tiles,
)
from leafline.operators.tiles import label_tiles
from leafline.sources.layouts import swiss_tiles
from leafline.sources.tables import replace_table
from leafline.sources.timeline_store import read_timeline


def run_report(
    spark: SparkSession,
    timeline_path: str,
    output: str,
    year: int | None = None,
    tiles: DataFrame | None = None,
    collection: str = FOREST,
) -> DataFrame:
    """Overwrite ``season_chart`` and ``classified_chart`` in ``output``; return a per-tile summary.

    ``year`` defaults to the current year and ``tiles`` to the built-in map of Switzerland.
    """
    year = year or dt.date.today().year
    if tiles is None:
        tiles = label_tiles(swiss_tiles(spark))
    timeline = read_timeline(spark, timeline_path)
    season = build_season_table(timeline, tiles, year, collection)
    classified = build_classified_table(timeline, tiles, year, collection)
    return summarise_tiles(
        replace_table(season, f"{output}/season_chart"),
        replace_table(classified, f"{output}/classified_chart"),
        tiles,
    )
