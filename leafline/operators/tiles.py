"""Tile map operators: layout parsing, labelling and joins.

The map grows with the data, so it has no broadcast hint. Spark broadcasts it automatically while
its files are small enough and falls back to a shuffle join otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.domain import COLLECTIONS
from leafline.functions.dates import mondays_in_year
from leafline.operators.joins import null_safe_join

TILE_COLUMNS = ("label", "tile_row", "tile_col")

# Tile line format: code|name,row,col with an optional carriage return.
_TILE_LINE_PATTERN = r"^([0-9]+)\|([^,]*),([0-9]+),([0-9]+)\r?\z"


def label_tiles(region_tiles: DataFrame) -> DataFrame:
    """Select ``region``, ``label``, ``tile_row`` and ``tile_col``; null labels default to ''."""
    return region_tiles.selectExpr(
        "region_nr as region",
        "coalesce(region_name, '') as label",
        "tile_row",
        "tile_col",
    )


def join_tiles(df: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add each row's tile label and coordinates, dropping rows whose region has no tile."""
    return null_safe_join(df, tiles, ["region"])


def build_weekly_grid(tiles: DataFrame, year: int, week_col: str) -> DataFrame:
    """Return one row per tile, collection and Monday of ``year``, with the date in ``week_col``."""
    grid = tiles.withColumn("collection", F.explode(F.lit(list(COLLECTIONS))))
    return grid.withColumn(week_col, F.explode(mondays_in_year(year)))


def map_coverage(timeline: DataFrame, tiles: DataFrame) -> DataFrame:
    """Report whether each region in the timeline or the map has a tile, data or both."""
    counts = timeline.groupBy("region").count()
    return counts.join(tiles, "region", "full").selectExpr(
        "region",
        "coalesce(label, '') as label",
        "tile_row",
        "tile_col",
        "zeroifnull(count) as n_timeline_rows",
        "case when label is null then 'no_tile' when count is null then 'no_data'"
        " else 'placed' end as status",
    )


def parse_layout(lines: DataFrame) -> DataFrame:
    """Parse layout lines into typed columns, setting ``is_tile`` when every field is valid."""
    code, label, row, column = (
        F.regexp_extract("line_text", _TILE_LINE_PATTERN, n) for n in range(1, 5)
    )
    return lines.withColumns(
        {
            "region": code.try_cast("bigint"),
            "label": label,
            "tile_row": row.try_cast("bigint"),
            "tile_col": column.try_cast("bigint"),
        }
    ).withColumn(
        "is_tile",
        F.expr("region is not null and tile_row is not null and tile_col is not null"),
    )


def flag_duplicate_regions(tile_lines: DataFrame) -> DataFrame:
    """Add ``is_repeated``: whether another tile line, in any file, has the same region."""
    duplicate_flags = tile_lines.groupBy("region").agg(
        (F.count("*") > 1).alias("is_repeated")
    )
    return null_safe_join(tile_lines, duplicate_flags, ["region"])


def tiles_from_layout(lines: DataFrame) -> DataFrame:
    """Build the labelled tile map from layout lines, deduplicated to the first line per region."""
    first_line = F.min(F.struct("layout_file", "line_no", *TILE_COLUMNS))
    regions = (
        parse_layout(lines)
        .filter("is_tile")
        .groupBy("region")
        .agg(first_line.alias("line"))
    )
    return regions.select("region", *(f"line.{col_name}" for col_name in TILE_COLUMNS))
