"""Source tables for the tile charts, which place one small plot per region on the map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.domain import FOREST, HEALTH_CLASSES, STRESSED_CLASSES
from leafline.functions.dates import in_season
from leafline.functions.health import class_columns
from leafline.operators.baselines import (
    INNER_BANDS,
    unpivot_bands,
    compare_days_to_baseline,
    compare_weeks_to_baseline,
)
from leafline.operators.segments import build_season_segments
from leafline.operators.tiles import TILE_COLUMNS, join_tiles
from leafline.operators.timeline import filter_by_collection


def build_daily_table(
    timeline: DataFrame, tiles: DataFrame, year: int, collection: str = FOREST
) -> DataFrame:
    """Return each pass of ``year`` with the historical 10th and 90th percentiles for its day."""
    days = compare_days_to_baseline(filter_by_collection(timeline, collection), year)
    return join_tiles(
        days.select("region", "date", "day_of_year", "vhi", "p10", "p90"), tiles
    )


def build_weekly_table(
    timeline: DataFrame, tiles: DataFrame, year: int, collection: str = FOREST
) -> DataFrame:
    """Return each weekly mean of ``year`` with eight historical percentiles for its week."""
    weeks = compare_weeks_to_baseline(filter_by_collection(timeline, collection), year)
    return join_tiles(weeks.drop("collection"), tiles)


def build_season_table(
    timeline: DataFrame, tiles: DataFrame, year: int, collection: str = FOREST
) -> DataFrame:
    """Return the growing season's weekly means, with one row per inner historical band."""
    season = filter_by_collection(timeline, collection).filter(in_season())
    bands = unpivot_bands(
        compare_weeks_to_baseline(season, year, INNER_BANDS), INNER_BANDS
    )
    columns = ["region", "week_of_year", "band", "vhi", "band_low", "band_high"]
    return join_tiles(bands.select(*columns), tiles)


def build_classified_table(
    timeline: DataFrame, tiles: DataFrame, year: int, collection: str = FOREST
) -> DataFrame:
    """Split the season's weekly line into segments, each with its health class and colour."""
    segments = build_season_segments(filter_by_collection(timeline, collection), year)
    classified = segments.withColumns(class_columns(F.col("class_rank")))
    return join_tiles(classified.drop("collection", "class_rank"), tiles)


def count_pieces_by_class(classified: DataFrame, tiles: DataFrame) -> DataFrame:
    """Count segments per tile and class, including zero counts so that the legend is complete."""
    ranks = F.lit([health_class.rank for health_class in HEALTH_CLASSES])
    legend = tiles.select("region", F.explode(ranks).alias("class_rank")).withColumns(
        class_columns(F.col("class_rank"))
    )
    counts = classified.groupBy("region", "vhi_class").count()
    return legend.join(counts, ["region", "vhi_class"], "left").select(
        *legend.columns, F.zeroifnull("count").alias("n_pieces")
    )


def summarise_tiles(
    season: DataFrame, classified: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Summarise the season and classified chart data per tile, including empty tiles."""
    low, high = INNER_BANDS[0]
    week_stats = (
        season.filter(F.col("band") == f"{low}-{high}")
        .groupBy("region")
        .agg(
            F.count("*").alias("n_weeks"),
            F.count("vhi").alias("n_valued_weeks"),
            F.count("band_low").alias("n_banded_weeks"),
            F.min("vhi").alias("min_vhi"),
            F.max("vhi").alias("max_vhi"),
        )
    )
    is_stressed = F.col("vhi_class").isin(
        *(health_class.name for health_class in STRESSED_CLASSES)
    )
    segment_counts = classified.groupBy("region").agg(
        F.count("*").alias("n_pieces"),
        F.count_if(is_stressed).alias("n_stressed_pieces"),
    )
    summary = (
        tiles.select("region", *TILE_COLUMNS)
        .join(week_stats, "region", "left")
        .join(segment_counts, "region", "left")
    )
    return summary.fillna(
        0, [name for name in summary.columns if name.startswith("n_")]
    )
