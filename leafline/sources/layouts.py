"""Tile map sources: manually maintained text files and the built-in map of Switzerland."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.sources.inputs import SCHEMAS

# The 38 Swiss drought regions in row-major order: code, name, tile row and tile column.
# A line break marks where a long name wraps above its tile.
SWISS_TILES = (
    (31, "Eastern Jura", 1, 4),
    (42, "Eastern Swiss Plateau", 1, 7),
    (53, "Franches-Montagnes", 2, 3),
    (32, "Balsthal", 2, 4),
    (37, "Oberaargau", 2, 5),
    (39, "Freiamt", 2, 6),
    (43, "Lake Zurich\nRegion", 2, 7),
    (47, "Alpstein", 2, 8),
    (54, "Western Jura", 3, 2),
    (36, "Gruyère", 3, 3),
    (33, "Lower Emmental", 3, 4),
    (38, "Upper Emmental", 3, 5),
    (40, "Western Central\nSwitzerland", 3, 6),
    (44, "Eastern Central\nSwitzerland", 3, 7),
    (51, "Rhine Valley", 3, 8),
    (52, "Prättigau", 3, 9),
    (68, "Lower Engadine", 3, 10),
    (55, "Western Swiss\nPlateau", 4, 2),
    (57, "Chablais", 4, 3),
    (34, "Bernese Plateau", 4, 4),
    (41, "Eastern Bernese\nOberland", 4, 5),
    (45, "Uri Alps", 4, 6),
    (48, "Glarus Alps", 4, 7),
    (49, "North Central\nGrisons", 4, 8),
    (67, "Upper Engadine", 4, 9),
    (66, "Grisons Southern\nValleys", 4, 10),
    (56, "Lake Geneva\nRegion", 5, 1),
    (59, "Northern Valais", 5, 3),
    (35, "Western Bernese\nOberland", 5, 4),
    (61, "Goms", 5, 5),
    (63, "Northern Ticino", 5, 6),
    (46, "Surselva", 5, 7),
    (64, "Eastern Ticino", 5, 8),
    (50, "South-Central\nGrisons", 5, 9),
    (58, "Valais Southern Alps", 6, 4),
    (60, "Visp Valleys", 6, 5),
    (62, "Western Ticino", 6, 7),
    (65, "Sottoceneri", 6, 8),
)


def swiss_tiles(spark: SparkSession) -> DataFrame:
    """Return the built-in tile map with the ``region_tiles`` schema."""
    return spark.createDataFrame(list(SWISS_TILES), SCHEMAS["region_tiles"])


def read_layout_files(spark: SparkSession, path: str) -> DataFrame:
    """Read layout text files as numbered lines with the ``layout_lines`` schema."""
    return (
        spark.read.text(path, wholetext=True)
        .select(
            F.col("_metadata.file_name").alias("layout_file"),
            F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")),
        )
        .selectExpr(
            "layout_file", "cast(pos + 1 as bigint) as line_no", "col as line_text"
        )
    )
