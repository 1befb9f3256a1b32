"""Spatial operators on the tile map: neighbour contrast, stress clustering and gap filling.

Iterative algorithms run on square blocks of the map. Block size is bounded regardless of the size
of the map or the drought, and only data that crosses a block boundary needs another shuffle.
"""

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.domain import SERIES_KEY, STRESSED_BELOW
from leafline.functions.kernels import (
    find_adjacent_cells,
    label_components,
    impute_from_neighbours,
)
from leafline.operators.components import connected_components
from leafline.operators.joins import null_safe_join
from leafline.operators.stress import MAP_KEY
from leafline.operators.tiles import join_tiles, build_weekly_grid
from leafline.sources.scratch import materialize

MIN_CONTRAST_NEIGHBOURS = 2

_TILE_KEY = ["tile_row", "tile_col"]


def with_neighbour_mean(
    weekly: DataFrame, tiles: DataFrame, value_col: str, block_tiles: int = 64
) -> DataFrame:
    """Return the weekly rows of mapped regions with ``n_neighbours`` and ``neighbour_mean``.

    Neighbours are the surrounding tiles (up to eight) that have a row in the same week.
    """
    offsets = ", ".join(f"struct({dy}, {dx})" for dy in (-1, 0, 1) for dx in (-1, 0, 1))
    neighbourhoods = tiles.selectExpr(
        "*", f"inline(array({offsets})) as (down, across)"
    ).selectExpr(
        "region", "tile_row + down as tile_row", "tile_col + across as tile_col"
    )
    # Fan each region out to its neighbours and itself, so one aggregation yields both its own value
    # and the neighbour mean. Rows are shuffled once per target block, then exploded per tile.
    block = F.xxhash64(
        *(F.floor(F.col(axis) / block_tiles) for axis in _TILE_KEY)
    ).alias("block")
    centres_by_block = (
        neighbourhoods.join(tiles.selectExpr("region as centre", *_TILE_KEY), _TILE_KEY)
        .groupBy("region", block)
        .agg(F.collect_list("centre").alias("centres"))
    )
    return (
        weekly.join(centres_by_block, "region")
        .repartition(*MAP_KEY, "block")
        .withColumn("centre", F.explode("centres"))
        .groupBy("collection", "centre", "week_start", "block")
        .agg(
            F.expr(f"max({value_col}) filter (where region = centre) as {value_col}"),
            F.expr("int(count_if(region != centre)) as n_neighbours"),
            F.expr(
                f"avg({value_col}) filter (where region != centre) as neighbour_mean"
            ),
        )
        .where(F.isnotnull(value_col))
        .withColumnRenamed("centre", "region")
        .drop("block")
    )


def find_local_lows(
    weekly: DataFrame, tiles: DataFrame, min_shortfall: float = 20
) -> DataFrame:
    """Return the weeks when a region is more than ``min_shortfall`` below its neighbours' mean."""
    return (
        with_neighbour_mean(weekly, tiles, "vhi")
        .withColumnRenamed("neighbour_mean", "neighbour_vhi")
        .withColumn("shortfall", F.expr("round(neighbour_vhi - vhi, 6)"))
        .where(F.col("n_neighbours") >= MIN_CONTRAST_NEIGHBOURS)
        .where(F.col("shortfall") > min_shortfall)
    )


def label_patches(
    weekly: DataFrame,
    tiles: DataFrame,
    through_time: bool,
    block_tiles: int = 64,
    block_weeks: int = 64,
) -> DataFrame:
    """Label each stressed weekly mean of a mapped region with its connected component, ``patch``.

    Cells in the same week are connected if their tiles share an edge; ``through_time`` also
    connects a region's consecutive weeks. The patch ID is its first cell, as a struct of
    collection, week and region. Components are labelled per block, then merged across blocks.
    """
    block_sizes = {
        "tile_row": block_tiles,
        "tile_col": block_tiles,
        "week_no": block_weeks,
    }
    axes = list(block_sizes) if through_time else _TILE_KEY
    cells = join_tiles(weekly.where(F.col("vhi") < STRESSED_BELOW), tiles.drop("label"))
    cells = cells.withColumn("week_no", F.floor(F.unix_date("week_start") / 7))

    def label_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["week_no", "region"], ignore_index=True)
        roots = pdf.take(
            label_components(
                len(pdf), *find_adjacent_cells(pdf[list(block_sizes)], axes)
            )
        )
        return pdf.assign(
            first_week=roots["week_start"].to_numpy(),
            first_region=roots["region"].to_numpy(),
        )

    block_cols = {
        f"{axis}_block": F.floor(F.col(axis) / size)
        for axis, size in block_sizes.items()
    }
    cells = cells.withColumns(block_cols)
    labelled = materialize(
        cells.groupBy("collection", *block_cols)
        .applyInPandas(
            label_block, f"{cells.schema.toDDL()}, first_week date, first_region bigint"
        )
        .drop(*block_cols)
    ).withColumn("node", F.struct("collection", "first_week", "first_region"))

    def find_cross_block_edges(axis: str) -> DataFrame:
        offset = F.pmod(axis, F.lit(block_sizes[axis]))
        src_cells = labelled.where(offset == block_sizes[axis] - 1).withColumn(
            axis, F.col(axis) + 1
        )
        dst_cells = labelled.where(offset == 0).withColumnRenamed("node", "other")
        return src_cells.join(dst_cells, ["collection", *block_sizes]).select(
            "node", "other"
        )

    components = connected_components(
        reduce(DataFrame.union, map(find_cross_block_edges, axes))
    )
    return null_safe_join(labelled, components, ["node"], "left").select(
        *MAP_KEY, "region", "vhi", F.coalesce("component", "node").alias("patch")
    )


def summarise_clusters(patches: DataFrame) -> DataFrame:
    """Return each cell of single-week patches with its cluster's lowest region ID and size."""
    cluster_sizes = patches.groupBy("patch").agg(F.count("*").alias("cluster_size"))
    return null_safe_join(patches, cluster_sizes, ["patch"]).select(
        *MAP_KEY,
        "region",
        F.col("patch.first_region").alias("cluster_region"),
        "cluster_size",
    )


def summarise_events(patches: DataFrame) -> DataFrame:
    """Return one row per spatiotemporal patch: its origin, date range, extent and minimum VHI."""
    event_stats = (
        patches.groupBy("patch", "week_start")
        .agg(F.count("*").alias("n_cells"), F.min("vhi").alias("min_vhi"))
        .groupBy("patch")
        .agg(
            F.max("week_start").alias("last_week"),
            F.sum("n_cells").alias("n_cells"),
            F.max("n_cells").alias("peak_regions"),
            F.min("min_vhi").alias("min_vhi"),
        )
    )
    region_counts = patches.groupBy("patch").agg(
        F.count_distinct("region").alias("n_regions")
    )
    return event_stats.join(region_counts, "patch").selectExpr(
        "patch.collection",
        "patch.first_week",
        "patch.first_region as origin_region",
        "last_week",
        "n_cells",
        "n_regions",
        "peak_regions",
        "min_vhi",
    )


def fill_weekly_maps(
    weekly: DataFrame,
    tiles: DataFrame,
    year: int,
    block_tiles: int = 256,
    margin: int = 32,
) -> DataFrame:
    """Return every tile for every week of ``year``, imputing missing values from neighbours.

    In each ``fill_round``, an empty tile takes the mean of the filled tiles that share an edge with
    it. Values propagate one tile per round, so a block with a halo of ``margin`` tiles can run that
    many rounds independently. Only the frontier (tiles filled in the last round) and the remaining
    empty tiles enter the next iteration. Unreachable tiles stay null.
    """
    columns = [*MAP_KEY, "region", "vhi", "fill_round"]
    active = (
        build_weekly_grid(tiles, year, "week_start")
        .join(weekly, [*SERIES_KEY, "week_start"], "left")
        .withColumn("fill_round", F.when(F.isnotnull("vhi"), 0))
        .select(*columns, *_TILE_KEY)
    )
    finished, last_round = [], 0
    while True:
        fill_rounds = range(last_round + 1, last_round + margin + 1)
        cells = materialize(_fill_by_block(active, fill_rounds, block_tiles))
        last_round = fill_rounds[-1]
        frontier = cells.where(F.col("fill_round") == last_round)
        if frontier.isEmpty():
            return reduce(DataFrame.union, finished, cells).select(*columns)
        finished.append(cells.where(F.col("fill_round") < last_round))
        active = frontier.union(cells.where(F.isnull("fill_round")))


def _fill_by_block(cells: DataFrame, fill_rounds: range, block_tiles: int) -> DataFrame:
    columns, margin = cells.columns, len(fill_rounds)

    def impute_block(pdf: pd.DataFrame) -> pd.DataFrame:
        return impute_from_neighbours(pdf, fill_rounds).loc[pdf["is_own"], columns]

    def block_index(axis: str, offset: int) -> Column:
        # Shift the block grid by the margin so that halo rows never get a negative block index.
        return F.floor((F.col(axis) + margin + offset) / block_tiles)

    replicated, is_owned = cells, F.lit(True)
    for axis in _TILE_KEY:
        target_blocks = F.sequence(
            block_index(axis, -margin), block_index(axis, margin)
        )
        replicated = replicated.withColumn(f"{axis}_block", F.explode(target_blocks))
        is_owned &= F.col(f"{axis}_block") == block_index(axis, 0)
    return (
        replicated.withColumn("is_own", is_owned)
        .groupBy(*MAP_KEY, "tile_row_block", "tile_col_block")
        .applyInPandas(impute_block, cells.schema)
    )
