"""Exact k-nearest-neighbour search in low dimensions, without comparing all pairs.

The space is recursively partitioned at quantiles into cells with a fixed number of points. Splits
are stored as DataFrames, so nothing that grows with the data is collected to the driver. Each point
first searches its own cell to bound its search radius, then only the cells within that radius.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.kernels import find_nearest_points
from leafline.operators.joins import null_safe_join
from leafline.sources.scratch import materialize, replace_materialized

CELL_POINTS = 1024
_SPLITS_PER_LEVEL = 4
# Upper bound on the jitter added when splitting cells, so that tied coordinates split evenly.
_EPSILON = 1e-6


def find_nearest_neighbours(
    points: DataFrame, k: int, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each of ``points`` (``id``, ``vector``), excluding itself.

    Returns ``id``, ``rank``, ``neighbour`` and Euclidean ``distance``; ties go to the smaller id.
    """
    # Deduplicate points by vector into sites, each queried once. Search for k + 1 points because
    # the self-match is dropped later, so each site only needs to keep its k + 1 smallest ids.
    n_candidates = k + 1
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    sites = materialize(
        points.withColumn("copy_no", duplicate_rank)
        .where(F.col("copy_no") <= n_candidates)
        .groupBy("vector")
        .agg(F.min("id").alias("site"), F.collect_list("id").alias("ids"))
    )
    sites, levels = _assign_cells(sites, cell_points)
    local_sites = sites.withColumns({"reach": F.lit(float("inf")), "party": F.lit(0)})
    candidates = _search_cells(local_sites, local_sites, n_candidates)
    if levels:
        candidates = materialize(candidates)
        radius = F.when(F.count("*") >= n_candidates, F.max("distance")).otherwise(
            float("inf")
        )
        queries = sites.join(
            candidates.groupBy("site").agg(radius.alias("reach")), "site"
        )
        probes = materialize(_find_candidate_cells(queries, levels))
        candidates = candidates.union(
            _search_cells(*_salt_cells(probes, sites, 4 * cell_points), n_candidates)
        )

    distance_window = Window.partitionBy("site").orderBy("distance", "neighbour")
    nearest_by_site = (
        candidates.withColumn("place", F.row_number().over(distance_window))
        .where(F.col("place") <= n_candidates)
        .groupBy("site")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "closest"
            )
        )
        .join(sites.select("site", "vector"), "site")
    )
    neighbours = F.slice(
        F.filter("closest", lambda x: x["neighbour"] != F.col("id")), 1, k
    )
    return (
        null_safe_join(points, nearest_by_site, ["vector"])
        .select("id", F.posexplode(neighbours))
        .selectExpr("id", "pos + 1 as rank", "col.neighbour", "col.distance")
    )


def _assign_cells(
    sites: DataFrame, cell_points: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each site a ``cell`` and return each level's splits: ``cell``, ``axis``, ``cuts``."""
    n_sites, dimensions = sites.agg(F.count("*"), F.max(F.size("vector"))).first()
    jitter = f"pmod(xxhash64(site), 1000000) / 1000000 * {_EPSILON}"
    quantiles = ", ".join(
        str(i / _SPLITS_PER_LEVEL) for i in range(1, _SPLITS_PER_LEVEL)
    )
    sites = sites.withColumn("cell", F.lit(0).cast("bigint"))
    levels = []
    while n_sites > cell_points * _SPLITS_PER_LEVEL ** len(levels):
        axis_splits = ", ".join(
            f"percentile_approx(vector[{axis}] + {jitter}, array({quantiles}), 200)"
            for axis in range(dimensions)
        )
        level = materialize(
            sites.groupBy("cell")
            .agg(F.expr(f"array({axis_splits}) as options"))
            .selectExpr(
                "*", "transform(options, cuts -> array_max(cuts) - cuts[0]) as widths"
            )
            .selectExpr(
                "*", "int(array_position(widths, array_max(widths))) - 1 as axis"
            )
            .selectExpr("cell", "axis", "options[axis] as cuts")
        )
        child_index = f"size(filter(cuts, cut -> cut < vector[axis] + {jitter}))"
        reassigned = null_safe_join(sites, level, ["cell"]).selectExpr(
            "site",
            "ids",
            "vector",
            f"cell * {_SPLITS_PER_LEVEL} + {child_index} as cell",
        )
        sites = replace_materialized(sites, reassigned)
        levels.append(level)
    return sites, levels


def _find_candidate_cells(queries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Pair each query with every cell within its search radius (``reach``), except its own."""
    query_cols = ["site", "vector", "reach", "home"]
    probes = queries.withColumnRenamed("cell", "home").selectExpr(
        *query_cols, "0L as cell", "array_repeat(0d, size(vector)) as gaps"
    )
    # ``gaps`` holds a per-axis lower bound on the distance from the query to the candidate cell.
    axis_distance = f"greatest(get(cuts, slab - 1) - vector[axis], vector[axis] - get(cuts, slab)) - {_EPSILON}"
    for level in levels:
        probes = (
            null_safe_join(probes, level, ["cell"])
            .withColumn("slab", F.explode(F.lit(list(range(_SPLITS_PER_LEVEL)))))
            .selectExpr(
                *query_cols,
                f"cell * {_SPLITS_PER_LEVEL} + slab as cell",
                f"transform(gaps, (old, i) -> if(i = axis, greatest(old, {axis_distance}), old)) as gaps",
            )
            .where(
                "aggregate(gaps, 0d, (total, gap) -> total + gap * gap) <= reach * reach"
            )
        )
    return probes.where("cell != home")


def _salt_cells(
    probes: DataFrame, sites: DataFrame, bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each cell's queries into buckets of about ``bucket_size``; replicate its sites to each."""
    bucket_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / bucket_size).alias("parties")
    )
    return (
        null_safe_join(probes, bucket_counts, ["cell"]).selectExpr(
            "*", "pmod(xxhash64(site), parties) party"
        ),
        sites.join(bucket_counts, "cell").selectExpr(
            "*", "explode(sequence(0, parties - 1)) party"
        ),
    )


def _search_cells(queries: DataFrame, sites: DataFrame, n_candidates: int) -> DataFrame:
    """Find each query's ``n_candidates`` nearest points within its radius in the probed cell."""

    def search_cell(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if queries_pdf.empty or points_pdf.empty:
            return pd.DataFrame()
        query_indices, point_indices, distances = find_nearest_points(
            np.stack(queries_pdf["vector"]),
            np.stack(points_pdf["position"]),
            n_candidates,
            queries_pdf["reach"].to_numpy(),
        )
        return pd.DataFrame(
            {
                "site": queries_pdf["site"].to_numpy()[query_indices],
                "neighbour": points_pdf["id"].to_numpy()[point_indices],
                "distance": distances,
            }
        )

    points = sites.selectExpr(
        "cell as home", "party as host", "vector as position", "explode(ids) as id"
    )
    return (
        queries.select("cell", "party", "site", "vector", "reach")
        .groupBy("cell", "party")
        .cogroup(points.groupBy("home", "host"))
        .applyInPandas(search_cell, "site bigint, neighbour bigint, distance double")
    )
