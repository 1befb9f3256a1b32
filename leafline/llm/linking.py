"""Connected components of similar items, without materializing all pairs within a group."""

import math
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.functions.kernels import label_components
from leafline.llm.tasks import Batches, coalesce_batches, map_slices
from leafline.operators.components import connected_components
from leafline.operators.joins import null_safe_join
from leafline.sources.scratch import materialize

EDGES_PER_TASK = 500_000

_EDGE_SCHEMA = "node long, other long"


class SimilarityPredicate(Protocol):
    """A symmetric predicate on the payloads of two items."""

    def aligned(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Evaluate the predicate row-wise."""

    def crossed(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Evaluate the predicate on every left/right pair and return the result matrix."""


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node in the given edges and the smallest node in its component."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return (
        node_ids,
        node_ids[
            label_components(len(node_ids), endpoints, np.roll(endpoints, len(src)))
        ],
    )


def find_connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``edges`` to its ``component``, the smallest node connected to it.

    Component roots are omitted from the output. Each task first contracts a bounded batch of edges
    into star graphs, which reduces the work left for the distributed passes.
    """

    def contract_edges(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, links_per_task):
            star_edges = compute_spanning_edges(
                batch["node"].to_numpy(), batch["other"].to_numpy()
            )
            yield pa.record_batch(list(star_edges), ["node", "other"])

    edges_df = materialize(edges.toDF("node", "other"))
    n_tasks = max(1, math.ceil(edges_df.count() / links_per_task))
    return connected_components(
        edges_df.coalesce(n_tasks).mapInArrow(contract_edges, _EDGE_SCHEMA)
    )


def build_similarity_edges(
    members: DataFrame,
    payloads: DataFrame,
    similarity: SimilarityPredicate,
    block_weight: int,
) -> DataFrame:
    """Build edges (``node``, ``other``) with the connectivity of all within-group similar pairs.

    ``members`` has ``grp``, ``node`` and ``weight``; ``payloads`` has ``node`` and ``payload``.
    Each member is first compared with its group's pivot, which resolves groups of duplicates in
    linear time. Unmatched members are compared with one block of about ``block_weight``, which does
    the same for loosely connected clusters. Only members still outside their group's largest
    component are then compared with all blocks, tile by tile. Nothing is capped or collected.
    """
    groups = (
        members.groupBy("grp")
        .agg(
            F.count("*").alias("size"),
            F.min_by("node", F.xxhash64("node")).alias("other"),
        )
        .filter("size > 1")
    )
    # Force a sort-merge join: Spark uses pre-explode size estimates and would broadcast members.
    with_pivots = materialize(null_safe_join(members, groups.hint("merge"), ["grp"]))
    payloads = materialize(
        payloads.join(with_pivots.select("node").distinct(), "node", "left_semi")
    )
    # Avoid a broadcast: similar payloads compress so well that stored size understates memory use.
    payloads = payloads.hint("merge")
    non_pivots = with_pivots.filter("node != other")

    pivot_edges = materialize(
        _filter_similar_pairs(
            non_pivots.select("node", "other").distinct(), payloads, similarity
        )
    )
    candidates = non_pivots.filter("size > 2").join(
        pivot_edges.withColumn("settled", F.lit(True)), ["node", "other"], "left"
    )
    initial_grid = _with_grid_dimensions(candidates, block_weight)
    first_tiles = _replicate_to_tiles(initial_grid, payloads, n_columns=F.lit(1))
    edges = pivot_edges.unionByName(_compute_tile_edges(first_tiles, similarity))

    large_groups = initial_grid.filter("width > 1").select("grp", "node", "weight")
    if large_groups.isEmpty():
        return edges
    components = find_connected_components(edges)
    final_grid = _with_grid_dimensions(
        _mark_largest_component(large_groups, components), block_weight
    )
    all_tiles = _replicate_to_tiles(final_grid, payloads, n_columns=F.col("width"))
    return components.toDF("node", "other").unionByName(
        _compute_tile_edges(all_tiles, similarity)
    )


def _filter_similar_pairs(
    pairs: DataFrame, payloads: DataFrame, similarity: SimilarityPredicate
) -> DataFrame:
    def filter_batches(batches: Batches) -> Batches:
        for batch in batches:
            is_similar = similarity.aligned(batch["payload"], batch["other_payload"])
            yield batch.select(["node", "other"]).filter(is_similar)

    with_payload = pairs.join(payloads, "node")
    payload_pairs = null_safe_join(
        with_payload, payloads.toDF("other", "other_payload"), ["other"]
    )
    return map_slices(payload_pairs, "payload", filter_batches, _EDGE_SCHEMA)


def _mark_largest_component(members: DataFrame, components: DataFrame) -> DataFrame:
    """Mark the members of each group's largest component as ``settled``."""
    labelled = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    largest = (
        labelled.groupBy("grp", "component")
        .count()
        .groupBy("grp")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    settled = F.when(F.col("component") == F.col("largest"), True).alias("settled")
    return null_safe_join(labelled, largest, ["grp"]).select(*members.columns, settled)


def _with_grid_dimensions(members: DataFrame, block_weight: int) -> DataFrame:
    """Add each group's block counts for unsettled members (``height``) and all members (``width``).

    Groups whose members are all ``settled`` are dropped.
    """

    def count_blocks(weight: Column) -> Column:
        return F.ceil(F.sum(weight) / block_weight)

    dimensions = (
        members.groupBy("grp")
        .agg(
            count_blocks(F.when(F.isnull("settled"), F.col("weight"))).alias("height"),
            count_blocks(F.col("weight")).alias("width"),
        )
        .filter("height > 0")
    )
    return materialize(null_safe_join(members, dimensions, ["grp"]))


def _replicate_to_tiles(
    members: DataFrame, payloads: DataFrame, n_columns: Column
) -> DataFrame:
    """Replicate members to the tiles in the first ``n_columns`` columns of their group's grid.

    Each member is replicated down its grid column, and unsettled members also across their row.
    """
    tiles_expr = """inline(concat(
        if(own_column >= n_columns, array(), transform(sequence(0, height - 1), i -> struct(
            i as tile_row, own_column as tile_column, false as seeks))),
        if(settled, array(), transform(sequence(0L, n_columns - 1), i -> struct(
            pmod(xxhash64(node), height) as tile_row, i as tile_column, true as seeks)))))"""
    own_column = F.pmod(F.xxhash64("node"), "width")
    return (
        members.withColumns({"own_column": own_column, "n_columns": n_columns})
        .filter("settled is null or own_column < n_columns")
        .join(payloads, "node")
        .selectExpr("grp", "node", "payload", tiles_expr)
    )


def _compute_tile_edges(tiles: DataFrame, similarity: SimilarityPredicate) -> DataFrame:
    def compute_edges(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["seeks"])
        candidates = tile.filter(pc.invert(tile["seeks"]))
        src = dst = np.empty(0, np.int64)
        if len(queries) and len(candidates):
            rows, columns = similarity.crossed(
                queries["payload"].combine_chunks(),
                candidates["payload"].combine_chunks(),
            ).nonzero()
            src, dst = compute_spanning_edges(
                queries["node"].to_numpy()[rows], candidates["node"].to_numpy()[columns]
            )
        return pa.table({"node": src[src != dst], "other": dst[src != dst]})

    return tiles.groupBy("grp", "tile_row", "tile_column").applyInArrow(
        compute_edges, _EDGE_SCHEMA
    )
