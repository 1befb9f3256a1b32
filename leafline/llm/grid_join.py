"""Find near-duplicate embeddings with the epsilon grid order join of Böhm et al. (2001).

Two unit vectors have cosine similarity >= t if and only if their distance is at most
epsilon = sqrt(2 - 2t). Vectors are sorted by grid cell, using cells of width epsilon along the
leading principal axes. Intervals of the sorted sequence are joined by recursive splitting, and a
pair is pruned once its bounding boxes are more than epsilon apart. Spark runs the recursion down to
block level, and each task continues it locally. The result is exact. Pruning efficiency depends on
how much variance the leading axes explain.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.llm.linking import find_connected_components, compute_spanning_edges
from leafline.llm.vectors import (
    as_matrix,
    is_valid_vector,
    to_single_row_table,
    normalize_rows,
)
from leafline.operators.joins import null_safe_join
from leafline.operators.ordering import with_positions
from leafline.sources.scratch import frees_its_steps, materialize

# Number of subintervals per block interval at each level of the distributed recursion.
_FAN_OUT = 16
# Maximum number of vectors per interval compared in a single matrix multiplication.
_LEAF_ROWS = 512
# Maximum number of consecutive blocks a task handles on each side of the join.
_TILE_BLOCKS = 4


@dataclass(frozen=True, eq=False)
class Grid:
    """The leading principal ``axes`` (as columns) and the cosine similarity ``threshold``."""

    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        """The maximum distance between matching unit vectors, plus a rounding tolerance."""
        return math.sqrt(2 - 2 * self.threshold) + 1e-6

    def unit_vectors(self, embeddings: pa.Array) -> np.ndarray:
        """Return the embeddings as a matrix of L2-normalized rows."""
        return normalize_rows(as_matrix(embeddings, len(self.axes)))


@frees_its_steps
def embedding_classes(
    vectors: DataFrame, threshold: float = 0.9, n_axes: int = 8, block_rows: int = 4096
) -> DataFrame:
    """Cluster embeddings by linking pairs with float64 cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows directly linked),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether that is the
    row's own id). Identical vectors are deduplicated before the join, and tasks emit counts and
    spanning edges instead of all matching pairs.

    Rows with a null id, and vectors that are null, zero or contain non-finite values, are never
    linked. Short vectors are zero-padded. Duplicate rows link to each other, and rows with the same
    id belong to the same component. Other columns are ignored, and empty input returns no rows.
    """
    digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    is_valid = F.isnotnull("vec_id") & is_valid_vector(F.col("embedding"))
    hashed = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.when(is_valid, digest).alias("digest"),
    )
    distinct_vectors = materialize(
        hashed.filter("digest is not null")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    grid = Grid(compute_principal_axes(distinct_vectors, n_axes), threshold)
    ordered = materialize(_assign_grid_positions(distinct_vectors, grid))
    blocks = materialize(_pack_blocks(ordered, grid, block_rows))
    matches = materialize(
        _join_blocks(blocks, find_candidate_block_pairs(blocks, grid), grid)
    )

    degrees = matches.groupBy("position").agg(F.sum("links").alias("links"))
    link_counts = ordered.join(degrees, "position", "left").select(
        "digest", "node", (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
    )
    members = null_safe_join(hashed.drop("embedding"), link_counts, ["digest"], "left")
    duplicate_edges = members.filter("vec_id != node").select("vec_id", "node")
    components = find_connected_components(
        duplicate_edges.union(matches.select("node", "other"))
    )
    return members.join(
        components.toDF("vec_id", "component"), "vec_id", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.isnull("component").alias("kept"),
    )


def compute_principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Compute the leading principal axes (as columns) from the unit vectors' aggregated moments."""
    dim = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim + 1, dim + 1))
        for batch in batches:
            normalized = normalize_rows(as_matrix(batch["embedding"], dim))
            augmented = np.column_stack([normalized, np.ones(len(normalized))])
            sums += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(sums.size), "moment": sums.ravel()})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_moments, "cell long, moment double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros((dim + 1, dim + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["moment"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance)[1][:, ::-1][:, :n_axes].copy()


def find_candidate_block_pairs(blocks: DataFrame, grid: Grid) -> DataFrame:
    """Return block pairs (``one`` <= ``other``) whose bounding boxes are at most epsilon apart."""
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    spans = [1]
    while spans[-1] * _FAN_OUT <= last_block:
        spans.append(spans[-1] * _FAN_OUT)

    def aggregate_bounds(agg_func, bound_col: str) -> Column:
        return F.array(
            *(agg_func(F.col(bound_col)[axis]) for axis in range(grid.axes.shape[1]))
        )

    squared_distance = F.expr(
        """aggregate(
        arrays_zip(one_low, one_high, other_low, other_high), 0d, (total, axis) -> total + pow(
            greatest(axis.one_low - axis.other_high, axis.other_low - axis.one_high, 0), 2))"""
    )
    pairs = blocks.sparkSession.range(0, 1, 1, 1).selectExpr("id as one", "id as other")
    for span in reversed(spans):
        boxes = blocks.groupBy(F.floor(F.col("block") / span)).agg(
            aggregate_bounds(F.min, "low"), aggregate_bounds(F.max, "high")
        )
        for side in ("one", "other"):
            child_ids = F.sequence(
                F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1
            )
            side_boxes = boxes.toDF(side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, F.explode(child_ids)).join(side_boxes, side)
        pairs = pairs.filter("one <= other").filter(squared_distance <= grid.epsilon**2)
        pairs = pairs.select("one", "other")
    return pairs


def find_candidate_interval_pairs(
    left: np.ndarray, right: np.ndarray, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf intervals whose bounding boxes are at most ``epsilon`` apart."""
    coords = np.ascontiguousarray(left.T), np.ascontiguousarray(right.T)

    def bisect(rows: slice) -> list[slice]:
        if rows.stop - rows.start <= _LEAF_ROWS:
            return [rows]
        middle = (rows.start + rows.stop) // 2
        return [slice(rows.start, middle), slice(middle, rows.stop)]

    def find_pairs(
        left_rows: slice, right_rows: slice
    ) -> Iterator[tuple[slice, slice]]:
        lhs = coords[0][:, left_rows]
        rhs = coords[1][:, right_rows]
        gaps = np.maximum(
            lhs.min(axis=1) - rhs.max(axis=1), rhs.min(axis=1) - lhs.max(axis=1)
        )
        if np.linalg.norm(gaps.clip(0)) > epsilon:
            return
        subpairs = [
            (first, second)
            for first in bisect(left_rows)
            for second in bisect(right_rows)
        ]
        if len(subpairs) == 1:
            yield left_rows, right_rows
            return
        for pair in subpairs:
            yield from find_pairs(*pair)

    return find_pairs(slice(0, len(left)), slice(0, len(right)))


def find_similar_row_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of unit vectors with float64 cosine similarity of at least ``threshold``.

    A float32 product, which takes half the time, first filters out left rows whose best similarity
    is below the threshold by more than the maximum rounding error.
    """
    tolerance = (left.shape[1] + 4) * np.finfo(np.float32).eps
    approx_scores = left.astype(np.float32) @ right.astype(np.float32).T
    candidates = np.flatnonzero(approx_scores.max(axis=1) >= threshold - tolerance)
    rows, cols = np.divmod(
        np.flatnonzero(left[candidates] @ right.T >= threshold), len(right)
    )
    return candidates[rows], cols


def _assign_grid_positions(distinct_vectors: DataFrame, grid: Grid) -> DataFrame:
    """Add each vector's ``position`` in grid order.

    Ties are broken by digest, so a dense cell is spread across many blocks.
    """

    def compute_cells(embeddings: pa.Array) -> pa.Array:
        cell_coords = np.floor(grid.unit_vectors(embeddings) @ grid.axes / grid.epsilon)
        offsets = np.arange(len(cell_coords) + 1) * cell_coords.shape[1]
        return pa.ListArray.from_arrays(offsets, cell_coords.ravel().astype(np.int32))

    with_cells = distinct_vectors.withColumns(
        {
            "cell": F.arrow_udf(compute_cells, "array<int>")("embedding"),
            "sequence": F.lit(0),
        }
    )
    numbered = with_positions(with_cells, ["sequence"], ["cell", "digest"])
    return numbered.select(
        *distinct_vectors.columns, F.col("rows_before").alias("position")
    )


def _pack_blocks(ordered: DataFrame, grid: Grid, block_rows: int) -> DataFrame:
    """Return each ``block`` with its bounding box and ``rows`` serialized as an Arrow stream."""

    def pack_block(rows: pa.Table) -> pa.Table:
        points = grid.unit_vectors(rows["embedding"]) @ grid.axes
        payload = rows.sort_by("position").drop_columns("block")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, payload.schema) as writer:
            writer.write_table(payload)
        return (
            to_single_row_table(low=points.min(axis=0), high=points.max(axis=0))
            .append_column("block", rows["block"][:1])
            .append_column("rows", [[sink.getvalue().to_pybytes()]])
        )

    with_blocks = ordered.drop("digest").withColumn(
        "block", F.expr(f"position div {block_rows}")
    )
    schema = "low array<double>, high array<double>, block long, rows binary"
    return with_blocks.groupBy("block").applyInArrow(pack_block, schema)


def _join_blocks(blocks: DataFrame, pairs: DataFrame, grid: Grid) -> DataFrame:
    """Return a ``links`` count and one spanning edge per block pair and matched ``position``.

    Adjacent block pairs are grouped into tiles so that each block is sent only once per tile.
    """

    def join_tile(tile_pairs: pa.Table, tile_blocks: pa.Table) -> pa.Table:
        block_tables = {
            block.as_py(): pa.ipc.open_stream(rows.as_buffer()).read_all()
            for block, rows in zip(tile_blocks["block"], tile_blocks["rows"])
        }
        ids = zip(tile_pairs["one"].to_pylist(), tile_pairs["other"].to_pylist())
        return pa.concat_tables(
            _join_block_pair(block_tables[left], block_tables[right], grid)
            for left, right in ids
        )

    keys = ["tile_row", "tile_column"]
    tile_coords = (F.floor(F.col(side) / _TILE_BLOCKS) for side in ("one", "other"))
    tiled = materialize(pairs.withColumns(dict(zip(keys, tile_coords))))
    n_partitions = max(1, tiled.select(*keys).distinct().count())
    required_blocks = (
        tiled.select(*keys, F.explode(F.array("one", "other")))
        .toDF(*keys, "block")
        .distinct()
    )
    block_data = required_blocks.join(
        blocks.select("block", "rows").hint("merge"), "block"
    )
    pair_groups, block_groups = (
        df.repartition(n_partitions, *keys).groupBy(*keys) for df in (tiled, block_data)
    )
    return pair_groups.cogroup(block_groups).applyInArrow(
        join_tile, "position long, links long, node long, other long"
    )


def _join_block_pair(left: pa.Table, right: pa.Table, grid: Grid) -> pa.Table:
    combined = left if left is right else pa.concat_tables([left, right])
    offset = len(combined) - len(right)
    normalized = grid.unit_vectors(combined["embedding"])
    points = normalized @ grid.axes
    copy_counts = combined["copies"].to_numpy()

    link_counts = np.zeros(len(combined), np.int64)
    forests = [np.empty((2, 0), np.int64)]
    for left_rows, right_rows in find_candidate_interval_pairs(
        points[: len(left)], points[offset:], grid.epsilon
    ):
        if left_rows.start >= offset + right_rows.stop:
            continue
        rows, cols = find_similar_row_pairs(
            normalized[left_rows], normalized[offset:][right_rows], grid.threshold
        )
        edges = np.stack([left_rows.start + rows, offset + right_rows.start + cols])
        edges = edges[:, edges[0] < edges[1]]
        if edges.size:
            np.add.at(link_counts, edges.ravel(), copy_counts[edges[::-1].ravel()])
            forests.append(compute_spanning_edges(*edges))

    matched, roots = compute_spanning_edges(*np.hstack(forests))
    return pa.table(
        {
            "position": combined["position"].take(matched),
            "links": link_counts[matched],
            "node": combined["node"].take(matched),
            "other": combined["node"].take(roots),
        }
    )
