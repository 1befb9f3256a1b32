"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.llm.arrays import enumerate_groups, splitmix64, counts_to_offsets
from leafline.llm.hnsw import NO_NODE, Graph, build_graph
from leafline.llm.vectors import (
    as_matrix,
    to_single_row_table,
    normalize_rows,
    filter_valid_vectors,
)
from leafline.sources.scratch import materialize

INDEX_SCHEMA = (
    "vectors array<double>, layer_sizes array<int>, neighbours array<int>,"
    " vec_ids array<long>, id_offsets array<long>, shard int"
)

_HIT_SCHEMA = "query_id long, vec_id long, score double"


def build_index(
    vectors: DataFrame, shard_rows: int = 10_000, degree: int = 16, beam_width: int = 64
) -> DataFrame:
    """Index every valid ``embedding`` and return the materialized index, one row per shard.

    Rows are hash-partitioned by ``vec_id`` into shards of about ``shard_rows``, so clusters and
    duplicate vectors cannot cause skew. Each index row holds flat arrays: the shard's distinct
    vectors, their ``neighbours`` per layer, and the ids that share each vector.

    Rows with a null id and vectors that are null, zero or contain non-finite values are skipped.
    Short vectors are zero-padded. Other columns are ignored; empty input produces no shards.
    """
    vectors = filter_valid_vectors(vectors)
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))

    def index_shard(rows: pa.Table) -> pa.Table:
        shard = _build_shard_index(
            rows["vec_id"].to_numpy(), as_matrix(rows["embedding"]), degree, beam_width
        )
        return shard.append_column("shard", rows["shard"][:1])

    sharded_vectors = vectors.withColumn("shard", _hash_bucket("vec_id", n_shards))
    shards = sharded_vectors.repartitionById(n_shards, "shard").groupBy("shard")
    return materialize(shards.applyInArrow(index_shard, INDEX_SCHEMA))


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 192,
    block_rows: int = 2000,
) -> DataFrame:
    """Return the top ``k`` hits per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each block of about ``block_rows`` queries searches every shard, and the results are merged.
    Scores are inner products of the original vectors in double precision; ties go to the smaller
    id. Self-matches are excluded, and duplicate ids on either side count once, with their best
    score. Invalid queries produce no rows, and a small index may return fewer than ``k`` hits.
    """
    queries = filter_valid_vectors(queries)
    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = pd.DataFrame({"query_id": [], "vec_id": []}, dtype=np.int64).assign(
            score=0.0
        )
        if len(shard) and len(block):
            hits = pd.concat(_search_shard(shard, block, k, max(beam_width, 2 * k + 2)))
        hits = hits.sort_values(["score", "vec_id"], ascending=[False, True])
        top_hits = (
            hits.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
        )
        return pa.Table.from_pandas(top_hits, preserve_index=False)

    def group_by_task(df: DataFrame, shard: Column, block: Column):
        keyed_df = df.withColumn("shard", shard).withColumn("block", block)
        tasks = keyed_df.withColumn("task", F.col("shard") * n_blocks + F.col("block"))
        return tasks.repartitionById(n_shards * n_blocks, "task").groupBy("task")

    hits = (
        group_by_task(index, F.col("shard"), _explode_bucket_ids(n_blocks))
        .cogroup(
            group_by_task(
                queries, _explode_bucket_ids(n_shards), _hash_bucket("vec_id", n_blocks)
            )
        )
        .applyInArrow(search_shard, _HIT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _hash_bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets)).cast("int")


def _explode_bucket_ids(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _build_shard_index(
    ids: np.ndarray, matrix: np.ndarray, degree: int, beam_width: int
) -> pa.Table:
    """Index one shard. Duplicate vectors share a node so they do not saturate neighbour lists."""
    unique_vectors, inverse = np.unique(matrix, axis=0, return_inverse=True)
    permutation = np.argsort(splitmix64(np.arange(len(unique_vectors))))
    vectors = unique_vectors[permutation]
    node_idx, ids = np.unique([np.argsort(permutation)[inverse.ravel()], ids], axis=1)
    layer_sizes, neighbours = build_graph(vectors, degree, beam_width)
    return to_single_row_table(
        vectors=vectors.ravel(),
        layer_sizes=layer_sizes,
        neighbours=neighbours,
        vec_ids=ids,
        id_offsets=counts_to_offsets(np.bincount(node_idx)),
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int
) -> Iterator[pd.DataFrame]:
    """Yield exactly scored hits for each query's top nodes, with enough ids to break ties."""
    vectors, layer_sizes, neighbours, vec_ids, id_offsets = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "layer_sizes", "neighbours", "vec_ids", "id_offsets")
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = Graph.from_flat(vectors, layer_sizes, neighbours)
    ids_per_node = np.minimum(np.diff(id_offsets), k + 1)

    for batch in block.to_batches(graph.batch_size):
        query_vectors = as_matrix(batch["embedding"], vectors.shape[1])[
            :, : vectors.shape[1]
        ]
        nearest = graph.search(normalize_rows(query_vectors), beam_width)[
            :, : 2 * k + 2
        ]
        query_idx = np.nonzero(nearest != NO_NODE)[0]
        node_idx = nearest[nearest != NO_NODE]
        scores = (query_vectors[query_idx] * vectors[node_idx]).sum(axis=1)
        hit_idx, position = enumerate_groups(ids_per_node[node_idx])
        hits = pd.DataFrame(
            {
                "query_id": batch["vec_id"].to_numpy()[query_idx[hit_idx]],
                "vec_id": vec_ids[id_offsets[node_idx[hit_idx]] + position],
                "score": scores[hit_idx],
            }
        )
        yield hits[hits["query_id"] != hits["vec_id"]]
