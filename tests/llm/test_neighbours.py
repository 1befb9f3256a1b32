import math

import numpy as np
import pytest

from leafline.llm.hnsw import NO_NODE, Graph, build_graph
from leafline.llm.neighbours import build_index, search_index
from leafline.llm.queries import find_nearest_neighbours
from tests.llm.support import (
    make_embeddings_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir


def collect_ranked_hits(df):
    hits = {}
    for row in df.orderBy("query_id", "rank").collect():
        hits.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(hits[row.query_id])
    return hits


def recall_at_k(hits, matrix, k=20):
    recalls = []
    for query_id, query_hits in hits.items():
        exact_scores = matrix @ matrix[query_id]
        ids, actual_scores = zip(*query_hits)
        assert actual_scores == pytest.approx(exact_scores[list(ids)], abs=1e-12)
        assert (
            list(actual_scores) == sorted(actual_scores, reverse=True)
            and len(set(ids) - {query_id}) == k
        )
        exact_scores[query_id] = -np.inf
        recalls.append(len(set(ids) & set(np.argsort(-exact_scores)[:k])) / k)
    return np.mean(recalls)


def test_flattened_graph_has_valid_adjacency_lists_in_each_layer():
    vectors = np.random.default_rng(0).normal(size=(1200, 8))
    graph = Graph.from_flat(vectors, *build_graph(vectors, degree=8, beam=32))
    assert [layer.shape for layer in graph.layers] == [
        (1200, 16),
        (150, 8),
        (18, 8),
        (2, 8),
    ]
    for layer in graph.layers:
        for node, neighbours in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in neighbours if neighbour != NO_NODE]
            assert (
                neighbours and node not in neighbours and max(neighbours) < len(layer)
            )
            assert len(set(neighbours)) == len(neighbours)


def test_recall_across_shards_with_varying_norms_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4500, 48)) * rng.uniform(0.5, 2, (4500, 1))
    matrix[::3] = matrix[0] + rng.normal(0, 0.05, (1500, 48))
    vectors_df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    index_df = build_index(vectors_df, shard_rows=1500)
    assert sorted(
        i for row in index_df.select("vec_ids").collect() for i in row[0]
    ) == list(range(4500))
    hits = collect_ranked_hits(
        search_index(index_df, vectors_df.filter("vec_id % 20 = 0"), block_rows=100)
    )
    assert index_df.count() == 3 and len(hits) == 225
    assert recall_at_k(hits, matrix) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors_df = make_embeddings_df(
        spark, [(i, [1.0, 2.0]) for i in range(500)], "float"
    )
    hits = collect_ranked_hits(
        search_index(
            build_index(vectors_df, shard_rows=200), vectors_df.filter("vec_id = 3")
        )
    )
    assert hits == {3: [(i, 5.0) for i in range(21) if i != 3]}


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3.0]),
        (3, [-1.0, 5.0]),
        (3, [2.0, 1.0, 7.0]),
    ]
    vectors_df = make_embeddings_df(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    vectors_df = with_conflicting_columns(vectors_df, "shard", "block", "score", "rank")
    hits = collect_ranked_hits(
        search_index(
            build_index(vectors_df, shard_rows=1), vectors_df.filter("vec_id != 3")
        )
    )
    assert hits == {1: [(2, 3.0), (3, 2.0)], 2: [(3, 6.0), (1, 3.0)]}


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(0, [1.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search_index(build_index(vectors_df), queries_df).collect() == []


def test_recall_on_sample_data(spark):
    rows = sorted(
        read_sample_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    hits = collect_ranked_hits(find_nearest_neighbours(spark, sample_dir("sf0.1")))
    assert list(hits) == list(range(0, len(rows), 20))
    assert recall_at_k(hits, np.array([row["embedding"] for row in rows])) >= 0.95
