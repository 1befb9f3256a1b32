import math

import numpy as np
import pytest

from leafline.llm.grid_join import (
    Grid,
    embedding_classes,
    find_similar_row_pairs,
    find_candidate_block_pairs,
    find_candidate_interval_pairs,
)
from leafline.llm.queries import embedding_duplicates
from tests.llm.support import (
    make_embeddings_df,
    read_sample_rows,
    reference_components,
    with_conflicting_columns,
)
from tests.support import sample_dir


def brute_force_dedup(matrix):
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(normalized))
    ]


def collect_sorted(df):
    return [tuple(row) for row in df.orderBy("vec_id", "n_links").collect()]


@pytest.mark.parametrize("block_rows", [70, 1200])
def test_link_counts_and_components_match_brute_force(
    spark, many_partitions, block_rows
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(1500, 12)) * np.linspace(1.5, 0.5, 12)
    matrix[100:400] = matrix[7] + rng.normal(0, 0.3, (300, 12))
    matrix[1000:1200] = matrix[150]
    matrix[1200:1210] = matrix[3] * np.arange(2, 12)[:, None]
    result_df = embedding_classes(
        make_embeddings_df(spark, enumerate(matrix.tolist())), block_rows=block_rows
    )
    assert collect_sorted(result_df) == brute_force_dedup(matrix)


def test_prunes_distant_block_pairs(spark):
    bounding_boxes = [
        (block, [block * 0.3], [block * 0.3 + 0.2]) for block in range(300)
    ]
    blocks_df = spark.createDataFrame(
        bounding_boxes, "block long, low array<double>, high array<double>"
    )
    pairs = find_candidate_block_pairs(blocks_df, Grid(np.eye(1), 0.9)).collect()
    assert sorted(pairs) == [
        (i, j) for i in range(300) for j in range(i, min(i + 3, 300))
    ]


def test_prunes_distant_intervals_within_block_pair():
    points = np.linspace(0, 16, 8192)[:, None]
    pairs = [
        (left.start, right.start)
        for left, right in find_candidate_interval_pairs(points, points, 0.4)
    ]
    starts = range(0, 8192, 512)
    assert sorted(pairs) == [
        (i, j) for i in starts for j in starts if abs(i - j) <= 512
    ]


@pytest.mark.parametrize("width", [8, 64, 1024])
def test_approximate_dot_product_has_no_false_negatives_at_threshold(width):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(width, width)))[0]
    left = basis[: width // 2]
    orthogonal = basis[width // 2 :]
    cosines = 0.9 + np.resize([1e-12, -1e-12], (len(left), 1))
    rows, columns = find_similar_row_pairs(
        left, cosines * left + np.sqrt(1 - cosines**2) * orthogonal, 0.9
    )
    assert rows.tolist() == columns.tolist() == list(range(0, len(left), 2))


def test_handles_edge_case_rows(spark):
    def make_unit_vector(cosine):
        return [cosine, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ]
    rows = [
        (1, [1e200]),
        (2, make_unit_vector(0.9 + 1e-12)),
        (3, [0.9 - 1e-12, -make_unit_vector(0.9 - 1e-12)[1]]),
        *[(4, [0.0, 0.0, 1e-300])] * 2,
        (None, [1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "digest", "node", "block", "n_links"
    )
    assert collect_sorted(embedding_classes(vectors_df)) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        *[(4, 1, 4, True)] * 2,
        *((i, 0, i, True) for i in range(10, 17)),
    ]
    assert embedding_classes(make_embeddings_df(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark):
    rows = sorted(read_sample_rows("embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert collect_sorted(embedding_duplicates(spark, sample_dir("sf0.01"))) == expected
