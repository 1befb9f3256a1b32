import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leafline.llm.arrays import counts_to_offsets
from leafline.llm.hyperminhash import HyperMinHash
from leafline.llm.linking import find_connected_components, build_similarity_edges
from leafline.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from leafline.llm.queries import near_duplicates
from leafline.llm.shingles import ExactJaccard, compute_shingle_sets
from tests.llm.support import (
    make_documents_df,
    make_text,
    read_sample_rows,
    reference_components,
    with_conflicting_columns,
    make_words,
)
from tests.support import sample_dir
from tests.test_physical_plans import executed_nodes


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def is_similar(left, right):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)


def brute_force_dedup(texts):
    shingle_sets = {
        doc_id: set(map(hash, shingles(text))) for doc_id, text in texts.items()
    }
    edges = [
        pair
        for pair in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
    ]
    components = reference_components(shingle_sets, edges)
    return [
        (i, len(shingle_sets[i]), components[i], components[i] == i)
        for i in sorted(shingle_sets)
    ]


def collect_sorted(df):
    return [tuple(row) for row in df.orderBy("doc_id", "n_shingles").collect()]


def sketch_pairs(sketcher, num_shared, num_exclusive, num_pairs):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, num_shared + 2 * num_exclusive), np.uint64
    )
    offsets = counts_to_offsets([num_shared + num_exclusive] * num_pairs)
    sides = hashes[:, : num_shared + num_exclusive], hashes[:, num_exclusive:]
    return [sketcher.sketch(np.sort(side).ravel(), offsets) for side in sides]


@settings(deadline=None)
@given(st.lists(st.text("aAbÉé \n\x0b\xa0\x00", max_size=40), min_size=1, max_size=8))
def test_shingle_counts_and_jaccard_similarity_match_reference(texts):
    shingle_sets = list(map(shingles, texts))
    text_array = pa.array(texts)
    jaccard = ExactJaccard(5, 75)
    assert np.diff(compute_shingle_sets(text_array, 5)[1]).tolist() == list(
        map(len, shingle_sets)
    )
    expected = np.array(
        [[is_similar(left, right) for right in shingle_sets] for left in shingle_sets]
    )
    assert (jaccard.crossed(text_array, text_array) == expected).all()
    assert (
        jaccard.aligned(text_array, text_array[::-1]) == expected[:, ::-1].diagonal()
    ).all()


@pytest.mark.parametrize("shared, own", [(0, 3000), (30, 5), (1500, 750)])
def test_corrected_jaccard_estimate_is_unbiased(shared, own):
    sketcher = HyperMinHash(75)
    estimates, _ = sketcher.estimate(
        *map(sketcher.unpack, sketch_pairs(sketcher, shared, own, 2000))
    )
    error = estimates.mean() - shared / (shared + 2 * own)
    assert abs(error) < 4 * estimates.std() / np.sqrt(2000)


@pytest.mark.parametrize("own", [1, 8, 100])
def test_pairs_exactly_at_threshold_become_candidates(own):
    sketcher = HyperMinHash(75)
    sides = sketch_pairs(sketcher, 6 * own, own, 2000)
    left_keys, right_keys = (
        np.array(sketcher.band_keys(side).to_pylist()) for side in sides
    )
    assert (left_keys == right_keys).any(axis=1).all() and sketcher.aligned(
        *sides
    ).all()


@pytest.mark.parametrize("shared, own", [(3, 8), (30, 16), (1100, 430)])
def test_all_pairs_sketch_comparison_matches_elementwise_comparison(shared, own):
    sketcher = HyperMinHash(75)
    left, right = sketch_pairs(sketcher, shared, own, 200)
    rows, columns = np.divmod(np.arange(200 * 190), 190)
    expected = sketcher.aligned(left.take(rows), right.take(columns)).reshape(200, 190)
    assert 0 < expected.diagonal().sum() < 190
    assert (sketcher.crossed(left, right[:190]) == expected).all()


def test_links_large_sparse_cluster_without_comparing_most_pairs(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    class CountingDistanceMatcher:
        def aligned(self, left, right):
            comparison_count.add(len(left))
            return abs(self.numbers(left) - self.numbers(right)) <= 300

        def crossed(self, left, right):
            comparison_count.add(len(left) * len(right))
            return abs(self.numbers(left)[:, None] - self.numbers(right)) <= 300

        def numbers(self, payloads):
            return payloads.cast(pa.int64()).to_numpy()

    cluster = range(3000)
    chain = [3299, 3599]
    isolated_pair = [9000, 9100]
    singleton = [20_000]
    nodes_df = spark.createDataFrame(
        zip([*cluster, *chain, *isolated_pair, *singleton]), "node long"
    ).coalesce(2)
    members_df = nodes_df.selectExpr("0L as grp", "node", "1 as weight")
    payloads_df = nodes_df.selectExpr("node", "string(node) as payload")
    components_df = find_connected_components(
        build_similarity_edges(
            members_df, payloads_df, CountingDistanceMatcher(), block_weight=100
        )
    )
    assert dict(components_df.collect()) == dict.fromkeys([*cluster[1:], *chain], 0) | {
        9100: 9000
    }
    assert comparison_count.value < len(cluster) ** 2 / 20


@pytest.mark.parametrize("block_rows", [20, 1000])
def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, many_partitions, block_rows
):
    rng = random.Random(5)
    base_words = make_words(150, "crowd")
    chain_words = make_words(400, "chain")
    texts = []
    for variant_id in range(90):
        edited_words = list(base_words)
        for position in rng.sample(range(150), rng.randint(1, 6)):
            edited_words[position] = f"edit{variant_id}"
        texts.append(" ".join(edited_words))
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [f"{make_text(60, 'passage')} {make_text(i % 25, i)}" for i in range(60)]
    texts += [make_text(50, "copy")] * 100 + [make_text(50, i) for i in range(20)]
    rng.shuffle(texts)
    result_df = near_duplicate_classes(
        make_documents_df(spark, enumerate(texts)), block_rows=block_rows
    )
    assert collect_sorted(result_df) == brute_force_dedup(dict(enumerate(texts)))


def test_handles_edge_case_rows(spark):
    long_text = make_text(150_000, 1)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
        long_text,
        f"{long_text} more",
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "x y z v w u", "x y z v w u t"]
    extra_rows = [(None, "two words"), (4, "Two words")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), *extra_rows]),
        "node",
        "kept",
        "count",
        "row",
        "row.text",
    )
    expected = brute_force_dedup(dict(enumerate(texts)))
    assert collect_sorted(near_duplicate_classes(docs_df)) == [
        (None, 1, None, True),
        *expected[:5],
        *expected[4:],
    ]

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    kept_ids = [row.doc_id for row in deduped_df.orderBy("doc_id").collect()]
    assert kept_ids == [None, *(doc_id for doc_id, *_, is_kept in expected if is_kept)]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_merges_connected_components_across_tasks(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges_df = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a long, b long")
    components = find_connected_components(edges_df, links_per_task=30).collect()
    assert sorted(components) == [(node, 0) for node in range(1, 200)]


def test_matches_brute_force_on_sample_data(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in read_sample_rows("documents")}
    assert collect_sorted(
        near_duplicates(spark, sample_dir("sf0.01"))
    ) == brute_force_dedup(texts)


@pytest.fixture(scope="module")
def linking_joins(spark):
    """Return, in order, the inner joins executed when linking identical texts within LSH bands."""
    nodes_df = spark.range(40, numPartitions=2).toDF("node")
    members_df = nodes_df.selectExpr(
        "explode(sequence(1L, 32L)) as grp", "node", "1 as weight"
    )
    texts_df = nodes_df.selectExpr("node", "repeat('a b c d e f ', 50) as payload")
    with executed_nodes(spark) as plan_nodes:
        assert (
            build_similarity_edges(
                members_df, texts_df, ExactJaccard(5, 75), 100
            ).count()
            == 39
        )
    return [
        description
        for description, _ in plan_nodes
        if "Join" in description and "Inner" in description
    ]


def test_band_members_are_not_broadcast(linking_joins):
    assert "grp#" in linking_joins[0] and "Broadcast" not in linking_joins[0]


def test_candidate_texts_are_not_broadcast(linking_joins):
    node_joins = [join for join in linking_joins if "grp#" not in join]
    assert node_joins and not any("Broadcast" in join for join in node_joins)
