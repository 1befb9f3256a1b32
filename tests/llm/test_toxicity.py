import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from leafline.llm.queries import compute_toxicity_scores
from leafline.llm.toxic_passages import find_maximal_segments
from leafline.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    by_key,
    make_documents_df,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir

# Synthetic words that stand in for toxic terms.
TOXIC_WORDS = ["zorgle", "quixbat", "vrumph", "wazzick"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = {i: make_text(60, i) for i in range(200)}
    toxic_ids = set(range(0, 200, 8))
    for i in toxic_ids:
        texts[i] += " " + " ".join(rng.sample(TOXIC_WORDS, 3))
    # Add many near-duplicates of one toxic text. The model must not learn its benign words as toxic.
    for i in range(200, 260):
        texts[i] = f"{make_text(80, 'spam')} zorgle vrumph {make_text(2, i)}"
        toxic_ids.add(i)
    edge_case_labels = [(None, 1), (3, None), (8, 0), (999, 1)]
    labels_df = make_labels_df(
        spark, [*((i, int(i in toxic_ids)) for i in [*texts, 300]), *edge_case_labels]
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts.items(), (300, None)]),
        "toxic",
        "vote",
        "clean",
    )
    return fit_toxicity(docs_df, labels_df)


def brute_force_segments(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    start, end = max(
        spans, key=lambda s: (sum(scores[s[0] : s[1]]), s[0] - s[1]), default=(0, 0)
    )
    if sum(scores[start:end]) <= 0:
        return []
    return [
        *brute_force_segments(scores[:start], offset),
        (offset + start, offset + end - 1, sum(scores[start:end])),
        *brute_force_segments(scores[end:], offset + end),
    ]


@given(st.lists(st.integers(-6, 6), max_size=25))
def test_linear_scan_finds_all_maximal_segments(scores):
    assert find_maximal_segments(np.array(scores, float)) == brute_force_segments(
        scores
    )


def test_finds_toxic_passages_at_both_ends_of_long_text(spark, model):
    text = f"“Zorgle”—quixbat! {make_text(200_000, 'long')} vrumph and WAZZICK"
    (row,) = score_toxicity(make_documents_df(spark, [(1, text)]), model).collect()
    assert row.predicted == 1
    passage_texts = [text[passage.start : passage.end] for passage in row.passages]
    assert passage_texts == ["Zorgle”—quixbat", "vrumph and WAZZICK"]


def test_passage_p_value_scales_with_text_length(spark, model):
    rows = [(size, f"zorgle quixbat {make_text(size, 'x')}") for size in (50, 5000)]
    scored = by_key(score_toxicity(make_documents_df(spark, rows), model))
    short_doc_passage, long_doc_passage = (
        scored[size].passages[0] for size in (50, 5000)
    )
    assert short_doc_passage.score == pytest.approx(long_doc_passage.score)
    assert long_doc_passage.p_value == pytest.approx(
        short_doc_passage.p_value * 5002 / 52, rel=0.01
    )


def test_flags_inflected_toxic_words_but_not_edge_case_texts(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, " \n"),
        (4, make_text(80, "spam")),
        (5, "文字 \x00"),
    ]
    docs_df = make_documents_df(spark, [*rows, (6, "zorgles, vrumphing wazzicks")])
    scored = score_toxicity(
        with_conflicting_columns(docs_df, "score", "passages", "scan"), model
    ).collect()
    assert [row.predicted for row in scored] == [0] * len(rows) + [1]
    assert all(0 < row.score < 1 and row.scan == "clash" for row in scored)


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    empty_model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score_toxicity(make_documents_df(spark, []), empty_model).count() == 0
    assert (
        score_toxicity(make_documents_df(spark, [(1, "zorgle")]), empty_model)
        .first()
        .predicted
        == 0
    )


def test_held_out_accuracy_on_sample_data(spark):
    scored = by_key(compute_toxicity_scores(spark, sample_dir("sf0.1")))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0) for i, row in scored.items()
    )
    held_out = [
        row
        for row in read_sample_rows("labels", "sf0.1")
        if scored[row["doc_id"]].held_out
    ]
    labels = np.array([row["toxic"] for row in held_out])
    predicted = np.array([scored[row["doc_id"]].predicted for row in held_out])
    # Some low-quality texts are labelled toxic even though they no longer contain any toxic words.
    is_prose = np.array([row["quality"] == 1 for row in held_out])
    assert predicted[(labels == 1) & is_prose].mean() >= 0.97
    assert predicted[labels == 1].mean() >= 0.9
    assert predicted[labels == 0].mean() <= 0.01
