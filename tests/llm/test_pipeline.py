import pytest

import corpus_pipeline
from leafline.sources.scratch import materialize
from tests.llm.support import by_key, make_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# The toxic words and the password are synthetic test data.
TOXIC_WORDS = "zorgle quixbat vrumph"
PASSAGE = make_text(80, "passage")
TEXTS = {
    **{i: make_text(60, i) + f" {TOXIC_WORDS}" * (i % 5 == 0) for i in range(100, 200)},
    1: None,
    2: "",
    3: f"{make_text(200, 3)} {TOXIC_WORDS}",
    4: make_text(200, 3),
    5: f"{make_text(200, 3)} and more",
    6: f"{make_text(100, 6)} {PASSAGE}",
    7: f"{PASSAGE} {make_text(100, 7)}",
    8: f"{make_text(30, 8)} password=madeup123",
    9: make_text(30_000, 9),
}


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows, labels):
        docs_df = spark.createDataFrame(rows, SCHEMA).coalesce(2)
        docs_df = with_conflicting_columns(
            docs_df, "score", "kept", "removed_chars", "ids"
        )
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        labels_df = spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1)
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus):
    rows = [(i, text, None, "web", len(text or "")) for i, text in TEXTS.items()]
    data_dir = corpus(
        [*rows, rows[-2]], [(i, int(i % 5 == 0)) for i in range(100, 200)]
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(docs_df := materialize(stage(spark, docs_df, data_dir)))
    assert {tuple(df.columns) for df in stage_outputs[:-1]} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }

    non_toxic_ids = {i for i, text in TEXTS.items() if TOXIC_WORDS not in (text or "")}
    assert {row.doc_id for row in stage_outputs[0].collect()} == non_toxic_ids
    near_deduped, passage_deduped, redacted = map(by_key, stage_outputs[1:4])
    assert (
        set(near_deduped)
        == set(passage_deduped)
        == set(redacted)
        == non_toxic_ids - {5}
    )
    assert [i for i in passage_deduped if passage_deduped[i] != near_deduped[i]] == [7]
    assert PASSAGE[200:400] not in passage_deduped[7].text and passage_deduped[
        7
    ].n_chars == len(passage_deduped[7].text)
    assert [i for i in passage_deduped if passage_deduped[i] != redacted[i]] == [8]
    assert redacted[8].text.endswith("password=[REDACTED]")
    assert {chunk.doc_id for chunk in stage_outputs[4].collect()} == set(redacted)


def test_empty_corpus_produces_empty_output(spark, corpus, tmp_path):
    corpus_pipeline.main(
        ["--data", corpus([], []), "--output", f"{tmp_path}/sequences"]
    )
    assert spark.read.parquet(f"{tmp_path}/sequences").collect() == []
