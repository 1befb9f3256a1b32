import numpy as np
import pyarrow as pa
import pytest

from leafline.llm.queries import deduplicate_passages
from leafline.llm.substring_dedup import (
    GEAR_TABLE,
    chunk_texts,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.support import (
    by_key,
    make_documents_df,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
    make_words,
)
from tests.support import sample_dir


def chunk_digests(*texts):
    chunks = chunk_texts(pa.array(texts), min_words=25, max_chunk_words=11)
    return [
        set(chunks["digest_high"][chunks["row"] == row]) for row in range(len(texts))
    ]


def test_vectorized_gear_hash_matches_sequential_rolling_hash():
    data = np.random.default_rng(0).integers(0, 256, 300, np.uint8)
    expected, state = [], 0
    for byte in data:
        state = ((state << 2) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    words = make_words(2000, 1)
    before, after = chunk_digests(
        " ".join(words), " ".join([*words[:700], "new", *words[700:]])
    )
    assert len(before) > 200
    assert len(before - after) <= 10


def test_chunking_is_independent_of_other_texts_in_batch():
    texts = [make_text(size, size) for size in (90, 3, 0, 26, 200)]
    assert chunk_digests(*texts) == [chunk_digests(text)[0] for text in texts]


@pytest.mark.parametrize("letters", [1, 2, 8])
def test_shared_fifty_word_passage_always_produces_common_digest(letters):
    for seed in range(600):
        passage = " ".join(word[:letters] for word in make_words(50, seed))
        texts = (
            f"{make_text(30, (seed, i))} {passage} {make_text(30, (i, seed))}"
            for i in "ab"
        )
        assert set.intersection(*chunk_digests(*texts))


def test_removes_only_later_occurrences_of_duplicate_passage(spark, many_partitions):
    passage = make_words(120, "passage")
    phrase = make_text(20, "phrase")
    whitespace_variants = " \n\t".join(passage), " ".join(passage)
    texts = {
        i: f"{make_text(40 + i, i)} {whitespace_variants[i % 2]} {make_text(40, -i)} {phrase}"
        for i in range(1, 40)
    }
    deduped = by_key(
        remove_repeated_passages(make_documents_df(spark, reversed(texts.items())))
    )
    assert (deduped[1].text, deduped[1].removed_spans, deduped[1].removed_chars) == (
        texts[1],
        [],
        0,
    )
    for i in range(2, 40):
        ((start, end),) = deduped[i].removed_spans
        assert deduped[i].text == texts[i][:start] + texts[i][end:]
        assert deduped[i].removed_chars == end - start
        assert " ".join(texts[i][start:end].split()) in " ".join(passage)
        assert len(texts[i][start:end].split()) >= 120 - 25


def test_removes_exactly_reported_spans_from_long_multibyte_text(spark):
    passage = make_text(60, "passage")
    text = "".join(
        f"{make_text(30 + i % 400, i)} {'🌲x' * (i % 700)}\r\n{passage} "
        for i in range(900)
    )
    deduped = by_key(
        remove_repeated_passages(make_documents_df(spark, [(1, passage), (2, text)]))
    )[2]
    boundaries = [
        0,
        *(offset for span in deduped.removed_spans for offset in span),
        len(text),
    ]
    assert len(deduped.removed_spans) == 900
    assert deduped.text == "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def test_handles_edge_case_rows(spark):
    long_text = make_text(150_000, "long")
    other_text = make_text(100, "other")
    rows = [
        (1, long_text),
        (2, long_text),
        (2, other_text),
        (3, None),
        (4, ""),
        (None, other_text),
        (2, other_text),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "spans", "row", "text_hash", "removed_chars"
    )
    deduped = remove_repeated_passages(docs_df).collect()
    expected = [(1, long_text), (2, ""), *rows[2:]]
    assert sorted(((row.doc_id, row.text) for row in deduped), key=str) == sorted(
        expected, key=str
    )
    assert {(row.spans, row.row, row.text_hash) for row in deduped} == {("clash",) * 3}
    assert sum(row.removed_chars for row in deduped) == len(long_text)
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
    assert (
        remove_repeated_passages(make_documents_df(spark, [(1, None)])).first().text
        is None
    )


def test_agrees_with_exhaustive_ngram_search_on_sample_data(spark):
    deduped = by_key(deduplicate_passages(spark, sample_dir("sf0.01")))
    seen_by_size = {25: set(), 50: set()}
    for doc in sorted(read_sample_rows("documents"), key=lambda doc: doc["doc_id"]):
        tokens, has_duplicate = doc["text"].split(), {}
        for size, seen_hashes in seen_by_size.items():
            ngram_hashes = {
                hash(tuple(tokens[i : i + size])) for i in range(len(tokens) - size + 1)
            }
            has_duplicate[size] = bool(ngram_hashes & seen_hashes)
            seen_hashes |= ngram_hashes
        assert (
            has_duplicate[50]
            <= (deduped[doc["doc_id"]].text != doc["text"])
            <= has_duplicate[25]
        )
