import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from leafline.llm.corpus import WORD_TOKENIZER_FILE
from leafline.llm.pack_plan import (
    enumerate_size_combinations,
    plan_layouts,
    solve_repeat_counts,
)
from leafline.llm.packing import (
    assemble_sequences,
    build_encoder,
    tokenize_and_chunk,
    pack_chunks,
)
from leafline.llm.queries import pack_training_chunks
from leafline.llm.word_cache import vocabulary_path
from tests.llm.support import (
    make_documents_df,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir

EDGE_CASE_STRINGS = [*" \n\t.,'\x1c\xa0 aJsΣİ1é文🙂́̌", "'ll", "The", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return build_encoder(tokenizer.to_str())


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sequence_lengths(chunks, max_length):
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder(pa.array(texts)).to_pylist() == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tokenizer):
    prefix_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    prefix_tokenizer.normalizer = normalizers.Prepend("#")
    encoded = build_encoder(prefix_tokenizer.to_str())(pa.array(["one two, three"]))
    assert encoded.to_pylist() == [encode_text(prefix_tokenizer, "one two, three")]


def test_enumerates_all_size_combinations_that_fill_window():
    combinations = set(enumerate_size_combinations(5, 3, 5))
    assert combinations == {(5, 0, 0), (4, 1, 0), (3, 2, 0), (3, 1, 1), (2, 2, 1)}


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_solve_nonnegative_least_squares(seed):
    combinations = np.array(list(enumerate_size_combinations(40, 3, 40)))
    demand = np.append(0.0, np.random.default_rng(seed).integers(0, 1000, 40))
    packing_matrix = np.array(
        [np.bincount(sizes, minlength=41)[1:] for sizes in combinations]
    )
    repeats = solve_repeat_counts(combinations, demand)
    neg_gradient = packing_matrix @ (demand[1:] - repeats @ packing_matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 0.01
        and np.abs(neg_gradient[repeats > 0]).max() < 0.01
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 10**11)),
    st.sampled_from([7, 16, 50]),
)
def test_plan_assigns_every_chunk_exactly_once(histogram, num_size_classes):
    assigned_counts = Counter()
    for layout, repeats in plan_layouts(
        histogram, window=50, depth=3, classes=num_size_classes
    ):
        assert (
            repeats > 0
            and sum(length * count for length, count in layout.items()) <= 50
        )
        assigned_counts.update(
            {length: count * repeats for length, count in layout.items()}
        )
    assert assigned_counts == histogram


def test_least_squares_finds_perfect_packing_that_first_fit_misses():
    layouts = plan_layouts(
        {44: 200, 34: 200, 22: 200}, window=100, depth=3, classes=100
    )
    assert layouts == [({44: 1, 34: 1, 22: 1}, 200)]


def test_packs_edge_case_rows_into_padded_sequences(spark, tokenizer, many_partitions):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, make_text(20_000, 1)),
        (4, "a " * 63),
    ]
    rows += [(5, "again and again")] * 200
    path = vocabulary_path(WORD_TOKENIZER_FILE)
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(make_documents_df(spark, rows), "length", "ids"),
        path,
        1,
        64,
    )
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df, "size", "salt", "rank", "piece", "offset"),
        64,
    )
    assert packed_df.columns[-6:] == [
        "size",
        "salt",
        "rank",
        "piece",
        "sequence_id",
        "offset",
    ]
    lengths = sequence_lengths(packed_df.collect(), 64)

    pad_id = 2**31
    sequences = [
        np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, pad_id, 64).collect()
    ]
    assert [len(ids) for ids in sequences] == [64] * len(lengths)
    expected = Counter(
        token_id for _, text in rows for token_id in [*encode_text(tokenizer, text), 1]
    )
    assert (
        Counter(
            token_id
            for ids in sequences
            for token_id in ids.tolist()
            if token_id != pad_id
        )
        == expected
    )
    assert (
        pack_chunks(tokenize_and_chunk(make_documents_df(spark, []), path, 1)).collect()
        == []
    )
    with pytest.raises(ValueError, match="length from 1 to 32"):
        pack_chunks(chunks_df, 32)


def test_packs_all_sample_tokens_with_low_padding(spark, tokenizer):
    chunks = (
        pack_training_chunks(spark, sample_dir("sf0.01"))
        .orderBy("doc_id", "start")
        .collect()
    )
    tokens_by_doc = {
        doc["doc_id"]: [*encode_text(tokenizer, doc["text"]), 1]
        for doc in read_sample_rows("documents")
    }
    packed_counts = Counter()
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        packed_counts[chunk.doc_id] += chunk.length
        expected_tokens = np.array(
            tokens_by_doc[chunk.doc_id][chunk.start : packed_counts[chunk.doc_id]],
            "<u4",
        )
        assert chunk.ids_crc32 == zlib.crc32(expected_tokens)
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert np.mean(sequence_lengths(chunks, 2048)) >= 0.99 * 2048
