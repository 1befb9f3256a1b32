import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from leafline.llm.byte_bpe import (
    SPLIT_PATTERN,
    BpeCodec,
    decode_bpe,
    encode_bpe,
    read_ranks,
)
from leafline.llm.queries import BYTE_RANKS_FILE, bpe_round_trip
from leafline.llm.word_cache import TOKEN_IDS_ARROW_TYPE, WordCache, vocabulary_path
from tests.llm.support import (
    by_key,
    make_documents_df,
    make_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_dir

EDGE_CASE_STRINGS = [
    *" \n\t\r.,'\x1c\x85\xa0 　aZs1é文🙂́",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def expected_ids(ranks_path):
    ranks = read_ranks(ranks_path)
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks_path):
    return BpeCodec(read_ranks(ranks_path))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=30).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_edge_case_texts_match_tiktoken(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("length", [2, 3, 7, 500, 513, 30_000])
def test_merge_ties_and_long_words_match_tiktoken(codec, expected_ids, length):
    texts = [
        "a" * length,
        " " + "=" * length,
        make_text(length, 1).replace(" ", "")[:length],
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        expected_ids(text) for text in texts
    ]


def test_word_in_vocabulary_skips_merging():
    codec = BpeCodec(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    )
    assert codec.encode(pa.array(["xyz", "xyzaaa"])).to_pylist() == [
        [257],
        [*b"xyz", 256, 97],
    ]


def test_full_cache_still_encodes_correctly():
    cache_misses = []

    def to_bytes(words):
        cache_misses.extend(words)
        return pa.array([list(word.encode()) for word in words], TOKEN_IDS_ARROW_TYPE)

    cache = WordCache(to_bytes, capacity=8000)
    for seed in range(20):
        text = f"often {make_text(30, seed)}"
        assert cache.encode(pa.array([text, None])).to_pylist() == [
            list(text.encode()),
            [],
        ]
    assert cache_misses.count("often") == 1


def test_edge_case_rows_round_trip(spark, ranks_path, expected_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "twice"),
        (None, "twice"),
        (3, make_text(2000, 1) * 300),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "token_ids", "decoded"
    )
    decoded_rows = (
        decode_bpe(encode_bpe(docs, ranks_path), ranks_path).toArrow().to_pylist()
    )
    assert [(row["doc_id"], row["text"]) for row in decoded_rows] == rows
    for row in decoded_rows:
        assert row["token_ids"] == expected_ids(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert encode_bpe(make_documents_df(spark, []), ranks_path).collect() == []


def test_unknown_ids_decode_to_null(spark, ranks_path, expected_ids):
    id_lists = [expected_ids("ok"), None, [], [1, 10**8], [None]]
    encoded = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in decode_bpe(encoded, ranks_path).collect()]
    assert decoded == [b"ok", b"", b"", None, None]


def test_sample_data_matches_tiktoken(spark, expected_ids):
    result = by_key(bpe_round_trip(spark, sample_dir("sf0.01")))
    for doc in read_sample_rows("documents"):
        ids = expected_ids(doc["text"])
        hash_inputs = ",".join(map(str, ids)), doc["text"]
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        assert tuple(result[doc["doc_id"]]) == (doc["doc_id"], len(ids), *digests)
