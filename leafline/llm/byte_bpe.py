"""Byte-level BPE implemented as SQL queries on an embedded DuckDB within each partition.

Each word is represented as one row per token position. Each iteration of a recursive CTE joins
these rows to the merge table and merges the leftmost lowest-rank pair in every word, until no
mergeable pairs remain. Decoding joins token ids to their bytes and concatenates them in order.
"""

import base64
import heapq
from collections.abc import Callable, Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.llm.arrays import enumerate_groups, flatten_to_bytes, counts_to_offsets
from leafline.llm.tasks import (
    slice_by_bytes,
    map_texts,
    broadcast_cached_factory,
    slice_by_weight,
)
from leafline.llm.word_cache import (
    TOKEN_IDS_ARROW_TYPE,
    TOKENIZER_SLICE_BYTES,
    WordCache,
    concat_list_groups,
)

# Pre-tokenization pattern for GPT-2 style vocabularies. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query is quadratic in word length, so longer words use a heap-based merge.
MAX_RECURSIVE_BYTES = 512

_ROWS_PER_QUERY = 100_000

# Each row is the token covering bytes [start, stop) of a word. A token's id is also its merge rank.
# A merge drops the pair's left row, extends the right row to cover it, and updates next_token in
# the preceding row.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, start, stop, token, next_token, is_final) AS (
    SELECT word, start, start + 1, token, next_token, false FROM positions
    UNION ALL
    SELECT
        word,
        CASE WHEN start = pair_middle THEN pair_start ELSE start END,
        stop,
        CASE WHEN start = pair_middle THEN merged ELSE token END,
        CASE WHEN stop = pair_start THEN merged ELSE next_token END,
        merged IS NULL
    FROM state
    LEFT JOIN (
        SELECT
            word,
            (best >> 32)::INTEGER AS merged,
            (best >> 16 & 65535)::INTEGER AS pair_start,
            (best & 65535)::INTEGER AS pair_middle
        FROM (
            SELECT word, min(shifted_rank + start * 65536 + stop) AS best
            FROM state JOIN merges ON pair = token::BIGINT * 4294967296 + next_token
            WHERE NOT is_final
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT is_final AND start IS DISTINCT FROM pair_start
)
SELECT word, token FROM state WHERE is_final ORDER BY word, start
"""

DECODE_SQL = """
SELECT text, list(bytes ORDER BY position) AS parts
FROM positions JOIN vocabulary USING (token)
GROUP BY text
"""


def encode_bpe(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace ``token_ids`` by encoding ``text`` with a tiktoken-format rank file.

    No special tokens are used. Texts are encoded in full, row by row and without a shuffle, so
    duplicate rows get the same ids. Null or empty text produces no tokens. When pairs have equal
    rank, the leftmost is merged first.
    """
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)
    token_ids = map_texts(
        F.col("text"),
        lambda texts: get_codec().encode(texts),
        "array<int>",
        TOKENIZER_SLICE_BYTES,
    )
    return docs.withColumn("token_ids", token_ids)


def decode_bpe(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``token_ids`` to bytes.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, ranks_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_codec().decode, batches)

    token_ids = F.col("token_ids").cast("array<int>")
    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "binary")(token_ids))


def round_trip_bpe(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Combine ``encode_bpe`` and ``decode_bpe`` in a single pass through one Python worker."""
    get_codec = _broadcast_codec(docs.sparkSession, ranks_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["ids", "bytes"]
        )

    round_trip = map_texts(
        F.col("text"),
        encode_and_decode,
        "ids array<int>, bytes binary",
        TOKENIZER_SLICE_BYTES,
    )
    return docs.withColumn("decoded", round_trip).withColumns(
        {"token_ids": F.col("decoded.ids"), "decoded": F.col("decoded.bytes")}
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and its rank per line."""
    with open(path, "rb") as rank_file:
        fields = (line.split() for line in rank_file if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


class BpeCodec:
    """Per-worker BPE codec backed by in-memory DuckDB vocabulary and merge tables."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = WordCache(self._encode_words)
        self._vocabulary = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "bytes": pa.array(ranks.keys()),
            }
        )
        merges = [
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank << 32)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        merges = pa.table(
            list(np.array(merges, np.int64).reshape(-1, 2).T), ["pair", "shifted_rank"]
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.execute("SET enable_progress_bar = false")
        self._database.from_arrow(self._vocabulary).create("vocabulary")
        self._database.from_arrow(merges).create("merges")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains an unknown id."""
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        decoded = [pa.array([], pa.binary())]
        for rows in slice_by_weight(counts, _ROWS_PER_QUERY):
            text_idx, position = (
                arr.astype(np.int32) for arr in enumerate_groups(counts[rows])
            )
            result = self._run(
                DECODE_SQL,
                text=text_idx,
                position=position,
                token=id_lists[rows].flatten(),
            )
            indices = pc.index_in(
                np.arange(len(counts[rows]), dtype=np.int32), result["text"]
            )
            parts = result["parts"].combine_chunks()
            is_complete = pc.equal(
                parts.value_lengths().take(indices).fill_null(0), counts[rows]
            )
            joined = pc.binary_join(parts, b"").take(indices).fill_null(b"")
            decoded.append(pc.if_else(is_complete, joined, None))
        return pa.concat_arrays(decoded)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        matches = list(map(self._split, words))
        pieces = pa.array(
            list(chain.from_iterable(matches)), pa.binary()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return concat_list_groups(ids, counts_to_offsets(list(map(len, matches))))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pre-tokenized pieces, skipping merges for those already in the vocabulary."""
        vocab_indices = pc.index_in(pieces, self._vocabulary["bytes"])
        is_token = vocab_indices.is_valid().to_numpy(zero_copy_only=False)
        is_long = ~is_token & (
            pc.binary_length(pieces).to_numpy() > MAX_RECURSIVE_BYTES
        )
        is_short = ~is_token & ~is_long

        tokens = (
            self._vocabulary["token"].take(vocab_indices.drop_null()).combine_chunks()
        )
        long = pieces.filter(is_long).to_pylist()
        short = pieces.filter(is_short)
        encoded = [
            pa.ListArray.from_arrays(np.arange(len(tokens) + 1), tokens),
            pa.array(
                [_merge_pairs_with_heap(piece, self._ranks) for piece in long],
                TOKEN_IDS_ARROW_TYPE,
            ),
            *(
                self._contract(short[rows])
                for rows in slice_by_bytes(short, _ROWS_PER_QUERY)
            ),
        ]
        indices = np.concatenate(
            [np.flatnonzero(mask) for mask in (is_token, is_long, is_short)]
        )
        return pa.concat_arrays(encoded).take(np.argsort(indices))

    def _contract(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(pieces)
        word_idx, start = (
            arr.astype(np.int32) for arr in enumerate_groups(np.diff(offsets))
        )
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        merged = self._run(
            MERGE_PAIRS_SQL,
            word=word_idx,
            start=start,
            token=tokens,
            next_token=next_tokens,
        )
        token_offsets = np.searchsorted(
            merged["word"].to_numpy(), np.arange(len(pieces) + 1)
        )
        return pa.ListArray.from_arrays(token_offsets, merged["token"].combine_chunks())

    def _run(self, query: str, **columns) -> pa.Table:
        self._database.register("positions", pa.table(columns))
        return self._database.sql(query).to_arrow_table()


def _broadcast_codec(spark: SparkSession, ranks_path: str) -> Callable[[], BpeCodec]:
    return broadcast_cached_factory(spark, BpeCodec, read_ranks(ranks_path))


def _merge_pairs_with_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges as the recursive query, in the same order, in O(n log n) time."""
    stop_by_start = {start: start + 1 for start in range(len(piece))}
    start_by_stop = {start + 1: start for start in range(len(piece))}
    heap: list[tuple[int, int, int, int]] = []

    def push_pair(middle: int) -> None:
        if middle in start_by_stop and middle in stop_by_start:
            start = start_by_stop[middle]
            stop = stop_by_start[middle]
            if piece[start:stop] in ranks:
                heapq.heappush(heap, (ranks[piece[start:stop]], start, middle, stop))

    for middle in range(1, len(piece)):
        push_pair(middle)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == middle and stop_by_start.get(middle) == stop:
            del stop_by_start[middle], start_by_stop[middle]
            stop_by_start[start], start_by_stop[stop] = stop, start
            push_pair(start)
            push_pair(stop)
    return [ranks[piece[start:stop]] for start, stop in stop_by_start.items()]
