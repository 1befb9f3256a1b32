"""Cached tokenization that encodes each distinct word once and reuses its token ids."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leafline.llm.arrays import flatten_to_bytes

# Tokenizer input slice size. Larger slices amortize the cost of scanning the cache.
TOKENIZER_SLICE_BYTES = 2 << 20
CACHE_BYTES = 48 << 20

TOKEN_IDS_ARROW_TYPE = pa.list_(pa.int32())

# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, file_name)


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with their leading space; return the words and per-text offsets.

    Splits only at boundaries shared with pre-tokenization into letters, digits, symbols and
    whitespace: before a word's leading space, before a comma or period that follows an ASCII
    letter, and after a single newline between visible ASCII characters. No bytes are dropped or
    copied.
    """
    data, offsets = flatten_to_bytes(texts)
    padded = np.pad(data, 1)
    prev_bytes, next_bytes = padded[:-2], padded[2:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-1] = (data == ord(" ")) & (next_bytes > ord(" "))
    for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
        is_boundary[:-1] &= next_bytes != lead_byte

    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[
        punctuation[_in_ascii_range(prev_bytes[punctuation] | 0x20, "a", "z")]
    ] = True
    newlines = np.flatnonzero(data == ord("\n"))
    is_isolated = _in_ascii_range(prev_bytes[newlines], "!", "~") & _in_ascii_range(
        next_bytes[newlines], "!", "~"
    )
    is_boundary[newlines[is_isolated] + 1] = True
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)


def concat_list_groups(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.to_numpy()[offsets], lists.values)


class WordCache:
    """Word-level token id cache that calls ``encode_words`` with cache misses only.

    The cache holds at most ``capacity`` bytes. When full, it evicts the most recently added half,
    since frequent words tend to be cached early.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        capacity: int = CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._known: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null."""
        words, offsets = split_into_words(texts)
        encoded = words.dictionary_encode()
        return concat_list_groups(
            self._look_up(encoded.dictionary).take(encoded.indices), offsets
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        schema = pa.schema({"word": pa.string(), "ids": TOKEN_IDS_ARROW_TYPE})
        words = words.cast(pa.string())
        cached = pa.Table.from_batches(self._known, schema)
        match_indices = pc.index_in(cached["word"], value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)

        new_words = words.take(miss_indices)
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        if cached.nbytes + new_words.nbytes + new_ids.nbytes > self._capacity:
            del self._known[len(self._known) // 2 :]
        elif len(miss_indices):
            self._known.append(pa.record_batch([new_words, new_ids], schema))

        ids = pa.concat_arrays(
            [*cached["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        order = np.empty(len(words), np.int32)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(words))
        return ids.take(order)


def _in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
