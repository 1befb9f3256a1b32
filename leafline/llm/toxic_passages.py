"""Tokenization, log-odds scoring and maximal-scoring segment search for the toxicity filter."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from leafline.llm.arrays import (
    byte_to_char_offsets,
    flatten_to_bytes,
    hash_spans,
    find_word_spans,
)

# Byte lengths of the word prefixes used as stems, which generalize to unseen inflections.
STEM_BYTES = (4, 6, 8)
# Segments scoring below this are treated as noise and excluded from calibration and results.
MIN_PASSAGE_SCORE = 1.0

SCAN_SCHEMA = (
    "n_tokens long, passages array<struct<start: int, end: int, score: double>>"
)

_STANDARD_ERROR_PENALTY = 0.5
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


class Tokens:
    """Lowercased alphanumeric tokens for a batch of texts. Each CJK ideograph is its own token."""

    def __init__(self, texts: pa.Array):
        # Both steps preserve the code point count, so offsets remain valid for the original text.
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        self.data, self.text_offsets = flatten_to_bytes(normalized)
        ideograph_starts = np.flatnonzero((self.data >= 0xE4) & (self.data <= 0xE9))
        boundaries = np.concatenate(
            [self.text_offsets, ideograph_starts, ideograph_starts + 3]
        )
        self.starts, self.ends = find_word_spans(_IS_WORD_BYTE[self.data], boundaries)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)

    def features(self) -> np.ndarray:
        """Return one row of hashes per token: its stems, shortest first, then the whole word."""
        hashes = [
            hash_spans(
                self.data, self.starts, np.minimum(self.ends, self.starts + size)
            )
            + size
            for size in STEM_BYTES
        ]
        hashes.append(hash_spans(self.data, self.starts, self.ends))
        return np.column_stack(hashes).view(np.int64)


@dataclass(frozen=True, eq=False)
class Lexicon:
    """The ``toxic`` and ``clean`` document frequencies of each of the ``features``.

    ``toxic_share`` is the base rate: the fraction of all occurrences that are in toxic documents. A
    Dirichlet prior adds ``prior`` pseudocounts to each feature, split according to the posterior of
    the next shorter stem, falling back to the base rate. A token has log-odds 0 unless the counts of
    one of its features deviate from the base rate by a G statistic of at least ``min_evidence``.
    """

    features: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float
    prior: float
    min_evidence: float

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def entries_of(self, features: np.ndarray) -> np.ndarray:
        """Return the lexicon index of each feature, or -1 if it is out of vocabulary."""
        return self._index.get_indexer(features.ravel()).reshape(features.shape)

    def log_odds(self, entries: np.ndarray, held_out_counts: np.ndarray) -> np.ndarray:
        """Return log-odds per row of ``entries``, excluding ``held_out_counts`` (toxic, clean)."""
        base_rates = np.array([self.toxic_share, 1 - self.toxic_share])
        posterior = np.tile(base_rates, (len(entries), 1))
        is_significant = np.zeros(len(entries), bool)
        for indices in entries.T:
            in_vocab = np.flatnonzero(indices >= 0)
            counts = np.column_stack(
                [self.toxic[indices[in_vocab]], self.clean[indices[in_vocab]]]
            )
            counts = np.maximum(counts - held_out_counts[in_vocab], 1e-9)
            totals = counts.sum(axis=1, keepdims=True)
            g_statistic = 2 * (counts * np.log(counts / totals / base_rates)).sum(
                axis=1
            )
            is_significant[in_vocab] |= g_statistic >= self.min_evidence
            # A stem's counts include its words' counts, so shrink the prior toward the base rates.
            pseudocounts = self.prior * (
                _STANDARD_ERROR_PENALTY * base_rates
                + (1 - _STANDARD_ERROR_PENALTY) * posterior[in_vocab]
            )
            updated = (counts + pseudocounts) / (totals + self.prior)
            posterior[in_vocab] = np.where(
                is_significant[in_vocab, None], updated, base_rates
            )
        toxic_log_ratio, clean_log_ratio = np.log(posterior / base_rates).T
        return toxic_log_ratio - clean_log_ratio


class _Segment(NamedTuple):
    first: int
    last: int
    low: float
    high: float
    lower_one: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal-scoring segment in linear time.

    See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences"
    (1999). Each segment points to the nearest earlier one that starts at a lower prefix sum.
    """
    prefix_sums = np.append(0.0, np.cumsum(scores))
    positive_idx = np.flatnonzero(scores > 0)
    segments: list[_Segment] = []
    for last, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        first, prev_idx = last, len(segments) - 1
        while prev_idx >= 0:
            prev = segments[prev_idx]
            if prev.low < low:
                if prev.high >= high:
                    break
                first, low = prev.first, prev.low
                del segments[prev_idx:]
            prev_idx = prev.lower_one
        segments.append(_Segment(first, last, low, high, prev_idx))
    return [
        (segment.first, segment.last, segment.high - segment.low)
        for segment in segments
    ]


def scan_texts(
    texts: pa.Array,
    lexicon: Lexicon,
    token_cost: float,
    held_out_counts: np.ndarray | None = None,
) -> pa.Array:
    """Return each text's token count and maximal-scoring passages.

    Each token scores its log-odds minus ``token_cost``. ``held_out_counts`` holds each text's
    contribution to the lexicon's (toxic, clean) counts, for leave-one-out scoring of training texts.
    """
    tokens = Tokens(texts)
    held_out_counts = (
        np.zeros((len(texts), 2)) if held_out_counts is None else held_out_counts
    )
    entries = lexicon.entries_of(tokens.features())
    in_vocab = np.flatnonzero(entries.max(axis=1) >= 0)
    token_rows = np.searchsorted(tokens.offsets, in_vocab, side="right") - 1
    scores = np.full(len(entries), -token_cost, float)
    scores[in_vocab] += lexicon.log_odds(entries[in_vocab], held_out_counts[token_rows])

    passages = [[] for _ in range(len(texts))]
    for row in np.unique(token_rows[scores[in_vocab] > 0]):
        passages[row] = _extract_passages(tokens, scores, row)
    return pa.StructArray.from_arrays(
        [np.diff(tokens.offsets), pa.array(passages, _PASSAGES_ARROW_TYPE)],
        ["n_tokens", "passages"],
    )


def _extract_passages(
    tokens: Tokens, scores: np.ndarray, row: int
) -> list[tuple[int, int, float]]:
    token_slice = slice(*tokens.offsets[row : row + 2])
    segments = [
        segment
        for segment in find_maximal_segments(scores[token_slice])
        if segment[2] >= MIN_PASSAGE_SCORE
    ]
    if not segments:
        return []
    first, last, segment_scores = map(list, zip(*segments))
    text_start, text_end = tokens.text_offsets[row : row + 2]
    byte_offsets = (
        np.stack([tokens.starts[token_slice][first], tokens.ends[token_slice][last]])
        - text_start
    )
    return list(
        zip(
            *byte_to_char_offsets(
                tokens.data[text_start:text_end], byte_offsets
            ).tolist(),
            segment_scores
        )
    )
