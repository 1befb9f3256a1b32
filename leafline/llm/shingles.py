"""Word shingling and exact Jaccard similarity between texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leafline.llm.arrays import (
    distinct_per_group,
    enumerate_groups,
    flatten_to_bytes,
    hash_spans,
    is_ascii_whitespace,
    splitmix64,
    counts_to_offsets,
    find_word_spans,
)
from leafline.llm.tasks import slice_by_bytes

_WORD_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_COLUMNS_PER_BATCH = 2048


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, plus per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words produces a single shingle of all its words; a text with no words produces none.
    """
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    starts, ends = find_word_spans(~is_ascii_whitespace(data), offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text so that shingles don't cross into the next one.
    padded_offsets = counts_to_offsets(n_words + width)
    word_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    rows, positions = enumerate_groups(n_words)
    word_hashes[padded_offsets[rows] + positions] = hash_spans(data, starts, ends)
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        window_hashes *= _WORD_HASH_MULTIPLIER
        window_hashes += word_hashes[shift : shift + len(window_hashes)]

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    rows, positions = enumerate_groups(n_shingles)
    return distinct_per_group(
        splitmix64(window_hashes[padded_offsets[rows] + positions]),
        counts_to_offsets(n_shingles),
    )


@dataclass(frozen=True)
class ExactJaccard:
    """Checks whether texts' shingle sets have a Jaccard similarity of at least ``percent``."""

    width: int
    percent: int

    def aligned(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a mask of the rows whose left and right texts meet the similarity threshold."""
        pairs = list(zip(self._sets(left), self._sets(right)))
        intersection_sizes = np.array(
            [np.intersect1d(*pair, assume_unique=True).size for pair in pairs]
        )
        return self._suffices(
            intersection_sizes, np.array([a.size + b.size for a, b in pairs])
        )

    def crossed(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a similarity mask for all left-right pairs, using incidence matrix products."""
        sides = self._sets(left), self._sets(right)
        common_shingles = np.intersect1d(*map(np.concatenate, sides))
        incidence_indices = [
            _build_incidence_indices(sets, common_shingles) for sets in sides
        ]
        intersection_sizes = np.zeros((len(left), len(right)))
        for start in range(0, len(common_shingles), _COLUMNS_PER_BATCH):
            n_columns = min(_COLUMNS_PER_BATCH, len(common_shingles) - start)
            matrices = [np.zeros((len(sets), n_columns), np.float32) for sets in sides]
            for matrix, (rows, columns) in zip(matrices, incidence_indices):
                batch_slice = slice(
                    *np.searchsorted(columns, [start, start + n_columns])
                )
                matrix[rows[batch_slice], columns[batch_slice] - start] = 1
            intersection_sizes += matrices[0] @ matrices[1].T
        return self._suffices(
            intersection_sizes, np.add.outer(*(list(map(len, sets)) for sets in sides))
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        sets = []
        for rows in slice_by_bytes(texts):
            shingles, offsets = compute_shingle_sets(texts[rows], self.width)
            sets += np.split(shingles, offsets[1:-1])
        return sets

    def _suffices(
        self, intersection_sizes: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        return (intersection_sizes > 0) & (
            100 * intersection_sizes
            >= self.percent * (summed_sizes - intersection_sizes)
        )


def _build_incidence_indices(
    sets: list[np.ndarray], common_shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nonzero indices of the set-by-shingle incidence matrix, sorted by column."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    columns = np.searchsorted(common_shingles, shingles[order])
    is_common = (
        np.searchsorted(common_shingles, shingles[order], side="right") > columns
    )
    return rows[is_common], columns[is_common]
