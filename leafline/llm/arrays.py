"""NumPy helpers that represent a batch of texts as a contiguous UTF-8 buffer with offsets."""

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive groups of the given sizes."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in that group, given the group sizes."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_spans(
    in_word: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of the True runs in ``in_word``, split at ``boundaries``."""
    start_mask = np.append(in_word, False)
    end_mask = np.append(False, in_word)
    is_interior = start_mask & end_mask
    is_interior[boundaries] = False
    return np.flatnonzero(start_mask ^ is_interior), np.flatnonzero(
        end_mask ^ is_interior
    )


def byte_to_char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    return byte_offsets - np.searchsorted(
        np.flatnonzero(data >> 6 == 0b10), byte_offsets
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span's full contents, reading in 8-byte blocks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx, block_idx = enumerate_groups(n_extra_blocks)
    block_offsets = 8 * (block_idx + 1)
    blocks = uint64_view[starts[long_spans][span_idx] + block_offsets]
    blocks &= _LOW_BYTE_MASKS[
        np.minimum(lengths[long_spans][span_idx] - block_offsets, 8)
    ]
    hashes[long_spans] += np.add.reduceat(
        splitmix64(blocks ^ splitmix64(block_offsets)),
        counts_to_offsets(n_extra_blocks)[:-1],
    )
    return splitmix64(hashes + lengths.astype(np.uint64))


def distinct_per_group(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's sorted distinct values and the new offsets. Sorts ``values`` in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    distinct_idx = np.flatnonzero(is_first[:-1])
    return values[distinct_idx], np.searchsorted(distinct_idx, offsets)
