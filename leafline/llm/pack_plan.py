"""Plan how to pack chunks into context windows, using only the histogram of chunk lengths.

The method is the non-negative least squares histogram packing of Krell et al., "Efficient Sequence
Packing without Cross-contamination" (2021). Its cost depends on window size, not corpus size.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np

# A sequence's chunk counts by length, and the number of sequences with that layout.
Layout = tuple[Counter, int]


def plan_layouts(
    histogram: dict[int, int], window: int, depth: int, classes: int
) -> list[Layout]:
    """Return layouts that exactly cover the per-length chunk counts in ``histogram``.

    Lengths are rounded up to at most ``classes`` size classes. All combinations of up to ``depth``
    classes that fill the window get repeat counts by non-negative least squares. These are rounded
    and allocated from the available chunks, and any remaining chunks are packed greedily.
    """
    step = -(-window // classes)
    capacity = window // step
    demand = np.zeros(capacity + 2)
    for length, count in histogram.items():
        demand[-(-length // step)] += count

    combinations = np.array(
        list(enumerate_size_combinations(capacity, depth, capacity))
    )
    combinations = combinations[
        ((demand[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    repeats = solve_repeat_counts(combinations, demand)

    available = Counter(histogram)
    layouts = []
    for idx in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        sizes = filter(None, combinations[idx].tolist())
        length_ranges = [range(size * step, (size - 1) * step, -1) for size in sizes]
        layouts += _allocate_sequences(length_ranges, round(repeats[idx]), available)
    return layouts + list(pack_first_fit_decreasing(available, window))


def enumerate_size_combinations(
    capacity: int, depth: int, max_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all descending tuples of ``depth`` sizes (0 to ``max_size``) summing to ``capacity``."""
    if depth == 1:
        yield (capacity,)
        return
    for size in range(-(-capacity // depth), min(capacity, max_size) + 1):
        for rest in enumerate_size_combinations(capacity - size, depth - 1, size):
            yield (size, *rest)


def solve_repeat_counts(combinations: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit repeat counts to the per-size ``demand`` by non-negative least squares.

    Uses the Lawson-Hanson active set method. The solution has no more combinations than there are
    sizes, which keeps the error from rounding the counts small.
    """
    active = np.empty(0, int)
    counts = np.empty(0)
    usage = np.empty((0, len(demand)))
    gram = np.empty((0, 0))
    tolerance = max(1e-3, 1e-9 * demand.max())
    for _ in range(10 * len(demand) if len(combinations) else 0):
        gains = (demand - counts @ usage)[combinations].sum(axis=1)
        best = gains.argmax()
        if gains[best] <= tolerance:
            break
        column = np.bincount(combinations[best], minlength=len(demand))
        column[0] = 0
        active = np.append(active, best)
        counts = np.append(counts, 0)
        usage = np.vstack([usage, column])
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = usage @ column

        while (solution := np.linalg.solve(gram, usage @ demand)).min() < 0:
            negative_idx = np.flatnonzero(solution < 0)
            steps = counts[negative_idx] / (
                counts[negative_idx] - solution[negative_idx]
            )
            counts += steps.min() * (solution - counts)
            keep_mask = np.arange(len(counts)) != negative_idx[steps.argmin()]
            active = active[keep_mask]
            counts = counts[keep_mask].clip(0)
            usage = usage[keep_mask]
            gram = gram[keep_mask][:, keep_mask]
        counts = solution

    repeats = np.zeros(len(combinations))
    repeats[active] = counts
    return repeats


def pack_first_fit_decreasing(available: Counter, window: int) -> Iterator[Layout]:
    """Consume ``available`` by first-fit decreasing, repeating each layout as often as possible."""
    lengths = sorted(+available)
    while lengths:
        chunk_counts = Counter()
        free_space = window
        end = len(lengths)
        while end := bisect_right(lengths, free_space, hi=end):
            end -= 1
            length = lengths[end]
            chunk_counts[length] = min(available[length], free_space // length)
            free_space -= chunk_counts[length] * length
        yield _allocate_layout(chunk_counts, available[lengths[-1]], available)
        for length in chunk_counts:
            if not available[length]:
                lengths.remove(length)


def _allocate_sequences(
    length_ranges: list[range], repeats: int, available: Counter
) -> Iterator[Layout]:
    """Allocate up to ``repeats`` sequences from ``available``, with one chunk per length range."""
    while repeats > 0:
        chunk_counts = Counter()
        for lengths in length_ranges:
            length = next(
                (size for size in lengths if available[size] > chunk_counts[size]), None
            )
            if length is None:
                return
            chunk_counts[length] += 1
        layout = _allocate_layout(chunk_counts, repeats, available)
        repeats -= layout[1]
        yield layout


def _allocate_layout(
    chunk_counts: Counter, max_repeats: int, available: Counter
) -> Layout:
    repeats = min(
        max_repeats, *(available[length] // n for length, n in chunk_counts.items())
    )
    available.subtract({length: repeats * n for length, n in chunk_counts.items()})
    return chunk_counts, repeats
