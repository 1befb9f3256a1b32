"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The top bits of a hash select a bucket. A 16-bit register encodes each bucket's minimum hash like a
floating-point number: the leading zero count, then the ten bits after the first set bit.
A packed sketch is the set's cardinality followed by its registers; 0 marks an empty bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leafline.llm.arrays import flatten_to_bytes, splitmix64

MANTISSA_BITS = 10

# Number of hash bits used after the bucket index; a double represents this many exactly.
_FRACTION_BITS = 53
_COMPARISONS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class HyperMinHash:
    """Builds sketches and LSH band keys, and finds pairs that may reach ``percent`` similarity.

    With the defaults, the false negative rate at exactly 75 percent is about 1 in 150,000: the pair
    either shares none of its 32 bands or is underestimated by more than ``slack`` standard errors.
    """

    percent: int
    bucket_bits: int = 7
    band_width: int = 4
    slack: float = 5.0

    @property
    def _layout(self) -> np.dtype:
        return np.dtype([("size", "<u4"), ("registers", "<u2", 1 << self.bucket_bits)])

    def sketch(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build one packed sketch per set. Each set's hashes must be sorted in ascending order."""
        sizes = np.diff(offsets)
        bucket_ids = np.repeat(np.arange(len(sizes)) << self.bucket_bits, sizes)
        bucket_ids += (hashes >> np.uint64(64 - self.bucket_bits)).astype(np.int64)
        min_idx = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        suffix = (
            hashes[min_idx]
            << np.uint64(self.bucket_bits)
            >> np.uint64(64 - _FRACTION_BITS)
        )
        fraction, bit_length = np.frexp(suffix.astype(float))
        leading_zeros = _FRACTION_BITS - bit_length
        mantissa = (fraction * (2 << MANTISSA_BITS)).astype(int) % (1 << MANTISSA_BITS)

        sketches = np.zeros(len(sizes), self._layout)
        sketches["size"] = sizes
        register_idx = np.divmod(bucket_ids[min_idx], 1 << self.bucket_bits)
        sketches["registers"][register_idx] = (
            leading_zeros + 1
        ) << MANTISSA_BITS | mantissa
        return pa.array([sketch.tobytes() for sketch in sketches], pa.binary())

    def band_keys(self, packed: pa.Array) -> pa.Array:
        """Compute one hash per LSH band of each sketch. The sketched sets must be non-empty."""
        registers = _densify(self.unpack(packed)["registers"])
        n_bands = registers.shape[1] // self.band_width
        keys = splitmix64(np.arange(n_bands))
        for i in range(self.band_width):
            keys = splitmix64(keys ^ registers[:, i :: self.band_width][:, :n_bands])
        offsets = np.arange(len(packed) + 1) * n_bands
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))

    def unpack(self, packed: pa.Array) -> np.ndarray:
        """View packed sketches as a structured array with ``size`` and ``registers`` fields."""
        return flatten_to_bytes(packed)[0].view(self._layout)

    def estimate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard estimate for unpacked sketches and the number of buckets used.

        Registers can collide when different minima round to the same value. The expected number
        of collisions, given both set sizes, is subtracted from the match count.
        """
        left_regs = left["registers"]
        right_regs = right["registers"]
        occupied = np.count_nonzero(left_regs | right_regs, axis=-1)
        mismatches = np.count_nonzero(left_regs != right_regs, axis=-1)
        same_zeros_prob = np.vecdot(self._zero_counts(left), self._zero_counts(right))
        return self._corrected(occupied, mismatches, same_zeros_prob)

    def aligned(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a mask of the rows whose left and right sketches may be similar."""
        return self._may_suffice(*self.estimate(self.unpack(left), self.unpack(right)))

    def crossed(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean matrix marking every left/right sketch pair that may be similar."""
        rows = self.unpack(left)
        columns = self.unpack(right)
        lhs, rhs = (
            np.ascontiguousarray(side["registers"].T) for side in (rows, columns)
        )
        mismatches = np.zeros((len(rows), len(columns)), np.min_scalar_type(len(lhs)))
        step = max(1, _COMPARISONS_PER_BATCH // mismatches.size)
        for start in range(0, len(lhs), step):
            is_mismatch = (
                lhs[start : start + step, :, None] != rhs[start : start + step, None]
            )
            mismatches += is_mismatch.view(np.uint8).sum(axis=0, dtype=mismatches.dtype)
        both_empty = (lhs.T == 0).astype(np.float32) @ (rhs == 0).astype(np.float32)
        occupied = len(lhs) - both_empty.astype(int)
        same_zeros_prob = self._zero_counts(rows) @ self._zero_counts(columns).T
        return self._may_suffice(
            *self._corrected(occupied, mismatches, same_zeros_prob)
        )

    def _corrected(
        self, occupied: np.ndarray, mismatches: np.ndarray, same_zeros_prob: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        collisions = same_zeros_prob * 2.0 ** (self.bucket_bits - MANTISSA_BITS)
        n_buckets = np.maximum(occupied, 1)
        return (occupied - mismatches - collisions) / n_buckets, n_buckets

    def _may_suffice(self, similarity: np.ndarray, n_buckets: np.ndarray) -> np.ndarray:
        target = self.percent / 100
        return similarity >= target - self.slack * np.sqrt(
            target * (1 - target) / n_buckets
        )

    def _zero_counts(self, sketches: np.ndarray) -> np.ndarray:
        """Return the distribution of leading zero counts in a bucket's minimum, per set size."""
        load_factor = sketches["size"][..., None] / (1 << self.bucket_bits)
        return np.diff(np.exp(-load_factor * 0.5 ** np.arange(33)))


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag registers with their bucket index and fill empty buckets from non-empty ones.

    Each bucket has its own fixed probe order (Shrivastava, "Optimal Densification for Fast and
    Accurate Minwise Hashing", 2017). This keeps short texts from colliding on all-empty bands.
    """
    n_buckets = registers.shape[1]
    probes = np.argsort(
        splitmix64(np.arange(n_buckets**2)).reshape(n_buckets, n_buckets), axis=0
    )
    tagged = registers | np.arange(n_buckets, dtype=np.uint64) << np.uint64(16)
    rows, empty = np.nonzero(registers == 0)
    for probe in probes:
        filled = registers[rows, probe[empty]] > 0
        tagged[rows[filled], empty[filled]] = tagged[rows[filled], probe[empty[filled]]]
        rows, empty = rows[~filled], empty[~filled]
    return tagged
