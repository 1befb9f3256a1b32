"""What the operators on embeddings share: which vectors count, and vectors as matrices."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Whether a vector is present, not zero, and free of null and non-finite components."""
    low = F.array_min(vector)
    high = F.array_max(vector)
    is_whole = F.size(F.array_compact(vector)) == F.size(vector)
    # NaN sorts above infinity.
    usable = (
        is_whole & (low > -math.inf) & (high < math.inf) & ((low != 0) | (high != 0))
    )
    return F.coalesce(usable, F.lit(False))


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """The ``vec_id`` and ``embedding`` of the rows that have an id and a usable vector."""
    usable = vectors.filter(F.isnotnull("vec_id") & is_valid_vector(F.col("embedding")))
    return usable.select(F.col("vec_id").cast("long"), "embedding")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows of doubles, padded with zeros to the longest of them or to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row scaled to length 1, without overflow or underflow. Zero rows stay zero."""
    tiny = np.finfo(float).smallest_subnormal
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=tiny)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def to_single_row_table(**columns: np.ndarray | pa.Array) -> pa.Table:
    """A table of a single row that holds each of the given columns as a list."""
    return pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(held)], held)
            for name, held in columns.items()
        }
    )
