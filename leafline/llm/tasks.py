"""Helpers for running Python on executors with memory bounded by bytes rather than row count."""

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")


def slice_by_weight(weights: np.ndarray, max_weight: int) -> list[slice]:
    """Return consecutive row slices, each with a total of at most ``max_weight`` plus one row."""
    starts = np.unique((np.cumsum(weights) - weights) // max_weight, return_index=True)[
        1
    ].tolist()
    return [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(weights)])
    ]


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices, each containing at most ``max_bytes`` plus one text."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def coalesce_batches(batches: Batches, target_rows: int) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at most ``target_rows`` rows plus one batch."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text or binary column as an Arrow UDF, in size-limited slices."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_bytes(texts, max_bytes):
                yield func(texts[rows])
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so the optimizer doesn't re-evaluate it for a filter on its result.
    return F.arrow_udf(run, return_type).asNondeterministic()(text)


def map_slices(
    df: DataFrame,
    text_col: str,
    transform: Callable[[Batches], Batches],
    schema: StructType | str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` via ``mapInArrow``, slicing batches by the byte size of ``text_col``."""

    def run(batches: Batches) -> Batches:
        slices = (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch[text_col], max_bytes)
        )
        yield from transform(slices)
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def broadcast_cached_factory(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that calls ``factory`` on it once per worker.

    The result is cached for as long as the worker holds the broadcast, so it is freed after the job.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_resource() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_resource


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's 64 MB default, unless the session already sets it.

    Both the JVM and the Python worker hold several copies of each batch, all off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
