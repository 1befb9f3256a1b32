"""Spark session configuration tuned for this library's jobs."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance, not results.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Published files are only a few KB; the default 4 MB open cost limits each task to 32 files.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

TASK_BYTES = 16 << 20
MAX_OPEN_WRITERS = 16
# Rows take two to three times as many bytes in a shuffle as in Parquet.
PARQUET_BYTES_PER_PARTITION = TASK_BYTES // 4
# Every map task keeps an index of all shuffle partitions, regardless of its row count.
MAX_PARTITIONS = 1 << 15

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration override the defaults."""
    builder = SparkSession.builder.appName("leafline").config(map=dict(settings or {}))
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def limit_task_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily target ``TASK_BYTES`` of file input or shuffle data per task.

    A reading takes about five bytes in Parquet and over a hundred in a sort or a hash table, so
    tasks at Spark's default 128 or 64 MB exhaust their memory and spill to disk.
    """
    keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return _temporary_defaults(spark, dict.fromkeys(keys, TASK_BYTES))


def estimate_shuffle_partitions(spark: SparkSession, parquet_bytes: int) -> int | None:
    """Return the shuffle partition count for ``parquet_bytes``, or None if already sufficient."""
    required = min(
        math.ceil(parquet_bytes / PARQUET_BYTES_PER_PARTITION), MAX_PARTITIONS
    )
    default = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        required
        if required > int(spark.conf.get(_INITIAL_PARTITIONS, None) or default)
        else None
    )


def ensure_shuffle_partitions(
    spark: SparkSession, parquet_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily raise the initial shuffle partition count as needed for ``parquet_bytes``.

    Adaptive execution coalesces an aggregation's small partitions but never splits large ones.
    With a fixed partition count, each task's hash table would grow with the input.

    The local shuffle reader is disabled so that joins converted to broadcast joins read those
    partitions too. It would assign each task the same number of map outputs, causing skew when a
    filter leaves all rows in only a few of them.
    """
    settings = {"spark.sql.adaptive.localShuffleReader.enabled": False}
    if num_partitions := estimate_shuffle_partitions(spark, parquet_bytes):
        settings[_INITIAL_PARTITIONS] = num_partitions
    return _temporary_defaults(spark, settings)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent file writers, so writes to a few partitions skip the sort."""
    return _temporary_defaults(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_WRITERS}
    )


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, int]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, and unset them on exit."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
