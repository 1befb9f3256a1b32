"""Base class for streaming jobs, providing checkpointing and run modes.

Files may arrive years late, so most jobs cannot use a watermark. To avoid an unbounded state store,
they keep their state in the stored table, and each batch reads only the parts that it needs.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leafline.session import ensure_shuffle_partitions, limit_task_size
from leafline.sources.batched_tables import AppendTable
from leafline.sources.filesystem import get_glob_size
from leafline.sources.inputs import SCHEMAS

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamJob(ABC):
    """A job that streams from a landing directory and writes tables and checkpoints to ``output``.

    Spark's checkpoint records which files belong to each batch ID, and each batch reads a snapshot
    of the tables from before that ID. The job can therefore restart from any point without losing
    or duplicating rows.
    """

    #: The input table that defines the source schema, and its arrival time column.
    source = "observations"
    arrival = "published_at"
    #: Whether rows must arrive ordered by that column, and whether Spark's state store is used.
    needs_order = False
    has_state = False

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers for ``stream_df``, keyed by name."""

    @abstractmethod
    def tables(self) -> list[AppendTable]:
        """Return the tables that the job writes batches to."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that processes each micro-batch and then runs table maintenance."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            for table in self.tables():
                table.tidy()

        return stream_df.writeStream.foreachBatch(run_batch)

    def start(
        self, landing_dir: str, max_files: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Stream the Parquet files under ``landing_dir``, at most ``max_files`` per batch."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        stream_df = reader.parquet(landing_dir, recursiveFileLookup=True)
        with _use_state_partitions(self.spark) if self.has_state else nullcontext():
            return [
                (writer.trigger(**trigger) if trigger else writer).start(
                    checkpointLocation=f"{self.output}/checkpoints/{name}"
                )
                for name, writer in self.writers(stream_df).items()
            ]

    def catch_up(self, landing_dir: str, max_files: int | None = None) -> None:
        """Process all files that have landed since the last run, then stop."""
        with limit_task_size(self.spark), ensure_shuffle_partitions(
            self.spark, self._merged_bytes(landing_dir)
        ):
            queries = self.start(landing_dir, max_files, availableNow=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()

    def compact(self) -> None:
        """Compact all of the job's tables. Must not be called while the job is running."""
        for table in self.tables():
            table.compact()

    def _merged_bytes(self, landing_dir: str) -> int:
        """Return an upper bound on the Parquet bytes that a batch can merge.

        Stateful jobs return 0 because Spark's state store has its own fixed partitioning.
        """
        if self.has_state:
            return 0
        return get_glob_size(self.spark, landing_dir) + sum(
            table.size() for table in self.tables()
        )


@contextmanager
def _use_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one shuffle partition per core for queries started in this block, unless already set.

    State partitions are fixed for the lifetime of a query and are never coalesced.
    """
    is_unset = spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_PARTITIONS)
