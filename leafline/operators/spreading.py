"""Repartitioning helpers that keep inputs with few rows or files from running in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 250_000


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has at most half that many partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def explode_range(
    df: DataFrame,
    start: Column,
    end: Column,
    output_col: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Explode the inclusive integer range from ``start`` to ``end`` into ``output_col``.

    Rows with end < start are dropped. Long ranges are chunked and repartitioned before exploding.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        df.filter(start <= end)
        .withColumn("_chunk", F.explode(F.sequence(start, end, F.lit(chunk_rows))))
        .repartition(num_partitions, "_chunk", *df.columns)
    )
    chunk_end = F.least(F.col("_chunk") + (chunk_rows - 1), end)
    return chunks.withColumn(
        output_col, F.explode(F.sequence("_chunk", chunk_end))
    ).drop("_chunk")
