"""Distributed row numbering within ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.windows import before_current
from leafline.sources.scratch import enable_exchange_reuse, materialize


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add ``rows_before`` (the count of preceding rows in the group) and ``group_rows`` (its size).

    If ``weight`` is given, rows are weighted by that column. A plain window would sort each group
    in a single task. Instead, rows are range-partitioned into even blocks, so a large group spans
    many blocks and only the block totals are accumulated per group. Passing a non-null ``block``
    number that is non-decreasing in the sort order avoids sampling and materialization.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    if block is None:
        # Range bounds are sampled, so materialize the block numbers to keep them stable downstream.
        partitioned = df.repartitionByRange(*keys, *order_by)
        blocks = materialize(partitioned.withColumn("_block", F.spark_partition_id()))
    else:
        blocks = enable_exchange_reuse(df.withColumn("_block", block))
    blocks = blocks.withColumn("_group", F.struct(*keys))

    group_window = Window.partitionBy("_group")
    offsets = (
        blocks.groupBy("_group", "_block")
        .agg(F.sum(row_weight).alias("_rows"))
        .select(
            "_group",
            "_block",
            F.sum("_rows")
            .over(before_current(group_window.orderBy("_block")))
            .alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    block_window = before_current(
        Window.partitionBy("_group", "_block").orderBy(*order_by)
    )
    rows_before = F.zeroifnull("_offset") + F.coalesce(
        F.sum(row_weight).over(block_window), F.lit(0)
    )
    return blocks.join(offsets, ["_group", "_block"]).select(
        *df.columns, rows_before.alias("rows_before"), "group_rows"
    )
