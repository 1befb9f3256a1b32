"""Plain Parquet tables that a job overwrites in full."""

import posixpath
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leafline.sources.filesystem import check_replaceable, exists, qualify_path, rename


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``path`` if the block succeeds.

    If ``path`` does not exist, it is yielded directly. Nothing is deleted: the previous contents
    are moved to a hidden sibling ``.replaced`` directory.
    """
    if not exists(spark, path):
        yield path
        return
    check_replaceable(spark, path)
    parent, name = posixpath.split(qualify_path(spark, path))
    sibling_prefix = f"{parent}/.{name}.{time.time_ns()}"
    yield f"{sibling_prefix}.new"
    rename(spark, path, f"{sibling_prefix}.replaced")
    try:
        rename(spark, f"{sibling_prefix}.new", path)
    except Exception:
        rename(spark, f"{sibling_prefix}.replaced", path)
        raise


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows.

    A failed write leaves the existing table unchanged.
    """
    with replacing(df.sparkSession, path) as write_path:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(write_path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
