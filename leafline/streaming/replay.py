"""Replay a stored table through a streaming job in its original arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.functions.dates import timestamp_ntz_literal
from leafline.operators.spreading import explode_range
from leafline.session import limit_task_size, use_concurrent_writers
from leafline.sources.batched_tables import InputChangedError
from leafline.sources.filesystem import glob_paths, rename
from leafline.sources.scratch import materialize, temporary_folder
from leafline.streaming.job import StreamJob


def replay(job: StreamJob, df: DataFrame, n_deliveries: int = 3) -> DataFrame:
    """Split ``df`` into equal arrival time intervals, run ``job`` on each in order, and return
    its result.

    This backfills a job from the archive. The job stops and resumes from its checkpoint between
    deliveries. Later replays deliver only pending rows, so they can resume after an interruption
    and pick up rows added to the archive. Raises ``InputChangedError`` if delivered rows are no
    longer in the input, or if the job requires ordered input and new rows would be out of order.
    """
    spark = job.spark
    arrival = F.col(job.arrival)
    landing_dir = f"{job.output}/landing"
    n_landed = len(glob_paths(spark, landing_dir, "delivery-*"))
    if n_landed:
        job.catch_up(landing_dir)
        landed_df = spark.read.schema(df.schema).parquet(
            landing_dir, recursiveFileLookup=True
        )
        df = _get_pending_rows(job, df, landed_df)
    min_ts, max_ts = df.agg(F.min(arrival), F.max(arrival)).first()
    if min_ts is None:
        return job.result()

    starts = (
        timestamp_ntz_literal(min_ts + (max_ts - min_ts) * n / n_deliveries)
        for n in range(n_deliveries)
    )
    time_bucket = F.format_string(
        "%06d", sum((arrival >= start).cast("int") for start in starts)
    )
    with temporary_folder(spark, job.output) as staging_dir:
        with limit_task_size(spark), use_concurrent_writers(spark):
            df.withColumn("span", time_bucket).write.parquet(
                staging_dir, partitionBy="span"
            )
        for index, name in enumerate(
            glob_paths(spark, staging_dir, "span=*"), start=n_landed
        ):
            rename(spark, f"{staging_dir}/{name}", f"{landing_dir}/delivery-{index}")
            job.catch_up(landing_dir)
    return job.result()


def _get_pending_rows(job: StreamJob, df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have not landed yet, preserving duplicates (EXCEPT ALL)."""
    signed_df = df.withColumn("copies", F.lit(1)).union(
        landed_df.withColumn("copies", F.lit(-1))
    )
    diff_df = materialize(
        signed_df.groupBy(*df.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )
    min_diff, min_ts = diff_df.agg(F.min("copies"), F.min(job.arrival)).first()
    if min_diff is not None and min_diff < 0:
        raise InputChangedError(
            f"Rows that landed in {job.output} are no longer in the input"
        )
    if (
        min_ts is not None
        and job.needs_order
        and min_ts <= landed_df.agg(F.max(job.arrival)).first()[0]
    ):
        raise InputChangedError(
            f"New rows from {min_ts} come too late for the job in {job.output}"
        )
    return explode_range(diff_df, F.lit(1), F.col("copies"), "copy_no").select(
        *df.columns
    )
