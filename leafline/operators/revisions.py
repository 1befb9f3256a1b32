"""Track revisions across repeated fetches of the current files, which the publisher overwrites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.functions.health import is_present, has_sufficient_availability, settled
from leafline.functions.windows import up_to_current
from leafline.operators.joins import null_safe_join
from leafline.sources.scratch import enable_exchange_reuse

_FETCH_ORDER = ("fetched_at", "fetch_id")
_SERIES_KEY = ("file_name", "region", "obs_time")


def get_latest_versions(fetches: DataFrame) -> DataFrame:
    """Return the rows from each file's latest fetch, breaking ties by the highest ``fetch_id``."""
    latest = fetches.groupBy("file_name").agg(
        F.max(F.struct(*_FETCH_ORDER)).alias("download")
    )
    versions = latest.select("file_name", "download.*")
    return null_safe_join(fetches, versions, versions.columns, "left_semi")


def build_value_history(fetches: DataFrame) -> DataFrame:
    """Build the value history (SCD Type 2) per file, region and pass, with validity intervals.

    Runs of equal values are detected within each day and then numbered from daily summaries, so
    no single task sorts all the fetches of a frequently polled file.
    """
    runs = enable_exchange_reuse(_daily_runs(fetches))
    versioned_runs = runs.join(
        _version_offsets(runs), [*_SERIES_KEY, "day"]
    ).withColumn("version_no", F.expr("int(offset + run_no)"))
    # Each run also emits its start time as a candidate valid_to for the previous version.
    version_rows_expr = """stack(2,
        version_no, vhi, n_fetches, valid_from, null,
        version_no - 1, null, null, null, valid_from
    ) as (version_no, vhi, n_fetches, valid_from, valid_to)"""
    return (
        versioned_runs.selectExpr(*_SERIES_KEY, version_rows_expr)
        .filter("version_no > 0")
        .groupBy(*_SERIES_KEY, "version_no")
        .agg(
            F.min("vhi").alias("vhi"),
            F.sum("n_fetches").alias("n_fetches"),
            F.min("valid_from").alias("valid_from"),
            F.min("valid_to").alias("valid_to"),
        )
    )


def _daily_runs(fetches: DataFrame) -> DataFrame:
    """Collapse consecutive fetches with the same mean into runs, numbered from 1 per ``day``."""
    intraday_window = Window.partitionBy(*_SERIES_KEY, "day").orderBy(*_FETCH_ORDER)
    return (
        fetches.withColumnRenamed("region_nr", "region")
        .filter(has_sufficient_availability() & is_present("vhi_mean"))
        .dropna(subset=_SERIES_KEY)
        .groupBy(*_SERIES_KEY, *_FETCH_ORDER)
        .agg(settled(F.avg("vhi_mean")).alias("vhi"))
        .withColumn("day", F.col("fetched_at").cast("date"))
        .withColumn(
            "is_new", ~F.col("vhi").eqNullSafe(F.lag("vhi").over(intraday_window))
        )
        .withColumn("run_no", F.count_if("is_new").over(up_to_current(intraday_window)))
        .groupBy(*_SERIES_KEY, "day", "run_no")
        .agg(
            F.min("vhi").alias("vhi"),
            F.count("*").alias("n_fetches"),
            F.min("fetched_at").alias("valid_from"),
        )
    )


def _version_offsets(runs: DataFrame) -> DataFrame:
    """Compute the ``offset`` from run numbers to version numbers for each series and ``day``."""
    day_window = Window.partitionBy(*_SERIES_KEY).orderBy("day")
    continues_previous_run = F.col("first_vhi").eqNullSafe(
        F.lag("last_vhi").over(day_window)
    )
    cumulative_versions = F.sum("n_new").over(up_to_current(day_window))
    return (
        runs.groupBy(*_SERIES_KEY, "day")
        .agg(
            F.count("*").alias("n_runs"),
            F.min_by("vhi", "run_no").alias("first_vhi"),
            F.max_by("vhi", "run_no").alias("last_vhi"),
        )
        .withColumn("n_new", F.col("n_runs") - continues_previous_run.cast("int"))
        .select(
            *_SERIES_KEY, "day", (cumulative_versions - F.col("n_runs")).alias("offset")
        )
    )
