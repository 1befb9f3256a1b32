"""Point-in-time snapshots of the status map, using only data published before each snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leafline.domain import SERIES_KEY
from leafline.functions.dates import monday_bounds, timestamp_ntz_literal
from leafline.functions.health import is_present
from leafline.functions.windows import series_window, up_to_current
from leafline.operators.tiles import build_weekly_grid
from leafline.operators.timeline import filter_usable_readings


def build_weekly_status(
    observations: DataFrame, tiles: DataFrame, year: int
) -> DataFrame:
    """Return each mapped series' latest available pass as of the start of every Monday in ``year``.

    To avoid an as-of join, each reading is bucketed by the first Monday after it became available.
    Only the latest pass in each bucket can affect the result, which leaves at most one row per
    series and Monday to forward-fill.
    """
    first_monday, last_monday = monday_bounds(year)
    available_date = F.greatest("published_at", "obs_time").cast("date")
    snapshot_date = F.greatest(
        F.next_day(available_date, "Monday"), F.lit(first_monday)
    )
    cutoff = timestamp_ntz_literal(last_monday)
    snapshot_key = [*SERIES_KEY, "as_of"]
    latest_passes = (
        filter_usable_readings(observations)
        .filter(is_present("vhi_mean"))
        .filter((F.col("obs_time") < cutoff) & (F.col("published_at") < cutoff))
        .groupBy(*SERIES_KEY, snapshot_date.alias("as_of"), "obs_time")
        .agg(F.sum("vhi_mean").alias("total"), F.count("*").alias("n"))
        .groupBy(*snapshot_key)
        .agg(
            F.max("obs_time").alias("booked_time"),
            F.max_by("total", "obs_time").alias("total"),
            F.max_by("n", "obs_time").alias("n"),
        )
    )
    latest_obs_time = F.max("booked_time").over(up_to_current(series_window("as_of")))
    pass_window = up_to_current(
        Window.partitionBy(*SERIES_KEY, "obs_time").orderBy("as_of")
    )
    running_total, running_count = (
        F.sum(F.expr(f"if(booked_time = obs_time, {col_name}, null)")).over(pass_window)
        for col_name in ("total", "n")
    )
    return (
        build_weekly_grid(tiles.select("region"), year, "as_of")
        .join(latest_passes, snapshot_key, "left")
        .withColumn("obs_time", latest_obs_time)
        .select(
            "as_of",
            *SERIES_KEY,
            "obs_time",
            (running_total / running_count).alias("vhi"),
            F.datediff("as_of", F.col("obs_time").cast("date")).alias("age_days"),
        )
    )
