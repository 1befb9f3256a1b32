"""Daily time series operations: gap and spike detection, interpolation and rolling means."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.domain import PASS_KEY, SERIES_KEY
from leafline.functions.health import is_present, has_sufficient_availability
from leafline.functions.windows import series_window, up_to_current, day_range_window
from leafline.operators.timeline import filter_monitored_readings

SPIKE_WINDOW_RADIUS_DAYS = 10
SPIKE_MIN_NEIGHBOURS = 3


def find_gaps(observations: DataFrame, threshold_days: int = 14) -> DataFrame:
    """Find gaps longer than ``threshold_days`` between two dates that have a value.

    The ``cause`` is 'unusable' if observations were delivered within the gap and
    'not_delivered' if none were. They are counted by a running total instead of a range join.
    """
    usable_mean = F.avg(F.when(has_sufficient_availability(), F.col("vhi_mean")))
    days = (
        filter_monitored_readings(observations)
        .filter("region is not null and obs_time is not null")
        .groupBy(*PASS_KEY)
        .agg(F.count("*").alias("n_rows"), is_present(usable_mean).alias("has_value"))
        .groupBy(*SERIES_KEY, F.col("obs_time").cast("date").alias("date"))
        .agg(F.sum("n_rows").alias("n_rows"), F.bool_or("has_value").alias("has_value"))
    )
    date_window = series_window("date")
    cumulative_unused = F.sum(F.expr("if(has_value, 0, n_rows)")).over(
        up_to_current(date_window)
    )
    next_date = F.lead("date").over(date_window)
    return (
        days.withColumn("unused", cumulative_unused)
        .filter("has_value")
        .select(
            *SERIES_KEY,
            F.col("date").alias("last_date"),
            next_date.alias("next_date"),
            (F.datediff(next_date, "date") - 1).alias("missing_days"),
            (F.lead("unused").over(date_window) - F.col("unused")).alias(
                "n_unused_rows"
            ),
        )
        .filter(F.col("missing_days") > threshold_days)
        .withColumn(
            "cause", F.expr("if(n_unused_rows = 0, 'not_delivered', 'unusable')")
        )
    )


def find_spikes(daily: DataFrame, min_deviation: float = 25) -> DataFrame:
    """Find daily means more than ``min_deviation`` from the median of the surrounding days."""
    centred_window = day_range_window(
        "date", -SPIKE_WINDOW_RADIUS_DAYS, SPIKE_WINDOW_RADIUS_DAYS
    )
    vhi = F.col("vhi")
    # Pre-filter to skip the median for most days, which are within the threshold of all neighbours.
    largest_deviation = F.greatest(
        F.array_max("around") - vhi, vhi - F.array_min("around")
    )
    candidates = (
        daily.withColumn("around", F.collect_list("vhi").over(centred_window))
        .filter(largest_deviation > min_deviation - 1e-6)
        .withColumn("around", F.sort_array("around"))
    )

    def get_neighbour(position: str) -> Column:
        """Return the value at ``position`` in the sorted window, skipping the day's own value."""
        value = F.expr(f"get(around, int({position}))")
        return F.when(value < vhi, value).otherwise(
            F.expr(f"get(around, int({position}) + 1)")
        )

    median = (
        get_neighbour("(n_neighbours - 1) div 2") + get_neighbour("n_neighbours div 2")
    ) / 2
    return (
        candidates.withColumn("n_neighbours", F.size("around") - 1)
        .filter(F.col("n_neighbours") >= SPIKE_MIN_NEIGHBOURS)
        .select(
            *SERIES_KEY, "date", "vhi", median.alias("local_median"), "n_neighbours"
        )
        .filter(F.round(F.abs(vhi - F.col("local_median")), 6) > min_deviation)
        .withColumn("direction", F.expr("if(vhi < local_median, 'dip', 'peak')"))
    )


def interpolate_gaps(daily: DataFrame, max_gap_days: int = 14) -> DataFrame:
    """Fill gaps of at most ``max_gap_days`` in the daily means by linear interpolation."""
    date_window = series_window("date")
    spans = daily.withColumns(
        {
            "span": F.datediff(F.lead("date").over(date_window), "date"),
            "next_vhi": F.lead("vhi").over(date_window),
        }
    )
    gap_days = F.col("span") - 1
    offsets = F.sequence(
        F.lit(0), F.when(gap_days <= max_gap_days, gap_days).otherwise(0)
    )
    return spans.withColumn("offset", F.explode(offsets)).selectExpr(
        *SERIES_KEY,
        "date_add(date, offset) as date",
        "if(offset = 0, vhi, (vhi * (span - offset) + next_vhi * offset) / span) as vhi",
        "offset > 0 as is_filled",
    )


def with_rolling_means(daily: DataFrame) -> DataFrame:
    """Add trailing 30-day and 90-day counts and means, and the 30-day minimum, to daily means."""
    window_30 = day_range_window("date", -29, 0)
    window_90 = day_range_window("date", -89, 0)
    n_30 = F.count("*").over(window_30)
    n_90 = F.count("*").over(window_90)
    return daily.select(
        *SERIES_KEY,
        "date",
        "vhi",
        n_30.cast("int").alias("n_30"),
        (F.sum("vhi").over(window_30) / n_30).alias("mean_30"),
        F.min("vhi").over(window_30).alias("min_30"),
        n_90.cast("int").alias("n_90"),
        (F.sum("vhi").over(window_90) / n_90).alias("mean_90"),
    )


def find_stuck_runs(daily: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive daily means with identical values.

    Dates without a mean do not end a run. A run ``is_ongoing`` if no later mean follows it.
    """
    date_window = series_window("date")
    days = daily.withColumns(
        {
            "day_no": F.row_number().over(date_window).cast("bigint"),
            "starts_run": ~F.col("vhi").eqNullSafe(F.lag("vhi").over(date_window)),
            "ends_run": ~F.col("vhi").eqNullSafe(F.lead("vhi").over(date_window)),
            "is_ongoing": F.lead("date").over(date_window).isNull(),
        }
    )

    def get_run_start(column: str) -> Column:
        return F.max(F.when(F.col("starts_run"), F.col(column))).over(
            up_to_current(date_window)
        )

    # Nearly all runs are one day long, so take each run's last row instead of using a groupBy.
    n_days = F.col("day_no") - F.coalesce(get_run_start("day_no"), F.lit(1)) + 1
    return (
        days.withColumns({"first_date": get_run_start("date"), "n_days": n_days})
        .filter("ends_run or is_ongoing")
        .selectExpr(
            *SERIES_KEY,
            "first_date",
            "date as last_date",
            "n_days",
            "vhi",
            "is_ongoing",
        )
        .filter(F.col("n_days") >= min_days)
    )
