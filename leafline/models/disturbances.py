"""Detect sustained drops in a region's forest health, such as storm or pest damage."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.domain import FOREST, SERIES_KEY
from leafline.models.curves import HARMONICS, harmonic_terms, with_anomaly
from leafline.models.steps import detect_step_drops
from leafline.operators.spatial import MIN_CONTRAST_NEIGHBOURS, with_neighbour_mean
from leafline.operators.stress import MAP_KEY
from leafline.operators.timeline import filter_by_collection
from leafline.sources.scratch import materialize

_REGRESSORS = [*HARMONICS, "everywhere", "nearby"]
_MIN_SUSTAINED_DROP_RATIO = 1 / 3
# Weeks are counted from this Monday.
_EPOCH_MONDAY_SQL = "date'1970-01-05'"


def with_spatial_mean_anomalies(weekly: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return weekly forest anomalies with global (``everywhere``) and local (``nearby``) means."""
    forest = materialize(filter_by_collection(weekly, FOREST))
    anomalies = materialize(with_anomaly(forest).drop("curve", "vhi"))
    # Small enough to broadcast: one row per calendar week.
    global_means = F.broadcast(
        anomalies.groupBy(*MAP_KEY).agg(F.avg("anomaly").alias("everywhere"))
    )
    neighbour_means = (
        with_neighbour_mean(anomalies, tiles, "anomaly")
        .where(F.col("n_neighbours") >= MIN_CONTRAST_NEIGHBOURS)
        .drop("anomaly")
    )
    return (
        anomalies.join(global_means, MAP_KEY)
        .join(neighbour_means, [*SERIES_KEY, "week_start"], "left")
        .selectExpr(
            *anomalies.columns,
            "everywhere",
            "nvl(neighbour_mean, everywhere) as nearby",
        )
    )


def detect_change_points(
    weekly: DataFrame, tiles: DataFrame, min_drop: float = 10, min_score: float = 4
) -> DataFrame:
    """Detect the weeks in which a region's forest health has a sustained downward level shift.

    Each region's seasonality, trend, response to shared weather and steps are fitted jointly (see
    ``detect_step_drops``). ``drop_vhi`` is the magnitude of a drop and ``score`` is that magnitude
    in standard errors. A drop is 'confirmed' if at least a third of it persists in the second half
    year after the break (``remaining_drop``), and 'provisional' until that period is observed.
    """

    def detect_region_drops(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week")
        regressors = np.column_stack([np.ones(len(series)), series[_REGRESSORS]])
        weeks = series["week"].to_numpy()
        anomalies = series["anomaly"].to_numpy()
        drops = detect_step_drops(weeks, anomalies, regressors, min_score)
        return pd.DataFrame([(series["region"].iloc[0], *drop) for drop in drops])

    # Each region has at most one row per calendar week, but the per-row cost is high, so set the
    # partition count explicitly instead of letting AQE coalesce by size.
    n_partitions = int(weekly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    change_points = (
        with_spatial_mean_anomalies(weekly, tiles)
        .repartition(n_partitions, "region")
        .withColumns(harmonic_terms("week_start"))
        .selectExpr(
            "region",
            f"datediff(week_start, {_EPOCH_MONDAY_SQL}) div 7 week",
            "anomaly",
            *_REGRESSORS,
        )
        .groupBy("region")
        .applyInPandas(
            detect_region_drops,
            "region long, week int, drop_vhi double, remaining_drop double, score double",
        )
        .where(F.col("drop_vhi") >= min_drop)
        .where(
            F.nvl("remaining_drop", "drop_vhi")
            >= F.col("drop_vhi") * _MIN_SUSTAINED_DROP_RATIO
        )
    )
    return change_points.join(tiles, "region", "left").selectExpr(
        "region",
        "coalesce(label, '') as label",
        f"date_add({_EPOCH_MONDAY_SQL}, 7 * week) as break_week",
        "drop_vhi",
        "remaining_drop",
        "score",
        "if(remaining_drop is null, 'provisional', 'confirmed') as status",
    )
