"""Impute forest health from the vegetation collection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.domain import FOREST, VEGETATION
from leafline.functions.dates import before_year, in_year
from leafline.functions.health import clip_to_vhi_range
from leafline.functions.windows import day_range_window
from leafline.models.curves import HARMONICS, harmonic_terms
from leafline.models.least_squares import fit_least_squares, linear_prediction
from leafline.sources.scratch import materialize

MIN_OVERLAPPING_DATES = 30

_FEATURES = ("today", "last_week", "last_month", *HARMONICS)
_RIDGE = 10.0


def impute_forest_vhi(daily: DataFrame, year: int) -> DataFrame:
    """Estimate forest VHI (``estimated_vhi``) for each daily vegetation mean in ``year``.

    Fits one regression per region on seasonal harmonics, same-day vegetation VHI and its trailing
    7-day and 30-day means. Training uses dates from earlier years present in both collections.
    """
    vegetation = clip_to_vhi_range(F.col("vegetation_vhi"))
    features_df = materialize(
        daily.filter(before_year(year + 1))
        .repartition("region")
        .groupBy("region", "date")
        .agg(
            F.expr(
                f"max(vhi) filter (where collection = '{VEGETATION}') as vegetation_vhi"
            ),
            F.expr(f"max(vhi) filter (where collection = '{FOREST}') as forest_vhi"),
        )
        .filter(F.isnotnull("vegetation_vhi"))
        .withColumns(
            {
                "last_week": F.avg(vegetation).over(
                    day_range_window("date", -6, 0, keys=["region"])
                ),
                "last_month": F.avg(vegetation).over(
                    day_range_window("date", -29, 0, keys=["region"])
                ),
            }
        )
    ).withColumns({"today": vegetation, **harmonic_terms("date")})

    train_df = features_df.filter(before_year(year) & F.isnotnull("forest_vhi"))
    train_df = train_df.withColumn("forest", clip_to_vhi_range(F.col("forest_vhi")))
    models = fit_least_squares(train_df, ["region"], _FEATURES, "forest", ridge=_RIDGE)
    return (
        features_df.filter(in_year(year))
        .join(models.filter(F.col("n_values") >= MIN_OVERLAPPING_DATES), "region")
        .withColumn("estimated_vhi", clip_to_vhi_range(linear_prediction(_FEATURES)))
        .select("region", "date", "vegetation_vhi", "forest_vhi", "estimated_vhi")
    )
