"""Forecast weekly VHI and stress risk.

Both use the same mean-reversion model: a series reverts from its current anomaly to its seasonal
baseline at a rate fitted per collection and lead time, pooled across regions. Training uses only
weeks that end before the report year, and forecasts for that year use no data after their origin
week. Earlier years are predicted out of fold, which gives out-of-sample errors for calibration.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.domain import SERIES_KEY, STRESSED_BELOW
from leafline.functions.dates import in_year
from leafline.functions.health import clip_to_vhi_range
from leafline.functions.windows import day_range_window
from leafline.models.curves import evaluate_seasonal_curve, with_out_of_fold_anomaly
from leafline.models.least_squares import fit_out_of_fold, linear_prediction
from leafline.sources.scratch import materialize

_FEATURES = ("anomaly", "quarter_anomaly", "year_anomaly")
_MODEL_KEY = ["collection", "lead"]


def ends_before(year: int, week_start_col: str) -> Column:
    """Return whether the week starting on Monday ``week_start_col`` ends before ``year``."""
    return F.col(week_start_col) <= dt.date(year, 1, 1) - dt.timedelta(days=7)


def predict_at_leads(
    weekly: DataFrame,
    year: int,
    leads: Sequence[int],
    target_filter: Column | None = None,
) -> DataFrame:
    """Predict ``forecast_vhi`` at ``target_week`` for each weekly mean and ``lead`` (in weeks).

    ``actual_vhi`` is the observed outcome, if any, and ``is_example`` flags the training rows.
    ``target_filter`` is a predicate on ``target_week`` applied to both training and prediction.
    """
    anomalies = with_out_of_fold_anomaly(
        materialize(weekly), ends_before(year, "week_start")
    )
    outcomes = (
        F.struct(
            F.lit(lead).alias("lead"),
            F.max("vhi")
            .over(day_range_window("week_start", 7 * lead, 7 * lead))
            .alias("actual_vhi"),
        )
        for lead in leads
    )
    features_df = materialize(
        anomalies.withColumns(
            {
                "quarter_anomaly": F.avg("anomaly").over(
                    day_range_window("week_start", -84, 0)
                ),
                "year_anomaly": F.avg("anomaly").over(
                    day_range_window("week_start", -357, 0)
                ),
                "outcomes": F.array(*outcomes),
            }
        )
        .select(
            *SERIES_KEY, "week_start", "vhi", "curve", *_FEATURES, F.inline("outcomes")
        )
        .withColumn("target_week", F.expr("date_add(week_start, 7 * lead)"))
        .filter(F.lit(True) if target_filter is None else target_filter)
        .withColumn("target_normal", evaluate_seasonal_curve("target_week"))
        .withColumn(
            "is_example", F.isnotnull("actual_vhi") & ends_before(year, "target_week")
        )
        .drop("curve")
    )
    folds = features_df.withColumns(
        {
            "year": F.year("target_week"),
            "outcome": clip_to_vhi_range(F.col("actual_vhi")) - F.col("target_normal"),
        }
    )
    is_training = F.col("is_example")
    models = fit_out_of_fold(
        folds, _MODEL_KEY, "year", _FEATURES, "outcome", is_training
    )
    # One model per collection, lead and year. If it is missing, fall back to anomaly persistence.
    forecast = F.col("target_normal") + F.coalesce(
        linear_prediction(_FEATURES), "anomaly"
    )
    return folds.join(F.broadcast(models), [*_MODEL_KEY, "year"], "left").select(
        *features_df.columns, clip_to_vhi_range(forecast).alias("forecast_vhi")
    )


def forecast_weeks(weekly: DataFrame, year: int, lead: int = 4) -> DataFrame:
    """Return each weekly mean of ``year`` with the forecast and actual ``lead`` weeks later."""
    forecasts = predict_at_leads(weekly, year, [lead]).filter(
        in_year(year, "week_start")
    )
    return forecasts.select(
        *SERIES_KEY, "week_start", "vhi", "actual_vhi", "forecast_vhi"
    )


def predict_stress_onset(weekly: DataFrame, year: int) -> DataFrame:
    """Predict the probability of stress one week after each unstressed week of ``year``.

    Uses logistic regression on the current value and its one-week forecast. If either class is
    missing from the training data, falls back to the Laplace-smoothed onset rate.
    """
    features_df = materialize(
        predict_at_leads(weekly, year, [1])
        .filter(F.col("vhi") >= STRESSED_BELOW)
        .select(
            *SERIES_KEY,
            "week_start",
            "vhi",
            (F.col("actual_vhi") < STRESSED_BELOW).alias("became_stressed"),
            "forecast_vhi",
            "is_example",
        )
    ).withColumn(
        "features",
        array_to_vector(F.array(clip_to_vhi_range(F.col("vhi")), "forecast_vhi")),
    )
    train_df = features_df.filter("is_example").withColumn(
        "label", F.expr("double(became_stressed)")
    )
    scoring_df = features_df.filter(in_year(year, "week_start"))

    n_examples, n_onsets = train_df.agg(
        F.count("*"), F.count_if("became_stressed")
    ).first()
    if 0 < n_onsets < n_examples:
        scoring_df = (
            LogisticRegression(regParam=1e-4, tol=1e-5)
            .fit(train_df)
            .transform(scoring_df)
        )
        risk = vector_to_array("probability")[1]
    else:
        risk = F.lit((n_onsets + 1) / (n_examples + 2))
    return scoring_df.select(
        *SERIES_KEY, "week_start", "vhi", "became_stressed", risk.alias("risk")
    )
