"""Prediction intervals for the forecasts of the rest of a season.

Forecast error has two components. The shared component affects all regions in a year, such as a
late drought. Its variance is estimated from only a few years, so it is inflated as in a Student's t
prediction interval. The region-specific component is scaled by the series' historical volatility.
Both are estimated from out-of-fold predictions of earlier seasons and grow with the lead time.
"""

from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.domain import SEASON_LAST_WEEK, SERIES_KEY
from leafline.functions.dates import in_season, iso_monday
from leafline.functions.health import clip_to_vhi_range
from leafline.models.curves import evaluate_seasonal_curve, with_out_of_fold_anomaly
from leafline.models.forecast import ends_before, predict_at_leads
from leafline.operators.baselines import ALL_BANDS, band_edges, unpivot_bands
from leafline.sources.scratch import materialize

_MODEL_KEY = ["collection", "lead"]
# Sentinel lead time that marks a climatology forecast.
_NO_LEAD = 0
# Shrink each series' scale towards 1 with this many pseudo-observations of average error.
_SCALE_PRIOR_ERRORS = 500


def forecast_outlook_bands(
    weekly: DataFrame, year: int, as_of_week: int, max_age_weeks: int = 4
) -> DataFrame:
    """Forecast bands for the season weeks of ``year`` after ISO week ``as_of_week``.

    Covers every series with a weekly mean by that week. If the latest mean is older than
    ``max_age_weeks``, the forecast falls back to climatology, which has wider bands. Band '10-90'
    has 80% coverage over many years; within one year, errors are correlated across regions.
    ``actual_vhi`` is included where known. The bands are null if there is no earlier season.
    """
    if not 1 <= as_of_week < SEASON_LAST_WEEK:
        raise ValueError(f"The season has no weeks left after week {as_of_week}")
    as_of = iso_monday(year, as_of_week)
    weekly = materialize(weekly)
    target_weeks = [
        iso_monday(year, week) for week in range(as_of_week + 1, SEASON_LAST_WEEK + 1)
    ]
    weeks_ahead = F.expr("int(datediff(target_week, last_observed) / 7)")
    is_fresh = F.datediff(F.lit(as_of), "last_observed") <= 7 * max_age_weeks
    targets = (
        weekly.filter(F.col("week_start") <= as_of)
        .groupBy(*SERIES_KEY)
        .agg(F.max("week_start").alias("last_observed"))
        .withColumn("target_week", F.explode(F.lit(target_weeks)))
        .withColumn("weeks_ahead", weeks_ahead)
        .withColumn("lead", F.when(is_fresh, weeks_ahead).otherwise(_NO_LEAD))
    )

    climatology = _climatology_forecasts(weekly, targets, year)
    leads = range(1, len(target_weeks) + max_age_weeks + 1)
    predictions = predict_at_leads(weekly, year, leads, in_season("target_week"))
    forecasts = materialize(climatology.union(predictions.select(*climatology.columns)))
    lead_variances, series_scales = _estimate_error_variances(
        forecasts.filter("is_example")
    )

    stddev = F.expr("sqrt(shared_variance + own_variance * nvl(scale, 1))")
    edges = {
        f"p{edge}": clip_to_vhi_range(
            F.col("forecast_vhi") + NormalDist().inv_cdf(edge / 100) * stddev
        )
        for edge in band_edges(ALL_BANDS)
    }
    outlook = (
        targets.join(forecasts, [*SERIES_KEY, "target_week", "lead"])
        .join(F.broadcast(lead_variances), _MODEL_KEY, "left")
        .join(series_scales, list(SERIES_KEY), "left")
        .withColumns({"week_of_year": F.weekofyear("target_week"), **edges})
        .select(
            *SERIES_KEY,
            "week_of_year",
            "weeks_ahead",
            "forecast_vhi",
            "actual_vhi",
            *edges,
        )
    )
    return unpivot_bands(outlook, ALL_BANDS)


def _climatology_forecasts(
    weekly: DataFrame, targets: DataFrame, year: int
) -> DataFrame:
    """Return the climatology forecast for every observed or target week in the season."""
    target_keys = targets.selectExpr(*SERIES_KEY, "target_week as week_start")
    is_history = F.isnotnull("vhi") & ends_before(year, "week_start")
    weeks = with_out_of_fold_anomaly(
        weekly.join(target_keys, target_keys.columns, "full"), is_history
    )
    return weeks.filter(in_season("week_start")).select(
        *SERIES_KEY,
        F.col("week_start").alias("target_week"),
        F.lit(_NO_LEAD).alias("lead"),
        clip_to_vhi_range(evaluate_seasonal_curve("week_start")).alias("forecast_vhi"),
        F.col("vhi").alias("actual_vhi"),
        is_history.alias("is_example"),
    )


def _estimate_error_variances(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate shared and regional variance per collection and lead, and ``scale`` per series."""
    errors = examples.withColumn(
        "error", clip_to_vhi_range(F.col("actual_vhi")) - F.col("forecast_vhi")
    )
    # One row per collection, lead and calendar week.
    shocks = materialize(
        errors.groupBy(*_MODEL_KEY, "target_week").agg(
            *map(
                F.expr,
                ["avg(error) as shock", "var_pop(error) as variance", "count(*) as n"],
            )
        )
    )
    n_years = "greatest(count(distinct year(target_week)), 4)"
    lead_variances = shocks.groupBy(*_MODEL_KEY).agg(
        F.expr(
            f"sum(n * shock * shock) / sum(n) * {n_years} / ({n_years} - 2) as shared_variance"
        ),
        F.expr("sum(n * variance) / sum(n) as own_variance"),
    )
    variance_ratio = F.expr("try_divide(pow(error - shock, 2), own_variance)")
    scale = (F.sum(variance_ratio) + _SCALE_PRIOR_ERRORS) / (
        F.count(variance_ratio) + _SCALE_PRIOR_ERRORS
    )
    series_scales = (
        errors.join(
            F.broadcast(shocks.join(lead_variances, _MODEL_KEY)),
            [*_MODEL_KEY, "target_week"],
        )
        .groupBy(*SERIES_KEY)
        .agg(scale.alias("scale"))
    )
    return lead_variances, series_scales
