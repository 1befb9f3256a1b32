"""Seasonal baselines and per-year smoothed curves for each time series."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafline.domain import SERIES_KEY
from leafline.functions.dates import before_year
from leafline.functions.health import clip_to_vhi_range
from leafline.functions.kernels import whittaker_smooth
from leafline.models.least_squares import fit_least_squares, fit_out_of_fold
from leafline.operators.timeline import filter_valid_values

HARMONICS = ("cos1", "sin1", "cos2", "sin2")
MIN_CURVE_MONTHS = 6
MIN_SMOOTHED_WEEKS = 3

# Normal conditions on the VHI scale; used as the fallback for series without history.
_NEUTRAL_VHI = 50.0
# Ridge penalty that keeps a curve fitted on a short history flat in unobserved months.
_CURVE_RIDGE = 5.0


def harmonic_terms(date_col: str) -> dict[str, Column]:
    """Return the annual and semiannual harmonics of ``date_col``, keyed by ``HARMONICS`` name."""
    angle = f"2 * pi() * dayofyear({date_col}) / 365.25"
    return {name: F.expr(f"{name[:3]}({name[3]} * {angle})") for name in HARMONICS}


def fit_seasonal_curves(timeline: DataFrame, year: int) -> DataFrame:
    """Fit a least-squares harmonic curve to each series' values before ``year``."""
    train_df = filter_valid_values(timeline.where(before_year(year))).withColumns(
        harmonic_terms("date")
    )
    n_months = F.expr("bit_count(bit_or(shiftleft(1, month(date))))").alias("n_months")
    return (
        fit_least_squares(train_df, SERIES_KEY, HARMONICS, "vhi", n_months)
        .where(F.col("n_months") >= MIN_CURVE_MONTHS)
        .selectExpr(
            *SERIES_KEY,
            "n_values",
            "intercept as level",
            *(f"slope_{name} as {name}" for name in HARMONICS),
            "rmse",
        )
    )


def with_anomaly(weekly: DataFrame) -> DataFrame:
    """Add each series' ``curve``, fitted on all its weeks, and each week's ``anomaly`` from it."""
    models = fit_least_squares(
        _prepare_curve_input(weekly), SERIES_KEY, HARMONICS, "vhi", ridge=_CURVE_RIDGE
    )
    return _compute_anomalies(weekly, models, list(SERIES_KEY))


def with_out_of_fold_anomaly(weekly: DataFrame, is_training: Column) -> DataFrame:
    """Like ``with_anomaly``, but fit each year's curve on the training rows of the other years.

    This keeps historical anomalies on the same scale as those of an unseen year. In-sample
    anomalies would be smaller, making a model trained on them overconfident.
    """
    folds = weekly.withColumn("year", F.year("week_start"))
    models = fit_out_of_fold(
        _prepare_curve_input(folds),
        SERIES_KEY,
        "year",
        HARMONICS,
        "vhi",
        is_training,
        _CURVE_RIDGE,
    )
    return _compute_anomalies(folds, models, [*SERIES_KEY, "year"]).drop("year")


def _prepare_curve_input(weekly: DataFrame) -> DataFrame:
    """Add harmonic terms and clip the means to limit the effect of fill values on the fit."""
    return weekly.withColumns(
        {**harmonic_terms("week_start"), "vhi": clip_to_vhi_range(F.col("vhi"))}
    )


def _compute_anomalies(
    weekly: DataFrame, models: DataFrame, join_keys: list[str]
) -> DataFrame:
    curve = F.struct(
        "intercept", *(F.col(f"slope_{name}").alias(name) for name in HARMONICS)
    )
    anomaly = clip_to_vhi_range(F.col("vhi")) - evaluate_seasonal_curve("week_start")
    curves = models.select(*join_keys, curve.alias("curve"))
    return weekly.join(curves, join_keys, "left").withColumn("anomaly", anomaly)


def evaluate_seasonal_curve(date_col: str) -> Column:
    """Evaluate each row's ``curve`` at ``date_col``."""
    terms = (
        F.col(f"curve.{name}") * term for name, term in harmonic_terms(date_col).items()
    )
    return F.coalesce(sum(terms, F.col("curve.intercept")), F.lit(_NEUTRAL_VHI))


def smooth_weekly_curves(weekly: DataFrame, smoothing: float = 10) -> DataFrame:
    """Smooth and gap-fill the weekly means of each series and calendar year.

    The Whittaker smoother minimizes the squared residuals plus ``smoothing`` times the squared
    second differences. Each year is collected into one row of at most 53 means for the solve.
    """

    @F.pandas_udf("array<double>")
    def smooth_udf(positions: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series(
            [whittaker_smooth(*series, smoothing) for series in zip(positions, values)]
        )

    positions = (
        "transform(points.week_start, week -> int(datediff(week, first_week) / 7))"
    )
    yearly = (
        weekly.groupBy(*SERIES_KEY, F.year("week_start"))
        .agg(
            F.min("week_start").alias("first_week"),
            F.sort_array(F.collect_list(F.struct("week_start", "vhi"))).alias("points"),
        )
        .where(F.size("points") >= MIN_SMOOTHED_WEEKS)
        .selectExpr(
            *SERIES_KEY,
            "first_week",
            f"map_from_arrays({positions}, points.vhi) as means",
        )
    )
    return (
        yearly.withColumn(
            "curve", smooth_udf(F.map_keys("means"), F.map_values("means"))
        )
        .select("*", F.posexplode("curve").alias("position", "smooth_vhi"))
        .selectExpr(
            *SERIES_KEY,
            "date_add(first_week, 7 * position) as week_start",
            "try_element_at(means, position) as vhi",
            "smooth_vhi",
        )
    )
