"""Per-group linear regression, implemented as an aggregation and a few projections.

Only moments are shuffled, so groups can be arbitrarily large. The normal equations are solved by
Gaussian elimination on the moment columns. The L2 penalty, ``ridge`` times the squared slopes, is
included in both the loss and ``rmse``. Features and target must not contain nulls.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature with less residual variance than this is constant or collinear, and gets slope 0.
_MIN_VARIANCE = 1e-11


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    *extra_aggs: Column,
    ridge: float = 0.0,
) -> DataFrame:
    """Fit one linear regression per group.

    Returns ``n_values``, ``intercept``, ``slope_<feature>``, ``rmse`` and any ``extra_aggs``.
    """
    cols = [*features, target]
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("n_values"),
        *extra_aggs,
        *(F.expr(f"avg({name}) as _mean{i}") for i, name in enumerate(cols)),
        *(
            F.expr(f"covar_pop({cols[i]}, {cols[j]}) as _c{i}_{j}")
            for i, j in _covariance_indices(features)
        ),
    )
    return _solve_coefficients(moments, features, ridge)


def fit_out_of_fold(
    df: DataFrame,
    keys: Sequence[str],
    fold_col: str,
    features: Sequence[str],
    target: str,
    is_training: Column,
    ridge: float = 0.0,
) -> DataFrame:
    """Fit one model per group and fold on the training rows of the group's other folds, if any.

    Per-fold sums are subtracted from the group totals, so each row is read only once.
    """
    cols = [*features, target]
    pairs = _covariance_indices(features)
    terms = {"n_values": "1", **{f"_s{i}": name for i, name in enumerate(cols)}}
    terms |= {f"_s{i}_{j}": f"{cols[i]} * {cols[j]}" for i, j in pairs}
    fold_sums = (
        F.expr(f"sum(if(_is_example, {term}, 0)) {name}")
        for name, term in terms.items()
    )
    window_spec = f"partition by {', '.join(keys)}"
    out_of_fold_sums = (
        f"sum({name}) over ({window_spec}) - {name} as {name}" for name in terms
    )
    moments = (
        df.withColumn("_is_example", is_training)
        .groupBy(*keys, fold_col)
        .agg(*fold_sums)
        .selectExpr(*keys, fold_col, *out_of_fold_sums)
        .filter("n_values > 0")
        .selectExpr(
            *keys,
            fold_col,
            "n_values",
            *(f"_s{i} / n_values as _mean{i}" for i in range(len(cols))),
            *(
                f"(_s{i}_{j} - _s{i} * _s{j} / n_values) / n_values as _c{i}_{j}"
                for i, j in pairs
            ),
        )
    )
    return _solve_coefficients(moments, features, ridge)


def linear_prediction(features: Sequence[str]) -> Column:
    """Return the prediction for rows containing both features and their group's coefficients."""
    return F.expr(
        "intercept" + "".join(f" + slope_{name} * {name}" for name in features)
    )


def _covariance_indices(features: Sequence[str]) -> list[tuple[int, int]]:
    """Return the upper-triangle indices of the covariance matrix, with the target last."""
    return list(combinations_with_replacement(range(len(features) + 1), 2))


def _solve_coefficients(
    moments: DataFrame, features: Sequence[str], ridge: float
) -> DataFrame:
    """Solve for the coefficients from the means ``_mean<i>`` and covariances ``_c<i>_<j>``."""
    df, target_idx = moments, len(features)
    for k in range(target_idx):
        pivot = f"(_c{k}_{k} + {ridge}d / n_values)"
        df = df.selectExpr(
            "*", f"if({pivot} > {_MIN_VARIANCE}, 1 / {pivot}, 0) as _inverse{k}"
        )
        df = df.withColumns(
            {
                f"_c{i}_{j}": F.expr(f"_c{i}_{j} - _c{k}_{i} * _c{k}_{j} * _inverse{k}")
                for i, j in _covariance_indices(features)
                if i > k
            }
        )
    for k in reversed(range(target_idx)):
        solved_terms = "".join(
            f" - _c{k}_{j} * slope_{features[j]}" for j in range(k + 1, target_idx)
        )
        df = df.selectExpr(
            "*",
            f"(_c{k}_{target_idx}{solved_terms}) * _inverse{k} as slope_{features[k]}",
        )
    mean_terms = "".join(
        f" - slope_{name} * _mean{i}" for i, name in enumerate(features)
    )
    return df.selectExpr(
        *(name for name in df.columns if not name.startswith("_")),
        f"_mean{target_idx}{mean_terms} as intercept",
        f"sqrt(greatest(_c{target_idx}_{target_idx}, 0)) as rmse",
    )
