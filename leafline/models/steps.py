"""Level shift detection by generalized least squares. Runs on executors, once per weekly series."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum number of weekly means required before and after a shift.
MIN_MEANS_BEFORE, MIN_MEANS_AFTER = 20, 10

# Prior variances of the regression coefficients (diffuse) and of the trend in points per year.
_FREE, _TREND = 1e4, 1.0
# Lag, in observations, at which weekly means are treated as uncorrelated.
_NOISE_CORRELATION_LAG = 10


def detect_step_drops(
    weeks: np.ndarray, values: np.ndarray, regressors: np.ndarray, min_score: float
) -> list[tuple[int, float, float | None, float]]:
    """Return the week, depth, depth in the second half year and z-score of each downward shift.

    The series is modelled as ``regressors`` plus a slow trend, steps and autoregressive noise.
    Steps in either direction are added greedily, most significant first, until none reaches
    ``min_score``. Each is dated at the median of its likelihood. The depth in the second half year
    after the shift is None until that period has enough observations.
    """
    if len(weeks) >= MIN_MEANS_BEFORE + MIN_MEANS_AFTER:
        is_inlier = ~_is_spike(
            values - regressors @ np.linalg.lstsq(regressors, values)[0]
        )
        weeks, values, regressors = (
            weeks[is_inlier],
            values[is_inlier],
            regressors[is_inlier],
        )
    if len(weeks) < MIN_MEANS_BEFORE + MIN_MEANS_AFTER:
        return []

    years = (weeks - weeks.mean()) / 52
    prior_covariance = _FREE * regressors @ regressors.T + _TREND * np.outer(
        years, years
    )
    residuals = values - regressors @ np.linalg.lstsq(regressors, values)[0]
    precision = np.linalg.inv(prior_covariance + _noise_covariance(weeks, residuals))
    candidates = weeks[MIN_MEANS_BEFORE : 1 - MIN_MEANS_AFTER]
    steps = (weeks[:, None] >= candidates).astype(float)

    shifts = []
    for _ in candidates:
        weighted = precision @ steps
        information = np.maximum((weighted * steps).sum(axis=0), 1e-6)
        depths = -(values @ weighted) / information
        scores = depths * np.sqrt(information)
        best = np.abs(scores).argmax()
        if abs(scores[best]) < min_score:
            break
        is_same_shift = (scores * scores[best] > 0) & (
            abs(candidates - candidates[best]) <= 26
        )
        cumulative_likelihood = np.cumsum(
            is_same_shift * np.exp((scores**2 - scores[best] ** 2) / 2)
        )
        week = candidates[
            np.searchsorted(cumulative_likelihood, cumulative_likelihood[-1] / 2)
        ]
        shifts.append((week, depths[best], scores[best]))
        precision -= np.outer(weighted[:, best], weighted[:, best]) / information[best]

    levels = values - prior_covariance @ (precision @ values)
    return [
        (
            int(week),
            float(depth),
            _second_half_year_drop(weeks - week, levels),
            float(score),
        )
        for week, depth, score in shifts
        if score > 0
    ]


def _variogram(residuals: np.ndarray, lag: int) -> float:
    """Estimate the semivariance at ``lag``, using mean absolute differences for robustness to steps."""
    return max(np.abs(residuals[lag:] - residuals[:-lag]).mean() ** 2 * np.pi / 4, 1.0)


def _is_spike(residuals: np.ndarray) -> np.ndarray:
    """Flag outliers far from both neighbours, such as those caused by fill values or clouds."""
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(residuals, 1, "edge"), 3)
    return (residuals - np.median(windows, axis=1)) ** 2 > 9 * _variogram(residuals, 1)


def _noise_covariance(weeks: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    variance = _variogram(residuals, _NOISE_CORRELATION_LAG)
    autocorrelation = np.clip(1 - _variogram(residuals, 1) / variance, 0, 0.9)
    return variance * autocorrelation ** np.abs(weeks[:, None] - weeks)


def _second_half_year_drop(
    weeks_since_shift: np.ndarray, levels: np.ndarray
) -> float | None:
    second_half_levels = levels[weeks_since_shift >= 26][:26]
    if len(second_half_levels) < MIN_MEANS_AFTER:
        return None
    return float(levels[weeks_since_shift < 0][-52:].mean() - second_half_levels.mean())
