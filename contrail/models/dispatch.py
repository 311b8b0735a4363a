"""Fit one model to many series, falling back instead of failing.

Constant (including all-zero) series get a flat forecast with zero-width
bounds; series too short for a model, or on which a fit fails, get a naive
forecast (last value) with bounds from the spread of their changes.  One
bad series never fails the job.
"""

from __future__ import annotations

import numpy as np

from contrail.functions.stats import normal_ppf, t_quantile
from contrail.models.arima import auto_arima_batch
from contrail.models.ets import auto_ets_batch
from contrail.models.theta import auto_theta_batch

MODELS = {"AutoETS": auto_ets_batch, "AutoARIMA": auto_arima_batch, "AutoTheta": auto_theta_batch}
DRIFT_TAKEN_AS_KNOWN = ("AutoARIMA", "AutoTheta")
MIN_POINTS = 4
# Series fitted together; bounds the kernels' grid arrays whatever the Arrow batch size.
SUB_BATCH = 256
FULL_BATCH_POINTS = 24  # longer series are fitted in smaller batches


def _naive(Y: np.ndarray, h: int, z: float):
    last = Y[:, -1]
    spread = np.std(np.diff(Y, axis=1), axis=1, ddof=1) if Y.shape[1] > 2 else np.zeros(len(Y))
    half = z * spread[:, None] * np.sqrt(np.arange(1, h + 1))[None, :]
    mean = np.repeat(last[:, None], h, axis=1)
    return mean, mean - half, mean + half


def _with_drift_error(Y: np.ndarray, half: np.ndarray, level: int, season_length: int) -> np.ndarray:
    """Widen bounds by what a short series leaves open: its drift, and how much it varies.

    The kernels take both as known.  The drift is only known as well as the mean of the series' changes;
    that error grows with every step ahead.  Changes over whole seasons count where there are two, so that
    a season isn't taken for noise.  The variance comes from few points, hence Student's t.
    """
    n, steps = Y.shape[1], np.arange(1, half.shape[1] + 1)
    lag = season_length if n >= 2 * season_length else 1
    changes = (Y[:, lag:] - Y[:, :-lag]) / lag
    p = 0.5 + level / 200.0
    error = np.std(changes, axis=1, ddof=1) / np.sqrt((n - lag) / lag)
    return np.hypot(half, normal_ppf(p) * error[:, None] * steps) * (t_quantile(p, n - 2) / normal_ppf(p))


def _fit(model: str, Y: np.ndarray, h: int, z: float, season_length: int):
    """Fit all rows together or, should that fail, each by itself; rows that fail alone get NaN."""
    try:
        return MODELS[model](Y, h, z, season_length)
    except (ValueError, FloatingPointError, np.linalg.LinAlgError, OverflowError, ZeroDivisionError):
        if len(Y) == 1:
            nothing = np.full((1, h), np.nan)
            return nothing, nothing, nothing, np.array([None], dtype=object)
        parts = [_fit(model, row[None, :], h, z, season_length) for row in Y]
        return tuple(np.concatenate([p[j] for p in parts]) for j in range(4))


def forecast_batch(Y: np.ndarray, model: str, h: int, level: int = 90, season_length: int = 12):
    """Forecasts for every row of ``Y`` (series x time, equal lengths).

    Returns mean, lower and upper bounds (series x h) and the form chosen
    per series ('constant' and 'naive' for the fallbacks).
    """
    Y = np.asarray(Y, dtype=float)
    size = SUB_BATCH * FULL_BATCH_POINTS // max(FULL_BATCH_POINTS, Y.shape[1]) or 1
    if len(Y) > size:
        parts = [_forecast_block(Y[i:i + size], model, h, level, season_length) for i in range(0, len(Y), size)]
        return tuple(np.concatenate([p[j] for p in parts]) for j in range(4))
    return _forecast_block(Y, model, h, level, season_length)


def _forecast_block(Y: np.ndarray, model: str, h: int, level: int, season_length: int):
    S, n = Y.shape
    z = normal_ppf(0.5 + level / 200.0)
    mean, lo, hi = np.zeros((S, h)), np.zeros((S, h)), np.zeros((S, h))
    labels = np.full(S, "empty", dtype=object)
    if n == 0:
        return mean, lo, hi, labels
    flat = np.ptp(Y, axis=1) == 0
    mean[flat] = lo[flat] = hi[flat] = Y[flat, :1]
    labels[flat] = "constant"
    rest = np.where(~flat)[0]
    fitted = np.zeros(len(rest), dtype=bool)
    if len(rest) and n >= MIN_POINTS:
        m_, l_, h_, lab = _fit(model, Y[rest], h, z, season_length)
        fitted = np.isfinite(m_).all(1) & np.isfinite(l_).all(1) & np.isfinite(h_).all(1)
        ok = rest[fitted]
        mean[ok], lo[ok], hi[ok], labels[ok] = m_[fitted], l_[fitted], h_[fitted], lab[fitted]
        if model in DRIFT_TAKEN_AS_KNOWN:
            half = _with_drift_error(Y[ok], (hi[ok] - lo[ok]) / 2, level, season_length)
            lo[ok], hi[ok] = mean[ok] - half, mean[ok] + half
    fallback = rest[~fitted]
    if len(fallback):
        mean[fallback], lo[fallback], hi[fallback] = _naive(Y[fallback], h, z)
        labels[fallback] = "naive"
    return mean, lo, hi, labels


def forecast_one(y: np.ndarray, model: str, h: int, level: int = 90, season_length: int = 12):
    """Point forecast, bounds and chosen form for one series."""
    mean, lo, hi, labels = forecast_batch(np.asarray(y, dtype=float)[None, :], model, h, level, season_length)
    return mean[0], lo[0], hi[0], labels[0]
