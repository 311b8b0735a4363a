"""Automatic Theta after Assimakopoulos and Nikolopoulos (2000) and
Fiorucci et al. (2016).

Four variants are fitted: the standard method (theta = 2) and the
optimised one (theta fitted), each with static or dynamically updated
trend coefficients.  For fixed alpha and theta the one-step forecasts are
linear in the initial level, so alpha and theta are searched on a grid and
the level solved in closed form, for a whole batch of equal-length series
at once.  The variant with the smallest in-sample one-step mean squared
error is kept per series.  A series with significant seasonality at lag
``season_length`` (at least two seasons needed) is first divided by
classical multiplicative seasonal indices.
"""

from __future__ import annotations

import math

import numpy as np

ALPHAS = np.linspace(0.02, 0.98, 49)
# theta is optimised within [1, 5]; w = 1 - 1/theta then lies in [0, 0.8].
W_BOUNDS = (0.0, 0.8)
VARIANTS = (("STM", False, False), ("OTM", True, False), ("DSTM", False, True), ("DOTM", True, True))


def _trend_coefs(Y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intercept and slope of the least-squares line through each row (t = 1..n)."""
    n = Y.shape[1]
    if n < 2:
        return Y[:, 0].copy(), np.zeros(Y.shape[0])
    t = np.arange(1, n + 1)
    b = 6.0 / (n * n - 1) * (2.0 / n * (Y @ t) - (1 + n) * Y.mean(axis=1))
    return Y.mean(axis=1) - (n + 1) / 2.0 * b, b


def _fit(Y: np.ndarray, optimise_theta: bool, dynamic: bool):
    """Best (mse, alpha, theta, final level) per row, alpha on a grid.

    With w = 1 - 1/theta the one-step forecast is
    level_{t-1} + w * ((1-alpha)^(t-1) A + (1 - (1-alpha)^t) / alpha * B),
    linear in the initial level and in w, so both have a closed form for
    every alpha (w clipped to its bounds when theta is optimised).
    """
    S, n = Y.shape
    alpha = ALPHAS
    G = len(alpha)
    a_n, b_n = _trend_coefs(Y)
    level = np.zeros((S, G))
    sens = np.empty((G, n))
    base = np.empty((S, G, n))
    trend = np.empty((S, G, n))
    for t in range(1, n + 1):
        if not dynamic:
            a, b = a_n, b_n
        elif t > 1:
            a, b = _trend_coefs(Y[:, : t - 1])
        else:
            a, b = Y[:, 0], np.zeros(S)
        decay = (1 - alpha) ** (t - 1)
        base[:, :, t - 1] = level
        trend[:, :, t - 1] = decay * a[:, None] + ((1 - (1 - alpha) ** t) / alpha) * b[:, None]
        sens[:, t - 1] = decay
        level = alpha * Y[:, t - 1, None] + (1 - alpha) * level
    r = Y[:, None, :] - base
    ss = np.einsum("gt,gt->g", sens, sens)[None, :]
    sr = np.einsum("gt,sgt->sg", sens, r)
    if optimise_theta:
        sc = np.einsum("gt,sgt->sg", sens, trend)
        cc = np.einsum("sgt,sgt->sg", trend, trend)
        cr = np.einsum("sgt,sgt->sg", trend, r)
        det = ss * cc - sc * sc
        safe = np.abs(det) > 1e-12 * np.maximum(ss * cc, 1e-300)
        w = np.where(safe, (ss * cr - sc * sr) / np.where(safe, det, 1.0), 0.5)
        w = np.clip(w, *W_BOUNDS)
    else:
        w = np.full((S, G), 0.5)
    l0 = (sr - w * np.einsum("gt,sgt->sg", sens, trend)) / ss
    err = r - sens[None, :, :] * l0[:, :, None] - w[:, :, None] * trend
    mse = np.mean(err * err, axis=2)
    best = np.argmin(mse, axis=1)
    rows = np.arange(S)
    final_level = level[rows, best] + (1 - alpha[best]) ** n * l0[rows, best]
    theta = 1.0 / (1.0 - w[rows, best])
    return mse[rows, best], alpha[best], theta, final_level


def _seasonal_indices(y: np.ndarray, m: int) -> np.ndarray | None:
    n = len(y)
    if m < 2 or n < 2 * m or np.any(y <= 0):
        return None
    yc = y - y.mean()
    denom = float(np.dot(yc, yc))
    if denom == 0:
        return None
    acf = np.array([float(np.dot(yc[k:], yc[:-k])) / denom for k in range(1, m + 1)])
    limit = 1.645 * math.sqrt((1 + 2 * float(np.sum(acf[:-1] ** 2))) / n)
    if abs(acf[-1]) <= limit:
        return None
    weights = np.r_[0.5, np.ones(m - 1), 0.5] / m if m % 2 == 0 else np.ones(m) / m
    trend = np.convolve(y, weights, mode="valid")
    offset = (len(weights) - 1) // 2
    ratios = [[] for _ in range(m)]
    for i, tr in enumerate(trend):
        ratios[(i + offset) % m].append(y[i + offset] / tr)
    idx = np.array([np.mean(r) if r else 1.0 for r in ratios])
    return idx / idx.mean()


def auto_theta_batch(Y: np.ndarray, h: int, z: float, season_length: int = 12):
    """Best Theta variant per row of ``Y``; returns mean, lower, upper and labels."""
    S, n = Y.shape
    factors = np.ones((S, n + h))
    if n >= 2 * season_length:
        for i in range(S):
            seas = _seasonal_indices(Y[i], season_length)
            if seas is not None:
                factors[i] = seas[np.arange(n + h) % season_length]
    X = Y / factors[:, :n]
    results = [_fit(X, optimise, dynamic) for _, optimise, dynamic in VARIANTS]
    choice = np.argmin(np.stack([r[0] for r in results]), axis=0)
    rows = np.arange(S)
    mse, alpha, theta, level = (np.stack([r[i] for r in results])[choice, rows] for i in range(4))
    # Residual variance with the fitted parameters' degrees of freedom
    # (alpha and the initial level, plus theta when it is optimised).
    fitted_params = np.array([3 if optimise else 2 for _, optimise, _ in VARIANTS])[choice]
    sigma2 = mse * n / np.maximum(n - fitted_params, 1)
    a, b = _trend_coefs(X)
    steps = np.arange(1, h + 1)[None, :]
    al = alpha[:, None]
    mean = level[:, None] + (1 - 1 / theta[:, None]) * (
        (1 - al) ** n * a[:, None] + ((steps - 1) + (1 - (1 - al) ** (n + 1)) / al) * b[:, None])
    half = z * np.sqrt(sigma2[:, None] * (1 + (steps - 1) * al * al))
    f = factors[:, n:]
    labels = np.array([f"Theta-{VARIANTS[c][0]}" for c in choice], dtype=object)
    return mean * f, (mean - half) * f, (mean + half) * f, labels


def auto_theta(y: np.ndarray, h: int, z: float, season_length: int = 12):
    mean, lo, hi, labels = auto_theta_batch(np.asarray(y, dtype=float)[None, :], h, z, season_length)
    return mean[0], lo[0], hi[0], labels[0]
