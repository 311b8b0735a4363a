"""Automatic ARIMA after Hyndman and Khandakar (2008).

The order of differencing comes from repeated KPSS tests.  AR and MA
orders up to two are compared by AICc.  For fixed MA coefficients the
conditional sum of squares is a linear least-squares problem in the AR
coefficients and the constant, so MA coefficients are searched on a grid
of invertible values and the rest is solved in closed form, for a whole
batch of series at once.  Non-stationary AR solutions are rejected.
Forecast variance comes from the psi weights of the differenced model.

A series with a strong season is first differenced over the season.  A
seasonal MA term is a filter that commutes with the rest of the model, so
each value on a grid is filtered out before the orders are searched.
"""

from __future__ import annotations

import numpy as np

# 5% critical value of the KPSS level-stationarity test.
KPSS_CRITICAL_5PCT = 0.463
# Share of the changes' variance that calendar months explain, from which a season counts as strong.
STRONG_SEASON = 0.64
_SEASONAL_MA = (0.0, -0.3, -0.6)
# Series fitted together; bounds the grid arrays' memory.
SUB_BATCH = 256

_T1 = np.linspace(-0.95, 0.95, 39)
# MA(2) pairs: a coarse grid, then a local grid around each series' best pair.
_T2_COARSE = np.linspace(-1.8, 1.8, 19)
_T2_LOCAL = np.array([-0.1, -0.05, 0.0, 0.05, 0.1])


def _invertible2(pairs: np.ndarray) -> np.ndarray:
    """Invertibility of 1 + t1 B + t2 B^2, elementwise over leading axes."""
    t1, t2 = pairs[..., 0], pairs[..., 1]
    return (np.abs(t2) < 1) & (t1 + t2 > -1) & (t2 - t1 > -1)


def _ma_grid(q: int) -> np.ndarray:
    if q == 0:
        return np.zeros((1, 0))
    if q == 1:
        return _T1[:, None]
    pairs = np.array([(a, b) for a in _T2_COARSE for b in _T2_COARSE[4:-4]])
    return pairs[_invertible2(pairs)]


def kpss_statistic(X: np.ndarray) -> np.ndarray:
    """KPSS level-stationarity statistic of every row."""
    X = np.atleast_2d(X)
    n = X.shape[1]
    e = X - X.mean(axis=1, keepdims=True)
    eta = np.sum(np.cumsum(e, axis=1) ** 2, axis=1) / (n * n)
    lags = int(4 * (n / 100.0) ** 0.25)
    s2 = np.sum(e * e, axis=1) / n
    for lag in range(1, min(lags, n - 1) + 1):
        s2 = s2 + 2 * (1 - lag / (lags + 1.0)) * np.sum(e[:, lag:] * e[:, :-lag], axis=1) / n
    return np.where(s2 > 0, eta / np.where(s2 > 0, s2, 1.0), 0.0)


def differencing_orders(Y: np.ndarray, max_d: int = 2) -> np.ndarray:
    """Differences needed per row: difference while KPSS rejects stationarity."""
    d = np.zeros(len(Y), dtype=int)
    active = np.ones(len(Y), dtype=bool)
    X = Y
    for _ in range(max_d):
        if X.shape[1] <= 3:
            break
        active = active & (np.ptp(X, axis=1) > 0) & (kpss_statistic(X) > KPSS_CRITICAL_5PCT)
        d += active
        X = np.diff(X, axis=1)
    return d


def differencing_order(y: np.ndarray, max_d: int = 2) -> int:
    return int(differencing_orders(np.asarray(y, dtype=float)[None, :], max_d)[0])


def _stationary(phi: np.ndarray) -> np.ndarray:
    """Stationarity of AR(p <= 2) coefficients, elementwise over leading axes."""
    if phi.shape[-1] == 0:
        return np.ones(phi.shape[:-1], dtype=bool)
    if phi.shape[-1] == 1:
        return np.abs(phi[..., 0]) < 1
    p1, p2 = phi[..., 0], phi[..., 1]
    return (p1 + p2 < 1) & (p2 - p1 < 1) & (np.abs(p2) < 1)


def _fit(W: np.ndarray, p: int, q: int, with_constant: bool, theta: np.ndarray | None = None) -> dict | None:
    """CSS fit of ARMA(p, q) to every row of ``W`` over a grid of MA values.

    ``theta`` is a shared grid (G x q) or one grid per series (S x G x q);
    invalid points may be NaN.  MA(2) searches refine around the coarse best.
    """
    S, n = W.shape
    n_eff = n - p
    k = p + q + int(with_constant) + 1
    if n_eff - k - 1 <= 0:
        return None
    if theta is None:
        coarse = _fit(W, p, q, with_constant, _ma_grid(q))
        if q < 2 or coarse is None:
            return coarse
        local = coarse["theta"][:, None, :] + np.stack(np.meshgrid(_T2_LOCAL, _T2_LOCAL), -1).reshape(-1, 2)[None]
        local[~_invertible2(local)] = np.nan
        return _fit(W, p, q, with_constant, local)
    cols = [W] + [np.concatenate([np.zeros((S, i)), W[:, :-i]], axis=1) for i in range(1, p + 1)]
    if with_constant:
        cols.append(np.ones((S, n)))
    X = np.stack(cols, axis=2)
    per_series = theta.ndim == 3
    grid = theta if per_series else theta[None]
    G, c = grid.shape[1], X.shape[2]
    usable = ~np.isnan(grid).any(axis=2) if q else np.ones(grid.shape[:2], dtype=bool)
    grid = np.nan_to_num(grid)
    f = np.zeros((S, G, n, c))
    for t in range(n):
        acc = np.broadcast_to(X[:, None, t, :], (S, G, c)).copy()
        for j in range(1, q + 1):
            if t - j >= 0:
                acc -= grid[:, :, j - 1, None] * f[:, :, t - j, :]
        f[:, :, t, :] = acc
    target, design = f[:, :, p:, 0], f[:, :, p:, 1:]
    if c == 1:
        coefs = np.zeros((S, G, 0))
        resid = target
    else:
        ata = np.einsum("sgti,sgtj->sgij", design, design) + 1e-10 * np.eye(c - 1)
        atb = np.einsum("sgti,sgt->sgi", design, target)
        coefs = np.linalg.solve(ata, atb[..., None])[..., 0]
        resid = target - np.einsum("sgti,sgi->sgt", design, coefs)
    css = np.einsum("sgt,sgt->sg", resid, resid)
    css = np.where(_stationary(coefs[..., :p]) & usable, css, np.inf)
    best = np.argmin(css, axis=1)
    rows = np.arange(S)
    css_best = css[rows, best]
    sigma2 = np.maximum(css_best / n_eff, 1e-300)
    aicc = n_eff * (np.log(2 * np.pi * sigma2) + 1) + 2 * k + 2.0 * k * (k + 1) / (n_eff - k - 1)
    aicc = np.where(np.isfinite(css_best), aicc, np.inf)
    phi = coefs[rows, best, :p]
    const = coefs[rows, best, p] if with_constant else np.zeros(S)
    mean = const / (1 - phi.sum(axis=1)) if with_constant else np.zeros(S)
    chosen = grid[rows, best] if per_series else grid[0, best]
    return {"aicc": aicc, "phi": phi, "theta": chosen, "mean": mean,
            "sigma2": np.where(np.isfinite(css_best), css_best, 0.0) / max(n_eff - (k - 1), 1)}


def _constant_choices(d: int) -> tuple[bool, ...]:
    """Undifferenced series always keep their mean: a zero-mean model fitted
    by conditional sums of squares never sees the stationary start and can
    mimic a level with a near-unit root, then decay its forecasts to zero.
    Once differenced, drift is optional; twice differenced, none."""
    return {0: (True,), 1: (True, False)}.get(d, (False,))


def _forecast(Y, W, d, p, q, fit, h, z):
    S, n = W.shape
    phi, theta, mean, sigma2 = fit["phi"], fit["theta"], fit["mean"], fit["sigma2"]
    z_c = np.concatenate([W - mean[:, None], np.zeros((S, h))], axis=1)
    e = np.zeros((S, n + h))
    for t in range(p, n):
        ar = sum(phi[:, i] * z_c[:, t - 1 - i] for i in range(p)) if p else 0.0
        ma = sum(theta[:, j] * e[:, t - 1 - j] for j in range(q) if t - 1 - j >= 0) if q else 0.0
        e[:, t] = z_c[:, t] - ar - ma
    for t in range(n, n + h):
        ar = sum(phi[:, i] * z_c[:, t - 1 - i] for i in range(p)) if p else 0.0
        ma = sum(theta[:, j] * e[:, t - 1 - j] for j in range(q)) if q else 0.0
        z_c[:, t] = ar + ma
    pred = z_c[:, n:] + mean[:, None]
    for order in range(d, 0, -1):
        pred = np.diff(Y, n=order - 1, axis=1)[:, -1:] + np.cumsum(pred, axis=1)
    ar_full = np.concatenate([np.ones((S, 1)), -phi], axis=1)
    for _ in range(d):
        ar_full = np.concatenate([ar_full, np.zeros((S, 1))], axis=1) - np.concatenate(
            [np.zeros((S, 1)), ar_full], axis=1)
    phi_star = -ar_full[:, 1:]
    psi = np.zeros((S, h))
    psi[:, 0] = 1.0
    for j in range(1, h):
        acc = theta[:, j - 1].copy() if j <= q else np.zeros(S)
        for i in range(1, min(j, phi_star.shape[1]) + 1):
            acc += phi_star[:, i - 1] * psi[:, j - i]
        psi[:, j] = acc
    half = z * np.sqrt(sigma2[:, None] * np.cumsum(psi * psi, axis=1))
    return pred, pred - half, pred + half


def _auto_arima_block(Y, h, z, max_p, max_q, d_all):
    S = len(Y)
    score = np.full(S, np.inf)
    mean, lo, hi = np.full((S, h), np.nan), np.full((S, h), np.nan), np.full((S, h), np.nan)
    labels = np.empty(S, dtype=object)
    for d in np.unique(d_all):
        rows = np.where(d_all == d)[0]
        Yd = Y[rows]
        W = np.diff(Yd, n=d, axis=1) if d else Yd
        specs, fits = [], []
        for p in range(max_p + 1):
            for q in range(max_q + 1):
                for const in _constant_choices(d):
                    fit = _fit(W, p, q, const)
                    if fit is not None:
                        specs.append((p, q, const))
                        fits.append(fit)
        if not fits:
            continue
        aicc = np.stack([f["aicc"] for f in fits])
        choice = np.argmin(aicc, axis=0)
        score[rows] = aicc[choice, np.arange(len(rows))]
        ok = np.isfinite(score[rows])
        for i, (p, q, const) in enumerate(specs):
            sel = np.where((choice == i) & ok)[0]
            if len(sel) == 0:
                continue
            part = {k: v[sel] for k, v in fits[i].items()}
            m_, l_, h_ = _forecast(Yd[sel], W[sel], d, p, q, part, h, z)
            mean[rows[sel]], lo[rows[sel]], hi[rows[sel]] = m_, l_, h_
            labels[rows[sel]] = f"ARIMA({p},{d},{q}){' with constant' if const else ''}"
    return mean, lo, hi, labels, score


def seasonal_strength(Y: np.ndarray, m: int) -> np.ndarray:
    """Share of the variance of each row's changes that the position in the season explains."""
    X = np.diff(Y, axis=1)
    n = X.shape[1]
    rest = X.copy()
    for i in range(m):
        rest[:, i::m] -= X[:, i::m].mean(axis=1, keepdims=True)
    total = X.var(axis=1)
    return 1 - rest.var(axis=1) * n / (n - m) / np.where(total > 0, total, np.inf) - (total == 0)


def _seasonal_block(Y, h, z, m, max_p, max_q):
    """Forecast the change over one season, then add it to the season before."""
    change = Y[:, m:] - Y[:, :-m]
    centre = change.mean(axis=1, keepdims=True)
    change = change - centre
    d_all, n = differencing_orders(change, 1), change.shape[1]
    tried = []
    for weight in _SEASONAL_MA if n > 2 * m else (0.0,):
        inner = change.copy()
        for t in range(m, n):
            inner[:, t] -= weight * inner[:, t - m]
        mean, lo, _, labels, score = _auto_arima_block(inner, h, z, max_p, max_q, d_all)
        var = (mean - lo) ** 2
        whole, level = np.concatenate([inner, mean], axis=1), np.concatenate([Y, np.zeros((len(Y), h))], axis=1)
        for k in range(h):
            level[:, m + n + k] = level[:, n + k] + centre[:, 0] + whole[:, n + k] + weight * whole[:, n + k - m]
            if k >= m:  # errors of the season before, taken as independent
                var[:, k] += (1 + weight) ** 2 * var[:, k - m]
        name = f"(0,1,{int(weight != 0)})[{m}]"
        labels = np.array([None if x is None else x + name for x in labels], dtype=object)
        tried.append((level[:, m + n:], np.sqrt(var), labels, score + 2 * (weight != 0)))
    best, rows = np.argmin([t[3] for t in tried], axis=0), np.arange(len(Y))
    mean, half, labels = (np.stack([t[i] for t in tried])[best, rows] for i in range(3))
    return mean, mean - half, mean + half, labels


def auto_arima_batch(Y: np.ndarray, h: int, z: float, season_length: int = 12, max_p: int = 2, max_q: int = 2):
    """Choose differencing by KPSS and (p, q) by AICc for each row of ``Y`` and
    forecast ``h`` steps.  Seasonal orders need two seasons and some points more.
    Rows no order fits get NaN (the caller falls back)."""
    S, m = len(Y), season_length
    out = [np.full((S, h), np.nan) for _ in range(3)] + [np.empty(S, dtype=object)]
    long_enough = m > 1 and Y.shape[1] >= 2 * m + 6
    seasonal = seasonal_strength(Y, m) > STRONG_SEASON if long_enough else np.zeros(S, dtype=bool)
    for chosen in (True, False):
        rows = np.where(seasonal == chosen)[0]
        for at in range(0, len(rows), SUB_BATCH):
            part = rows[at:at + SUB_BATCH]
            fitted = (_seasonal_block(Y[part], h, z, m, max_p, max_q) if chosen else
                      _auto_arima_block(Y[part], h, z, max_p, max_q, differencing_orders(Y[part]))[:4])
            for whole, values in zip(out, fitted):
                whole[part] = values
    return tuple(out)


def auto_arima(y: np.ndarray, h: int, z: float, season_length: int = 12):
    mean, lo, hi, labels = auto_arima_batch(np.asarray(y, dtype=float)[None, :], h, z, season_length)
    if labels[0] is None:
        raise ValueError("no ARIMA order could be fitted")
    return mean[0], lo[0], hi[0], labels[0]
