"""Automatic exponential smoothing in innovations state-space form.

Forms follow Hyndman, Koehler, Snyder and Grose (2002): additive or
multiplicative errors, no, additive or damped trend, and additive
seasonality when at least two full seasons are present.  With additive
components a multiplicative-error form runs the same state recursion as
its additive-error twin (the error enters scaled by the one-step forecast),
so both are scored on the same grid; only the likelihood differs, by the
relative errors and the log of the fitted values.  Every form is the
linear model

    y_t = w'x_{t-1} + e_t,    x_t = F x_{t-1} + g e_t,

so for fixed smoothing parameters the one-step errors are linear in the
initial state, which has a closed-form least-squares value.  The smoothing
parameters are searched on a grid.  The sensitivity of the errors to the
initial state does not depend on the series, so a whole batch of series of
equal length is fitted with one set of solves; the form with the lowest
AICc wins per series.

Multiplicative trend and season are additive ones of the logarithms.  They
are tried for positive series of two seasons or more, and chosen where AICc
clearly favours them: on a steady level both kinds describe the same season.
"""

from __future__ import annotations

import itertools

import numpy as np

ALPHAS = np.array([0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.98])
BETA_SHARES = np.array([0.02, 0.1, 0.3, 0.6])
PHIS = np.array([0.8, 0.9, 0.98])
GAMMAS = np.array([0.02, 0.1, 0.3])
EQUALLY_GOOD = 2.0  # forms whose AICc differs by less are equally well supported


def _grid(trend: str, season: bool):
    rows = []
    for a in ALPHAS:
        betas = [0.0] if trend == "N" else list(a * BETA_SHARES)
        phis = [1.0] if trend != "Ad" else list(PHIS)
        gammas = [0.0] if not season else [x for x in GAMMAS if x < 1 - a]
        rows += list(itertools.product([a], betas, phis, gammas))
    arr = np.array(rows)
    return arr[:, 0], arr[:, 1], arr[:, 2], arr[:, 3]


def _form_matrices(trend: str, season: bool, m: int):
    """w, F, g of one form for every grid point."""
    alpha, beta, phi, gamma = _grid(trend, season)
    has_trend = trend != "N"
    size = 1 + has_trend + (m if season else 0)
    grid = len(alpha)
    w = np.zeros((grid, size))
    F = np.zeros((grid, size, size))
    g = np.zeros((grid, size))
    w[:, 0] = 1.0
    F[:, 0, 0] = 1.0
    g[:, 0] = alpha
    if has_trend:
        w[:, 1] = phi
        F[:, 0, 1] = phi
        F[:, 1, 1] = phi
        g[:, 1] = beta
    if season:
        s0 = 1 + has_trend
        w[:, s0 + m - 1] = 1.0
        F[:, s0, s0 + m - 1] = 1.0
        for i in range(1, m):
            F[:, s0 + i, s0 + i - 1] = 1.0
        g[:, s0] = gamma
    return w, F, g


def _fit_form(Y: np.ndarray, trend: str, season: bool, m: int) -> list[dict]:
    """Best grid point of one form, with additive and with multiplicative
    errors, for every row of ``Y`` (series x time)."""
    S, n = Y.shape
    w, F, g = _form_matrices(trend, season, m)
    G, size = w.shape
    k = 1 + (trend != "N") + (trend == "Ad") + season + size + 1
    if n - k - 1 <= 0:
        return []
    D = F - g[:, :, None] * w[:, None, :]
    x = np.zeros((S, G, size))
    M = np.broadcast_to(np.eye(size), (G, size, size)).copy()
    r = np.empty((S, G, n))
    A = np.empty((G, n, size))
    for t in range(n):
        r[:, :, t] = Y[:, t, None] - np.einsum("gs,ngs->ng", w, x)
        A[:, t, :] = np.einsum("gs,gst->gt", w, M)
        x = np.einsum("gst,ngt->ngs", D, x) + g[None, :, :] * Y[:, t, None, None]
        M = np.einsum("gst,gtu->gsu", D, M)
    inv = np.linalg.inv(np.einsum("gti,gtj->gij", A, A) + 1e-9 * np.eye(size))
    x0 = np.einsum("gij,ngj->ngi", inv, np.einsum("gti,ngt->ngi", A, r))
    e = r - np.einsum("gts,ngs->ngt", A, x0)
    sse = np.maximum(np.einsum("ngt,ngt->ng", e, e), 1e-300)
    penalty = 2 * k + 2.0 * k * (k + 1) / (n - k - 1)
    fitted = Y[:, None, :] - e
    # Multiplicative errors need positive data and positive fitted values.
    positive = np.all(fitted > 0, axis=2) & np.all(Y > 0, axis=1)[:, None]
    rel = e / np.where(fitted > 0, fitted, 1.0)
    rel_sse = np.maximum(np.einsum("ngt,ngt->ng", rel, rel), 1e-300)
    m_crit = np.where(positive, n * np.log(rel_sse) + 2 * np.sum(np.log(np.where(fitted > 0, fitted, 1.0)), axis=2),
                      np.inf)
    rows = np.arange(S)
    out = []
    for error, crit, spread in (("A", n * np.log(sse), sse), ("M", m_crit, rel_sse)):
        best = np.argmin(crit, axis=1)
        state = x[rows, best] + np.einsum("nij,nj->ni", M[best], x0[rows, best])
        out.append({"aicc": crit[rows, best] + penalty, "w": w[best], "F": F[best], "g": g[best], "state": state,
                    "sigma2": spread[rows, best] / max(n - (k - 1), 1), "error": error,
                    "label": f"ETS({error},{trend},{'A' if season else 'N'})"})
    return out


def _forecast(fit: dict, h: int, z: float):
    w, F, g, v = fit["w"], fit["F"], fit["g"], fit["state"].copy()
    S = len(v)
    mean, var = np.empty((S, h)), np.empty((S, h))
    u = g.copy()
    c_sq = np.zeros(S)
    for j in range(h):
        mean[:, j] = np.einsum("ns,ns->n", w, v)
        if j > 0:
            c = np.einsum("ns,ns->n", w, u)
            c_sq += c * c
            u = np.einsum("nij,nj->ni", F, u)
        var[:, j] = fit["sigma2"] * (1 + c_sq)
        v = np.einsum("nij,nj->ni", F, v)
    if fit["error"] == "M":
        # Relative errors: the variance scales with the square of the forecast.
        var = var * mean * mean
    half = z * np.sqrt(np.maximum(var, 0.0))
    return mean, mean - half, mean + half


def auto_ets_batch(Y: np.ndarray, h: int, z: float, season_length: int = 12):
    """Fit every admissible form to each row of ``Y``, keep the lowest AICc per
    series and forecast ``h`` steps.  Returns mean, lower, upper (S x h) and
    the chosen form per series."""
    S, n = Y.shape
    seasonal_ok = season_length > 1 and n >= 2 * season_length
    fits = [f for trend in ("N", "A", "Ad") for season in ((False, True) if seasonal_ok else (False,))
            for f in _fit_form(Y, trend, season, season_length)]
    if seasonal_ok and (Y > 0).any():
        positive = (Y > 0).all(axis=1)
        logs = np.log(np.where(positive[:, None], Y, 1.0))
        for trend in ("N", "A", "Ad"):
            for fit in _fit_form(logs, trend, True, season_length)[:1]:  # additive errors of the logarithms
                # The likelihood of the values themselves, so that all forms compare.
                fit["aicc"] = np.where(positive, fit["aicc"] + 2 * logs.sum(axis=1) + EQUALLY_GOOD, np.inf)
                fits.append(fit | {"label": f"ETS(M,{trend.replace('A', 'M')},M)", "logs": True})
    if not fits:
        raise ValueError("series too short for any exponential smoothing form")
    choice = np.argmin(np.stack([f["aicc"] for f in fits]), axis=0)
    mean, lo, hi = np.empty((S, h)), np.empty((S, h)), np.empty((S, h))
    labels = np.empty(S, dtype=object)
    for i, fit in enumerate(fits):
        rows = np.where(choice == i)[0]
        if len(rows) == 0:
            continue
        part = {key: (v[rows] if isinstance(v, np.ndarray) else v) for key, v in fit.items()}
        bounds = _forecast(part, h, z)
        mean[rows], lo[rows], hi[rows] = map(np.exp, bounds) if fit.get("logs") else bounds
        labels[rows] = fit["label"]
    return mean, lo, hi, labels


def auto_ets(y: np.ndarray, h: int, z: float, season_length: int = 12):
    mean, lo, hi, labels = auto_ets_batch(np.asarray(y, dtype=float)[None, :], h, z, season_length)
    return mean[0], lo[0], hi[0], labels[0]
