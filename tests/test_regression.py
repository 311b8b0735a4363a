"""Least squares and its statistics against NumPy and textbook identities."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from contrail.functions.stats import betainc, chi2_2_sf, f_sf, normal_quantile, t_quantile, t_two_sided_p
from contrail.plans import regression
from contrail.schema import REGRESSION_FEATURES

FEATURES = REGRESSION_FEATURES


def synthetic_design(spark, n=3000, seed=7, zero_feature=None, copies=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, (n, len(FEATURES))) * [20, 500, 5, 8, 3, 6, 1]
    if zero_feature:
        x[:, FEATURES.index(zero_feature)] = 0.0
    beta = np.array([1.5, 0.9, -0.002, 0.8, 0.7, 0.6, 0.5, 0.4])
    y = beta[0] + x @ beta[1:] + rng.normal(0, 4, n)
    rows = [("f%d" % (i % 3), i, float(y[i]), *map(float, x[i])) for i in range(n)]
    rows += rows[:copies]
    schema = "source_file string, source_line long, arrival_delay double, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema), np.column_stack([np.ones(len(rows)), [r[3:] for r in rows]]), \
        np.array([r[2] for r in rows])


@pytest.fixture(scope="module")
def fitted(spark):
    design, X, y = synthetic_design(spark, copies=40)
    return regression.fit_ols(design), X, y


def test_coefficients_and_errors_match_numpy(fitted):
    fit, X, y = fitted
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    e = y - X @ beta
    n, k = X.shape
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * (e @ e) / (n - k))
    got = regression.coefficients(fit).collect()
    assert [r["term"] for r in got] == ["const", *FEATURES]
    np.testing.assert_allclose([r["coef"] for r in got], beta, rtol=1e-8, atol=1e-10)
    np.testing.assert_allclose([r["std_err"] for r in got], se, rtol=1e-8)
    for r in got:
        assert r["p_value"] == pytest.approx(t_two_sided_p(r["t_value"], n - k))
    m = regression.fit_metrics(fit).first()
    sst = ((y - y.mean()) ** 2).sum()
    assert m["n"] == n
    assert m["r2"] == pytest.approx(1 - (e @ e) / sst, rel=1e-10)
    assert m["rmse"] == pytest.approx(math.sqrt((e @ e) / n), rel=1e-10)


def test_model_summary_formulas(fitted):
    fit, X, y = fitted
    s = regression.model_summary(fit).first()
    n, k = X.shape
    r2 = s["r2"]
    assert s["df_model"] == k - 1 and s["df_resid"] == n - k
    assert s["adj_r2"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - k))
    assert s["f_stat"] == pytest.approx((r2 / (k - 1)) / ((1 - r2) / (n - k)))
    assert s["aic"] == pytest.approx(-2 * s["log_likelihood"] + 2 * k)
    assert s["bic"] == pytest.approx(-2 * s["log_likelihood"] + k * math.log(n))


def test_intervals_are_sorted_and_use_the_t_quantile(fitted):
    fit, X, _ = fitted
    ci = regression.confidence_intervals(fit).orderBy("position").collect()
    coefs = {r["term"]: r for r in regression.coefficients(fit).collect()}
    q = t_quantile(0.975, X.shape[0] - X.shape[1])
    assert [r["position"] for r in ci] == list(range(1, 8))
    assert [r["coef"] for r in ci] == sorted(r["coef"] for r in ci)
    for r in ci:
        assert r["ci_high"] - r["coef"] == pytest.approx(q * coefs[r["term"]]["std_err"])


def test_residual_diagnostics_match_numpy(fitted):
    fit, X, y = fitted
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    pred = regression.predictions(fit).toPandas()
    e = pred.sort_values(["source_file", "source_line"])["residual"].to_numpy()
    d = regression.residual_diagnostics(fit).first()
    c = e - e.mean()
    m2, m3, m4 = (c ** 2).mean(), (c ** 3).mean(), (c ** 4).mean()
    assert d["skew"] == pytest.approx(m3 / m2 ** 1.5, abs=1e-9)
    assert d["kurtosis"] == pytest.approx(m4 / m2 ** 2, rel=1e-9)
    assert d["durbin_watson"] == pytest.approx(np.sum(np.diff(e) ** 2) / np.sum(e ** 2), rel=1e-9)
    assert d["jb_pvalue"] == pytest.approx(chi2_2_sf(d["jarque_bera"]))
    assert 0 <= d["omnibus_pvalue"] <= 1


def test_condition_number_matches_numpy(fitted):
    fit, X, _ = fitted
    eig = np.linalg.eigvalsh(X.T @ X)
    r = regression.condition_number(fit).first()
    assert r["condition_number"] == pytest.approx(math.sqrt(eig.max() / eig.min()), rel=1e-6)


def test_qq_pairs_and_grid(fitted):
    fit, _, _ = fitted
    qq = regression.residual_qq(fit, rows_per_bucket=500).orderBy("position").toPandas()
    n = len(qq)
    assert qq["position"].tolist() == list(range(1, n + 1))
    assert qq["sample"].is_monotonic_increasing
    assert qq["theoretical"].iloc[0] == pytest.approx(NormalDist().inv_cdf(1 / (n + 1)), rel=1e-9)
    grid = regression.residual_qq_approx(fit).orderBy("p").toPandas()
    assert len(grid) == 999
    exact = np.sort(qq["sample"].to_numpy())
    for p, s in zip(grid["p"], grid["sample"]):
        rank = np.searchsorted(exact, s, side="right")
        assert abs(rank - p * n) <= 0.001 * n + 1


def test_bins_cover_every_row(fitted):
    fit, X, _ = fitted
    bins = regression.fit_diagnostic_bins(fit).toPandas()
    for plot in ("fitted_vs_actual", "residual_vs_fitted"):
        part = bins[bins["plot"] == plot]
        assert part["rows"].sum() == X.shape[0]
        assert part["bin_x"].between(1, 50).all() and part["bin_y"].between(1, 50).all()


def test_singular_design_gives_minimum_norm_and_no_errors(spark):
    design, X, y = synthetic_design(spark, n=500, zero_feature="security_delay")
    fit = regression.fit_ols(design)
    got = regression.coefficients(fit).collect()
    expected = np.linalg.pinv(X) @ y
    np.testing.assert_allclose([r["coef"] for r in got], expected, rtol=1e-6, atol=1e-8)
    assert all(r["std_err"] is None for r in got)


def test_per_group_fits_match_numpy(spark):
    design, X, y = synthetic_design(spark, n=900)
    grouped = design.withColumn("airline", F.when(F.col("source_line") % 3 == 0, "A").otherwise("B"))
    out = regression.ols_by_group(grouped).toPandas()
    for code, mask in (("A", np.arange(900) % 3 == 0), ("B", np.arange(900) % 3 != 0)):
        beta, *_ = np.linalg.lstsq(X[mask], y[mask], rcond=None)
        got = out[out.airline == code].set_index("term").loc[["const", *FEATURES]]
        np.testing.assert_allclose(got["coef"], beta, rtol=1e-7, atol=1e-9)
        assert (got["n"] == mask.sum()).all()


def test_repeatable_sample_is_stable_and_sized(spark):
    design, _, _ = synthetic_design(spark, n=4000, copies=200)
    a = regression.repeatable_sample(design, 0.05, seed=3).toPandas()
    b = regression.repeatable_sample(design.repartition(7), 0.05, seed=3).toPandas()
    key = ["source_file", "source_line", "arrival_delay"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    n = 4200
    assert abs(len(a) - 0.05 * n) <= 5 * math.sqrt(0.05 * 0.95 * n)


def test_distribution_helpers():
    assert t_quantile(0.975, 10) == pytest.approx(2.2281388519649385, rel=1e-9)
    assert t_quantile(0.975, 1e7) == pytest.approx(NormalDist().inv_cdf(0.975), rel=1e-6)
    assert t_two_sided_p(2.2281388519649385, 10) == pytest.approx(0.05, rel=1e-9)
    assert f_sf(2.5 ** 2, 1, 12) == pytest.approx(t_two_sided_p(2.5, 12), rel=1e-9)
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, rel=1e-9)


def test_normal_quantile_column_matches_stdlib(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02, 0.3, 0.5, 0.77, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, q in zip(ps, got):
        assert q == pytest.approx(NormalDist().inv_cdf(p), rel=1e-12, abs=1e-12)


def test_bins_match_a_brute_force_histogram(fitted):
    fit, _, _ = fitted
    pred = regression.predictions(fit).toPandas()
    got = regression.fit_diagnostic_bins(fit, b=20).toPandas()

    def bins(v, lo, hi, b=20):
        if hi == lo:
            return np.ones(len(v), dtype=int)
        return np.minimum(b, 1 + np.floor(b * (v - lo) / (hi - lo))).astype(int)

    lo = min(pred["fitted"].min(), pred["arrival_delay"].min())
    hi = max(pred["fitted"].max(), pred["arrival_delay"].max())
    cases = {
        "fitted_vs_actual": (bins(pred["fitted"].to_numpy(), lo, hi), bins(pred["arrival_delay"].to_numpy(), lo, hi)),
        "residual_vs_fitted": (bins(pred["fitted"].to_numpy(), pred["fitted"].min(), pred["fitted"].max()),
                               bins(pred["residual"].to_numpy(), pred["residual"].min(), pred["residual"].max())),
    }
    for plot, (bx, by) in cases.items():
        expected = pd.Series(list(zip(bx, by))).value_counts().to_dict()
        part = got[got["plot"] == plot]
        assert {(r.bin_x, r.bin_y): r.rows for r in part.itertuples()} == expected


def test_unseeded_sample_fit_uses_about_five_percent(spark):
    design, X, _ = synthetic_design(spark, n=6000)
    out = regression.unseeded_sample_fit(design).toPandas()
    n = out["n"].iloc[0]
    assert abs(n - 300) <= 5 * math.sqrt(6000 * 0.05 * 0.95)
    assert set(out["term"]) == {"const", *FEATURES}
    assert out["r2"].iloc[0] > 0.5
