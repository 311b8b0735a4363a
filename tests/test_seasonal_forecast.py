"""Seasonal models: a repeated year is continued, and one faulty series leaves its neighbours alone."""

from __future__ import annotations

import numpy as np
import pytest

from contrail import jobs
from contrail.models import dispatch
from contrail.plans import forecast

YEAR = np.array([80, 75, 90, 100, 110, 140, 160, 155, 120, 105, 85, 130], dtype=float)


@pytest.mark.parametrize("model", sorted(dispatch.MODELS))
@pytest.mark.parametrize("months", [36, 45, 69])
def test_a_repeated_year_goes_on(model, months):
    y = np.resize(YEAR, months)
    mean, lo, hi, _ = dispatch.forecast_one(y, model, 9)
    expected = np.resize(YEAR, months + 9)[-9:]
    assert np.abs(mean - expected).max() <= 0.05 * YEAR.mean()
    assert (lo <= mean).all() and (mean <= hi).all()


def test_seasonal_orders_are_found_under_noise_and_growth():
    noise = np.random.default_rng(3).normal(0, 3, 60)
    y = np.resize(YEAR, 60) + 0.5 * np.arange(60) + noise
    mean, _, _, form = dispatch.forecast_one(y, "AutoARIMA", 12)
    assert form.endswith("[12]")
    assert np.abs(mean - YEAR - 0.5 * np.arange(60, 72)).mean() < 6


def test_a_season_that_grows_with_the_level_is_multiplicative():
    y = np.resize(YEAR, 60) * 1.02 ** np.arange(60) * np.exp(np.random.default_rng(4).normal(0, 0.01, 60))
    mean, _, _, form = dispatch.forecast_one(y, "AutoETS", 12)
    assert form.startswith("ETS(M,M") and form.endswith("M)")
    assert np.abs(mean / (YEAR * 1.02 ** np.arange(60, 72)) - 1).max() < 0.1


def test_a_failing_series_does_not_change_its_neighbours(monkeypatch):
    fit = dispatch.MODELS["AutoETS"]

    def fragile(Y, *rest):
        if (Y == 13).any():
            raise np.linalg.LinAlgError("singular")
        return fit(Y, *rest)

    Y = np.random.default_rng(5).normal(100, 5, (6, 9))
    before = dispatch.forecast_batch(Y, "AutoETS", 3)
    Y[2, 4] = 13
    monkeypatch.setitem(dispatch.MODELS, "AutoETS", fragile)
    after = dispatch.forecast_batch(Y, "AutoETS", 3)
    others = [0, 1, 3, 4, 5]
    np.testing.assert_allclose(after[0][others], before[0][others])
    assert after[3][2] == "naive"


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_every_reported_series_gets_nine_months_of_each_model(spark, request, folder):
    root = request.getfixturevalue(folder)
    result = jobs.seasonal_traffic_forecast(spark, root).toPandas()
    reports = spark.read.parquet(f"{root}/traffic_reports.parquet")
    keys = reports.select(forecast._series_keys().alias("k")).selectExpr("explode(k) AS k").distinct().count()
    assert len(result) == keys * 3 * 9 and not result.duplicated(["unique_id", "model", "ds"]).any()
    assert set(result.model) == {"ets", "arima", "theta"} and result.actual.notna().sum() == keys * 3 * 3
    assert ((result.lo_90 <= result.forecast) & (result.forecast <= result.hi_90)).all()
