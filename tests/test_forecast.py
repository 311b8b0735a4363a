"""Forecast kernels on series with known structure, and the Spark plumbing."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.models.arima import differencing_order
from contrail.models.dispatch import MODELS, forecast_one
from contrail.plans import forecast as fc

H = 9


@pytest.mark.parametrize("model", sorted(MODELS))
def test_constant_and_zero_series_are_flat(model):
    for value in (0.0, 42.0):
        mean, lo, hi, form = forecast_one(np.full(9, value), model, H)
        assert form == "constant"
        assert np.all(mean == value) and np.all(lo == value) and np.all(hi == value)


@pytest.mark.parametrize("model", sorted(MODELS))
def test_short_series_fall_back_to_naive(model):
    mean, lo, hi, form = forecast_one(np.array([3.0, 5.0]), model, H)
    assert form == "naive" and np.all(mean == 5.0)


@pytest.mark.parametrize("model", sorted(MODELS))
def test_linear_trend_is_continued(model):
    rng = np.random.default_rng(1)
    y = 100 + 10 * np.arange(9) + rng.normal(0, 0.5, 9)
    mean, lo, hi, _ = forecast_one(y, model, H)
    truth = 100 + 10 * np.arange(9, 18)
    assert np.max(np.abs(mean[:3] - truth[:3])) < 8
    assert np.all(lo <= mean) and np.all(mean <= hi)
    assert hi[-1] - lo[-1] >= hi[0] - lo[0] - 1e-9


@pytest.mark.parametrize("model", sorted(MODELS))
def test_level_series_stays_level_and_bounds_cover(model):
    rng = np.random.default_rng(2)
    hits, total = 0, 0
    for _ in range(30):
        y = 50 + rng.normal(0, 2, 12)
        mean, lo, hi, _ = forecast_one(y[:9], model, 3)
        hits += np.sum((y[9:] >= lo) & (y[9:] <= hi))
        total += 3
        assert np.all(np.abs(mean - 50) < 6)
    assert hits / total > 0.6


def test_seasonal_exponential_smoothing_with_three_seasons():
    rng = np.random.default_rng(3)
    t = np.arange(36)
    y = 200 + 30 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 1, 36)
    mean, _, _, form = forecast_one(y, "AutoETS", 12)
    assert form.endswith(",A)")
    truth = 200 + 30 * np.sin(2 * np.pi * np.arange(36, 48) / 12)
    assert np.max(np.abs(mean - truth)) < 6


def test_kpss_differences_a_random_walk_only():
    rng = np.random.default_rng(4)
    assert differencing_order(np.cumsum(rng.normal(0, 1, 60)) + 10 * np.arange(60)) >= 1
    assert differencing_order(rng.normal(0, 1, 60)) == 0


def _series_frame(spark):
    rows = []
    for uid, values in {"flat": [5.0] * 12, "zero": [0.0] * 12,
                        "trend": [10.0 + 2 * i for i in range(12)]}.items():
        for i, v in enumerate(values):
            rows.append((uid, dt.date(2015, i + 1, 1), v))
    return spark.createDataFrame(rows, "unique_id string, ds date, y double")


def test_forecast_plumbing_mae_and_best_model(spark):
    series = _series_frame(spark)
    split = fc.train_test_split(series)
    train = split.where(F.col("split") == "train").select("unique_id", "ds", "y")
    forecasts = fc.forecast(train).cache()
    got = forecasts.toPandas()
    assert len(got) == 3 * 3 * H
    assert sorted(got["ds"].unique())[0] == dt.date(2015, 10, 1)
    assert sorted(got["ds"].unique())[-1] == dt.date(2016, 6, 1)
    mae = fc.holdout_mae(forecasts, split).toPandas()
    test = split.where(F.col("split") == "test").toPandas()
    merged = got.merge(test, on=["unique_id", "ds"])
    brute = (merged.assign(err=(merged["y"] - merged["forecast"]).abs())
             .groupby(["unique_id", "model"])["err"].mean())
    for _, r in mae.iterrows():
        assert r["mae"] == pytest.approx(brute[(r["unique_id"], r["model"])])
        assert r["test_points"] == 3
    best = fc.best_model(fc.holdout_mae(forecasts, split)).toPandas().set_index("unique_id")
    for uid, row in best.iterrows():
        assert row["mae"] == pytest.approx(brute.loc[uid].min())
    horizon = fc.horizon_split(forecasts).groupBy("horizon").count().collect()
    assert {r["horizon"]: r["count"] for r in horizon} == {"test": 27, "future": 54}


def test_monthly_series_zero_fills_and_skips_null_codes(spark):
    from tests.fixtures import EIGHT_ROWS, flights_from
    series = fc.monthly_series(flights_from(spark, EIGHT_ROWS)).toPandas()
    assert (series.groupby("unique_id").size() == 12).all()
    assert series.loc[series.unique_id == "all", "y"].sum() == 7
    jan = series[(series.unique_id == "route=LAX>JFK") & (series.ds == dt.date(2015, 1, 1))]
    assert jan["y"].tolist() == [2.0]
    assert "airline=XX" not in set(series.unique_id)


def test_wide_forecasts_agree_with_long_ones(spark):
    series = _series_frame(spark)
    train = fc.train_test_split(series).where(F.col("split") == "train").select("unique_id", "ds", "y")
    wide = fc.forecast_wide(train).toPandas().set_index(["unique_id", "ds"])
    long = fc.forecast(train).toPandas()
    assert len(wide) == 3 * H
    for _, r in long.iterrows():
        row = wide.loc[(r["unique_id"], r["ds"])]
        assert row[r["model"]] == pytest.approx(r["forecast"])
        assert row[f"{r['model']}_lo_90"] == pytest.approx(r["lo_90"])
        assert row[f"{r['model']}_form"] == r["form"]


def test_interval_coverage_matches_a_brute_force_count(spark):
    series = _series_frame(spark)
    split = fc.train_test_split(series)
    train = split.where(F.col("split") == "train").select("unique_id", "ds", "y")
    forecasts = fc.forecast(train).cache()
    got = fc.interval_coverage(forecasts, split).toPandas()
    merged = forecasts.toPandas().merge(split.where(F.col("split") == "test").toPandas(), on=["unique_id", "ds"])
    merged["inside"] = (merged["y"] >= merged["lo_90"]) & (merged["y"] <= merged["hi_90"])
    for _, r in got.iterrows():
        part = merged[merged["model"] == r["model"]]
        assert r["series_kind"] in {"flat", "zero", "trend"}
        part = part[part["unique_id"] == r["series_kind"]]
        assert r["points"] == len(part) == 3
        assert r["coverage_pct"] == pytest.approx(100.0 * part["inside"].mean())


def test_arima_differences_and_integrates_a_drifting_walk():
    rng = np.random.default_rng(5)
    y = np.cumsum(3.0 + rng.normal(0, 0.3, 30)) + 100
    mean, lo, hi, form = forecast_one(y, "AutoARIMA", 6)
    assert ",1," in form or ",2," in form
    truth = y[-1] + 3.0 * np.arange(1, 7)
    assert np.max(np.abs(mean - truth)) < 3
    assert np.all(np.diff(hi - lo) > 0)


def test_every_series_survives_constant_sparse_and_single_flight_series(spark):
    from tests.fixtures import flights_from
    rows = []
    for m in range(1, 13):
        rows += [(2015, m, 1, "AA", 1, "LAX", "JFK", 10, 0.0, 0.0, 0, None, None)] * 5
        rows += [(2015, m, 2, "BB", 2, "SFO", "LAX", 10, 0.0, 0.0, 0, None, None)] * m
    rows.append((2015, 6, 3, "CC", 3, "ORD", "DEN", 10, 0.0, 0.0, 0, None, None))
    out = fc.forecast_every_series(flights_from(spark, rows), h=3).toPandas()
    ids = set(out["unique_id"])
    assert {"all", "airline=AA", "airline=BB", "airline=CC", "route=ORD>DEN", "route=LAX>JFK"} <= ids
    assert np.isfinite(out[["forecast", "lo_90", "hi_90"]].to_numpy()).all()
    flat = out[(out.unique_id == "airline=AA")]
    assert (flat["form"] == "constant").all() and (flat["forecast"] == 5.0).all()
    assert len(out) == len(ids) * 3 * 3


def test_a_growing_network_keeps_its_early_months():
    growing = {100 + i: 2**i for i in range(12)}  # over a thousandfold in a year
    assert fc.regular_span(growing) == (100, 111)
    assert fc.regular_span(growing | {112: 5, 113: 4, 50: 2048 // 20}) == (100, 111)  # stray rows
    assert fc.regular_span({7: 1}) == (7, 7)
