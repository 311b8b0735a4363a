"""Every plan accepts an empty flights table and returns an empty or zero result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.plans import analytics, checks, forecast, ingest, layers, regression, relational
from contrail.schema import FLIGHT_ROW_SCHEMA


@pytest.fixture(scope="module")
def empty(spark, sf0001):
    flights = spark.createDataFrame([], FLIGHT_ROW_SCHEMA)
    airlines = spark.read.parquet(f"{sf0001}/airlines.parquet")
    airports = spark.read.parquet(f"{sf0001}/airports.parquet")
    return flights, airlines, airports


def test_analytics_and_layers(empty):
    flights, airlines, airports = empty
    for plan in (analytics.top_routes, analytics.top_cancellation_rates, analytics.worst_arrival_per_airline,
                 analytics.month_over_month, analytics.first_departures, analytics.top_routes_per_airline,
                 analytics.delay_cause_breakdown, layers.flights_daily, layers.flights_monthly,
                 layers.flights_by_airport):
        assert plan(flights).count() == 0
    assert layers.gold_flights(flights, airlines, airports).count() == 0
    assert analytics.route_delay_summary(flights, airports).count() == 0


def test_checks_and_ids(empty):
    flights, airlines, airports = empty
    report = checks.null_required_report({"airlines": airlines, "airports": airports, "flights": flights})
    assert report.where(F.col("table_name") == "flights").agg(F.sum("total_rows")).first()[0] == 0
    assert relational.surrogate_flight_id(flights).count() == 0
    assert relational.relational_copy_prefix(flights).count() == 0
    assert checks.repeated_flight_rows(flights).count() == 0


def test_regression_statistics_without_rows(empty):
    fit = regression.fit_ols(regression.regression_dataset(empty[0]))
    assert fit.n == 0
    assert regression.model_summary(fit).first()["n"] == 0
    assert regression.residual_diagnostics(fit).first()["durbin_watson"] is None
    assert regression.fit_diagnostic_bins(fit).count() == 0
    assert regression.residual_qq(fit).count() == 0


def test_forecast_and_parsing_without_rows(spark, empty, tmp_path):
    series = forecast.monthly_series(empty[0])
    assert series.count() == 0
    assert forecast.forecast(series).count() == 0
    lines = spark.createDataFrame([], "file_name string, line_no long, line string")
    accepted, rejected = ingest.ingest_csv_lines(lines, str(tmp_path / "parsed"))
    assert accepted.count() == 0 and rejected.count() == 0
