"""Hand-checked results on the eight-row fixture."""

from __future__ import annotations

import pytest

from contrail.plans import analytics, layers
from tests.fixtures import eight_row_tables

N = None


@pytest.fixture(scope="module")
def tables(spark):
    return eight_row_tables(spark)


def rows(df, order=None):
    out = [tuple(r) for r in df.collect()]
    return out if order is False else sorted(out, key=lambda r: tuple((x is None, x) for x in r))


def test_daily(tables):
    got = rows(layers.flights_daily(tables[0]))
    assert got == rows_sorted([
        (2015, 1, 4, 2, 1, 5.0, 15.5, 1), (2015, 1, 2, 1, 1, 4.0, 16.0, 2),
        (2015, 1, 1, 0, 1, N, N, 4), (2016, 1, 1, 0, 0, -2.0, -10.0, 1)])


def rows_sorted(values):
    return sorted(values, key=lambda r: tuple((x is None, x) for x in r))


def test_monthly(tables):
    got = rows(layers.flights_monthly(tables[0]))
    assert got == rows_sorted([
        (1, "AA", 4, 2, 1, 15.5, 25.0), (1, "XX", 1, 0, 0, -10.0, 100.0), (2, "AA", 1, 1, 0, 16.0, 0.0),
        (2, "MQ", 1, 0, 1, N, 0.0), (4, "MQ", 1, 0, 1, N, 0.0)])


def test_by_airport(tables):
    got = rows(layers.flights_by_airport(tables[0]))
    assert got == rows_sorted([("JFK", 2, 1, 0, -0.5, 300.0), ("LAX", 4, 2, 1, 6.0, 42.0), ("SFO", 2, 0, 2, N, 0.0)])


def test_top_routes_keeps_tie_order(tables):
    got = rows(analytics.top_routes(tables[0]), order=False)
    assert got == [("LAX", "JFK", 3), ("JFK", "LAX", 2), ("LAX", "SFO", 1), ("SFO", "LAX", 1), ("SFO", "ZZZ", 1)]


def test_cancellation_rates(tables):
    got = rows(analytics.top_cancellation_rates(tables[0]), order=False)
    assert got == [("MQ", 2, 2, 100.0), ("AA", 5, 1, 20.0), ("XX", 1, 0, 0.0)]


def test_reasons_and_late_departures(tables):
    assert rows(analytics.cancellations_by_reason(tables[0])) == [("A", 1), ("B", 1)]
    assert rows(analytics.monthly_departure_delay(tables[0])) == [(1, 20.0), (2, 4.0)]
    assert rows(analytics.top_weather_airports(tables[0]), order=False) == [("LAX", 21.0), ("JFK", 12.0), ("SFO", 0.0)]


def test_worst_arrival_keeps_ties_and_all_null_carriers(tables):
    got = rows(analytics.worst_arrival_per_airline(tables[0]))
    assert got == rows_sorted([
        ("AA", 2, "LAX", "JFK", 16.0, 1), ("AA", 5, "JFK", "LAX", 16.0, 1), ("MQ", 6, "SFO", "ZZZ", N, N),
        ("MQ", 7, "SFO", "LAX", N, N), ("XX", 8, "LAX", "JFK", -10.0, 2)])


def test_month_over_month_skips_missing_month(tables):
    got = rows(analytics.month_over_month(tables[0]), order=False)
    assert got == [(1, 5, N, N, N), (2, 2, 5, -3, -60.0), (4, 1, 2, -1, -50.0)]


def test_first_departures_default_origin_and_ranks(tables):
    got = rows(analytics.first_departures(tables[0]), order=False)
    assert got == [(1, "AA", "JFK", 10, 1), (2, "AA", "JFK", 10, 1), (3, "AA", "SFO", 30, 2)]


def test_gold_keeps_every_flight(tables):
    flights, airlines, airports = tables
    gold = layers.gold_flights(flights, airlines, airports)
    assert gold.count() == 8
    by_line = {r["source_line"]: r for r in gold.collect()}
    assert by_line[7]["destination_airport_name"] is None
    assert by_line[9]["airline_name"] is None


def test_exact_rounding_of_a_half(spark):
    from pyspark.sql import functions as F
    from contrail.functions.columns import ratio_round
    df = spark.createDataFrame([(23, 160), (-23, 160), (1, 3), (2, 3), (5, 0)], "a long, b long")
    got = [r[0] for r in df.select(ratio_round(F.col("a"), F.col("b"), 100)).collect()]
    assert got == [14.38, -14.38, 33.33, 66.67, None]
