"""Small flight tables built by the tests themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.schema import AIRLINE_SCHEMA, AIRPORT_SCHEMA, FLIGHT_ROW_SCHEMA

# Eight flights covering the tricky rules: a cancelled flight with a
# departure delay, arrival exactly 15, null delays, an unknown carrier and
# destination, a month with no flights, and a second year.
EIGHT_ROWS = [
    # year, month, day, airline, flight_number, origin, destination, sched_dep, dep_delay, arr_delay,
    # cancelled, reason, weather
    (2015, 1, 1, "AA", 1, "LAX", "JFK", 10, 20.0, 15.0, 0, None, 5.0),
    (2015, 1, 1, "AA", 2, "LAX", "JFK", 10, 0.0, 16.0, 0, None, 16.0),
    (2015, 1, 1, "AA", 3, "LAX", "SFO", 30, 30.0, None, 1, "B", None),
    (2015, 1, 1, "AA", 4, "JFK", "LAX", 900, -5.0, None, 0, None, None),
    (2015, 2, 1, "AA", 5, "JFK", "LAX", 900, 4.0, 16.0, 0, None, 12.0),
    (2015, 2, 1, "MQ", 6, "SFO", "ZZZ", 1200, None, None, 1, "A", None),
    (2015, 4, 1, "MQ", 7, "SFO", "LAX", 1200, None, None, 1, None, None),
    (2016, 1, 1, "XX", 8, "LAX", "JFK", 5, -2.0, -10.0, 0, None, None),
]


def flights_from(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    full = []
    for i, (y, m, d, al, fn, o, de, sd, dd, ad, c, r, w) in enumerate(rows, start=2):
        values = dict(year=y, month=m, day=d, airline=al, flight_number=fn, origin_airport=o,
                      destination_airport=de, scheduled_departure=sd, departure_delay=dd,
                      arrival_delay=ad, cancelled=c, cancellation_reason=r, weather_delay=w,
                      source_file="drop_a.csv", source_line=i)
        full.append(tuple(values.get(f.name) for f in FLIGHT_ROW_SCHEMA.fields))
    return spark.createDataFrame(full, FLIGHT_ROW_SCHEMA)


def eight_row_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
    airlines = spark.createDataFrame([("AA", "Alpha Air"), ("MQ", "Mesa Queue")], AIRLINE_SCHEMA)
    airports = spark.createDataFrame(
        [("LAX", "Los Angeles Intl", "Los Angeles", "CA", "US", None, None),
         ("JFK", "Kennedy Intl", "New York", "NY", "US", None, None),
         ("SFO", "San Francisco Intl", "San Francisco", "CA", "US", None, None)], AIRPORT_SCHEMA)
    return flights_from(spark, EIGHT_ROWS), airlines, airports
