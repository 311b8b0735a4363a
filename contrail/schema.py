"""Declared table contracts for the flight data.

The column lists, types, required columns and string length limits below are
the relational model of the three inputs.  Every reader applies them by
column name, never by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Flight columns with their types, in the order of the delivered on-time files.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("year", T.LongType()),
    ("month", T.LongType()),
    ("day", T.LongType()),
    ("day_of_week", T.LongType()),
    ("airline", T.StringType()),
    ("flight_number", T.LongType()),
    ("tail_number", T.StringType()),
    ("origin_airport", T.StringType()),
    ("destination_airport", T.StringType()),
    ("scheduled_departure", T.LongType()),
    ("departure_time", T.LongType()),
    ("departure_delay", T.DoubleType()),
    ("taxi_out", T.DoubleType()),
    ("wheels_off", T.LongType()),
    ("scheduled_time", T.DoubleType()),
    ("elapsed_time", T.DoubleType()),
    ("air_time", T.DoubleType()),
    ("distance", T.DoubleType()),
    ("wheels_on", T.LongType()),
    ("taxi_in", T.DoubleType()),
    ("scheduled_arrival", T.LongType()),
    ("arrival_time", T.LongType()),
    ("arrival_delay", T.DoubleType()),
    ("diverted", T.LongType()),
    ("cancelled", T.LongType()),
    ("cancellation_reason", T.StringType()),
    ("air_system_delay", T.DoubleType()),
    ("security_delay", T.DoubleType()),
    ("airline_delay", T.DoubleType()),
    ("late_aircraft_delay", T.DoubleType()),
    ("weather_delay", T.DoubleType()),
]
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_TYPES = dict(FLIGHT_FIELDS)
FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_FIELDS])

# Lineage columns carried by every delivered flight row.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("source_line", T.LongType()),
]
FLIGHT_ROW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FLIGHT_FIELDS + LINEAGE_FIELDS]
)

# Column order of the key-constrained relational copy of flights.
RELATIONAL_FLIGHT_COLUMNS = [
    "year", "month", "day", "day_of_week", "airline", "flight_number",
    "tail_number", "origin_airport", "destination_airport",
    "scheduled_departure", "departure_time", "departure_delay",
    "scheduled_arrival", "arrival_time", "arrival_delay", "scheduled_time",
    "elapsed_time", "air_time", "distance", "wheels_off", "taxi_out",
    "wheels_on", "taxi_in", "diverted", "cancelled", "cancellation_reason",
    "air_system_delay", "security_delay", "airline_delay",
    "late_aircraft_delay", "weather_delay",
]

FLIGHT_DOUBLE_COLUMNS = [n for n, t in FLIGHT_FIELDS if isinstance(t, T.DoubleType)]

AIRLINE_SCHEMA = T.StructType([
    T.StructField("iata_code", T.StringType(), True),
    T.StructField("airline", T.StringType(), True),
])
AIRPORT_SCHEMA = T.StructType([
    T.StructField("iata_code", T.StringType(), True),
    T.StructField("airport", T.StringType(), True),
    T.StructField("city", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("latitude", T.DoubleType(), True),
    T.StructField("longitude", T.DoubleType(), True),
])

TABLE_SCHEMAS = {
    "airlines": AIRLINE_SCHEMA,
    "airports": AIRPORT_SCHEMA,
    "flights": FLIGHT_ROW_SCHEMA,
}

# Columns that must be present and non-null in each input.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "airlines": ["iata_code", "airline"],
    "airports": ["iata_code", "airport", "city", "state"],
    "flights": ["year", "month", "day", "airline", "origin_airport", "destination_airport"],
}

# String length limits, in characters, of the relational schema.
LENGTH_LIMITS: dict[str, list[tuple[str, int]]] = {
    "airlines": [("iata_code", 10), ("airline", 255)],
    "airports": [("iata_code", 10), ("airport", 255), ("city", 255), ("state", 10), ("country", 100)],
    "flights": [
        ("airline", 10), ("tail_number", 20), ("origin_airport", 10),
        ("destination_airport", 10), ("cancellation_reason", 5),
    ],
}

# Delay minutes attributed to a cause; present only on late arrivals.
DELAY_CAUSES = [
    "air_system_delay", "security_delay", "airline_delay",
    "late_aircraft_delay", "weather_delay",
]

# The arrival-delay regression: label and features, in model order.
REGRESSION_LABEL = "arrival_delay"
REGRESSION_FEATURES = [
    "departure_delay", "distance", "air_system_delay", "airline_delay",
    "weather_delay", "late_aircraft_delay", "security_delay",
]
