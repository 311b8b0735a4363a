"""Read the flight tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  ``load_flights`` returns
flights with NaN turned into null, which is what every analytic query wants;
``load_raw_flights`` returns the rows exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.functions.columns import nan_to_null


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_raw_flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def load_flights(spark: SparkSession, root: str) -> DataFrame:
    """Flights with every NaN in a floating column read as null."""
    return nan_to_null(load_raw_flights(spark, root))


def load_airlines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airlines")


def load_airports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airports")


def load_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_csv_lines")
