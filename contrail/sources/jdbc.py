"""Exchange tables with a relational database over JDBC.

Writes replace a table in batched inserts; reads split a numeric key into
parallel ranges.  The URL, driver and credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                    batch_size: int = 10_000, column_types: str | None = None) -> None:
    """Recreate ``table`` and insert ``df`` in batches of ``batch_size`` rows.

    ``column_types`` (such as ``"iata_code VARCHAR(10)"``) declares column
    types for the recreated table instead of the writer's defaults.
    """
    writer = df.write.mode("overwrite").option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """The result of one SQL query run by the database, as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_by_key_ranges(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
                       properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of the numeric ``key``.

    The bounds are read from the table first.  Spark's range split sends
    values below the first bound and above the last to the edge ranges, so
    every row is read exactly once even with gaps or uneven ranges.
    """
    props = properties or {}
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=max(1, num_partitions),
                           properties=props)
