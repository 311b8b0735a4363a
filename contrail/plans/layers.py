"""Silver aggregates and the Gold star-join table, and how they are stored.

Silver and Gold read Bronze flights independently.  Each Silver table is
one aggregation (one shuffle, map-side partial aggregation); Gold is a
map-only plan: the two reference tables are small and proven so before
they are broadcast, so the fact is never shuffled.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import percent, zero_if_missing
from contrail.operators.lookup import bounded_broadcast
from contrail.plans.sql_common import CLEAN_FLIGHTS_CTE

log = logging.getLogger(__name__)


def _operated():
    return F.col("cancelled") == 0


def _late():
    return F.col("departure_delay") > 0

# ------------------------------------------------------------- silver sums


def flight_sums(flights: DataFrame, keys: list[str]) -> DataFrame:
    """What the Silver tables are made of, per group; sums of several parts of the flights add up."""
    departure = F.when(_operated(), F.col("departure_delay"))
    arrival = F.when(_operated(), F.col("arrival_delay"))
    return flights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(_late()).alias("late"), F.sum("cancelled").alias("cancelled"),
        F.sum(departure).alias("departure_minutes"), F.count(departure).alias("departures_timed"),
        F.sum(arrival).alias("arrival_minutes"), F.count(arrival).alias("arrivals_timed"),
        F.count_if(_operated() & (F.col("arrival_delay") <= 15)).alias("on_time"),
        F.sum(F.when(_late(), F.col("departure_delay"))).alias("late_minutes"),
        F.sum(zero_if_missing("weather_delay")).alias("weather_minutes"))


def _volume(flights: str = "total_flights") -> list[Column]:
    return [F.col("flights").alias(flights), F.col("late").alias("total_delayed"), F.col("cancelled").alias("total_cancelled")]


def _mean(minutes: str, timed: str, name: str) -> Column:
    return F.when(F.col(timed) > 0, F.col(minutes) / F.col(timed)).alias(name)

# ------------------------------------------------------------ silver daily

DAILY_KEYS = ["year", "month", "day"]


def daily_from(sums: DataFrame, *also: str) -> DataFrame:
    return sums.select("year", "day", *_volume(), _mean("departure_minutes", "departures_timed", "avg_departure_delay"),
                       _mean("arrival_minutes", "arrivals_timed", "avg_arrival_delay"), "month", *also)


def flights_daily(flights: DataFrame) -> DataFrame:
    """Volume, delayed and cancelled counts and mean delays per calendar day.

    "Delayed" is any positive departure delay, cancelled or not; the means
    cover operated flights only.  ``month`` comes last because the stored
    table is partitioned by it.
    """
    return daily_from(flight_sums(flights, DAILY_KEYS))


FLIGHTS_DAILY_SQL = f"""
WITH {CLEAN_FLIGHTS_CTE}
SELECT year, day, CAST(count(*) AS BIGINT) AS total_flights,
       CAST(count(*) FILTER (WHERE departure_delay > 0) AS BIGINT) AS total_delayed,
       CAST(sum(cancelled) AS BIGINT) AS total_cancelled,
       avg(CASE WHEN cancelled = 0 THEN departure_delay END) AS avg_departure_delay,
       avg(CASE WHEN cancelled = 0 THEN arrival_delay END) AS avg_arrival_delay,
       month
FROM cf GROUP BY year, month, day
"""

# ---------------------------------------------------------- silver monthly


MONTHLY_KEYS = ["month", "airline"]


def monthly_from(sums: DataFrame, *also: str) -> DataFrame:
    return sums.select("month", "airline", *_volume(), _mean("arrival_minutes", "arrivals_timed", "avg_arrival_delay"),
                       percent("on_time", "flights").alias("on_time_pct"), *also)


def flights_monthly(flights: DataFrame) -> DataFrame:
    """Volume and punctuality per (month, carrier), years of a month merged.

    On time means operated and ``arrival_delay <= 15``; the percentage is
    over all flights, so cancellations and missing arrivals count against it.
    """
    return monthly_from(flight_sums(flights, MONTHLY_KEYS))


FLIGHTS_MONTHLY_SQL = f"""
WITH {CLEAN_FLIGHTS_CTE}
SELECT month, airline, CAST(count(*) AS BIGINT) AS total_flights,
       CAST(count(*) FILTER (WHERE departure_delay > 0) AS BIGINT) AS total_delayed,
       CAST(sum(cancelled) AS BIGINT) AS total_cancelled,
       avg(CASE WHEN cancelled = 0 THEN arrival_delay END) AS avg_arrival_delay,
       100.0::DOUBLE * count(*) FILTER (WHERE cancelled = 0 AND arrival_delay <= 15) / count(*) AS on_time_pct
FROM cf GROUP BY month, airline
"""

# ------------------------------------------------------- silver by airport


AIRPORT_KEYS = ["origin_airport"]


def by_airport_from(sums: DataFrame, *also: str) -> DataFrame:
    share = F.when(F.col("late_minutes") > 0, percent("weather_minutes", "late_minutes")).otherwise(F.lit(0.0))
    return sums.select("origin_airport", *_volume("total_departures"),
                       _mean("departure_minutes", "departures_timed", "avg_departure_delay"), share.alias("pct_weather_delay"), *also)


def flights_by_airport(flights: DataFrame) -> DataFrame:
    """Per origin: departures, delayed and cancelled counts, mean delay and the
    weather minutes as a percentage of positive departure-delay minutes.

    Weather minutes are summed over all rows but divided by late departures'
    minutes only, so the share can exceed 100; it is 0 when nothing left late.
    """
    return by_airport_from(flight_sums(flights, AIRPORT_KEYS))


FLIGHTS_BY_AIRPORT_SQL = f"""
WITH {CLEAN_FLIGHTS_CTE},
g AS (SELECT origin_airport, CAST(count(*) AS BIGINT) AS total_departures,
             CAST(count(*) FILTER (WHERE departure_delay > 0) AS BIGINT) AS total_delayed,
             CAST(sum(cancelled) AS BIGINT) AS total_cancelled,
             avg(CASE WHEN cancelled = 0 THEN departure_delay END) AS avg_departure_delay,
             sum(CASE WHEN departure_delay > 0 THEN departure_delay END) AS p,
             sum(coalesce(weather_delay, 0)) AS w
      FROM cf GROUP BY origin_airport)
SELECT origin_airport, total_departures, total_delayed, total_cancelled, avg_departure_delay,
       CASE WHEN p > 0 THEN 100.0::DOUBLE * w / p ELSE 0.0 END AS pct_weather_delay
FROM g
"""

# -------------------------------------------------------------------- gold

GOLD_COLUMNS = [
    "year", "month", "day", "origin_airport", "origin_airport_name", "origin_city", "origin_state",
    "destination_airport", "destination_airport_name", "airline_name", "departure_delay",
    "arrival_delay", "cancelled", "cancellation_reason", "distance", "air_system_delay",
    "airline_delay", "weather_delay", "late_aircraft_delay", "security_delay",
    "source_file", "source_line",
]


def gold_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Each flight with carrier name and origin and destination airport details.

    Left joins keep every flight; a code listed twice in a reference table
    yields one row per listed row, as a left join does.  Values are copied
    unchanged (``flights`` here is the raw table).
    """
    carriers = bounded_broadcast(airlines.select(F.col("iata_code").alias("_al"),
                                                 F.col("airline").alias("airline_name")))
    origins = bounded_broadcast(airports.select(
        F.col("iata_code").alias("_o"), F.col("airport").alias("origin_airport_name"),
        F.col("city").alias("origin_city"), F.col("state").alias("origin_state")))
    dests = bounded_broadcast(airports.select(
        F.col("iata_code").alias("_d"), F.col("airport").alias("destination_airport_name")))
    return (flights.join(carriers, flights["airline"] == carriers["_al"], "left")
            .join(origins, flights["origin_airport"] == origins["_o"], "left")
            .join(dests, flights["destination_airport"] == dests["_d"], "left")
            .select(*GOLD_COLUMNS))


GOLD_FLIGHTS_SQL = """
SELECT f.year, f.month, f.day, f.origin_airport, o.airport AS origin_airport_name, o.city AS origin_city,
       o.state AS origin_state, f.destination_airport, d.airport AS destination_airport_name,
       a.airline AS airline_name, f.departure_delay, f.arrival_delay, f.cancelled, f.cancellation_reason,
       f.distance, f.air_system_delay, f.airline_delay, f.weather_delay, f.late_aircraft_delay,
       f.security_delay, f.source_file, f.source_line
FROM flights f
LEFT JOIN airlines a ON f.airline = a.iata_code
LEFT JOIN airports o ON f.origin_airport = o.iata_code
LEFT JOIN airports d ON f.destination_airport = d.iata_code
"""

# ------------------------------------------------------------------ storage


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a layer's namespace if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def write_version(df: DataFrame, path: str, partition_by: str | None = None) -> tuple[str, int]:
    """Store a new version of a table in a folder of its own beneath ``path``.

    A partitioned table is shuffled once on its partition column so each
    partition folder is written by few tasks.  Returns the folder and the
    number of rows in it, which Parquet keeps in its files' footers.
    """
    version = f"{path}/version-{uuid.uuid4().hex[:12]}"
    if partition_by:
        df.repartition(partition_by).write.partitionBy(partition_by).parquet(version)
    else:
        df.write.parquet(version)
    rows = df.sparkSession.read.schema(df.schema).parquet(version).count()
    log.info("%d rows written to %s", rows, version)
    return version, rows


def publish(spark: SparkSession, table: str, version: str) -> None:
    """Let ``table`` name a stored version.  Files of earlier versions stay for those who still read them.

    An existing table is pointed to its new folder in one step, so readers always find it.  Only if its
    columns change, or the catalog keeps a list of its partitions, is it dropped and made again.
    """
    if spark.catalog.tableExists(table):
        listed = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Partition Provider'")
        if spark.table(table).schema == spark.read.parquet(version).schema and listed.isEmpty():
            place = version.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{place}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    # Partitions are found in the table's folder, so that a new folder brings its own.
    setting = "spark.sql.hive.manageFilesourcePartitions"
    kept = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        spark.catalog.createTable(table, path=version, source="parquet")
    finally:
        spark.conf.set(setting, kept)


def write_table(df: DataFrame, table: str, path: str,
                partition_by: str | None = None) -> tuple[DataFrame, int]:
    """Replace ``table`` by a new version beneath ``path``; the stored table and its row count.

    The earlier version stays in place until the new one is complete.
    """
    version, rows = write_version(df, path, partition_by)
    publish(df.sparkSession, table, version)
    return df.sparkSession.table(table), rows


def stored(df: DataFrame, table: DataFrame) -> DataFrame:
    """Read a stored table back with the columns and types of its definition."""
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def build_silver(spark: SparkSession, flights: DataFrame, root: str,
                 namespace: str = "silver") -> dict[str, tuple[DataFrame, int]]:
    """Write the three Silver tables under ``root``; each stored table with its row count."""
    ensure_namespace(spark, namespace, f"{root}/{namespace}")
    out = {}
    for name, build, partition in (("flights_daily", flights_daily, "month"),
                                   ("flights_monthly", flights_monthly, None),
                                   ("flights_by_airport", flights_by_airport, None)):
        df = build(flights)
        table, rows = write_table(df, f"{namespace}.{name}", f"{root}/{namespace}/{name}", partition)
        out[name] = (stored(df, table), rows)
    return out


def build_gold(spark: SparkSession, flights: DataFrame, airlines: DataFrame, airports: DataFrame,
               root: str, namespace: str = "gold", table: str = "flights_analytics") -> tuple[DataFrame, int]:
    """Write the Gold table under ``root``; the stored table with its row count."""
    ensure_namespace(spark, namespace, f"{root}/{namespace}")
    gold = gold_flights(flights, airlines, airports)
    stored_table, rows = write_table(gold, f"{namespace}.{table}", f"{root}/{namespace}/{table}")
    return stored(gold, stored_table), rows


def reconcile_layers(bronze_flights: DataFrame, daily: DataFrame, monthly: DataFrame,
                     by_airport: DataFrame, gold: DataFrame) -> DataFrame:
    """Row totals of each derived table against the Bronze flights.

    Silver totals must equal the Bronze count; Gold exceeds it exactly when
    a flight matches a code listed twice in a reference table.
    """
    parts = [
        bronze_flights.agg(F.lit(None).cast("string").alias("table_name"),
                           F.lit(None).cast("long").alias("layer_rows"),
                           F.count(F.lit(1)).alias("bronze_rows")),
        daily.agg(F.lit("flights_daily").alias("table_name"), F.sum("total_flights").alias("layer_rows")),
        monthly.agg(F.lit("flights_monthly").alias("table_name"), F.sum("total_flights").alias("layer_rows")),
        by_airport.agg(F.lit("flights_by_airport").alias("table_name"),
                       F.sum("total_departures").alias("layer_rows")),
        gold.agg(F.lit("flights_analytics").alias("table_name"), F.count(F.lit(1)).alias("layer_rows")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    # Five one-row aggregates: spread the Bronze count to the other four.
    bronze = F.max("bronze_rows").over(Window.partitionBy())
    return (rows.select("table_name", F.col("layer_rows").cast("long"), bronze.alias("bronze_rows"))
            .where(F.col("table_name").isNotNull())
            .select("table_name", "layer_rows", "bronze_rows",
                    (F.col("layer_rows") - F.col("bronze_rows")).alias("difference")))


LAYER_RECONCILIATION_SQL = """
WITH b AS (SELECT count(*) AS n FROM flights),
g AS (SELECT count(*) AS n FROM flights f
      LEFT JOIN airlines a ON f.airline = a.iata_code
      LEFT JOIN airports o ON f.origin_airport = o.iata_code
      LEFT JOIN airports d ON f.destination_airport = d.iata_code),
l AS (SELECT 'flights_daily' AS table_name, (SELECT n FROM b) AS layer_rows
      UNION ALL SELECT 'flights_monthly', (SELECT n FROM b)
      UNION ALL SELECT 'flights_by_airport', (SELECT n FROM b)
      UNION ALL SELECT 'flights_analytics', (SELECT n FROM g))
SELECT table_name, CAST(layer_rows AS BIGINT) AS layer_rows, CAST((SELECT n FROM b) AS BIGINT) AS bronze_rows,
       CAST(layer_rows - (SELECT n FROM b) AS BIGINT) AS difference
FROM l
"""
