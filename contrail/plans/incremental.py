"""Bring Bronze, Silver and Gold up to date with each new drop of flights.

A drop adds its rows to Bronze and Gold.  In Silver only the groups that it touches are computed anew, from sums
that are kept with each group, so no earlier flight is read again.  All drops that wait are applied in one run, whose
number of jobs doesn't depend on how many they are.  Silver rows say from which drop on they hold and which drop
replaced them, so that every table can be read as it was after any drop.

A ledger holds one row for each applied drop and names the folder that its run wrote.  A run's rows appear in it
together, and all tables change with them: until then, and if anything fails before, readers see the state before
the run.

One run at a time may update a lake.  Folders that no ledger row names are left from failed runs.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import nan_to_null
from contrail.plans import layers

log = logging.getLogger(__name__)


class SilverTable(NamedTuple):
    keys: list[str]
    finish: Callable[[DataFrame], DataFrame]


SILVER = {
    "flights_daily": SilverTable(layers.DAILY_KEYS, layers.daily_from),
    "flights_monthly": SilverTable(layers.MONTHLY_KEYS, layers.monthly_from),
    "flights_by_airport": SilverTable(layers.AIRPORT_KEYS, layers.by_airport_from),
}
VERSION = ["sums", "since", "until"]  # what a stored Silver row was made of, its first drop and the one that replaced it
REPORT = ["source_file", "rows", "bronze_rows", "gold_rows", "days", "carrier_months", "airports"]
LEDGER_SCHEMA = ("number long, source_file string, rows long, bronze_rows long, gold_rows long, days long, "
                 "carrier_months long, airports long, folder string")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row for each applied drop, in ascending order of ``number``."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).json(f"{root}/ledger")
    except AnalysisException:  # no drop has been applied yet
        return spark.createDataFrame([], LEDGER_SCHEMA)


def read_layer(spark: SparkSession, root: str, table: str, number: int | None = None) -> DataFrame | None:
    """A table as of an applied drop, the last one unless its ``number`` is given.

    ``table`` is ``flights``, ``flights_analytics`` or a Silver table.  None before the first drop.
    """
    applied = read_ledger(spark, root)
    if number is not None:
        applied = applied.where(F.col("number") <= number)
    runs = applied.groupBy("folder").agg(F.max("number").alias("last")).orderBy("last").collect()
    if not runs:
        return None
    last = runs[-1].last
    if table in SILVER:
        rows = spark.read.parquet(f"{root}/{runs[-1].folder}/{table}")
        return rows.where((F.col("since") <= last) & (F.col("until").isNull() | (F.col("until") > last))).drop(*VERSION)
    rows = spark.read.parquet(*[f"{root}/{run.folder}/{table}" for run in runs])
    return rows.where(F.col("drop") <= last).drop("drop")


def _matches(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on keys of which null is a value like any other."""
    other = right.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = F.lit(True)
    for k in keys:
        same = same & left[k].eqNullSafe(other[f"_{k}"])
    return left.join(other, same, how)


def _updated(table: SilverTable, before: DataFrame | None, drops: DataFrame) -> DataFrame:
    """The rows after each of several drops, from the sums of each ``drop``.

    Rows that none of them touches stay as they were.  A touched group has one row more for each drop that touches it.
    """
    sums = drops.withColumnRenamed("drop", "since")
    if before is not None:
        sums = _matches(before, drops, table.keys, "left_semi").select("since", "sums.*").unionByName(sums)
    by_drop = Window.partitionBy(*table.keys).orderBy("since")
    so_far = by_drop.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    added = [F.sum(c).over(so_far).alias(c) for c in sums.columns if c not in ("since", *table.keys)]
    totals = sums.select(*table.keys, *added, "since", F.lead("since").over(by_drop).alias("until"))
    kept = F.struct(*[c for c in totals.columns if c not in ("since", "until")]).alias("sums")
    rows = table.finish(totals.select("*", kept), *VERSION)
    return rows if before is None else _matches(before, drops, table.keys, "left_anti").unionByName(rows)


def _counts(rows: DataFrame) -> dict[int, int]:
    return {r["drop"]: r["count"] for r in rows.groupBy("drop").count().collect()}


def _apply(flights: DataFrame, airlines: DataFrame, airports: DataFrame, root: str, names: list[str],
           last: Row | None) -> None:
    spark = flights.sparkSession
    folder = f"update-{uuid.uuid4().hex[:12]}"
    first = last.number + 1 if last else 1
    drops = F.broadcast(spark.createDataFrame([(n, first + i) for i, n in enumerate(names)], "source_file string, drop long"))

    flights.join(drops, "source_file").select(*flights.columns, "drop").write.parquet(f"{root}/{folder}/flights")
    rows = spark.read.parquet(f"{root}/{folder}/flights")
    gold = layers.gold_flights(rows, airlines, airports).join(drops, "source_file").select(*layers.GOLD_COLUMNS, "drop")
    gold.write.parquet(f"{root}/{folder}/flights_analytics")
    groups = []
    for name, table in SILVER.items():
        layers.flight_sums(nan_to_null(rows), ["drop", *table.keys]).write.parquet(f"{root}/{folder}/{name}_sums")
        sums = spark.read.parquet(f"{root}/{folder}/{name}_sums")
        before = spark.read.parquet(f"{root}/{last.folder}/{name}").where("until IS NULL") if last else None
        _updated(table, before, sums).write.parquet(f"{root}/{folder}/{name}")
        groups.append(_counts(sums))
    bronze_counts = _counts(rows)
    gold_counts = _counts(spark.read.parquet(f"{root}/{folder}/flights_analytics"))

    bronze_rows, gold_rows = (last.bronze_rows, last.gold_rows) if last else (0, 0)
    entries = []
    for number, source_file in enumerate(names, first):
        bronze_rows += bronze_counts[number]
        gold_rows += gold_counts[number]
        entries.append((number, source_file, bronze_counts[number], bronze_rows, gold_rows,
                        *[counts[number] for counts in groups], folder))
    # All rows in one file: they are there or they aren't.
    spark.createDataFrame(entries, LEDGER_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/ledger")
    log.info("%d drops applied: %d rows", len(names), sum(bronze_counts.values()))


def update_layers(flights: DataFrame, airlines: DataFrame, airports: DataFrame, root: str) -> DataFrame:
    """Apply every drop (``source_file``) of ``flights`` that the ledger under ``root`` doesn't hold yet.

    Drops are applied in ascending order of name, all or none, and each counts once: later rows under the name of an
    applied drop are not read.  ``flights`` are rows as delivered.  Returns one row for each drop applied so far, with its number of
    rows, the rows of Bronze and Gold after it, and the number of Silver groups it created or changed.
    """
    spark = flights.sparkSession
    applied = read_ledger(spark, root)
    waiting = flights.select("source_file").distinct().join(applied.select("source_file"), "source_file", "left_anti")
    names = sorted(r.source_file for r in waiting.collect())  # one for each delivered file
    if names:
        _apply(flights, airlines, airports, root, names, applied.orderBy(F.desc("number")).first())
    return read_ledger(spark, root).select(*REPORT)


UPDATE_REPORT_SQL = """
WITH g AS (SELECT f.source_file, count(*) AS n FROM flights f
           LEFT JOIN airlines a ON f.airline = a.iata_code
           LEFT JOIN airports o ON f.origin_airport = o.iata_code
           LEFT JOIN airports d ON f.destination_airport = d.iata_code GROUP BY f.source_file),
b AS (SELECT source_file, count(*) AS n, count(DISTINCT (year, month, day)) AS days,
             count(DISTINCT (month, airline)) AS carrier_months,
             count(DISTINCT coalesce(origin_airport, '(none)')) AS airports
      FROM flights GROUP BY source_file)
SELECT source_file, CAST(b.n AS BIGINT) AS rows,
       CAST(sum(b.n) OVER (ORDER BY source_file) AS BIGINT) AS bronze_rows,
       CAST(sum(g.n) OVER (ORDER BY source_file) AS BIGINT) AS gold_rows,
       CAST(days AS BIGINT) AS days, CAST(carrier_months AS BIGINT) AS carrier_months, CAST(airports AS BIGINT) AS airports
FROM b JOIN g USING (source_file)
"""
