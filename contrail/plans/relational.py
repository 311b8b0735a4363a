"""The key-constrained relational copy: load-order ids, prefix and gate.

The relational copy numbers flights from 1 in load order (file, then line).
``contrail.operators.ordinal`` computes those numbers exactly with range
buckets, so no step sorts the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import nan_to_null
from contrail.operators.lookup import bounded_broadcast, small_result
from contrail.operators.ordinal import LOAD_ORDER_BLOCK, load_order_buckets, positions
from contrail.plans.checks import union_all
from contrail.schema import (
    FLIGHT_COLUMNS, FLIGHT_TYPES, LENGTH_LIMITS, RELATIONAL_FLIGHT_COLUMNS, REQUIRED_COLUMNS,
)


def _load_order():
    return [F.asc("source_file"), F.asc("source_line")]


def surrogate_flight_id(raw_flights: DataFrame) -> DataFrame:
    """Every flight row numbered 1..n in load order, without gaps.

    Copies share their (file, line), so they are counted per key and take
    consecutive ids.
    """
    keys = raw_flights.groupBy("source_file", "source_line").agg(F.count(F.lit(1)).alias("_copies"))
    ids = positions(keys, _load_order(), "_copies", load_order_buckets(), position="flight_id")
    return ids.select("flight_id", "source_file", "source_line")


SURROGATE_FLIGHT_ID_SQL = """
SELECT CAST(row_number() OVER (ORDER BY source_file, source_line) AS BIGINT) AS flight_id, source_file, source_line
FROM flights
"""


def first_blocks(raw_flights: DataFrame, n: int) -> Column:
    """Whether a row lies in the blocks of lines that hold the first ``n`` rows in load order.

    Rows are counted per file and block of lines, a small table.  The result
    compares file and line with constants, so the scan skips all later files.
    """
    sizes = small_result(raw_flights.groupBy(*load_order_buckets()).agg(F.count(F.lit(1)).alias("_rows")))
    before = Window.orderBy(F.asc("source_file"), F.asc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    needed = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).where(F.col("_before") < n)
    last = needed.agg(F.max(F.struct("source_file", "_block"))).first()[0]
    if last is None:
        return F.lit(False)
    file, line = F.col("source_file"), F.col("source_line")
    in_last = line.isNull() if last["_block"] is None else (
        line.isNull() | (line < (last["_block"] + 1) * LOAD_ORDER_BLOCK))
    if last["source_file"] is None:
        return file.isNull() & in_last
    return file.isNull() | (file < last["source_file"]) | ((file == last["source_file"]) & in_last)


def relational_copy_prefix(raw_flights: DataFrame, n: int = 500_000) -> DataFrame:
    """The first ``n`` rows in load order, numbered 1..n as ``flight_id``.

    Only the blocks of lines up to the prefix's end are read and put in
    order.  Copies of a row are counted, and expanded to those that fall
    inside the prefix.
    """
    head = raw_flights.where(first_blocks(raw_flights, n)).select("source_file", "source_line", *FLIGHT_COLUMNS)
    rows = nan_to_null(head).groupBy(*head.columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = rows.withColumn("_tie", F.xxhash64(*head.columns))
    numbered = positions(rows, [*_load_order(), F.asc("_tie")], "_copies", load_order_buckets(),
                         position="flight_id", limit=n)
    return numbered.select("flight_id", *RELATIONAL_FLIGHT_COLUMNS)


def _clean_sql(c: str) -> str:
    if isinstance(FLIGHT_TYPES[c], T.DoubleType):
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    return c


RELATIONAL_COPY_PREFIX_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY source_file, source_line) AS rn FROM flights)
SELECT CAST(rn AS BIGINT) AS flight_id, {", ".join(_clean_sql(c) for c in RELATIONAL_FLIGHT_COLUMNS)}
FROM r WHERE rn <= 500000
"""


def relational_gate_report(airlines: DataFrame, airports: DataFrame, flight_rows: DataFrame) -> DataFrame:
    """Violations that the relational schema would reject, per check.

    ``null`` and ``length`` for the declared columns, ``duplicate`` rows of a
    repeated reference code, ``orphan`` flight rows whose code has no
    reference row.  Zero counts are reported too.
    """
    tables = {"airlines": airlines, "airports": airports, "flights": flight_rows}
    frames = []
    for name, df in tables.items():
        aggs = [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in REQUIRED_COLUMNS[name]]
        aggs += [F.count_if(F.length(c) > limit).alias(f"length__{c}") for c, limit in LENGTH_LIMITS[name]]
        stats = df.agg(*aggs)
        checks = [f"null__{c}" for c in REQUIRED_COLUMNS[name]] + [f"length__{c}" for c, _ in LENGTH_LIMITS[name]]
        rows = F.explode(F.array(*[
            F.struct(F.lit(k.split("__")[0]).alias("check_name"), F.lit(k.split("__")[1]).alias("column_name"),
                     F.col(k).alias("violations")) for k in checks]))
        frames.append(stats.select(rows.alias("r")).select(
            F.lit(name).alias("table_name"), "r.check_name", "r.column_name", "r.violations"))
    for name in ("airlines", "airports"):
        dup = (tables[name].groupBy("iata_code").agg(F.count(F.lit(1)).alias("c"))
               .agg(F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).alias("violations")))
        frames.append(dup.select(F.lit(name).alias("table_name"), F.lit("duplicate").alias("check_name"),
                                 F.lit("iata_code").alias("column_name"), F.col("violations").cast("long")))
    carrier_codes = bounded_broadcast(airlines.select(F.col("iata_code").alias("_code")).distinct())
    airport_codes = bounded_broadcast(airports.select(F.col("iata_code").alias("_code")).distinct())
    for column, codes in (("airline", carrier_codes), ("origin_airport", airport_codes),
                          ("destination_airport", airport_codes)):
        used = (flight_rows.where(F.col(column).isNotNull()).groupBy(column)
                .agg(F.count(F.lit(1)).alias("_rows")))
        orphan = (used.join(codes, used[column] == codes["_code"], "left_anti")
                  .agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("violations")))
        frames.append(orphan.select(F.lit("flights").alias("table_name"), F.lit("orphan").alias("check_name"),
                                    F.lit(column).alias("column_name"), "violations"))
    return union_all(frames)


def refresh_relational_copy(airlines: DataFrame, airports: DataFrame, flight_rows: DataFrame,
                            url: str, properties: dict | None = None, batch_size: int = 10_000) -> DataFrame:
    """Gate the load set, then recreate and load the three relational tables.

    Returns the gate report.  Nothing is written unless every count is 0;
    carriers and airports are loaded before flights, and flights are sent in
    batches of ``batch_size`` rows.
    """
    from contrail.plans.checks import failing
    from contrail.sources.jdbc import overwrite_table

    report = relational_gate_report(airlines, airports, flight_rows).cache()
    if not failing(report):
        overwrite_table(airlines.select("iata_code", "airline"), url, "airlines", properties,
                        column_types=varchar_types("airlines"))
        overwrite_table(airports, url, "airports", properties, column_types=varchar_types("airports"))
        overwrite_table(flight_rows, url, "flights", properties, batch_size=batch_size,
                        column_types=varchar_types("flights"))
    return report


def varchar_types(table: str) -> str:
    """Declared string lengths of a relational table, for the JDBC writer."""
    return ", ".join(f"{c} VARCHAR({n})" for c, n in LENGTH_LIMITS[table])


def _gate_sql() -> str:
    prefix = ("(SELECT * FROM flights QUALIFY row_number() OVER (ORDER BY source_file, source_line) <= 500000)")
    tables = {"airlines": "airlines", "airports": "airports", "flights": prefix}
    parts = []
    for name, source in tables.items():
        for c in REQUIRED_COLUMNS[name]:
            parts.append(f"SELECT '{name}' AS table_name, 'null' AS check_name, '{c}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {source}")
        for c, limit in LENGTH_LIMITS[name]:
            parts.append(f"SELECT '{name}', 'length', '{c}', CAST(count(*) FILTER (WHERE length({c}) > {limit}) "
                         f"AS BIGINT) FROM {source}")
    for name in ("airlines", "airports"):
        parts.append(f"SELECT '{name}', 'duplicate', 'iata_code', CAST(coalesce(sum(c), 0) AS BIGINT) FROM "
                     f"(SELECT count(*) AS c FROM {name} GROUP BY iata_code HAVING count(*) > 1)")
    for column, ref in (("airline", "airlines"), ("origin_airport", "airports"), ("destination_airport", "airports")):
        parts.append(f"SELECT 'flights', 'orphan', '{column}', CAST(count(*) AS BIGINT) FROM {prefix} f "
                     f"WHERE {column} IS NOT NULL AND {column} NOT IN "
                     f"(SELECT iata_code FROM {ref} WHERE iata_code IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


# Gate report of the relational load: nulls, over-long values, repeated codes, orphans.
RELATIONAL_GATE_REPORT_SQL = _gate_sql()
