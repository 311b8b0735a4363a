"""Data-quality checks of the three inputs, as violation reports.

Every report is one aggregation per table (one pass, partial aggregation in
each task), then a reshape of a handful of numbers.  The gate functions
raise when a report holds a non-zero count, before anything is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.lookup import bounded_broadcast
from contrail.schema import FLIGHT_DOUBLE_COLUMNS, LENGTH_LIMITS, REQUIRED_COLUMNS


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------- required nulls


def null_required_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Nulls per required column of each input, with the table's row count."""
    frames = []
    for name, cols in REQUIRED_COLUMNS.items():
        df = tables[name]
        counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(counts.unpivot(["total_rows"], cols, "column_name", "null_rows")
                      .select(F.lit(name).alias("table_name"), "column_name", "null_rows", "total_rows"))
    return union_all(frames)


NULL_REQUIRED_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows "
    f"FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items() for c in cols
)

# ----------------------------------------------------- primary key repeats


def primary_key_duplicates(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes listed more than once in a reference table."""
    frames = [
        df.groupBy("iata_code").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(name).alias("table_name"), "iata_code", "occurrences")
        for name, df in (("airlines", airlines), ("airports", airports))
    ]
    return union_all(frames)


PRIMARY_KEY_DUPLICATES_SQL = """
SELECT 'airlines' AS table_name, iata_code, CAST(count(*) AS BIGINT) AS occurrences
FROM airlines GROUP BY iata_code HAVING count(*) > 1
UNION ALL
SELECT 'airports', iata_code, CAST(count(*) AS BIGINT) FROM airports GROUP BY iata_code HAVING count(*) > 1
"""

# -------------------------------------------------------- foreign key orphans

CODE_ROLES = (("airline", "airlines"), ("origin_airport", "airports"), ("destination_airport", "airports"))


def foreign_key_orphans(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Flight codes with no exactly equal code in their reference table.

    The three code columns are counted in one pass; the anti join then runs
    on distinct codes only, against the broadcast reference codes.
    """
    roles = F.explode(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(role).alias("code")) for role, _ in CODE_ROLES]))
    used = (flights.select(roles.alias("r")).select("r.role", "r.code")
            .where(F.col("code").isNotNull())
            .groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights")))
    refs = {"airlines": airlines, "airports": airports}
    known = union_all([
        refs[table].select(F.lit(role).alias("role"), F.col("iata_code").alias("code"))
        for role, table in CODE_ROLES]).distinct()
    return used.join(bounded_broadcast(known), ["role", "code"], "left_anti")


FOREIGN_KEY_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{role}' AS role, {role} AS code, CAST(count(*) AS BIGINT) AS flights FROM flights "
    f"WHERE {role} IS NOT NULL AND {role} NOT IN (SELECT iata_code FROM {table} WHERE iata_code IS NOT NULL) "
    f"GROUP BY {role}"
    for role, table in CODE_ROLES
)

# ------------------------------------------------------ string length limits


def conform_schema_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Values longer (in characters) than the relational schema allows."""
    frames = []
    for name, limits in LENGTH_LIMITS.items():
        df = tables[name]
        aggs = []
        for c, limit in limits:
            aggs += [F.count_if(F.length(c) > limit).alias(f"{c}__too_long"),
                     F.max(F.length(c)).alias(f"{c}__longest")]
        stats = df.agg(*aggs)
        rows = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(limit).alias("max_length"),
                     F.col(f"{c}__too_long").alias("too_long"), F.col(f"{c}__longest").alias("longest"))
            for c, limit in limits]))
        frames.append(stats.select(rows.alias("r")).select(
            F.lit(name).alias("table_name"), "r.column_name", F.col("r.max_length").cast("int").alias("max_length"),
            "r.too_long", F.col("r.longest").cast("int").alias("longest")))
    return union_all(frames)


CONFORM_SCHEMA_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS INTEGER) AS max_length, "
    f"CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) AS too_long, "
    f"CAST(max(length({c})) AS INTEGER) AS longest FROM {t}"
    for t, limits in LENGTH_LIMITS.items() for c, n in limits
)

# ----------------------------------------------------------- NaN counts


def nan_value_report(raw_flights: DataFrame) -> DataFrame:
    """NaN and null counts of every floating flight column (raw rows)."""
    aggs = []
    for c in FLIGHT_DOUBLE_COLUMNS:
        aggs += [F.count_if(F.isnan(c)).alias(f"{c}__nan"), F.count_if(F.col(c).isNull()).alias(f"{c}__null")]
    stats = raw_flights.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nan").alias("nan_rows"),
                 F.col(f"{c}__null").alias("null_rows")) for c in FLIGHT_DOUBLE_COLUMNS]))
    return stats.select(rows.alias("r")).select("r.column_name", "r.nan_rows", "r.null_rows")


NAN_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE isnan({c})) AS BIGINT) AS nan_rows, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM flights"
    for c in FLIGHT_DOUBLE_COLUMNS
)

# ------------------------------------------------------------ repeated rows


def row_fingerprint(df: DataFrame) -> list:
    """Two independent hashes of every column (96 bits together).

    Floating zeros are made one value first, as grouping does; NaN hashes
    alike however it is encoded.  Hashes pass over nulls, so which columns are
    null is hashed too.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        cols.append(c)
    cols.append(F.concat(*[F.col(f.name).isNull().cast("int").cast("string") for f in df.schema.fields]))
    return [F.xxhash64(*cols).alias("_h64"), F.hash(*cols).alias("_h32")]


def repeated_flight_rows(raw_flights: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct rows and exact repeats.

    Only rows that share a file and line can repeat each other, so distinct
    rows are counted on (file, line, row fingerprint): three narrow columns
    are shuffled instead of every wide row, and copies of one row collapse
    in each task before the shuffle.  Two different rows of the same file
    and line would have to agree on both hashes to be miscounted.
    """
    distinct_rows = (raw_flights.select("source_file", "source_line", *row_fingerprint(raw_flights))
                     .groupBy("source_file", "source_line", "_h64", "_h32")
                     .agg(F.count(F.lit(1)).alias("_copies")))
    return (distinct_rows.groupBy("source_file")
            .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select("source_file", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows")))


REPEATED_FLIGHT_ROWS_SQL = """
WITH d AS (SELECT *, count(*) AS c FROM flights GROUP BY ALL)
SELECT source_file, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows
FROM d GROUP BY source_file
"""


# --------------------------------------------------------------- the gate


class ValidationError(RuntimeError):
    """Raised when a check report holds a non-zero violation count."""


def failing(report: DataFrame, count_col: str = "violations") -> list[tuple]:
    """The report rows with a positive count (a report has a few dozen rows)."""
    return [tuple(r) for r in report.where(F.col(count_col) > 0).collect()]


def assert_clean(report: DataFrame, count_col: str = "violations") -> None:
    bad = failing(report, count_col)
    if bad:
        raise ValidationError(f"{len(bad)} check(s) failed: {bad}")

