"""Landing raw flight data in Bronze: header checks, line parsing, validated
refresh, quarantine and chunked loads.

Raw CSV lines are parsed by Spark expressions only: a quote-aware split,
header binding by name (a small per-file header table joined to the
lines), and pattern checks before every cast.  Nothing is parsed on the
driver or in Python workers.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from contrail.operators.expand import expand_counts
from contrail.operators.lookup import small_result
from contrail.operators.ordinal import load_order_buckets, with_start
from contrail.plans.checks import ValidationError, failing
from contrail.schema import FLIGHT_COLUMNS, FLIGHT_TYPES, REQUIRED_COLUMNS, TABLE_SCHEMAS

log = logging.getLogger(__name__)

# A quoted CSV value, doubled quotes inside it included.  A quote opens a value only where a field
# begins.  Possessive repeats keep the matcher from going back, so long values are no trouble.
QUOTED_VALUE = '(?<![^,])"[^"]*+(?:""[^"]*+)*+"'
OPEN_QUOTE = '(?<![^,])"'
# Whole numbers, optionally zero-padded or with a zero fraction (0005, 1.0).
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0+)?$"
# Plain decimal numbers (12, 12.0, -.5).
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# CSV dialect of the extracts: double quotes, doubled to escape, blanks kept.
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def field_count(line: Column) -> Column:
    """Number of CSV fields: commas outside quoted values, plus one."""
    return F.size(F.split(F.regexp_replace(line, QUOTED_VALUE, ""), ","))


def unclosed(line: Column) -> Column:
    """Whether a quoted value lacks its closing quote."""
    return F.regexp_replace(line, QUOTED_VALUE, "").rlike(OPEN_QUOTE)


def csv_record(line: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV line as a struct c0, c1, ... (quotes removed)."""
    return F.from_csv(line, ", ".join(f"c{i} string" for i in range(width)), CSV_OPTIONS)


def record_fields(record: Column, width: int) -> Column:
    return F.array(*[record[f"c{i}"] for i in range(width)])


def normalise_name(name: Column) -> Column:
    return F.lower(F.trim(name))

# ------------------------------------------------------------- header check


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its normalised header names, from line 1."""
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", F.transform(F.split(F.col("line"), ","), normalise_name).alias("names")))


def csv_header_check(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the flight column contract."""
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS["flights"]])
    known = F.array(*[F.lit(c) for c in FLIGHT_COLUMNS])
    names = F.col("names")
    missing = F.filter(required, lambda c: ~F.array_contains(names, c))
    extra = F.filter(names, lambda c: ~F.array_contains(known, c))
    repeated = F.array_distinct(F.filter(names, lambda c: F.size(F.filter(names, lambda d: d == c)) > 1))
    return file_headers(lines).select(
        "file_name", F.size(names).alias("fields"),
        F.array_join(missing, ",").alias("missing"), F.array_join(extra, ",").alias("extra"),
        F.size(repeated).alias("collisions"),
        ((F.size(missing) == 0) & (F.size(repeated) == 0)).alias("ok"))


CSV_HEADER_CHECK_SQL = f"""
WITH h AS (SELECT file_name, list_transform(string_split(line, ','), lambda x: lower(trim(x))) AS names
           FROM flight_csv_lines WHERE line_no = 1),
c AS (SELECT file_name, names,
        list_filter({REQUIRED_COLUMNS['flights']}, lambda x: NOT list_contains(names, x)) AS missing_list,
        list_distinct(list_filter(names, lambda x: len(list_filter(names, lambda y: y = x)) > 1)) AS repeated
      FROM h)
SELECT file_name, CAST(len(names) AS INTEGER) AS fields,
  array_to_string(missing_list, ',') AS missing,
  array_to_string(list_filter(names, lambda x: NOT list_contains({FLIGHT_COLUMNS}, x)), ',') AS extra,
  CAST(len(repeated) AS INTEGER) AS collisions,
  len(missing_list) = 0 AND len(repeated) = 0 AS ok
FROM c
"""


# ------------------------------------------------------------ line parsing


def _typed(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, is_bad) for one raw text value of a declared type."""
    if isinstance(dtype, T.LongType):
        value = F.when(raw.rlike(INTEGER_TEXT), raw.try_cast("decimal(38,6)").try_cast("long"))
        return value, raw.isNotNull() & value.isNull()  # null too if it does not fit the type
    if isinstance(dtype, T.DoubleType):
        ok = raw.rlike(DECIMAL_TEXT)
        return F.when(ok, raw.cast("double")), raw.isNotNull() & ~ok
    return raw, F.lit(False)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Parse raw extract lines into typed flight rows bound by header name.

    One row per data line: file_name, line_no, the raw line, ``shape`` (what is
    wrong with the line as a whole, else null), ``names`` of its header, ``bad``
    (the flight columns whose value fails its type) and the 31 typed flight
    columns.  Empty lines and header lines produce no row.
    """
    positions = F.array(*[F.array_position(F.col("names"), F.lit(c)).cast("int") for c in FLIGHT_COLUMNS])
    headers = small_result(
        file_headers(lines).select(F.col("file_name").alias("_file"), "names", positions.alias("_pos")))
    widest = headers.agg(F.max(F.size("names")).alias("w")).first()["w"] or 1
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = data.join(headers, data["file_name"] == headers["_file"], "left")
    # The record is parsed in its own projection, so each line is parsed once
    # however many fields are taken from it.
    records = joined.select("file_name", "line_no", "line", "names", "_pos",
                            csv_record(F.col("line"), int(widest)).alias("_record"),
                            F.when(~unclosed(F.col("line")), field_count(F.col("line"))).alias("_width"))
    staged = records.select("file_name", "line_no", "line", "names", "_pos", "_width",
                            record_fields(F.col("_record"), int(widest)).alias("_fields"))
    # Raw text per declared column first, then types: two projections keep
    # each generated method small and every raw value computed once.
    raws = []
    for i, name in enumerate(FLIGHT_COLUMNS):
        pos = F.col("_pos")[i]
        raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        raws.append(F.when(raw.isNull() | (raw == "") | (raw == "NA"), F.lit(None).cast("string"))
                    .otherwise(raw).alias(f"_raw_{name}"))
    width_ok = F.col("names").isNotNull() & (F.col("_width") == F.size("names"))
    header_reason = (F.when(F.col("names").isNull(), F.lit("no header"))
                     .when(F.col("_width").isNull(), F.lit("unclosed quote"))
                     .when(~width_ok, F.concat(F.lit("field count "), F.col("_width").cast("string"),
                                               F.lit(" != header "), F.size("names").cast("string"))))
    texts = staged.select("file_name", "line_no", "line", "names", header_reason.alias("shape"), *raws)
    values, bad_flags = [], []
    for name in FLIGHT_COLUMNS:
        typed, bad = _typed(F.col(f"_raw_{name}"), FLIGHT_TYPES[name])
        values.append(typed.alias(name))
        bad_flags.append(F.when(bad, F.lit(name)))
    bad = F.array_compact(F.array(*bad_flags)).alias("bad")
    return texts.select("file_name", "line_no", "line", "shape", "names", bad, *values)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """``typed_lines`` with one ``reason`` in words, null when the line is accepted."""
    reason = F.coalesce(F.col("shape"), F.when(F.size("bad") > 0, F.concat(
        F.lit("bad value in "), F.array_join("bad", ","))))
    return typed_lines(lines).select("file_name", "line_no", "line", reason.alias("reason"), *FLIGHT_COLUMNS)


def ingest_csv_lines(lines: DataFrame, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse every line once and store the result split by outcome.

    ``out_path/status=accepted`` holds the typed flight rows and
    ``out_path/status=rejected`` the quarantined lines with file, line number
    and reason.  Writing once and reading back keeps the parse from being
    repeated (a filter on the outcome would otherwise be evaluated inside
    the parse for every column).  Returns (accepted, rejected).
    """
    parsed = parse_csv_lines(lines).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))
    parsed.write.mode("overwrite").partitionBy("status").parquet(out_path)
    spark = lines.sparkSession
    stored = spark.read.schema(parsed.schema).parquet(out_path)
    accepted = stored.where(F.col("status") == "accepted").select("file_name", "line_no", *FLIGHT_COLUMNS)
    rejected = stored.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason")
    return accepted, rejected


# ------------------------------------------------------------ bronze refresh


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with every value as text and header names trimmed and lower-cased."""
    df = spark.read.options(**CSV_OPTIONS).option("header", True).option("inferSchema", False).csv(path)
    names = [c.strip().lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValidationError(f"{path}: header names collide after normalising: {df.columns}")
    return df.toDF(*names)


def delivered(name: str, dtype: T.DataType | None) -> tuple[Column, Column]:
    """(typed value, is_bad) for a column of delivered text; NA is a missing number."""
    raw = F.col(name)
    if dtype is None or isinstance(dtype, T.StringType):
        return raw, F.lit(False)
    raw = F.when((raw != "") & (raw != "NA"), raw)
    if isinstance(dtype, T.LongType):
        return _typed(raw, dtype)
    value = raw.try_cast(dtype)
    return value, raw.isNotNull() & value.isNull()


def conform(df: DataFrame, table: str) -> DataFrame:
    """Apply the declared types by column name; unknown columns pass through.

    Text that does not fit its type becomes null; ``bronze_report`` counts it.
    """
    declared = {f.name: f.dataType for f in TABLE_SCHEMAS[table].fields}
    return df.select(*[delivered(c, declared.get(c))[0].alias(c) for c in df.columns])


def with_declared_columns(df: DataFrame, table: str) -> DataFrame:
    """Add every declared column the input lacks as a typed null.

    Bronze stores what was delivered; the layers built from it rely on the
    full declared schema.
    """
    missing = [f for f in TABLE_SCHEMAS[table].fields if f.name not in df.columns]
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])


def bronze_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Validation report: empty tables, absent and null required columns, text that fails its type.

    The type check has a row only for columns with violations.
    """
    frames = []
    for name, df in tables.items():
        present = [c for c in REQUIRED_COLUMNS[name] if c in df.columns]
        declared = {f.name: f.dataType for f in TABLE_SCHEMAS[name].fields}
        typed = [c for c in df.columns if df.schema[c].dataType == T.StringType()
                 and not isinstance(declared.get(c, T.StringType()), T.StringType)]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        aggs += [F.count_if(F.col(c).isNull() | (F.col(c).cast("string") == "")
                            | (F.col(c).cast("string") == "NA" if c in typed else F.lit(False))).alias(f"_null_{c}")
                 for c in present]
        aggs += [F.count_if(delivered(c, declared[c])[1]).alias(f"_type_{c}") for c in typed]
        stats = df.agg(*aggs)
        entries = [F.struct(F.lit("rows").alias("check_name"), F.lit("*").alias("column_name"),
                            F.when(F.col("_rows") == 0, 1).otherwise(0).cast("long").alias("violations"))]
        for c in REQUIRED_COLUMNS[name]:
            entries.append(F.struct(F.lit("missing").alias("check_name"), F.lit(c).alias("column_name"),
                                    F.lit(0 if c in present else 1).cast("long").alias("violations")))
            nulls = F.col(f"_null_{c}") if c in present else F.lit(0)
            entries.append(F.struct(F.lit("null").alias("check_name"), F.lit(c).alias("column_name"),
                                    nulls.cast("long").alias("violations")))
        entries += [F.struct(F.lit("type").alias("check_name"), F.lit(c).alias("column_name"),
                             F.col(f"_type_{c}").cast("long").alias("violations")) for c in typed]
        frames.append(stats.select(F.explode(F.array(*entries)).alias("r"))
                      .where((F.col("r.check_name") != "type") | (F.col("r.violations") > 0))
                      .select(F.lit(name).alias("table_name"), "r.check_name", "r.column_name", "r.violations"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def refresh_bronze(spark: SparkSession, inputs: dict[str, str], root: str,
                   namespace: str = "bronze") -> tuple[DataFrame, dict[str, int] | None]:
    """Validate the three CSV inputs as a whole, then overwrite the Bronze tables.

    Every input must exist before anything is read for writing; every row is
    validated before the first write; the tables are replaced only when the
    report is all zero.  Returns the report and the rows written per table
    (None when the gate failed).
    """
    from contrail.plans.layers import ensure_namespace, publish, write_version

    unknown = sorted(set(inputs) - set(REQUIRED_COLUMNS))
    if unknown:
        raise ValidationError(f"no column contract for input table(s) {unknown}")
    for table in ("airlines", "airports", "flights"):
        if table not in inputs:
            raise ValidationError(f"no input given for {table}")
    frames = {}
    for table in ("airlines", "airports", "flights"):
        try:
            frames[table] = read_headed_csv(spark, inputs[table])
        except AnalysisException as err:
            raise FileNotFoundError(f"input for {table} not found: {inputs[table]}") from err
    report = bronze_report(frames).cache()
    if failing(report):
        log.error("bronze refresh rejected: %s", failing(report))
        return report, None
    ensure_namespace(spark, namespace, f"{root}/{namespace}")
    # All new versions are complete before the first table changes.
    versions = {table: write_version(conform(frames[table], table), f"{root}/{namespace}/{table}")
                for table in ("airlines", "airports", "flights")}
    for table, (version, _) in versions.items():
        publish(spark, f"{namespace}.{table}", version)
    return report, {table: rows for table, (_, rows) in versions.items()}

# ---------------------------------------------------------------- quarantine


def quarantine_flights(raw_flights: DataFrame, root: str) -> DataFrame:
    """Load rows with all required columns; set the rest aside with a reason.

    Writes ``root/flights`` (accepted, unchanged) and ``root/flights_quarantine``
    (every input column plus ``reason``) and returns per-file counts read
    back from what was written.
    """
    required = REQUIRED_COLUMNS["flights"]
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    tagged = raw_flights.withColumn("reason", reason)
    accepted_path, rejected_path = f"{root}/flights", f"{root}/flights_quarantine"
    tagged.where(F.col("reason") == "").drop("reason").write.mode("overwrite").parquet(accepted_path)
    tagged.where(F.col("reason") != "").write.mode("overwrite").parquet(rejected_path)
    spark = raw_flights.sparkSession
    loaded = spark.read.parquet(accepted_path).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_loaded"))
    rejected = spark.read.parquet(rejected_path).groupBy("source_file").agg(F.count(F.lit(1)).alias("rows_rejected"))
    counts = loaded.join(rejected, "source_file", "full_outer").na.fill(0, ["rows_loaded", "rows_rejected"])
    return counts.select("source_file", (F.col("rows_loaded") + F.col("rows_rejected")).alias("rows_read"),
                         "rows_loaded", "rows_rejected")


BRONZE_FLIGHTS_QUARANTINE_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows_read,
  CAST(count(*) FILTER (WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND airline IS NOT NULL
       AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL) AS BIGINT) AS rows_loaded,
  CAST(count(*) FILTER (WHERE year IS NULL OR month IS NULL OR day IS NULL OR airline IS NULL
       OR origin_airport IS NULL OR destination_airport IS NULL) AS BIGINT) AS rows_rejected
FROM flights GROUP BY source_file
"""

# --------------------------------------------------------------- chunk load


# Chunks ``first`` to ``end`` (exclusive), and the table's rows before and after them.
APPEND_SCHEMA = "number long, first long, end long, before long, after long"


def assign_chunks(raw_flights: DataFrame, chunk_rows: int) -> DataFrame:
    """Tag every row with its chunk: load-order position div ``chunk_rows``.

    Only narrow keys (file, line and a hash of the row) are counted and put in
    order.  They yield, per block of lines, the key at which each chunk
    begins; each row finds its chunk there without a shuffle.  Copies that
    straddle a chunk's end are counted and dealt to the chunks by number.
    """
    row_hash = F.xxhash64(*raw_flights.columns).alias("_tie")
    keys = raw_flights.groupBy("source_file", "source_line", row_hash).agg(F.count(F.lit(1)).alias("_copies"))
    started = with_start(keys, [F.asc("source_file"), F.asc("source_line"), F.asc("_tie")], "_copies",
                         load_order_buckets(), "_start")
    key = F.struct("source_line", "_tie")
    end = F.floor((F.col("_start") + F.col("_copies") - 1) / chunk_rows)
    chunks = started.groupBy(*load_order_buckets(), F.floor(F.col("_start") / chunk_rows).alias("chunk")).agg(
        F.min(key).alias("first"),
        F.max(F.struct(key.alias("key"), F.col("_start").alias("start"), end.alias("end"))).alias("last"))
    blocks = small_result(chunks.groupBy(F.col("source_file").alias("_file"), F.col("_block").alias("_of")).agg(
        F.sort_array(F.collect_list(F.struct("first", "chunk", "last"))).alias("_chunks")))

    rows = raw_flights.select("*", row_hash, load_order_buckets()[1])
    found = rows.join(blocks, rows["source_file"].eqNullSafe(blocks["_file"]) & rows["_block"].eqNullSafe(blocks["_of"]))
    found = found.withColumn("_at", F.element_at(F.filter("_chunks", lambda c: c["first"] <= key), -1))
    straddles = (F.col("_at.last.key") == key) & (F.col("_at.last.end") > F.col("_at.chunk"))
    whole = found.where(~straddles).select(*raw_flights.columns, F.col("_at.chunk").cast("long").alias("chunk"))
    if blocks.where(F.exists("_chunks", lambda c: c["last"]["end"] > c["chunk"])).isEmpty():
        return whole
    copies = found.where(straddles).groupBy(*raw_flights.columns, F.col("_at.last.start").alias("_start")).agg(
        F.count(F.lit(1)).alias("_copies"))
    split = expand_counts(copies, "_copies", "_copy").select(
        *raw_flights.columns, F.floor((F.col("_start") + F.col("_copy")) / chunk_rows).cast("long").alias("chunk"))
    return whole.unionByName(split)


def load_in_chunks(raw_flights: DataFrame, table_path: str, work_path: str, chunk_rows: int = 500_000,
                   stop_after: int | None = None) -> DataFrame:
    """Load flights into Bronze in chunks, resuming after a stop.

    The input is tagged with chunk numbers once and staged under
    ``work_path`` (so a restart sees the same chunks).  Chunk 0 overwrites
    the table; one job then appends all later chunks.  Each append is noted
    before it starts, with the table's rows before and after it, so a
    restart tells from the table's row count whether it landed; a table
    that holds part of an append is loaded anew.  ``stop_after`` stops after
    that many chunks.  Returns rows per source_file of the finished table.
    """
    spark = raw_flights.sparkSession
    staging, notes = f"{work_path}/staging", f"{work_path}/appends"
    if not _exists(spark, f"{staging}/_SUCCESS"):
        if raw_flights.isEmpty():
            raise ValidationError("the flights input has no rows")
        # One shuffle brings a chunk's rows together; a large chunk keeps several tasks.
        tagged = assign_chunks(raw_flights, chunk_rows).hint("rebalance", "chunk")
        tagged.write.mode("overwrite").partitionBy("chunk").parquet(staging)
    staged = spark.read.parquet(staging)
    sizes = {r["chunk"]: r["n"] for r in staged.groupBy("chunk").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        raise ValidationError("the flights input has no rows")
    number, done = _landed(spark, notes, table_path)
    last = len(sizes) if stop_after is None else min(len(sizes), done + stop_after)
    for first, end in ((0, 1), (max(done, 1), last)):
        if done > first or first >= last:
            continue
        before = sum(sizes[c] for c in range(first))
        after = before + sum(sizes[c] for c in range(first, end))
        note = spark.createDataFrame([(number, first, end, before, after)], APPEND_SCHEMA)
        rows = staged.where(F.col("chunk").between(first, end - 1)).drop("chunk")
        if first == 0:  # noted afterwards: until then, the table may be an older one
            rows.write.mode("overwrite").parquet(table_path)
            note.write.mode("append").json(notes)
        else:
            note.write.mode("append").json(notes)
            rows.write.mode("append").parquet(table_path)
        number += 1
        for chunk in range(first, end):
            before += sizes[chunk]
            log.info("chunk %d: %d rows, %d accumulated", chunk, sizes[chunk], before)
    table = spark.read.parquet(table_path)
    return table.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(1).collect()
        return True
    except Exception:
        return False


def _landed(spark: SparkSession, notes: str, table_path: str) -> tuple[int, int]:
    """The next append's number, and how many chunks the table holds, by its actual row count."""
    if not _exists(spark, notes):
        return 0, 0
    latest = spark.read.schema(APPEND_SCHEMA).json(notes).orderBy(F.desc("number")).first()
    actual = spark.read.parquet(table_path).count()
    if actual == latest["after"]:
        return latest["number"] + 1, latest["end"]
    if actual == latest["before"]:
        return latest["number"] + 1, latest["first"]
    log.warning("table holds %d rows, not %d or %d; reloading from the first chunk", actual, latest["before"], latest["after"])
    return latest["number"] + 1, 0


BRONZE_FLIGHTS_CHUNKED_LOAD_SQL = """
SELECT source_file, CAST(count(*) AS BIGINT) AS rows FROM flights GROUP BY source_file
"""
