"""How delays travel through the network, and flights with unknown airport codes.

Delays pass from one leg of an aircraft to its next, and from an arriving
flight to the passengers who change there.  Airport codes missing from the
airports table are told by the company they keep: the airports they are linked
to, and how far away those are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import nan_as_null
from contrail.operators.lookup import small_result

AIRCRAFT_DAY = ["tail_number", "year", "month", "day"]


def tail_delay_propagation(legs: DataFrame) -> DataFrame:
    """Late-aircraft minutes that each leg inherited from the aircraft's leg before it that day.

    No leg inherits more than the leg before it was late.  Cancelled legs and
    legs without a tail number are left out.  Copies of a leg share its day, so
    one shuffle serves both to drop them and to order the day.
    """
    flown = legs.where((F.col("cancelled") == 0) & F.col("tail_number").isNotNull()).select(
        "leg_id", *AIRCRAFT_DAY, "scheduled_departure", nan_as_null("arrival_delay").alias("arrival_delay"),
        nan_as_null("late_aircraft_delay").alias("late_aircraft_delay"))
    once = flown.repartition(*AIRCRAFT_DAY).dropDuplicates([*AIRCRAFT_DAY, "leg_id"])
    day = Window.partitionBy(*AIRCRAFT_DAY).orderBy(F.asc_nulls_last("scheduled_departure"), "leg_id")
    before, own = F.col("previous_arrival_delay"), F.col("late_aircraft_delay")
    inherited = F.when(before.isNotNull() & own.isNotNull(), F.greatest(F.least(before, own), F.lit(0.0))).otherwise(0.0)
    return (once.withColumn("leg_no", F.row_number().over(day))
            .withColumn("previous_arrival_delay", F.lag("arrival_delay").over(day))
            .withColumn("inherited_minutes", inherited)
            .withColumn("inherited_so_far", F.sum("inherited_minutes").over(
                day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .select("leg_id", *AIRCRAFT_DAY, "leg_no", "scheduled_departure", "previous_arrival_delay",
                    "late_aircraft_delay", "inherited_minutes", "inherited_so_far"))


TAIL_DELAY_PROPAGATION_SQL = """
WITH legs AS (
    SELECT DISTINCT leg_id, tail_number, year, month, day, scheduled_departure,
           CASE WHEN NOT isnan(arrival_delay) THEN arrival_delay END AS arrival_delay,
           CASE WHEN NOT isnan(late_aircraft_delay) THEN late_aircraft_delay END AS late_aircraft_delay
    FROM aircraft_legs WHERE cancelled = 0 AND tail_number IS NOT NULL),
placed AS (
    SELECT *, row_number() OVER d AS leg_no, lag(arrival_delay) OVER d AS previous_arrival_delay
    FROM legs
    WINDOW d AS (PARTITION BY tail_number, year, month, day ORDER BY scheduled_departure NULLS LAST, leg_id)),
inherited AS (
    SELECT *, CASE WHEN previous_arrival_delay > 0 AND late_aircraft_delay > 0
                   THEN least(previous_arrival_delay, late_aircraft_delay) ELSE 0.0 END AS inherited_minutes
    FROM placed)
SELECT leg_id, tail_number, year, month, day, CAST(leg_no AS INTEGER) AS leg_no, scheduled_departure,
       previous_arrival_delay, late_aircraft_delay, CAST(inherited_minutes AS DOUBLE) AS inherited_minutes,
       CAST(sum(inherited_minutes) OVER (PARTITION BY tail_number, year, month, day ORDER BY leg_no) AS DOUBLE)
           AS inherited_so_far
FROM inherited
"""

# ---------------------------------------------------------------- connections

SHORTEST_CHANGE, LONGEST_CHANGE = 30, 180  # minutes between arrival and departure


def _minutes(clock: str) -> Column:
    """Minutes since midnight of a clock time hhmm."""
    return F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100


def missed_connections(flights: DataFrame) -> DataFrame:
    """Connections within each carrier's timetable per airport, and those that were cancelled or missed.

    Arrivals meet departures of the same slot of time, so a busy hub is spread
    over as many groups as there are slots.
    """
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(F.col("year").cast("int"), F.col("month").cast("int"),
                                        F.col("day").cast("int"), zero, zero, zero.cast("decimal(16,6)"))
    timed = flights.select(
        "source_file", "source_line", "airline", "origin_airport", "destination_airport", "cancelled",
        nan_as_null("departure_delay").alias("departure_delay"), nan_as_null("arrival_delay").alias("arrival_delay"),
        (F.unix_date(midnight.cast("date")) * 1440 + _minutes("scheduled_departure")).alias("leaves"),
        (F.unix_date(midnight.cast("date")) * 1440 + _minutes("scheduled_arrival") + F.when(
            F.col("scheduled_arrival") < F.col("scheduled_departure"), 1440).otherwise(0)).alias("lands"),
    ).dropna(subset=["airline", "origin_airport", "destination_airport", "leaves", "lands"])
    timed = timed.distinct()

    def slot(minute: Column) -> Column:
        return F.floor(minute / LONGEST_CHANGE)

    first = timed.select(
        "airline", F.col("destination_airport").alias("airport"), F.col("origin_airport").alias("came_from"), "lands",
        "arrival_delay", F.col("cancelled").alias("first_cancelled"),
        F.explode(F.sequence(slot(F.col("lands") + SHORTEST_CHANGE), slot(F.col("lands") + LONGEST_CHANGE))).alias("slot"))
    second = timed.select(
        "airline", F.col("origin_airport").alias("airport"), F.col("destination_airport").alias("goes_to"), "leaves",
        "departure_delay", F.col("cancelled").alias("second_cancelled"), slot(F.col("leaves")).alias("slot"))
    gap = F.col("leaves") - F.col("lands")
    pairs = first.join(second, ["airline", "airport", "slot"]).where(
        gap.between(SHORTEST_CHANGE, LONGEST_CHANGE) & (F.col("goes_to") != F.col("came_from")))
    ran = (F.col("first_cancelled") == 0) & (F.col("second_cancelled") == 0)
    return pairs.groupBy("airline", "airport").agg(
        F.count("*").alias("connections"),
        F.count_if((F.col("first_cancelled") == 1) | (F.col("second_cancelled") == 1)).alias("cancelled"),
        F.count_if(ran & (gap + F.col("departure_delay") - F.col("arrival_delay") < SHORTEST_CHANGE)).alias("missed"))


MISSED_CONNECTIONS_SQL = """
WITH once AS (
    SELECT DISTINCT source_file, source_line, airline, origin_airport, destination_airport, cancelled,
           scheduled_departure, scheduled_arrival,
           CASE WHEN NOT isnan(departure_delay) THEN departure_delay END AS departure_delay,
           CASE WHEN NOT isnan(arrival_delay) THEN arrival_delay END AS arrival_delay,
           TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS date
    FROM flights),
timed AS (
    SELECT *, (date - DATE '1970-01-01') * 1440 + scheduled_departure // 100 * 60 + scheduled_departure % 100 AS leaves,
           (date - DATE '1970-01-01') * 1440 + scheduled_arrival // 100 * 60 + scheduled_arrival % 100
           + CASE WHEN scheduled_arrival < scheduled_departure THEN 1440 ELSE 0 END AS lands
    FROM once WHERE date IS NOT NULL AND scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL)
SELECT a.airline, a.destination_airport AS airport, count(*) AS connections,
       count(*) FILTER (WHERE a.cancelled = 1 OR b.cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE a.cancelled = 0 AND b.cancelled = 0
                        AND b.leaves - a.lands + b.departure_delay - a.arrival_delay < 30) AS missed
FROM timed a JOIN timed b ON a.airline = b.airline AND a.destination_airport = b.origin_airport
     AND b.leaves BETWEEN a.lands + 30 AND a.lands + 180 AND b.destination_airport <> a.origin_airport
GROUP BY ALL
"""

# ---------------------------------------------------------------- airport codes


def airport_code_repair(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """For each code that the airport reference lacks, the known code that behaves like it.

    Two codes are alike if flights link them to the same airports at the same
    distances.  ``evidence`` counts these airports; ``iata_code`` is null where
    none or several known codes have the most.  Only distinct links are joined,
    whose number does not grow with the flights.
    """
    known = small_result(airports.select(F.col("iata_code").alias("code")).where("code IS NOT NULL").distinct())
    ends = F.array("origin_airport", "destination_airport")
    used = flights.select(F.explode(F.array_distinct(ends)).alias("code")).where("code IS NOT NULL").groupBy("code").agg(
        F.count("*").alias("flights"))
    orphans = used.join(known, "code", "left_anti")

    there = F.struct(F.col("origin_airport").alias("code"), F.col("destination_airport").alias("partner"))
    back = F.struct(F.col("destination_airport").alias("code"), F.col("origin_airport").alias("partner"))
    links = flights.select(F.explode(F.array(there, back)).alias("link"), nan_as_null("distance").alias("distance")).select(
        "link.*", "distance").dropna().distinct().join(known.withColumnRenamed("code", "partner"), "partner", "left_semi")
    links = links.checkpoint()
    alike = links.join(known, "code", "left_anti").join(
        links.join(known, "code", "left_semi").withColumnRenamed("code", "iata_code"), ["partner", "distance"])
    evidence = alike.groupBy("code", "iata_code").agg(F.countDistinct("partner").alias("evidence"))
    best = evidence.groupBy("code", "evidence").agg(
        F.min("iata_code").alias("iata_code"), F.count("*").alias("n")).groupBy("code").agg(
        F.max(F.struct("evidence", "n", "iata_code")).alias("best"))
    return orphans.join(best, "code", "left").select(
        "code", "flights", F.when(F.col("best.n") == 1, F.col("best.iata_code")).alias("iata_code"),
        F.coalesce("best.evidence", F.lit(0)).cast("long").alias("evidence"))


def with_repaired_codes(flights: DataFrame, repairs: DataFrame) -> DataFrame:
    """``flights`` with every code that ``repairs`` resolves replaced at both ends; all else stays."""
    resolved = small_result(repairs.where("iata_code IS NOT NULL").select("code", "iata_code"))
    rows = flights
    for end in ("origin_airport", "destination_airport"):
        new = resolved.select(F.col("code").alias(end), F.col("iata_code").alias("_repaired"))
        rows = rows.join(new, end, "left").withColumn(end, F.coalesce("_repaired", end)).drop("_repaired")
    return rows.select(flights.columns)


AIRPORT_CODE_REPAIR_SQL = """
WITH known AS (SELECT DISTINCT iata_code AS code FROM airports WHERE iata_code IS NOT NULL),
used AS (
    SELECT code, count(*) AS flights
    FROM (SELECT origin_airport AS code FROM flights
          UNION ALL
          SELECT destination_airport FROM flights WHERE destination_airport IS DISTINCT FROM origin_airport)
    WHERE code IS NOT NULL AND code NOT IN (FROM known) GROUP BY code),
links AS (
    SELECT origin_airport AS code, destination_airport AS partner, distance FROM flights WHERE NOT isnan(distance)
    UNION
    SELECT destination_airport, origin_airport, distance FROM flights WHERE NOT isnan(distance)),
evidence AS (
    SELECT o.code, k.code AS iata_code, count(DISTINCT o.partner) AS evidence
    FROM links o JOIN links k USING (partner, distance)
    WHERE o.code NOT IN (FROM known) AND k.code IN (FROM known) AND partner IN (FROM known)
    GROUP BY ALL),
best AS (
    SELECT code, evidence, min(iata_code) AS iata_code, count(*) AS n
    FROM evidence GROUP BY code, evidence
    QUALIFY evidence = max(evidence) OVER (PARTITION BY code))
SELECT code, flights, CASE WHEN n = 1 THEN iata_code END AS iata_code, coalesce(evidence, 0) AS evidence
FROM used LEFT JOIN best USING (code)
"""
