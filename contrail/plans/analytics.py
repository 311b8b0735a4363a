"""Ranking and trend questions about routes, carriers and airports.

Every function takes the flights DataFrame (NaN already read as null, see
``contrail.sources.tables.load_flights``) and returns a lazy DataFrame.
Each aggregate is one hash aggregation with a map-side partial step, so a
hot airport or carrier is reduced inside every task before the shuffle.
Top-k results are planned as per-task partial top-k, and the only windows
run over aggregated rows, never over raw flights without a partition key.

Tie-breaking is explicit wherever the order decides which rows are kept:
group keys ascending, nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import percent, ratio_round, zero_if_missing
from contrail.operators.change import with_previous
from contrail.operators.lookup import bounded_broadcast, name_per_code, small_result
from contrail.operators.topk import asc_keys, top_k, top_k_per_group
from contrail.plans.sql_common import CLEAN_FLIGHTS_CTE, round2_ratio_sql
from contrail.schema import DELAY_CAUSES

# ---------------------------------------------------------------- top routes


def top_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest directed routes, cancelled flights included."""
    counts = (flights.groupBy("origin_airport", "destination_airport")
              .agg(F.count(F.lit(1)).alias("total_flights")))
    return top_k(counts, k, [F.desc("total_flights"), *asc_keys("origin_airport", "destination_airport")])


TOP_ROUTES_SQL = """
SELECT origin_airport, destination_airport, CAST(count(*) AS BIGINT) AS total_flights
FROM flights GROUP BY origin_airport, destination_airport
ORDER BY total_flights DESC, origin_airport ASC NULLS LAST, destination_airport ASC NULLS LAST
LIMIT 10
"""

# ------------------------------------------------------ cancellation rates


def top_cancellation_rates(flights: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` carriers with the highest cancelled share, exactly rounded."""
    per_airline = flights.groupBy("airline").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(F.col("cancelled") == 1).alias("total_cancelled"))
    rated = per_airline.withColumn(
        "cancellation_percentage", ratio_round("total_cancelled", "total_flights", 100))
    return top_k(rated, k, [F.desc("cancellation_percentage"), F.asc_nulls_last("airline")])


TOP_CANCELLATION_RATES_SQL = f"""
WITH g AS (
  SELECT airline, CAST(count(*) AS BIGINT) AS total_flights,
         CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS total_cancelled
  FROM flights GROUP BY airline)
SELECT airline, total_flights, total_cancelled,
       {round2_ratio_sql('total_cancelled', 'total_flights', 100)} AS cancellation_percentage
FROM g ORDER BY cancellation_percentage DESC, airline ASC NULLS LAST LIMIT 5
"""

# ------------------------------------------------- cancellations by reason


def cancellations_by_reason(flights: DataFrame) -> DataFrame:
    """Rows per recorded cancellation reason, as stored, largest first."""
    return (flights.where(F.col("cancellation_reason").isNotNull())
            .groupBy("cancellation_reason").agg(F.count(F.lit(1)).alias("total_cancelled"))
            .orderBy(F.desc("total_cancelled"), F.asc("cancellation_reason")))


CANCELLATIONS_BY_REASON_SQL = """
SELECT cancellation_reason, CAST(count(*) AS BIGINT) AS total_cancelled
FROM flights WHERE cancellation_reason IS NOT NULL
GROUP BY cancellation_reason ORDER BY total_cancelled DESC, cancellation_reason
"""

# ------------------------------------------------- monthly departure delay


def monthly_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay of operated flights that left late, per month of year."""
    late = flights.where((F.col("cancelled") == 0) & (F.col("departure_delay") > 0))
    per_month = late.groupBy("month").agg(
        F.sum(F.col("departure_delay").cast("decimal(30,6)")).alias("_minutes"),
        F.count(F.lit(1)).alias("_rows"))
    return (per_month.select("month", ratio_round("_minutes", "_rows").alias("avg_departure_delay"))
            .orderBy("month"))


MONTHLY_DEPARTURE_DELAY_SQL = f"""
WITH {CLEAN_FLIGHTS_CTE},
g AS (SELECT month, sum(CAST(departure_delay AS BIGINT)) AS s, count(*) AS n
      FROM cf WHERE cancelled = 0 AND departure_delay > 0 GROUP BY month)
SELECT month, {round2_ratio_sql('s', 'n')} AS avg_departure_delay FROM g ORDER BY month
"""

# ---------------------------------------------------- top weather airports


def top_weather_airports(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` origins with the most weather minutes (missing counts as 0)."""
    per_origin = flights.groupBy("origin_airport").agg(
        F.sum(zero_if_missing("weather_delay")).alias("total_weather_delay"))
    return top_k(per_origin, k, [F.desc("total_weather_delay"), F.asc_nulls_last("origin_airport")])


TOP_WEATHER_AIRPORTS_SQL = f"""
WITH {CLEAN_FLIGHTS_CTE}
SELECT origin_airport, CAST(sum(coalesce(weather_delay, 0)) AS DOUBLE) AS total_weather_delay
FROM cf GROUP BY origin_airport
ORDER BY total_weather_delay DESC, origin_airport ASC NULLS LAST LIMIT 10
"""

# ----------------------------------------------- worst arrival per airline


def worst_arrival_per_airline(flights: DataFrame) -> DataFrame:
    """Each carrier's flights with its largest arrival delay, ties kept.

    The per-carrier maximum is a small aggregate joined back to the flights
    (a hot carrier never lands in one task).  A carrier whose arrivals are
    all null keeps all its rows.  ``rank`` is the dense rank of the delay
    across the output, computed on the distinct delays only.
    """
    worst = (flights.groupBy("airline")
             .agg(F.max("arrival_delay").alias("_worst"))
             .withColumnRenamed("airline", "_airline"))
    worst = small_result(worst)
    kept = (flights.join(worst, flights["airline"].eqNullSafe(worst["_airline"]))
            .where(F.col("_worst").isNull() | (F.col("arrival_delay") == F.col("_worst")))
            .select("airline", "flight_number", "origin_airport",
                    "destination_airport", "arrival_delay"))
    delays = worst.where(F.col("_worst").isNotNull()).select(F.col("_worst").alias("arrival_delay")).distinct()
    ranks = delays.withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.desc("arrival_delay"))).cast("int"))
    return (kept.join(bounded_broadcast(ranks), "arrival_delay", "left")
            .select("airline", "flight_number", "origin_airport", "destination_airport",
                    "arrival_delay", "rank"))


WORST_ARRIVAL_PER_AIRLINE_SQL = f"""
WITH {CLEAN_FLIGHTS_CTE},
m AS (SELECT airline, max(arrival_delay) AS mx FROM cf GROUP BY airline),
k AS (SELECT cf.airline, flight_number, origin_airport, destination_airport, arrival_delay
      FROM cf JOIN m ON cf.airline IS NOT DISTINCT FROM m.airline
      WHERE m.mx IS NULL OR cf.arrival_delay = m.mx)
SELECT airline, flight_number, origin_airport, destination_airport, arrival_delay,
       CAST(CASE WHEN arrival_delay IS NOT NULL
            THEN dense_rank() OVER (ORDER BY arrival_delay DESC NULLS LAST) END AS INTEGER) AS rank
FROM k
"""

# --------------------------------------------------------- month over month


def month_over_month(flights: DataFrame) -> DataFrame:
    """Monthly totals (years merged) with change from the previous month present."""
    per_month = flights.groupBy("month").agg(F.count(F.lit(1)).alias("total_flights"))
    return (with_previous(per_month, "total_flights", ["month"], prev="prev_month_flights",
                          change="abs_change", pct="pct_change")
            .select("month", "total_flights", "prev_month_flights", "abs_change", "pct_change")
            .orderBy("month"))


MONTH_OVER_MONTH_SQL = f"""
WITH m AS (SELECT month, CAST(count(*) AS BIGINT) AS total_flights FROM flights GROUP BY month),
l AS (SELECT month, total_flights, lag(total_flights) OVER (ORDER BY month) AS prev_month_flights FROM m)
SELECT month, total_flights, prev_month_flights, total_flights - prev_month_flights AS abs_change,
       {round2_ratio_sql('total_flights - prev_month_flights', 'prev_month_flights', 100)} AS pct_change
FROM l ORDER BY month
"""

# --------------------------------------------------------- first departures

DEPARTURE_ORDER = ("scheduled_departure", "flight_number", "airline", "destination_airport")


def busiest_origin(flights: DataFrame) -> DataFrame:
    """One row: the origin with the most rows overall, ties to the smallest code."""
    counts = (flights.where(F.col("origin_airport").isNotNull())
              .groupBy("origin_airport").agg(F.count(F.lit(1)).alias("_rows")))
    return top_k(counts, 1, [F.desc("_rows"), F.asc("origin_airport")]).select("origin_airport")


def first_departures(flights: DataFrame, year: int = 2015, month: int = 1, day: int = 1,
                     origin: str | None = None, k: int = 5) -> DataFrame:
    """The first ``k`` scheduled departures from one airport on one day.

    Without ``origin`` the busiest origin is used; it is found by an
    aggregate and joined in, never collected to the driver.
    """
    on_day = flights.where((F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day))
    if origin is None:
        chosen = on_day.join(F.broadcast(busiest_origin(flights)), "origin_airport")
    else:
        chosen = on_day.where(F.col("origin_airport") == origin)
    first = top_k(chosen, k, asc_keys(*DEPARTURE_ORDER))
    rank = F.dense_rank().over(Window.orderBy(F.asc_nulls_last("scheduled_departure")))
    return first.select(
        "flight_number", "airline", "destination_airport", "scheduled_departure",
        F.when(F.col("scheduled_departure").isNotNull(), rank).cast("int").alias("rank"))


FIRST_DEPARTURES_SQL = """
WITH o AS (SELECT origin_airport FROM flights WHERE origin_airport IS NOT NULL
           GROUP BY origin_airport ORDER BY count(*) DESC, origin_airport LIMIT 1),
k AS (SELECT flight_number, airline, destination_airport, scheduled_departure
      FROM flights WHERE year = 2015 AND month = 1 AND day = 1
        AND origin_airport = (SELECT origin_airport FROM o)
      ORDER BY scheduled_departure ASC NULLS LAST, flight_number ASC NULLS LAST,
               airline ASC NULLS LAST, destination_airport ASC NULLS LAST LIMIT 5)
SELECT flight_number, airline, destination_airport, scheduled_departure,
       CAST(CASE WHEN scheduled_departure IS NOT NULL
            THEN dense_rank() OVER (ORDER BY scheduled_departure ASC NULLS LAST) END AS INTEGER) AS rank
FROM k
"""


def first_departures_every_origin_day(flights: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` scheduled departures of every (day, origin)."""
    ranked = top_k_per_group(
        flights.select("year", "month", "day", "origin_airport", *DEPARTURE_ORDER[1:], "scheduled_departure"),
        ["year", "month", "day", "origin_airport"], asc_keys(*DEPARTURE_ORDER), k)
    return ranked.select("year", "month", "day", "origin_airport", F.col("position").cast("int"),
                         "flight_number", "airline", "destination_airport", "scheduled_departure")


FIRST_DEPARTURES_EVERY_ORIGIN_DAY_SQL = """
WITH r AS (
  SELECT year, month, day, origin_airport, flight_number, airline, destination_airport, scheduled_departure,
         row_number() OVER (PARTITION BY year, month, day, origin_airport
                            ORDER BY scheduled_departure ASC NULLS LAST, flight_number ASC NULLS LAST,
                                     airline ASC NULLS LAST, destination_airport ASC NULLS LAST) AS position
  FROM flights)
SELECT year, month, day, origin_airport, CAST(position AS INTEGER) AS position, flight_number, airline,
       destination_airport, scheduled_departure
FROM r WHERE position <= 5
"""

# ---------------------------------------------------- top routes per airline


def top_routes_per_airline(flights: DataFrame, k: int = 3) -> DataFrame:
    """Every carrier's ``k`` busiest directed routes."""
    counts = (flights.groupBy("airline", "origin_airport", "destination_airport")
              .agg(F.count(F.lit(1)).alias("total_flights")))
    ranked = top_k_per_group(counts, ["airline"],
                             [F.desc("total_flights"), *asc_keys("origin_airport", "destination_airport")], k)
    return ranked.select("airline", F.col("position").cast("int"), "origin_airport",
                         "destination_airport", "total_flights")


TOP_ROUTES_PER_AIRLINE_SQL = """
WITH c AS (SELECT airline, origin_airport, destination_airport, CAST(count(*) AS BIGINT) AS total_flights
           FROM flights GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY airline ORDER BY total_flights DESC,
             origin_airport ASC NULLS LAST, destination_airport ASC NULLS LAST) AS position FROM c)
SELECT airline, CAST(position AS INTEGER) AS position, origin_airport, destination_airport, total_flights
FROM r WHERE position <= 3
"""

# --------------------------------------------- punctuality rank per month


def airline_monthly_punctuality_rank(flights: DataFrame) -> DataFrame:
    """Carriers ranked within each (year, month) by on-time percentage."""
    on_time = (F.col("cancelled") == 0) & (F.col("arrival_delay") <= 15)
    per = (flights.where(F.col("airline").isNotNull())
           .groupBy("year", "month", "airline")
           .agg(F.count(F.lit(1)).alias("total_flights"), F.count_if(on_time).alias("_on_time")))
    per = per.withColumn("on_time_pct", percent("_on_time", "total_flights"))
    w = Window.partitionBy("year", "month").orderBy(F.desc("on_time_pct"))
    return per.select("year", "month", "airline", "total_flights", "on_time_pct",
                      F.dense_rank().over(w).cast("int").alias("rank"))


AIRLINE_MONTHLY_PUNCTUALITY_RANK_SQL = f"""
WITH {CLEAN_FLIGHTS_CTE},
g AS (SELECT year, month, airline, CAST(count(*) AS BIGINT) AS total_flights,
             100.0::DOUBLE * count(*) FILTER (WHERE cancelled = 0 AND arrival_delay <= 15) / count(*) AS on_time_pct
      FROM cf WHERE airline IS NOT NULL GROUP BY year, month, airline)
SELECT year, month, airline, total_flights, on_time_pct,
       CAST(dense_rank() OVER (PARTITION BY year, month ORDER BY on_time_pct DESC) AS INTEGER) AS rank
FROM g
"""

# --------------------------------------------------- delay cause breakdown


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Minutes per delay cause and carrier with each cause's share."""
    sums = flights.groupBy("airline").agg(*[F.sum(zero_if_missing(c)).alias(c) for c in DELAY_CAUSES])
    sums = sums.withColumn("total_minutes", sum((F.col(c) for c in DELAY_CAUSES[1:]), F.col(DELAY_CAUSES[0])))
    long = sums.unpivot(["airline", "total_minutes"], DELAY_CAUSES, "cause", "minutes")
    share = F.when(F.col("total_minutes") != 0, percent("minutes", "total_minutes")).otherwise(F.lit(0.0))
    return long.select("airline", "cause", "minutes", "total_minutes", share.alias("share_pct"))


DELAY_CAUSE_BREAKDOWN_SQL = f"""
WITH {CLEAN_FLIGHTS_CTE},
s AS (SELECT airline,
        CAST(sum(coalesce(air_system_delay, 0)) AS DOUBLE) AS air_system_delay,
        CAST(sum(coalesce(security_delay, 0)) AS DOUBLE) AS security_delay,
        CAST(sum(coalesce(airline_delay, 0)) AS DOUBLE) AS airline_delay,
        CAST(sum(coalesce(late_aircraft_delay, 0)) AS DOUBLE) AS late_aircraft_delay,
        CAST(sum(coalesce(weather_delay, 0)) AS DOUBLE) AS weather_delay
      FROM cf GROUP BY airline),
t AS (SELECT *, air_system_delay + security_delay + airline_delay + late_aircraft_delay + weather_delay AS total_minutes FROM s),
u AS (UNPIVOT t ON air_system_delay, security_delay, airline_delay, late_aircraft_delay, weather_delay
      INTO NAME cause VALUE minutes)
SELECT airline, cause, minutes, total_minutes,
       CASE WHEN total_minutes <> 0 THEN 100.0::DOUBLE * minutes / total_minutes ELSE 0.0 END AS share_pct
FROM u
"""

# ------------------------------------ cancellation reasons by airline month

REASON_CODES = ("A", "B", "C", "D")


def cancellation_reasons_by_airline_month(flights: DataFrame) -> DataFrame:
    """Cancelled flights per (year, month, carrier), split by recorded reason."""
    reason = F.col("cancellation_reason")
    counts = [F.count_if(reason == code).alias(f"reason_{code.lower()}") for code in REASON_CODES]
    return (flights.where(F.col("cancelled") == 1)
            .groupBy("year", "month", "airline")
            .agg(*counts,
                 F.count_if(~reason.isin(*REASON_CODES)).alias("reason_other"),
                 F.count_if(reason.isNull()).alias("reason_missing"),
                 F.count(F.lit(1)).alias("total_cancelled")))


CANCELLATION_REASONS_BY_AIRLINE_MONTH_SQL = """
SELECT year, month, airline,
  CAST(count(*) FILTER (WHERE cancellation_reason = 'A') AS BIGINT) AS reason_a,
  CAST(count(*) FILTER (WHERE cancellation_reason = 'B') AS BIGINT) AS reason_b,
  CAST(count(*) FILTER (WHERE cancellation_reason = 'C') AS BIGINT) AS reason_c,
  CAST(count(*) FILTER (WHERE cancellation_reason = 'D') AS BIGINT) AS reason_d,
  CAST(count(*) FILTER (WHERE cancellation_reason NOT IN ('A', 'B', 'C', 'D')) AS BIGINT) AS reason_other,
  CAST(count(*) FILTER (WHERE cancellation_reason IS NULL) AS BIGINT) AS reason_missing,
  CAST(count(*) AS BIGINT) AS total_cancelled
FROM flights WHERE cancelled = 1 GROUP BY year, month, airline
"""

# -------------------------------------------------- airport traffic by role


def airport_traffic_by_role(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures and arrivals per airport code, with the airport's name.

    One pass over flights: each row yields its origin and destination
    codes, and a single aggregate counts both roles.
    """
    roles = F.explode(F.array(
        F.struct(F.col("origin_airport").alias("code"), F.lit(True).alias("is_origin")),
        F.struct(F.col("destination_airport").alias("code"), F.lit(False).alias("is_origin"))))
    traffic = (flights.select(roles.alias("r")).select("r.code", "r.is_origin")
               .where(F.col("code").isNotNull())
               .groupBy("code").agg(F.count_if(F.col("is_origin")).alias("departures"),
                                    F.count_if(~F.col("is_origin")).alias("arrivals")))
    names = bounded_broadcast(name_per_code(airports, alias="airport_name"))
    return (traffic.join(names, traffic["code"] == names["iata_code"], "left")
            .select("code", "airport_name", "departures", "arrivals"))


AIRPORT_TRAFFIC_BY_ROLE_SQL = """
WITH r AS (SELECT origin_airport AS code, 1 AS d, 0 AS a FROM flights WHERE origin_airport IS NOT NULL
           UNION ALL SELECT destination_airport, 0, 1 FROM flights WHERE destination_airport IS NOT NULL),
t AS (SELECT code, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals FROM r GROUP BY code),
n AS (SELECT iata_code, min(airport) AS airport_name FROM airports GROUP BY iata_code)
SELECT code, airport_name, departures, arrivals FROM t LEFT JOIN n ON t.code = n.iata_code
"""

# ------------------------------------------------------ route delay summary


def route_delay_summary(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Volume and mean delays per directed route, with both airport names."""
    operated = F.col("cancelled") == 0
    routes = flights.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("cancelled").alias("cancelled"),
        F.avg(F.when(operated, F.col("departure_delay"))).alias("avg_departure_delay"),
        F.avg(F.when(operated, F.col("arrival_delay"))).alias("avg_arrival_delay"))
    names = bounded_broadcast(name_per_code(airports))
    o = names.select(F.col("iata_code").alias("_o"), F.col("name").alias("origin_name"))
    d = names.select(F.col("iata_code").alias("_d"), F.col("name").alias("destination_name"))
    return (routes.join(o, routes["origin_airport"] == o["_o"], "left")
            .join(d, routes["destination_airport"] == d["_d"], "left")
            .select("origin_airport", "destination_airport", "origin_name", "destination_name",
                    "flights", "cancelled", "avg_departure_delay", "avg_arrival_delay"))


ROUTE_DELAY_SUMMARY_SQL = f"""
WITH {CLEAN_FLIGHTS_CTE},
r AS (SELECT origin_airport, destination_airport, CAST(count(*) AS BIGINT) AS flights,
             CAST(sum(cancelled) AS BIGINT) AS cancelled,
             avg(CASE WHEN cancelled = 0 THEN departure_delay END) AS avg_departure_delay,
             avg(CASE WHEN cancelled = 0 THEN arrival_delay END) AS avg_arrival_delay
      FROM cf GROUP BY origin_airport, destination_airport),
n AS (SELECT iata_code, min(airport) AS name FROM airports GROUP BY iata_code)
SELECT origin_airport, destination_airport, o.name AS origin_name, d.name AS destination_name,
       flights, cancelled, avg_departure_delay, avg_arrival_delay
FROM r LEFT JOIN n o ON r.origin_airport = o.iata_code LEFT JOIN n d ON r.destination_airport = d.iata_code
"""

# --------------------------------------------------- monthly airline change


def monthly_airline_change(flights: DataFrame) -> DataFrame:
    """Each carrier's (year, month) count with change from its previous month present."""
    per = (flights.where(F.col("airline").isNotNull())
           .groupBy("airline", "year", "month").agg(F.count(F.lit(1)).alias("total_flights")))
    return (with_previous(per, "total_flights", ["year", "month"], ["airline"], prev="prev_flights",
                          change="abs_change", pct="pct_change")
            .select("airline", "year", "month", "total_flights", "prev_flights", "abs_change", "pct_change"))


MONTHLY_AIRLINE_CHANGE_SQL = f"""
WITH m AS (SELECT airline, year, month, CAST(count(*) AS BIGINT) AS total_flights
           FROM flights WHERE airline IS NOT NULL GROUP BY airline, year, month),
l AS (SELECT *, lag(total_flights) OVER (PARTITION BY airline ORDER BY year, month) AS prev_flights FROM m)
SELECT airline, year, month, total_flights, prev_flights, total_flights - prev_flights AS abs_change,
       {round2_ratio_sql('total_flights - prev_flights', 'prev_flights', 100)} AS pct_change
FROM l
"""

# ------------------------------------------ daily airport departure change


def daily_airport_departure_change(flights: DataFrame) -> DataFrame:
    """Departures per origin and day with change from the previous day present."""
    per = (flights.where(F.col("origin_airport").isNotNull())
           .groupBy("origin_airport", "year", "month", "day").agg(F.count(F.lit(1)).alias("departures")))
    return (with_previous(per, "departures", ["year", "month", "day"], ["origin_airport"],
                          prev="prev_departures", change="change")
            .select("origin_airport", "year", "month", "day", "departures", "prev_departures", "change"))


DAILY_AIRPORT_DEPARTURE_CHANGE_SQL = """
WITH d AS (SELECT origin_airport, year, month, day, CAST(count(*) AS BIGINT) AS departures
           FROM flights WHERE origin_airport IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(departures) OVER (PARTITION BY origin_airport ORDER BY year, month, day) AS prev_departures FROM d)
SELECT origin_airport, year, month, day, departures, prev_departures, departures - prev_departures AS change FROM l
"""

# ------------------------------------------------ hourly departure profile


def airport_hourly_departure_profile(flights: DataFrame) -> DataFrame:
    """Departures, cancellations and delays per origin and scheduled hour.

    The hour is the hhmm scheduled departure divided by 100, so congested
    departure banks of each airport stand out.  Rows without an origin or a
    scheduled time are left out.
    """
    hour = F.floor(F.col("scheduled_departure") / 100).cast("int")
    operated = F.col("cancelled") == 0
    return (flights.where(F.col("origin_airport").isNotNull() & F.col("scheduled_departure").isNotNull())
            .groupBy("origin_airport", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.count_if(F.col("cancelled") == 1).alias("cancelled"),
                 F.count_if(operated & (F.col("departure_delay") > 15)).alias("late_departures"),
                 F.avg(F.when(operated, F.col("departure_delay"))).alias("avg_departure_delay")))


AIRPORT_HOURLY_DEPARTURE_PROFILE_SQL = f"""
WITH {CLEAN_FLIGHTS_CTE}
SELECT origin_airport, CAST(floor(scheduled_departure / 100) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS departures,
       CAST(count(*) FILTER (WHERE cancelled = 1) AS BIGINT) AS cancelled,
       CAST(count(*) FILTER (WHERE cancelled = 0 AND departure_delay > 15) AS BIGINT) AS late_departures,
       avg(CASE WHEN cancelled = 0 THEN departure_delay END) AS avg_departure_delay
FROM cf WHERE origin_airport IS NOT NULL AND scheduled_departure IS NOT NULL
GROUP BY origin_airport, floor(scheduled_departure / 100)
"""

# ------------------------------------------------------ carrier route share


def carrier_route_share(flights: DataFrame) -> DataFrame:
    """Each carrier's flights on a directed route and its share of the route.

    Counts are aggregated first; the route total is a window over the
    carriers of one route (a handful of rows), never over raw flights.
    """
    per = (flights.groupBy("origin_airport", "destination_airport", "airline")
           .agg(F.count(F.lit(1)).alias("flights")))
    route = Window.partitionBy("origin_airport", "destination_airport")
    return (per.withColumn("route_flights", F.sum("flights").over(route))
            .withColumn("share_pct", percent("flights", "route_flights")))


CARRIER_ROUTE_SHARE_SQL = """
WITH c AS (SELECT origin_airport, destination_airport, airline, CAST(count(*) AS BIGINT) AS flights
           FROM flights GROUP BY ALL)
SELECT origin_airport, destination_airport, airline, flights,
       CAST(sum(flights) OVER (PARTITION BY origin_airport, destination_airport) AS BIGINT) AS route_flights,
       100.0::DOUBLE * flights / sum(flights) OVER (PARTITION BY origin_airport, destination_airport) AS share_pct
FROM c
"""

# ----------------------------------------------- carrier route share change


def carrier_route_share_change(flights: DataFrame) -> DataFrame:
    """Each carrier's monthly share of a route and its change from the
    carrier's previous month present on that route (percentage points).

    Rows without a carrier or a route code are left out.  Both windows run
    over aggregated (route, carrier, month) rows: the carriers of one route
    in one month, and the months of one carrier on one route.
    """
    keys = ["origin_airport", "destination_airport"]
    known = F.col("airline").isNotNull() & F.col("origin_airport").isNotNull() & F.col("destination_airport").isNotNull()
    per = (flights.where(known).groupBy(*keys, "airline", "year", "month")
           .agg(F.count(F.lit(1)).alias("flights")))
    route_month = Window.partitionBy(*keys, "year", "month")
    shares = (per.withColumn("route_flights", F.sum("flights").over(route_month))
              .withColumn("share_pct", percent("flights", "route_flights")))
    history = Window.partitionBy(*keys, "airline").orderBy("year", "month")
    return (shares.withColumn("prev_share_pct", F.lag("share_pct").over(history))
            .withColumn("share_change", F.col("share_pct") - F.col("prev_share_pct")))


CARRIER_ROUTE_SHARE_CHANGE_SQL = """
WITH c AS (SELECT origin_airport, destination_airport, airline, year, month, CAST(count(*) AS BIGINT) AS flights
           FROM flights WHERE airline IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
           GROUP BY ALL),
s AS (SELECT *, CAST(sum(flights) OVER (PARTITION BY origin_airport, destination_airport, year, month) AS BIGINT)
                AS route_flights FROM c),
p AS (SELECT *, 100.0::DOUBLE * flights / route_flights AS share_pct FROM s)
SELECT *, lag(share_pct) OVER (PARTITION BY origin_airport, destination_airport, airline ORDER BY year, month)
          AS prev_share_pct,
       share_pct - lag(share_pct) OVER (PARTITION BY origin_airport, destination_airport, airline ORDER BY year, month)
          AS share_change
FROM p
"""
