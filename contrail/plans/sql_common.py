"""SQL fragments shared by the reference statements of the queries.

The statements run on any engine with DuckDB's dialect over views named
``flights``, ``airlines`` and ``airports``; the tests use them to check the
DataFrame plans.
"""

CLEAN_DOUBLES = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    for c in [
        "departure_delay", "taxi_out", "scheduled_time", "elapsed_time", "air_time",
        "distance", "taxi_in", "arrival_delay", "air_system_delay", "security_delay",
        "airline_delay", "late_aircraft_delay", "weather_delay",
    ]
)

# Flights with NaN read as null, as the analytic queries see them.
CLEAN_FLIGHTS_CTE = f"cf AS (SELECT * REPLACE ({CLEAN_DOUBLES}) FROM flights)"


def round2_ratio_sql(num: str, den: str, factor: int = 1) -> str:
    """``round(factor * num / den, 2)`` exactly, halves away from zero."""
    return (f"CASE WHEN {den} > 0 THEN CAST(sign({num}) * ((2 * {100 * factor} * abs(CAST({num} AS HUGEINT)) "
            f"+ {den}) // (2 * {den})) AS DOUBLE) / 100 END")
