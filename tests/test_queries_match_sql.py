"""Each query against its SQL statement, on regular and on odd tables."""

from __future__ import annotations

import pytest

from contrail import jobs
from contrail.plans import analytics, checks, forecast, incremental, ingest, layers, operations, regression, relational
from tests.conftest import assert_same_rows, duck

CASES = {
    "top_routes": analytics.TOP_ROUTES_SQL,
    "top_cancellation_rates": analytics.TOP_CANCELLATION_RATES_SQL,
    "cancellations_by_reason": analytics.CANCELLATIONS_BY_REASON_SQL,
    "monthly_departure_delay": analytics.MONTHLY_DEPARTURE_DELAY_SQL,
    "top_weather_airports": analytics.TOP_WEATHER_AIRPORTS_SQL,
    "worst_arrival_per_airline": analytics.WORST_ARRIVAL_PER_AIRLINE_SQL,
    "month_over_month": analytics.MONTH_OVER_MONTH_SQL,
    "first_departures": analytics.FIRST_DEPARTURES_SQL,
    "first_departures_every_origin_day": analytics.FIRST_DEPARTURES_EVERY_ORIGIN_DAY_SQL,
    "top_routes_per_airline": analytics.TOP_ROUTES_PER_AIRLINE_SQL,
    "airline_monthly_punctuality_rank": analytics.AIRLINE_MONTHLY_PUNCTUALITY_RANK_SQL,
    "delay_cause_breakdown": analytics.DELAY_CAUSE_BREAKDOWN_SQL,
    "cancellation_reasons_by_airline_month": analytics.CANCELLATION_REASONS_BY_AIRLINE_MONTH_SQL,
    "airport_traffic_by_role": analytics.AIRPORT_TRAFFIC_BY_ROLE_SQL,
    "route_delay_summary": analytics.ROUTE_DELAY_SUMMARY_SQL,
    "monthly_airline_change": analytics.MONTHLY_AIRLINE_CHANGE_SQL,
    "daily_airport_departure_change": analytics.DAILY_AIRPORT_DEPARTURE_CHANGE_SQL,
    "silver_flights_daily": layers.FLIGHTS_DAILY_SQL,
    "silver_flights_monthly": layers.FLIGHTS_MONTHLY_SQL,
    "silver_flights_by_airport": layers.FLIGHTS_BY_AIRPORT_SQL,
    "gold_flights_table": layers.GOLD_FLIGHTS_SQL,
    "layer_reconciliation": layers.LAYER_RECONCILIATION_SQL,
    "null_required_report": checks.NULL_REQUIRED_REPORT_SQL,
    "primary_key_duplicates": checks.PRIMARY_KEY_DUPLICATES_SQL,
    "foreign_key_orphans": checks.FOREIGN_KEY_ORPHANS_SQL,
    "conform_schema_report": checks.CONFORM_SCHEMA_REPORT_SQL,
    "nan_value_report": checks.NAN_VALUE_REPORT_SQL,
    "repeated_flight_rows": checks.REPEATED_FLIGHT_ROWS_SQL,
    "surrogate_flight_id": relational.SURROGATE_FLIGHT_ID_SQL,
    "relational_copy_prefix": relational.RELATIONAL_COPY_PREFIX_SQL,
    "relational_full_refresh": relational.RELATIONAL_GATE_REPORT_SQL,
    "regression_dataset": regression.REGRESSION_DATASET_SQL,
    "ols_fit_metrics": regression.OLS_FIT_METRICS_SQL,
    "ols_predictions": regression.OLS_PREDICTIONS_SQL,
    "monthly_series": forecast.MONTHLY_SERIES_SQL,
    "series_train_test_split": forecast.SERIES_TRAIN_TEST_SPLIT_SQL,
    "csv_header_check": ingest.CSV_HEADER_CHECK_SQL,
    "bronze_flights_quarantine": ingest.BRONZE_FLIGHTS_QUARANTINE_SQL,
    "bronze_flights_chunked_load": ingest.BRONZE_FLIGHTS_CHUNKED_LOAD_SQL,
    "airport_hourly_departure_profile": analytics.AIRPORT_HOURLY_DEPARTURE_PROFILE_SQL,
    "carrier_route_share": analytics.CARRIER_ROUTE_SHARE_SQL,
    "carrier_route_share_change": analytics.CARRIER_ROUTE_SHARE_CHANGE_SQL,
    "incremental_layer_update": incremental.UPDATE_REPORT_SQL,
    "tail_delay_propagation": operations.TAIL_DELAY_PROPAGATION_SQL,
    "missed_connections": operations.MISSED_CONNECTIONS_SQL,
    "airport_code_repair": operations.AIRPORT_CODE_REPAIR_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_sf001(spark, sf001, name):
    actual = getattr(jobs, name)(spark, sf001).toPandas()
    expected = duck(sf001).execute(CASES[name]).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    actual = getattr(jobs, name)(spark, odd).toPandas()
    expected = duck(odd).execute(CASES[name]).df()
    assert_same_rows(actual, expected)
