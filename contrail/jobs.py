"""One runnable job per query: ``job(spark, root)`` reads the tables under
``root`` (a folder of ``<table>.parquet``) and returns the result DataFrame.

Jobs that store tables write them under a fresh folder inside the cluster's
shared folder (``spark.checkpoint.dir``), so runs never touch each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import analytics, checks, incremental, ingest, late_arrival, layers, operations, regression, relational
from contrail.plans import forecast as forecasting
from contrail.session import fresh_dir, shared_root
from contrail.sources.tables import (
    load_airlines, load_airports, load_csv_lines, load_flights, load_raw_flights, read_table,
)

# ------------------------------------------------------------------ analytics


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_routes(load_flights(spark, root))


def top_cancellation_rates(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_cancellation_rates(load_flights(spark, root))


def cancellations_by_reason(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cancellations_by_reason(load_flights(spark, root))


def monthly_departure_delay(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_departure_delay(load_flights(spark, root))


def top_weather_airports(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_weather_airports(load_flights(spark, root))


def worst_arrival_per_airline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.worst_arrival_per_airline(load_flights(spark, root))


def month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.month_over_month(load_flights(spark, root))


def first_departures(spark: SparkSession, root: str) -> DataFrame:
    return analytics.first_departures(load_flights(spark, root))


def first_departures_every_origin_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.first_departures_every_origin_day(load_flights(spark, root))


def top_routes_per_airline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_routes_per_airline(load_flights(spark, root))


def airline_monthly_punctuality_rank(spark: SparkSession, root: str) -> DataFrame:
    return analytics.airline_monthly_punctuality_rank(load_flights(spark, root))


def delay_cause_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return analytics.delay_cause_breakdown(load_flights(spark, root))


def cancellation_reasons_by_airline_month(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cancellation_reasons_by_airline_month(load_flights(spark, root))


def airport_traffic_by_role(spark: SparkSession, root: str) -> DataFrame:
    return analytics.airport_traffic_by_role(load_flights(spark, root), load_airports(spark, root))


def route_delay_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.route_delay_summary(load_flights(spark, root), load_airports(spark, root))


def monthly_airline_change(spark: SparkSession, root: str) -> DataFrame:
    return analytics.monthly_airline_change(load_flights(spark, root))


def daily_airport_departure_change(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_airport_departure_change(load_flights(spark, root))

# --------------------------------------------------------------------- layers


def silver_flights_daily(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the daily table (partitioned by month); return it as stored."""
    out = fresh_dir(spark, "silver")
    daily = layers.flights_daily(load_flights(spark, root))
    layers.ensure_namespace(spark, "silver", out)
    table, _ = layers.write_table(daily, "silver.flights_daily", f"{out}/flights_daily", partition_by="month")
    return layers.stored(daily, table)


def silver_flights_monthly(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "silver")
    monthly = layers.flights_monthly(load_flights(spark, root))
    layers.ensure_namespace(spark, "silver", out)
    table, _ = layers.write_table(monthly, "silver.flights_monthly", f"{out}/flights_monthly")
    return layers.stored(monthly, table)


def silver_flights_by_airport(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "silver")
    by_airport = layers.flights_by_airport(load_flights(spark, root))
    layers.ensure_namespace(spark, "silver", out)
    table, _ = layers.write_table(by_airport, "silver.flights_by_airport", f"{out}/flights_by_airport")
    return layers.stored(by_airport, table)


def gold_flights_table(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "gold")
    gold, _ = layers.build_gold(spark, load_raw_flights(spark, root), load_airlines(spark, root),
                                load_airports(spark, root), out)
    return gold


def layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    flights = load_flights(spark, root)
    return layers.reconcile_layers(
        flights, layers.flights_daily(flights), layers.flights_monthly(flights),
        layers.flights_by_airport(flights),
        layers.gold_flights(load_raw_flights(spark, root), load_airlines(spark, root), load_airports(spark, root)))

# --------------------------------------------------------------------- checks


def _inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"airlines": load_airlines(spark, root), "airports": load_airports(spark, root),
            "flights": load_raw_flights(spark, root)}


def null_required_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.null_required_report(_inputs(spark, root))


def primary_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return checks.primary_key_duplicates(load_airlines(spark, root), load_airports(spark, root))


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    return checks.foreign_key_orphans(load_raw_flights(spark, root), load_airlines(spark, root),
                                      load_airports(spark, root))


def conform_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.conform_schema_report(_inputs(spark, root))


def nan_value_report(spark: SparkSession, root: str) -> DataFrame:
    return checks.nan_value_report(load_raw_flights(spark, root))


def repeated_flight_rows(spark: SparkSession, root: str) -> DataFrame:
    return checks.repeated_flight_rows(load_raw_flights(spark, root))

# ----------------------------------------------------------------- relational


def surrogate_flight_id(spark: SparkSession, root: str) -> DataFrame:
    return relational.surrogate_flight_id(load_raw_flights(spark, root))


def relational_copy_prefix(spark: SparkSession, root: str) -> DataFrame:
    return relational.relational_copy_prefix(load_raw_flights(spark, root))


def relational_full_refresh(spark: SparkSession, root: str, url: str | None = None,
                            properties: dict | None = None) -> DataFrame:
    """The gate report of the relational load; loads the copy when a URL is given."""
    airlines, airports = load_airlines(spark, root), load_airports(spark, root)
    # Stored once: every check reads it.
    shared_root(spark)
    prefix = relational.relational_copy_prefix(load_raw_flights(spark, root)).checkpoint()
    if url is None:
        return relational.relational_gate_report(airlines, airports, prefix)
    return relational.refresh_relational_copy(airlines, airports, prefix, url, properties)

# ----------------------------------------------------------------- regression


def _design(spark: SparkSession, root: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return regression.regression_dataset(load_flights(spark, root), keep)


def regression_dataset(spark: SparkSession, root: str) -> DataFrame:
    return _design(spark, root)


def ols_coefficients(spark: SparkSession, root: str) -> DataFrame:
    return regression.coefficients(regression.fit_ols(_design(spark, root)))


def ols_confidence_intervals(spark: SparkSession, root: str) -> DataFrame:
    return regression.confidence_intervals(regression.fit_ols(_design(spark, root)))


def ols_predictions(spark: SparkSession, root: str) -> DataFrame:
    return regression.predictions(regression.fit_ols(_design(spark, root)))


def ols_fit_metrics(spark: SparkSession, root: str) -> DataFrame:
    return regression.fit_metrics(regression.fit_ols(_design(spark, root)))


def ols_model_summary(spark: SparkSession, root: str) -> DataFrame:
    return regression.model_summary(regression.fit_ols(_design(spark, root)))


def ols_residual_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return regression.residual_diagnostics(regression.fit_ols(_design(spark, root)))


def ols_condition_number(spark: SparkSession, root: str) -> DataFrame:
    return regression.condition_number(regression.fit_ols(_design(spark, root)))


def residual_qq(spark: SparkSession, root: str) -> DataFrame:
    return regression.residual_qq(regression.fit_ols(_design(spark, root)))


def residual_qq_approx(spark: SparkSession, root: str) -> DataFrame:
    return regression.residual_qq_approx(regression.fit_ols(_design(spark, root)))


def fit_diagnostic_bins(spark: SparkSession, root: str) -> DataFrame:
    return regression.fit_diagnostic_bins(regression.fit_ols(_design(spark, root)))


def ols_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return regression.ols_by_group(_design(spark, root, keep=("airline",)), "airline")


def repeatable_flight_sample(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return regression.repeatable_sample(_design(spark, root), 0.05, seed)


def ols_on_sample(spark: SparkSession, root: str) -> DataFrame:
    return regression.unseeded_sample_fit(_design(spark, root), 0.05)

# ---------------------------------------------------------------- forecasting


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.monthly_series(load_flights(spark, root))


def series_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.train_test_split(forecasting.monthly_series(load_flights(spark, root)))


def _train(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    split = forecasting.train_test_split(forecasting.monthly_series(load_flights(spark, root)))
    return split, split.where(F.col("split") == "train").select("unique_id", "ds", "y")


def forecast_auto_ets(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.forecast(_train(spark, root)[1], ("AutoETS",))


def forecast_auto_arima(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.forecast(_train(spark, root)[1], ("AutoARIMA",))


def forecast_auto_theta(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.forecast(_train(spark, root)[1], ("AutoTheta",))


def forecast_multi_model(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.forecast_wide(_train(spark, root)[1])


def forecast_horizon_split(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.horizon_split(forecasting.forecast(_train(spark, root)[1]))


def forecast_holdout_mae(spark: SparkSession, root: str) -> DataFrame:
    split, train = _train(spark, root)
    return forecasting.holdout_mae(forecasting.forecast(train), split)


def best_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    split, train = _train(spark, root)
    return forecasting.best_model(forecasting.holdout_mae(forecasting.forecast(train), split))


def forecast_interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    split, train = _train(spark, root)
    return forecasting.interval_coverage(forecasting.forecast(train), split)


def forecast_route_series_at_scale(spark: SparkSession, root: str) -> DataFrame:
    return forecasting.forecast_every_series(load_flights(spark, root))


def seasonal_traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Store the forecasts and, beside them, each model's error per series."""
    folder = fresh_dir(spark, "traffic-forecast")
    forecasting.seasonal_traffic_forecast(read_table(spark, root, "traffic_reports")).write.parquet(f"{folder}/forecasts")
    forecasts = spark.read.parquet(f"{folder}/forecasts")
    forecasting.mean_absolute_error(forecasts).write.parquet(f"{folder}/errors")
    return forecasts

# --------------------------------------------------------------------- ingest


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    return ingest.csv_header_check(load_csv_lines(spark, root))


def csv_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    accepted, _ = ingest.ingest_csv_lines(load_csv_lines(spark, root), fresh_dir(spark, "csv-lines"))
    return accepted


def bronze_flights_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ingest.quarantine_flights(load_raw_flights(spark, root), fresh_dir(spark, "bronze"))


def bronze_flights_chunked_load(spark: SparkSession, root: str) -> DataFrame:
    work = fresh_dir(spark, "chunked-load")
    return ingest.load_in_chunks(load_raw_flights(spark, root), f"{work}/bronze_flights", work)


def incremental_layer_update(spark: SparkSession, root: str) -> DataFrame:
    """Build Bronze, Silver and Gold drop by drop, and report what each drop changed."""
    return incremental.update_layers(load_raw_flights(spark, root), load_airlines(spark, root), load_airports(spark, root),
                                     fresh_dir(spark, "lake"))


def airport_hourly_departure_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.airport_hourly_departure_profile(load_flights(spark, root))


def carrier_route_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.carrier_route_share(load_flights(spark, root))


def carrier_route_share_change(spark: SparkSession, root: str) -> DataFrame:
    return analytics.carrier_route_share_change(load_flights(spark, root))

# ----------------------------------------------------------------- operations


def tail_delay_propagation(spark: SparkSession, root: str) -> DataFrame:
    return operations.tail_delay_propagation(read_table(spark, root, "aircraft_legs"))


def missed_connections(spark: SparkSession, root: str) -> DataFrame:
    return operations.missed_connections(load_raw_flights(spark, root))


def airport_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """Report what each unknown code stands for, and store all flights with the resolved codes."""
    folder, flights = fresh_dir(spark, "repaired-codes"), load_raw_flights(spark, root)
    operations.airport_code_repair(flights, load_airports(spark, root)).write.parquet(f"{folder}/report")
    report = spark.read.parquet(f"{folder}/report")
    operations.with_repaired_codes(flights, report).write.parquet(f"{folder}/flights")
    return report


def late_arrival_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Score all flights after 2015, and log how good the scores are."""
    path = fresh_dir(spark, "late-arrivals") + "/scored"
    late_arrival.late_arrival_prediction(load_raw_flights(spark, root)).write.parquet(path)
    scored = spark.read.parquet(path)
    late_arrival.log_loss(scored)
    return scored
