"""Monthly flight-count series and many-series forecasting.

Series are built by one pass over flights: every row contributes to the
overall series and to its carrier, origin and route series (an explode
before a partial aggregation, so the hot overall series is summed inside
each task).  A series is short (one value per month), so it is packed into
one row of arrays; ``mapInPandas`` then fits whole Arrow batches of series
with the NumPy kernels of ``contrail.models``.  Nothing about a series
grows with the number of flights, only the number of series does, and
those spread over all tasks.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import percent
from contrail.session import shared_root, ship_package

log = logging.getLogger(__name__)

MODEL_NAMES = ("AutoETS", "AutoARIMA", "AutoTheta")

# Fitting tasks per core; several per core even out series of unequal cost.
FIT_TASKS_PER_CORE = 3


def _series_keys() -> F.Column:
    origin, dest, airline = F.col("origin_airport"), F.col("destination_airport"), F.col("airline")
    keys = F.array(
        F.lit("all"),
        F.when(airline.isNotNull(), F.concat(F.lit("airline="), airline)),
        F.when(origin.isNotNull(), F.concat(F.lit("origin="), origin)),
        F.when(origin.isNotNull() & dest.isNotNull(), F.concat(F.lit("route="), origin, F.lit(">"), dest)))
    return F.filter(keys, lambda k: k.isNotNull())


def _zero_filled(counts: DataFrame, period: str, first: int, last: int) -> DataFrame:
    """Every series gets every period from ``first`` to ``last``, 0 where absent.

    Per series the periods are a bounded map (one entry per period), so the
    fill is a per-row explode, not a join.
    """
    packed = counts.groupBy("unique_id").agg(
        F.map_from_entries(F.collect_list(F.struct(period, "n"))).alias("_m"))
    filled = packed.select("unique_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias(period), "_m")
    return filled.select("unique_id", period, F.coalesce(F.col("_m")[F.col(period)], F.lit(0)).cast("double").alias("y"))


def monthly_series(flights: DataFrame, year: int = 2015) -> DataFrame:
    """Monthly counts of one calendar year: overall, per carrier, origin and route."""
    rows = flights.where(F.col("year") == year).select(F.explode(_series_keys()).alias("unique_id"), "month")
    counts = rows.groupBy("unique_id", "month").agg(F.count(F.lit(1)).alias("n"))
    filled = _zero_filled(counts, "month", 1, 12)
    return filled.select("unique_id", F.make_date(F.lit(year), F.col("month").cast("int"), F.lit(1)).alias("ds"), "y")


MONTHLY_SERIES_SQL = """
WITH f AS (SELECT * FROM flights WHERE year = 2015),
k AS (SELECT 'all' AS unique_id, month FROM f
      UNION ALL SELECT 'airline=' || airline, month FROM f WHERE airline IS NOT NULL
      UNION ALL SELECT 'origin=' || origin_airport, month FROM f WHERE origin_airport IS NOT NULL
      UNION ALL SELECT 'route=' || origin_airport || '>' || destination_airport, month FROM f
                WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL),
ids AS (SELECT DISTINCT unique_id FROM k),
months AS (SELECT range AS month FROM range(1, 13)),
c AS (SELECT unique_id, month, count(*) AS n FROM k GROUP BY ALL)
SELECT ids.unique_id, make_date(2015, CAST(months.month AS INTEGER), 1) AS ds, CAST(coalesce(c.n, 0) AS DOUBLE) AS y
FROM ids CROSS JOIN months LEFT JOIN c ON c.unique_id = ids.unique_id AND c.month = months.month
"""


def train_test_split(series: DataFrame, train_points: int = 9) -> DataFrame:
    """Positions 1..train_points of each series are 'train', the rest 'test'."""
    step = F.row_number().over(Window.partitionBy("unique_id").orderBy("ds"))
    return (series.withColumn("step", step.cast("int"))
            .withColumn("split", F.when(F.col("step") <= train_points, "train").otherwise("test")))


SERIES_TRAIN_TEST_SPLIT_SQL = f"""
WITH s AS ({MONTHLY_SERIES_SQL})
SELECT unique_id, ds, y, CAST(row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS INTEGER) AS step,
       CASE WHEN row_number() OVER (PARTITION BY unique_id ORDER BY ds) <= 9 THEN 'train' ELSE 'test' END AS split
FROM s
"""

# ------------------------------------------------------------------ fitting


def forecast_schema(level: int) -> T.StructType:
    return T.StructType([
        T.StructField("unique_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("last_ds", T.DateType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField(f"lo_{level}", T.DoubleType()),
        T.StructField(f"hi_{level}", T.DoubleType()),
        T.StructField("form", T.StringType()),
    ])


def _fit_batches(models, h, level, season_length):
    def fit(batches):
        from contrail.models.dispatch import forecast_batch
        cols = forecast_schema(level).fieldNames()
        for pdf in batches:
            if pdf.empty:
                continue
            lengths = pdf["y"].map(len).to_numpy()
            for n in np.unique(lengths):
                part = pdf[lengths == n]
                Y = np.stack([np.asarray(v, dtype=float) for v in part["y"]]) if n else np.zeros((len(part), 0))
                last = [d[-1] if len(d) else None for d in part["ds"]]
                for model in models:
                    mean, lo, hi, form = forecast_batch(Y, model, h, level, season_length)
                    yield pd.DataFrame({
                        cols[0]: np.repeat(part["unique_id"].to_numpy(), h),
                        cols[1]: model,
                        cols[2]: np.tile(np.arange(1, h + 1, dtype=np.int32), len(part)),
                        cols[3]: np.repeat(np.array(last, dtype=object), h),
                        cols[4]: mean.ravel(), cols[5]: lo.ravel(), cols[6]: hi.ravel(),
                        cols[7]: np.repeat(form, h),
                    })
    return fit


def forecast(series: DataFrame, models: tuple[str, ...] = MODEL_NAMES, h: int = 9, level: int = 90,
             season_length: int = 12) -> DataFrame:
    """Fit each model to every series and forecast ``h`` monthly steps.

    ``series`` holds (unique_id, ds, y).  Returns one row per (series, model,
    step) with the forecast date, point forecast, ``level``% bounds and the
    form the automatic search chose.
    """
    ship_package(series.sparkSession)
    fitted = _packed(series).mapInPandas(_fit_batches(tuple(models), h, level, season_length), forecast_schema(level))
    return fitted.select("unique_id", "model", "step", F.add_months("last_ds", F.col("step")).alias("ds"),
                         "forecast", f"lo_{level}", f"hi_{level}", "form")


def wide_schema(models: tuple[str, ...], level: int) -> T.StructType:
    fields = [T.StructField("unique_id", T.StringType()), T.StructField("step", T.IntegerType()),
              T.StructField("last_ds", T.DateType())]
    for model in models:
        fields += [T.StructField(model, T.DoubleType()), T.StructField(f"{model}_lo_{level}", T.DoubleType()),
                   T.StructField(f"{model}_hi_{level}", T.DoubleType()), T.StructField(f"{model}_form", T.StringType())]
    return T.StructType(fields)


def _fit_batches_wide(models, h, level, season_length):
    def fit(batches):
        from contrail.models.dispatch import forecast_batch
        for pdf in batches:
            if pdf.empty:
                continue
            lengths = pdf["y"].map(len).to_numpy()
            for n in np.unique(lengths):
                part = pdf[lengths == n]
                Y = np.stack([np.asarray(v, dtype=float) for v in part["y"]]) if n else np.zeros((len(part), 0))
                out = {"unique_id": np.repeat(part["unique_id"].to_numpy(), h),
                       "step": np.tile(np.arange(1, h + 1, dtype=np.int32), len(part)),
                       "last_ds": np.repeat(np.array([d[-1] if len(d) else None for d in part["ds"]],
                                                     dtype=object), h)}
                for model in models:
                    mean, lo, hi, form = forecast_batch(Y, model, h, level, season_length)
                    out[model], out[f"{model}_lo_{level}"], out[f"{model}_hi_{level}"] = (
                        mean.ravel(), lo.ravel(), hi.ravel())
                    out[f"{model}_form"] = np.repeat(form, h)
                yield pd.DataFrame(out)
    return fit


def _packed(series: DataFrame) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct("ds", "y")))
    packed = (series.groupBy("unique_id").agg(ordered.alias("_p"))
              .select("unique_id", F.col("_p.ds").alias("ds"), F.col("_p.y").alias("y")))
    # A packed series is a few bytes but costs milliseconds of fitting, so
    # size-based coalescing would put every series in one task; spread them
    # over a fixed multiple of the cluster's cores instead.
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    return packed.repartition(max(1, parallelism * FIT_TASKS_PER_CORE), "unique_id")


def forecast_wide(series: DataFrame, models: tuple[str, ...] = MODEL_NAMES, h: int = 9, level: int = 90,
                  season_length: int = 12) -> DataFrame:
    """All models side by side: one row per (series, step) with each model's
    forecast, bounds and chosen form as columns, built inside the fitting
    task (no pivot shuffle)."""
    ship_package(series.sparkSession)
    fitted = _packed(series).mapInPandas(_fit_batches_wide(tuple(models), h, level, season_length),
                                         wide_schema(tuple(models), level))
    rest = [c for c in wide_schema(tuple(models), level).fieldNames() if c not in ("unique_id", "step", "last_ds")]
    return fitted.select("unique_id", "step", F.add_months("last_ds", F.col("step")).alias("ds"), *rest)


def horizon_split(forecasts: DataFrame, test_steps: int = 3) -> DataFrame:
    """Mark forecast steps that overlap the test months and the future ones."""
    return forecasts.withColumn("horizon", F.when(F.col("step") <= test_steps, "test").otherwise("future"))


def holdout_mae(forecasts: DataFrame, split: DataFrame) -> DataFrame:
    """Mean absolute error per (series, model) over the held-out months."""
    test = split.where(F.col("split") == "test").select("unique_id", "ds", F.col("y").alias("actual"))
    paired = forecasts.join(test, ["unique_id", "ds"])
    return (paired.groupBy("unique_id", "model")
            .agg(F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mae"),
                 F.count(F.lit(1)).alias("test_points"))
            .orderBy("unique_id", "mae", "model"))


def interval_coverage(forecasts: DataFrame, split: DataFrame, level: int = 90) -> DataFrame:
    """Share of held-out months inside each model's bounds, per series kind.

    The kind is the part of the series id before '=' ('all' for the overall
    series).  A calibrated model covers about ``level`` percent.
    """
    test = split.where(F.col("split") == "test").select("unique_id", "ds", F.col("y").alias("actual"))
    paired = forecasts.join(test, ["unique_id", "ds"])
    inside = (F.col("actual") >= F.col(f"lo_{level}")) & (F.col("actual") <= F.col(f"hi_{level}"))
    kind = F.split(F.col("unique_id"), "=").getItem(0)
    return (paired.groupBy(kind.alias("series_kind"), "model")
            .agg(F.countDistinct("unique_id").alias("series"), F.count(F.lit(1)).alias("points"),
                 percent(F.count_if(inside), F.count(F.lit(1))).alias("coverage_pct")))


def best_model(mae: DataFrame) -> DataFrame:
    """The model with the lowest holdout error per series (ties: model name)."""
    best = F.min(F.struct("mae", "model")).alias("best")
    return mae.groupBy("unique_id").agg(best).select("unique_id", "best.model", "best.mae")

# --------------------------------------------------------------- at scale


def regular_span(totals: dict[int, int], min_share: float = 0.1) -> tuple[int, int]:
    """First and last regular period of {period: flights}.

    Regular months have at least ``min_share`` of the busiest month's flights.  The span goes on beyond
    them as long as the next month has at least that share of its neighbour's, so that a network which
    grew or shrank over the years keeps its whole history, but a handful of rows with a wrong year don't count.
    """
    peak = max(totals.values())
    regular = [p for p, n in totals.items() if n >= min_share * peak]
    first, last = min(regular), max(regular)
    while totals.get(first - 1, 0) >= max(1, min_share * totals[first]):
        first -= 1
    while totals.get(last + 1, 0) >= max(1, min_share * totals[last]):
        last += 1
    return first, last


def monthly_history(flights: DataFrame, min_share: float = 0.1) -> tuple[DataFrame, int, int]:
    """Year-aware monthly counts per series over the span of regular months.

    Months outside ``regular_span`` would stretch every series with empty
    months; they are left out, and a warning lists them with their flights.  Returns
    (unique_id, period, y) with period = year * 12 + month - 1, and the span.
    """
    period = (F.col("year") * 12 + F.col("month") - 1).cast("long")
    rows = flights.select(F.explode(_series_keys()).alias("unique_id"), period.alias("period"))
    # Computed once: the span is read from it and the series are built from it.
    counts = rows.groupBy("unique_id", "period").agg(F.count(F.lit(1)).alias("n"))
    shared_root(flights.sparkSession)
    counts = counts.checkpoint(eager=True)
    totals = counts.where(F.col("unique_id") == "all").select("period", "n").collect()
    if not totals:
        return counts.select("unique_id", "period", F.col("n").cast("double").alias("y")), 0, -1
    first, last = regular_span({r["period"]: r["n"] for r in totals}, min_share)
    left_out = {f"{r['period'] // 12}-{r['period'] % 12 + 1:02}": r["n"]
                for r in sorted(totals) if not first <= r["period"] <= last}
    if left_out:
        log.warning("%d flights in %d months are left out of the history: %s", sum(left_out.values()), len(left_out), left_out)
    # A series seen only outside the span stays, without flights in it.
    inside = F.col("period").between(first, last)
    counts = counts.select("unique_id", F.when(inside, F.col("period")).otherwise(first).alias("period"),
                           F.when(inside, F.col("n")).otherwise(0).alias("n")).groupBy("unique_id", "period").agg(
        F.sum("n").alias("n"))
    return _zero_filled(counts, "period", first, last), first, last


def forecast_every_series(flights: DataFrame, h: int = 9, level: int = 90) -> DataFrame:
    """Forecast every route, carrier and airport series with all three models.

    Constant, all-zero and very short series take safe fallbacks inside the
    kernel dispatcher, so single series never fail the job.
    """
    history, _, _ = monthly_history(flights)
    series = history.select(
        "unique_id",
        F.make_date((F.col("period") / 12).cast("int"), (F.col("period") % 12 + 1).cast("int"), F.lit(1)).alias("ds"),
        "y")
    return forecast(series, MODEL_NAMES, h, level)

# ------------------------------------------------------------- monthly reports


def seasonal_traffic_forecast(reports: DataFrame, h: int = 9, held_out: int = 3, level: int = 90) -> DataFrame:
    """Forecast the monthly departures of every series of ``reports`` with models that follow the year.

    The last ``held_out`` months are not learned from and come back as
    ``actual``.  Months without a report count as 0.
    """
    period = (F.col("year") * 12 + F.col("month") - 1).cast("long")
    first, last = reports.agg(F.min(period), F.max(period)).first()
    first, last = (0, held_out) if last is None else (min(first, last - held_out), last)
    sums = reports.select(F.explode(_series_keys()).alias("unique_id"), period.alias("period"), "departures").groupBy(
        "unique_id", "period").agg(F.coalesce(F.sum("departures"), F.lit(0)).alias("n"))
    series = _zero_filled(sums, "period", first, last).select(
        "unique_id", "y", "period",
        F.make_date((F.col("period") / 12).cast("int"), (F.col("period") % 12 + 1).cast("int"), F.lit(1)).alias("ds"))
    fitted = forecast(series.where(F.col("period") <= last - held_out), MODEL_NAMES, h, level)
    actual = series.where(F.col("period") > last - held_out).select("unique_id", "ds", F.col("y").alias("actual"))
    return fitted.join(actual, ["unique_id", "ds"], "left").select(
        "unique_id", F.lower(F.substring("model", 5, 10)).alias("model"), "ds", "actual", "forecast",
        f"lo_{level}", f"hi_{level}")


def mean_absolute_error(forecasts: DataFrame) -> DataFrame:
    """Each model's mean absolute error per series, over the months with an ``actual`` value."""
    return forecasts.where("actual IS NOT NULL").groupBy("unique_id", "model").agg(
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mae"))
