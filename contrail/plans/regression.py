"""Least-squares model of arrival delay, with full diagnostics.

The fit never moves rows to the driver.  One aggregation over the design
table produces the cross products XᵀX, Xᵀy and yᵀy (a few dozen numbers,
summed map-side in every task); the driver solves the 8 x 8 system, and a
second pass computes exact residual sums.  Row-level outputs (fitted values,
residuals, quantile pairs, bins) are column expressions over the design
table with the coefficients as literals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import zero_if_missing
from contrail.functions.stats import chi2_2_sf, f_sf, normal_quantile, t_quantile, t_two_sided_p
from contrail.operators.expand import expand_counts
from contrail.operators.lookup import small_result
from contrail.operators.ordinal import positions
from contrail.session import ship_package
from contrail.schema import DELAY_CAUSES, REGRESSION_FEATURES, REGRESSION_LABEL

TERMS = ["const", *REGRESSION_FEATURES]

# ------------------------------------------------------------------ dataset


def regression_dataset(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Operated flights with label, departure delay and distance; causes zero-filled.

    ``flights`` has NaN already read as null.  ``keep`` passes extra flight
    columns through (such as ``airline`` for per-carrier fits).
    """
    usable = flights.where(
        (F.col("cancelled") == 0) & F.col("arrival_delay").isNotNull()
        & F.col("departure_delay").isNotNull() & F.col("distance").isNotNull())
    causes = {c: zero_if_missing(c).alias(c) for c in DELAY_CAUSES}
    return usable.select(
        "source_file", "source_line", *keep, REGRESSION_LABEL, "departure_delay", "distance",
        *[causes[c] if c in causes else F.col(c) for c in REGRESSION_FEATURES[2:]])


REGRESSION_DATASET_SQL = """
WITH cf AS (SELECT *, CASE WHEN isnan(arrival_delay) THEN NULL ELSE arrival_delay END AS ad,
                      CASE WHEN isnan(departure_delay) THEN NULL ELSE departure_delay END AS dd,
                      CASE WHEN isnan(distance) THEN NULL ELSE distance END AS dist FROM flights)
SELECT source_file, source_line, ad AS arrival_delay, dd AS departure_delay, dist AS distance,
  coalesce(CASE WHEN isnan(air_system_delay) THEN NULL ELSE air_system_delay END, 0) AS air_system_delay,
  coalesce(CASE WHEN isnan(airline_delay) THEN NULL ELSE airline_delay END, 0) AS airline_delay,
  coalesce(CASE WHEN isnan(weather_delay) THEN NULL ELSE weather_delay END, 0) AS weather_delay,
  coalesce(CASE WHEN isnan(late_aircraft_delay) THEN NULL ELSE late_aircraft_delay END, 0) AS late_aircraft_delay,
  coalesce(CASE WHEN isnan(security_delay) THEN NULL ELSE security_delay END, 0) AS security_delay
FROM cf WHERE cancelled = 0 AND ad IS NOT NULL AND dd IS NOT NULL AND dist IS NOT NULL
"""

# -------------------------------------------------------------- moment sums


def _design_columns(features: list[str]) -> list[Column]:
    return [F.lit(1.0), *[F.col(f).cast("double") for f in features]]


def moment_sums(design: DataFrame, label: str = REGRESSION_LABEL,
                features: list[str] = REGRESSION_FEATURES) -> list[Column]:
    """Aggregates of n, XᵀX (upper triangle), Xᵀy, Σy and Σy²."""
    x = _design_columns(features)
    y = F.col(label).cast("double")
    k = len(x)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(x[i] * y).alias(f"xy_{i}") for i in range(k)]
    aggs += [F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    return aggs


def unpack_moments(row, k: int) -> tuple[int, np.ndarray, np.ndarray, float, float]:
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xty = np.array([row[f"xy_{i}"] or 0.0 for i in range(k)])
    return int(row["n"]), xtx, xty, float(row["sy"] or 0.0), float(row["syy"] or 0.0)


def solve_normal_equations(xtx: np.ndarray, xty: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
    """Coefficients and (XᵀX)⁻¹; the minimum-norm solution and no inverse when singular."""
    k = xtx.shape[0]
    if k == 0 or np.linalg.matrix_rank(xtx) < k:
        return np.linalg.pinv(xtx) @ xty, None
    inv = np.linalg.inv(xtx)
    return np.linalg.solve(xtx, xty), inv


def linear_prediction(coef: np.ndarray, features: list[str]) -> Column:
    expr = F.lit(float(coef[0]))
    for b, f in zip(coef[1:], features):
        expr = expr + F.lit(float(b)) * F.col(f).cast("double")
    return expr

# ----------------------------------------------------------------- the fit


@dataclass
class OlsFit:
    """A fitted least-squares model and the sums needed for its statistics."""

    design: DataFrame
    label: str
    features: list[str]
    n: int
    xtx: np.ndarray
    coef: np.ndarray
    xtx_inv: np.ndarray | None
    sse: float
    sst: float

    @property
    def k(self) -> int:
        return len(self.features) + 1

    @property
    def df_resid(self) -> int:
        return self.n - self.k

    @property
    def r2(self) -> float:
        return 1.0 - self.sse / self.sst if self.sst > 0 else float("nan")

    @property
    def rmse(self) -> float:
        return math.sqrt(self.sse / self.n) if self.n else float("nan")

    def std_errors(self) -> np.ndarray | None:
        if self.xtx_inv is None or self.df_resid <= 0:
            return None
        s2 = self.sse / self.df_resid
        return np.sqrt(np.maximum(np.diag(self.xtx_inv), 0.0) * s2)

    def fitted(self) -> Column:
        return linear_prediction(self.coef, self.features)

    @property
    def spark(self) -> SparkSession:
        return self.design.sparkSession


def fit_ols(design: DataFrame, label: str = REGRESSION_LABEL,
            features: list[str] = REGRESSION_FEATURES) -> OlsFit:
    """Fit ``label`` on ``features`` plus an intercept, without penalty."""
    row = design.agg(*moment_sums(design, label, features)).first()
    k = len(features) + 1
    n, xtx, xty, sy, _ = unpack_moments(row, k)
    coef, inv = solve_normal_equations(xtx, xty)
    mean_y = sy / n if n else 0.0
    y = F.col(label).cast("double")
    resid = y - linear_prediction(coef, features)
    sums = design.agg(F.sum(resid * resid).alias("sse"),
                      F.sum((y - F.lit(mean_y)) * (y - F.lit(mean_y))).alias("sst")).first()
    return OlsFit(design, label, features, n, xtx, coef, inv,
                  float(sums["sse"] or 0.0), float(sums["sst"] or 0.0))

# --------------------------------------------------------------- reports


def _nan_to_none(v):
    return None if v is None or (isinstance(v, float) and (math.isnan(v) or math.isinf(v))) else float(v)


def coefficients(fit: OlsFit) -> DataFrame:
    """Coefficient, standard error, t value and two-sided p value per term."""
    se = fit.std_errors()
    rows = []
    for i, term in enumerate(["const", *fit.features]):
        b = float(fit.coef[i])
        if se is None or se[i] == 0:
            rows.append((term, b, None, None, None))
        else:
            t = b / se[i]
            rows.append((term, b, float(se[i]), float(t), _nan_to_none(t_two_sided_p(t, fit.df_resid))))
    return fit.spark.createDataFrame(
        rows, "term string, coef double, std_err double, t_value double, p_value double")


def confidence_intervals(fit: OlsFit, level: float = 0.95) -> DataFrame:
    """Interval of each feature coefficient (no intercept), ordered by coefficient."""
    se = fit.std_errors()
    q = t_quantile(0.5 + level / 2.0, fit.df_resid) if fit.df_resid > 0 else float("nan")
    rows = []
    for i, term in enumerate(fit.features, start=1):
        b = float(fit.coef[i])
        half = None if se is None else float(q * se[i])
        rows.append((term, b, None if half is None else b - half, None if half is None else b + half))
    order = sorted(range(len(rows)), key=lambda j: (rows[j][1], rows[j][0]))
    ranked = [(rows[j][0], pos + 1, *rows[j][1:]) for pos, j in enumerate(order)]
    return fit.spark.createDataFrame(
        ranked, "term string, position int, coef double, ci_low double, ci_high double")


def predictions(fit: OlsFit) -> DataFrame:
    """Fitted value and residual of every design row."""
    fitted = fit.fitted()
    return fit.design.select(
        "source_file", "source_line", F.col(fit.label).cast("double").alias(fit.label),
        fitted.alias("fitted"), (F.col(fit.label) - fitted).alias("residual"))


def fit_metrics(fit: OlsFit) -> DataFrame:
    return fit.spark.createDataFrame([(fit.n, _nan_to_none(fit.r2), _nan_to_none(fit.rmse))],
                                     "n bigint, r2 double, rmse double")


def model_summary(fit: OlsFit) -> DataFrame:
    """Degrees of freedom, adjusted R², F test, log-likelihood, AIC and BIC."""
    n, k = fit.n, fit.k
    df_model, df_resid = k - 1, n - k
    r2 = fit.r2
    adj = 1 - (1 - r2) * (n - 1) / df_resid if df_resid > 0 else float("nan")
    f_stat = (r2 / df_model) / ((1 - r2) / df_resid) if df_resid > 0 and r2 < 1 else float("nan")
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(fit.sse / n) + 1) if fit.sse > 0 and n > 0 else float("nan")
    bic = -2 * llf + k * math.log(n) if n > 0 else float("nan")
    row = (n, df_model, df_resid, _nan_to_none(r2), _nan_to_none(adj), _nan_to_none(f_stat),
           _nan_to_none(f_sf(f_stat, df_model, df_resid)), _nan_to_none(llf),
           _nan_to_none(-2 * llf + 2 * k), _nan_to_none(bic))
    return fit.spark.createDataFrame(
        [row], "n bigint, df_model bigint, df_resid bigint, r2 double, adj_r2 double, f_stat double, "
               "f_pvalue double, log_likelihood double, aic double, bic double")


def condition_number(fit: OlsFit) -> DataFrame:
    """√(λmax / λmin) of the unscaled XᵀX, null when λmin ≤ 0."""
    eig = np.linalg.eigvalsh(fit.xtx)
    lo, hi = float(eig.min()), float(eig.max())
    cond = math.sqrt(hi / lo) if lo > 0 else None
    return fit.spark.createDataFrame([(cond, hi, lo)], "condition_number double, eig_max double, eig_min double")

# ------------------------------------------------------ residual diagnostics


def omnibus_statistic(skew: float, kurt: float, n: int) -> float:
    """D'Agostino–Pearson K²: squared z of the skewness and kurtosis tests."""
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    ya = y / alpha
    z_skew = delta * math.log(ya + math.sqrt(ya * ya + 1))
    mean_b2 = 3.0 * (n - 1) / (n + 1)
    var_b2 = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurt - mean_b2) / math.sqrt(var_b2)
    root_beta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                  * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))))
    a = 6 + 8 / root_beta1 * (2 / root_beta1 + math.sqrt(1 + 4 / root_beta1 ** 2))
    denom = 1 + x * math.sqrt(2 / (a - 4))
    ratio = (1 - 2 / a) / abs(denom) if denom != 0 else float("nan")
    cube = math.copysign(ratio ** (1 / 3), denom)
    z_kurt = ((1 - 2 / (9 * a)) - cube) / math.sqrt(2 / (9 * a))
    return z_skew * z_skew + z_kurt * z_kurt


def durbin_watson_numerator(pred: DataFrame, block: int = 1 << 18) -> float:
    """Σ(e_t − e_{t−1})² in (file, line) order.

    Copies share a residual, so only distinct keys matter.  One pass gives,
    per range bucket, the squared differences inside it and its first and
    last residual; the differences across bucket edges then come from that
    small table.
    """
    keys = (pred.groupBy("source_file", "source_line").agg(F.first("residual").alias("e"))
            .withColumn("_block", F.floor(F.col("source_line") / block)))
    w = Window.partitionBy("source_file", "_block").orderBy("source_line")
    buckets = (keys.withColumn("_d", F.col("e") - F.lag("e").over(w))
               .groupBy("source_file", "_block")
               .agg(F.coalesce(F.sum(F.col("_d") * F.col("_d")), F.lit(0.0)).alias("inside"),
                    F.min_by("e", "source_line").alias("first_e"), F.max_by("e", "source_line").alias("last_e")))
    edge = F.col("first_e") - F.lag("last_e").over(Window.orderBy("source_file", "_block"))
    total = (buckets.withColumn("_edge", F.coalesce(edge * edge, F.lit(0.0)))
             .agg(F.sum(F.col("inside") + F.col("_edge")).alias("s")).first()["s"])
    return float(total or 0.0)


def residual_diagnostics(fit: OlsFit) -> DataFrame:
    """Skew, kurtosis, Jarque–Bera, omnibus and Durbin–Watson of the residuals."""
    pred = predictions(fit)
    m = pred.agg(F.skewness("residual").alias("skew"), F.kurtosis("residual").alias("exkurt"),
                 F.sum(F.col("residual") * F.col("residual")).alias("ss"), F.count(F.lit(1)).alias("n")).first()
    n = int(m["n"])
    skew = float(m["skew"]) if m["skew"] is not None else float("nan")
    kurt = float(m["exkurt"]) + 3.0 if m["exkurt"] is not None else float("nan")
    jb = n / 6.0 * (skew * skew + (kurt - 3.0) ** 2 / 4.0)
    omni = omnibus_statistic(skew, kurt, n) if n > 8 and math.isfinite(skew) and math.isfinite(kurt) else float("nan")
    dw = durbin_watson_numerator(pred) / float(m["ss"]) if m["ss"] else float("nan")
    row = (_nan_to_none(skew), _nan_to_none(kurt), _nan_to_none(jb), _nan_to_none(chi2_2_sf(jb)),
           _nan_to_none(omni), _nan_to_none(chi2_2_sf(omni)), _nan_to_none(dw))
    return fit.spark.createDataFrame(
        [row], "skew double, kurtosis double, jarque_bera double, jb_pvalue double, omnibus double, "
               "omnibus_pvalue double, durbin_watson double")

# ------------------------------------------------------------ QQ and bins


def _standardised(fit: OlsFit) -> tuple[DataFrame, int]:
    pred = predictions(fit)
    s = pred.agg(F.avg("residual").alias("mu"), F.stddev_pop("residual").alias("sd"),
                 F.count(F.lit(1)).alias("n")).first()
    sd = float(s["sd"] or 0.0)
    z = (F.col("residual") - F.lit(float(s["mu"] or 0.0))) / F.lit(sd if sd > 0 else 1.0)
    return pred.select(z.alias("z")), int(s["n"])


def residual_qq(fit: OlsFit, rows_per_bucket: int = 200_000) -> DataFrame:
    """Sorted standardised residuals against normal quantiles at i / (n + 1).

    Positions come from range buckets over the residual value (bounds from
    an approximate quantile sketch), so the global sort never runs in one
    task; equal residuals are counted once and expanded in chunks.
    """
    z, n = _standardised(fit)
    counts = z.groupBy("z").agg(F.count(F.lit(1)).alias("_copies"))
    buckets = max(1, min(10_000, n // rows_per_bucket))
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        cuts = sorted(set(z.approxQuantile("z", probs, 1.0 / (4 * buckets))))
        bucketed = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="z",
                              outputCol="_zb").transform(counts)
    else:
        bucketed = counts.withColumn("_zb", F.lit(0.0))
    ranked = positions(bucketed, [F.asc("z")], "_copies", [F.col("_zb")], position="position")
    p = F.col("position") / F.lit(float(n + 1))
    return ranked.select(F.col("position").cast("long"), normal_quantile(p).alias("theoretical"),
                         F.col("z").alias("sample"))


def residual_qq_approx(fit: OlsFit, grid: int = 1000, accuracy: int = 20_000) -> DataFrame:
    """Standardised residual quantiles on the grid j/1000 from one sketch aggregate.

    The sketch's rank error is at most n / ``accuracy``, well inside 0.001 n.
    """
    z, _ = _standardised(fit)
    probs = [j / grid for j in range(1, grid)]
    q = z.agg(F.percentile_approx("z", probs, accuracy).alias("q"))
    pairs = q.select(F.posexplode("q").alias("j", "sample"))
    p = ((F.col("j") + 1) / F.lit(float(grid))).cast("double")
    return pairs.select(p.alias("p"), normal_quantile(p).alias("theoretical"), "sample")


BIN_SCHEMA = ("plot string, bin_x int, bin_y int, rows bigint, x_lo double, x_hi double, "
              "y_lo double, y_hi double")


def _bin(v: Column, lo: Column, hi: Column, b: int) -> Column:
    raw = F.lit(1) + F.floor(F.lit(float(b)) * (v - lo) / (hi - lo))
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.lit(b), raw)).cast("int")


def fit_diagnostic_bins(fit: OlsFit, b: int = 50) -> DataFrame:
    """2-D bin counts for predicted-vs-actual and residual-vs-predicted plots."""
    pred = predictions(fit)
    r = pred.agg(F.min("fitted").alias("f_lo"), F.max("fitted").alias("f_hi"),
                 F.min(fit.label).alias("y_lo"), F.max(fit.label).alias("y_hi"),
                 F.min("residual").alias("r_lo"), F.max("residual").alias("r_hi")).first()
    if r["f_lo"] is None:
        return fit.spark.createDataFrame([], BIN_SCHEMA)
    f_lo, f_hi, r_lo, r_hi = (F.lit(r[c]).cast("double") for c in ("f_lo", "f_hi", "r_lo", "r_hi"))
    joint_lo = F.lit(min(r["f_lo"], r["y_lo"])).cast("double")
    joint_hi = F.lit(max(r["f_hi"], r["y_hi"])).cast("double")
    plots = F.explode(F.array(
        F.struct(F.lit("fitted_vs_actual").alias("plot"),
                 _bin(F.col("fitted"), joint_lo, joint_hi, b).alias("bin_x"),
                 _bin(F.col(fit.label), joint_lo, joint_hi, b).alias("bin_y"),
                 joint_lo.alias("x_lo"), joint_hi.alias("x_hi"), joint_lo.alias("y_lo"), joint_hi.alias("y_hi")),
        F.struct(F.lit("residual_vs_fitted").alias("plot"),
                 _bin(F.col("fitted"), f_lo, f_hi, b).alias("bin_x"),
                 _bin(F.col("residual"), r_lo, r_hi, b).alias("bin_y"),
                 f_lo.alias("x_lo"), f_hi.alias("x_hi"), r_lo.alias("y_lo"), r_hi.alias("y_hi"))))
    return (pred.select(plots.alias("p")).select("p.*")
            .select("plot", "bin_x", "bin_y", "x_lo", "x_hi", "y_lo", "y_hi")
            .groupBy("plot", "bin_x", "bin_y")
            .agg(F.count(F.lit(1)).alias("rows"), F.first("x_lo").alias("x_lo"), F.first("x_hi").alias("x_hi"),
                 F.first("y_lo").alias("y_lo"), F.first("y_hi").alias("y_hi")))

# ------------------------------------------------------------ per carrier


def ols_by_group(design: DataFrame, group: str = "airline", label: str = REGRESSION_LABEL,
                 features: list[str] = REGRESSION_FEATURES) -> DataFrame:
    """One least-squares fit per group value, all groups at once.

    The cross products are one grouped aggregation (a hot carrier is summed
    map-side); each group's small system is solved in a grouped pandas map;
    a second pass with the coefficients broadcast (size-checked) gives exact
    residual sums for R².
    """
    data = design.where(F.col(group).isNotNull())
    k = len(features) + 1
    moments = data.groupBy(group).agg(*moment_sums(data, label, features))
    coef_cols = [f"b_{i}" for i in range(k)]
    out_schema = T.StructType([T.StructField(group, T.StringType())]
                              + [T.StructField(c, T.DoubleType()) for c in coef_cols]
                              + [T.StructField("n", T.LongType()), T.StructField("mean_y", T.DoubleType())])

    def solve(pdf):
        import pandas as pd
        rows = []
        for _, r in pdf.iterrows():
            n, xtx, xty, sy, _ = unpack_moments(r, k)
            coef, _ = solve_normal_equations(xtx, xty)
            rows.append([r[group], *[float(v) for v in coef], n, sy / n])
        return pd.DataFrame(rows, columns=out_schema.fieldNames())

    ship_package(design.sparkSession)
    # One row per group: materialise and broadcast it, so the design rows are
    # never shuffled by group (a hot carrier would land in one task).
    coefs = small_result(moments.groupBy(group).applyInPandas(solve, out_schema))
    fitted = F.col("b_0")
    for i, f in enumerate(features, start=1):
        fitted = fitted + F.col(f"b_{i}") * F.col(f).cast("double")
    y = F.col(label).cast("double")
    joined = data.join(coefs, group)
    fit_sums = joined.groupBy(group).agg(
        F.sum((y - fitted) * (y - fitted)).alias("sse"),
        F.sum((y - F.col("mean_y")) * (y - F.col("mean_y"))).alias("sst"))
    quality = coefs.join(fit_sums, group).withColumn(
        "r2", F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")))
    terms = F.explode(F.array(*[
        F.struct(F.lit(t).alias("term"), F.col(f"b_{i}").alias("coef")) for i, t in enumerate(["const", *features])]))
    return quality.select(group, terms.alias("t"), "n", "r2").select(group, "t.term", "t.coef", "n", "r2")

# ----------------------------------------------------------------- sampling


def _unit_hash(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 53)).cast("double") / float(1 << 53)


def repeatable_sample(design: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of design rows that depends only on the seed and the rows.

    Each row (each copy of a repeated row on its own) is kept when a hash of
    the seed, its (file, line) and its copy number falls below ``fraction``;
    partitioning and cluster size do not change the result.  The draws are made
    on narrow keys; only rows that are drawn have their other columns moved.
    """
    cols = design.columns
    place = F.struct("source_file", "source_line")
    rows = design.withColumn("_key", F.struct(F.xxhash64(*cols).alias("row"), place.alias("place")))
    copies = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_copies"))
    u = _unit_hash(F.lit(seed), F.col("_key.place.source_file"), F.col("_key.place.source_line"), F.col("_copy"))
    drawn = expand_counts(copies, "_copies", "_copy").where(u < fraction).groupBy("_key").agg(F.count("*").alias("_drawn"))
    drawn = drawn.select(F.col("_key").alias("_chosen"), "_drawn")
    chosen = rows.join(drawn, F.col("_key").eqNullSafe(F.col("_chosen"))).dropDuplicates(["_key"])
    return expand_counts(chosen.select(*cols, "_drawn"), "_drawn", "_copy").select(*cols)


def unseeded_sample_fit(design: DataFrame, fraction: float = 0.05) -> DataFrame:
    """Fit on a fresh random 5% sample: coefficients with the sample's R², RMSE and size."""
    fit = fit_ols(design.sample(fraction=fraction))
    coef = coefficients(fit)
    return coef.select("term", "coef", "std_err",
                       F.lit(_nan_to_none(fit.r2)).cast("double").alias("r2"),
                       F.lit(_nan_to_none(fit.rmse)).cast("double").alias("rmse"),
                       F.lit(fit.n).cast("long").alias("n"))



def _normal_equation_ctes() -> tuple[str, str]:
    """CTEs solving the normal equations by Gauss–Jordan elimination, unrolled;
    returns them and the SQL expression of the fitted value."""
    xs = ["1.0", *REGRESSION_FEATURES]
    k = len(xs)
    sums = ["count(*) AS n", "avg(arrival_delay) AS mean_y"]
    for i in range(k):
        for j in range(i, k):
            sums.append(f"sum(({xs[i]}) * ({xs[j]})) AS a_{i}_{j}")
        sums.append(f"sum(({xs[i]}) * arrival_delay) AS a_{i}_{k}")
    ctes = [f"d AS ({REGRESSION_DATASET_SQL})", f"s AS (SELECT {', '.join(sums)} FROM d)"]
    cell = {(i, j): f"a_{min(i, j)}_{max(i, j)}" if j < k else f"a_{i}_{k}" for i in range(k) for j in range(k + 1)}
    ctes.append("e0 AS (SELECT n, mean_y, " + ", ".join(f"{cell[i, j]} AS m_{i}_{j}" for i in range(k)
                                                       for j in range(k + 1)) + " FROM s)")
    for p in range(k):
        cols = []
        for i in range(k):
            for j in range(k + 1):
                if i == p:
                    cols.append(f"m_{p}_{j} / m_{p}_{p} AS m_{i}_{j}")
                else:
                    cols.append(f"m_{i}_{j} - m_{i}_{p} * (m_{p}_{j} / m_{p}_{p}) AS m_{i}_{j}")
        ctes.append(f"e{p + 1} AS (SELECT n, mean_y, {', '.join(cols)} FROM e{p})")
    ctes.append(f"c AS (SELECT * FROM e{k})")
    fitted = " + ".join(f"c.m_{i}_{k} * ({xs[i]})" for i in range(k))
    return "WITH " + ",\n".join(ctes), fitted


def _fit_metrics_sql() -> str:
    ctes, fitted = _normal_equation_ctes()
    return (ctes + f",\nr AS (SELECT arrival_delay - ({fitted}) AS e, arrival_delay - c.mean_y AS dev, c.n AS n "
            "FROM d, c)\nSELECT CAST(any_value(n) AS BIGINT) AS n, "
            "1 - sum(e * e) / sum(dev * dev) AS r2, sqrt(sum(e * e) / any_value(n)) AS rmse FROM r")


def _predictions_sql() -> str:
    ctes, fitted = _normal_equation_ctes()
    return (ctes + f"\nSELECT source_file, source_line, arrival_delay, {fitted} AS fitted, "
            f"arrival_delay - ({fitted}) AS residual FROM d, c")


# In-sample R² and RMSE of the arrival-delay fit, the normal equations solved in SQL.
OLS_FIT_METRICS_SQL = _fit_metrics_sql()
# Fitted value and residual of every design row under the same SQL solution.
OLS_PREDICTIONS_SQL = _predictions_sql()
