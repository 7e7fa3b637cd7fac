"""Forecasts of prepared series.

``autoreg_forecast`` fits the first-order autoregression with built-in regression aggregates
(one ordered pass and one aggregation per series) and writes the horizon in closed form, so it
stays inside the JVM. ``grouped_forecast`` is the per-series interface any model plugs into:
rows of each series go to one pandas call (sorted there, so arrival order never matters).
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.catalog import SERIES_KEY
from fleetcast.functions.timecols import add_seconds
from fleetcast.operators import models
from fleetcast.operators.series import regular_grid

KEY = list(SERIES_KEY)
HORIZON = 288
STEP_SECONDS = 300
Z80 = models.Z80
MIN_AUTOREG_POINTS = 4

FORECAST_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("host_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("predict_value", T.DoubleType()),
    T.StructField("predict_min", T.DoubleType()),
    T.StructField("predict_max", T.DoubleType()),
    T.StructField("model", T.StringType()),
])
FORECAST_COLUMNS = [f.name for f in FORECAST_SCHEMA.fields]


def autoreg_fit(series: DataFrame, key=KEY) -> DataFrame:
    """Per series: n, last time and value, and the least-squares fit of y_t = c + phi * y_(t-1).

    ``phi`` and ``c`` are null when the regressors are constant. ``sigma`` is the residual
    standard error with n - 3 degrees of freedom.
    """
    key = list(key)
    w = Window.partitionBy(*key).orderBy("timestamp")
    lagged = series.select(*key, "timestamp", "value", F.lag("value").over(w).alias("x"))
    y, x = F.col("value"), F.col("x")
    fit = lagged.groupBy(*key).agg(
        F.count("value").alias("n"),
        F.max("timestamp").alias("last_ts"),
        F.max_by("value", "timestamp").alias("y_last"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_avgx(y, x).alias("xbar"),
        F.regr_avgy(y, x).alias("ybar"),
        F.sum((y - x) * (y - x)).alias("rss_walk"),
    )
    constant = F.col("sxx") == 0
    phi = F.when(~constant, F.col("sxy") / F.col("sxx"))
    rss = F.when(constant, F.col("rss_walk")).otherwise(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"))
    return fit.select(
        *key, "n", "last_ts", "y_last",
        phi.alias("phi"),
        (F.col("ybar") - phi * F.col("xbar")).alias("c"),
        F.when(F.col("n") >= MIN_AUTOREG_POINTS,
               F.sqrt(F.greatest(rss, F.lit(0.0)) / (F.col("n") - 3))).alias("sigma"),
    )


def autoreg_horizon(fit: DataFrame, horizon: int = HORIZON, step_seconds: int = STEP_SECONDS, key=KEY) -> DataFrame:
    """Forecast rows h = 1..horizon from ``autoreg_fit`` output, in closed form.

    yhat_h = c (1 - phi^h) / (1 - phi) + phi^h y_last; y_last + c h when phi = 1; y_last for
    constant regressors. The interval half-width is z * sigma * sqrt(sum_{j<h} phi^(2j)).
    """
    key = list(key)
    h = F.col("h").cast("double")
    phi, c, y_last = F.col("phi"), F.col("c"), F.col("y_last")
    phi_h = F.pow(phi, h)
    point = (F.when(phi.isNull(), y_last)
             .when(phi == 1.0, y_last + c * h)
             .otherwise(c * (1 - phi_h) / (1 - phi) + phi_h * y_last))
    var_sum = (F.when(phi.isNull() | (F.abs(phi) == 1.0), h)
               .otherwise((1 - F.pow(phi, 2 * h)) / (1 - phi * phi)))
    half = F.lit(Z80) * F.col("sigma") * F.sqrt(var_sum)
    naive = F.col("n") < MIN_AUTOREG_POINTS
    rows = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return rows.select(
        *key,
        add_seconds("last_ts", F.col("h") * step_seconds).alias("timestamp"),
        F.when(naive, y_last).otherwise(point).alias("predict_value"),
        F.when(naive, y_last).otherwise(point - half).alias("predict_min"),
        F.when(naive, y_last).otherwise(point + half).alias("predict_max"),
        F.when(naive, "Naive").otherwise("Autoreg").alias("model"),
        "h",
    )


def autoreg_forecast(prepared: DataFrame, horizon: int = HORIZON, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """First-order autoregressive forecast of every series with an 80% interval."""
    return autoreg_horizon(autoreg_fit(prepared), horizon, step_seconds).select(*FORECAST_COLUMNS)


def _num_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def grouped_forecast(prepared: DataFrame, model: str | Callable | None = None, horizon: int = HORIZON,
                     step_seconds: int = STEP_SECONDS, model_col: str | None = None) -> DataFrame:
    """Forecast every series through one pandas call per series.

    ``model`` is a registered model name or a function ``(values, horizon) -> models.Forecast``;
    with ``model_col`` the model name is read from that column of each series instead. Rows are
    sorted inside the call. The input is hash-partitioned by series with an explicit partition
    count so that adaptive execution does not merge these CPU-heavy groups into a few tasks.
    """
    fixed = model
    cols = KEY + ["timestamp", "value"] + ([model_col] if model_col else [])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp")
        values = pdf["value"].to_numpy(dtype=float)
        if model_col:
            name = pdf[model_col].iloc[0]
            result = models.run_model(name, values, horizon)
        elif callable(fixed):
            result = fixed(values, horizon)
        else:
            result = models.run_model(fixed or "Naive", values, horizon)
        last = pd.Timestamp(pdf["timestamp"].iloc[-1])
        stamps = last + pd.to_timedelta(np.arange(1, horizon + 1) * step_seconds, unit="s")
        first = pdf.iloc[0]
        return pd.DataFrame({
            "provider": first["provider"], "metric": first["metric"], "host_id": first["host_id"],
            "timestamp": stamps, "predict_value": result.value, "predict_min": result.lower,
            "predict_max": result.upper, "model": result.model,
        })

    source = prepared.select(*cols).where(F.col("value").isNotNull())
    return (source.repartition(_num_partitions(prepared), *KEY)
            .groupBy(*KEY).applyInPandas(run, FORECAST_SCHEMA))


def forecast_peak(forecast: DataFrame) -> DataFrame:
    """Highest point forecast per series, the earliest time it is reached, and the highest upper bound."""
    order = F.struct((-F.col("predict_value")).alias("neg"), F.col("timestamp").alias("ts"))
    return forecast.groupBy(*KEY).agg(
        F.max("predict_value").alias("peak"),
        F.min_by("timestamp", order).alias("peak_time"),
        F.max("predict_max").alias("peak_upper"),
        F.first("model").alias("model"),
    )


def _score(joined: DataFrame, model: Column) -> DataFrame:
    err = F.col("predict_value") - F.col("actual")
    inside = (F.col("actual") >= F.col("predict_min")) & (F.col("actual") <= F.col("predict_max"))
    return joined.groupBy(*KEY).agg(
        model.alias("model"),
        F.count(F.lit(1)).alias("n_eval"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")) * 100)).alias("mape"),
        F.avg(F.when(inside, 1.0).otherwise(0.0)).alias("coverage"),
    )


def backtest(split: DataFrame, horizon: int = HORIZON, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Score autoregressive and last-value forecasts of the train part against the validate part."""
    train = split.where(F.col("split") == "train")
    actual = split.where(F.col("split") == "validate").select(*KEY, "timestamp", F.col("value").alias("actual"))
    fit = autoreg_fit(train).where(F.col("n") >= MIN_AUTOREG_POINTS)
    ar = autoreg_horizon(fit, horizon, step_seconds).join(actual, KEY + ["timestamp"])
    naive = (fit.select(*KEY, "last_ts", "y_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
             .select(*KEY, add_seconds("last_ts", F.col("h") * step_seconds).alias("timestamp"),
                     F.col("y_last").alias("predict_value"), F.col("y_last").alias("predict_min"),
                     F.col("y_last").alias("predict_max"))
             .join(actual, KEY + ["timestamp"]))
    return _score(ar, F.lit("Autoreg")).unionByName(_score(naive, F.lit("Naive")))


SELECTION_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("host_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("n_eval", T.LongType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("mape", T.DoubleType()),
    T.StructField("coverage", T.DoubleType()),
])

CANDIDATE_MODELS = ("Prophet", "Auto arima", "Autoreg", "Naive")


def model_backtest(split: DataFrame, horizon: int = HORIZON, candidates=CANDIDATE_MODELS) -> DataFrame:
    """Back-test every candidate model per series (one pandas call per series).

    A candidate that falls back to the last value on a short series is reported under its own
    name but scored on what it produced. A series too short for a back-test has one row, ``Naive``
    without scores.
    """
    names = tuple(candidates)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("timestamp")
        train = pdf.loc[pdf["split"] == "train", "value"].to_numpy(dtype=float)
        valid = pdf.loc[pdf["split"] == "validate", "value"].to_numpy(dtype=float)
        first = pdf.iloc[0]
        rows = []
        if len(train) >= MIN_AUTOREG_POINTS and len(valid):
            h = len(valid)
            for name in names:
                fc = models.run_model(name, train, h)
                err = fc.value - valid
                rows.append((first["provider"], first["metric"], first["host_id"], name, h,
                             float(np.mean(np.abs(err))), float(np.sqrt(np.mean(err * err))),
                             float(np.mean(np.abs(err[valid != 0] / valid[valid != 0])) * 100) if valid.any() else None,
                             float(np.mean((valid >= fc.lower) & (valid <= fc.upper)))))
        else:
            rows.append((first["provider"], first["metric"], first["host_id"], "Naive", len(valid), None, None, None, None))
        return pd.DataFrame(rows, columns=[f.name for f in SELECTION_SCHEMA.fields])

    source = split.select(*KEY, "timestamp", "value", "split")
    return (source.repartition(_num_partitions(split), *KEY)
            .groupBy(*KEY).applyInPandas(run, SELECTION_SCHEMA))


def select_models(scores: DataFrame) -> DataFrame:
    """The candidate with the lowest back-test RMSE per series (ties broken by model name)."""
    w = Window.partitionBy(*KEY).orderBy(F.col("rmse").asc_nulls_last(), "model")
    return (scores.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank", "mape", "coverage"))


def model_accuracy(scores: DataFrame) -> DataFrame:
    """Mean back-test errors per provider, metric and model over the series that could be scored."""
    return (scores.where(F.col("rmse").isNotNull()).groupBy("provider", "metric", "model")
            .agg(F.count(F.lit(1)).alias("n_hosts"), *[F.avg(c).alias(f"mean_{c}") for c in ("mae", "rmse", "mape", "coverage")]))


def service_load(prepared_pods: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Fully used pods per service and grid time, as series keyed by the service in ``host_id``.

    A pod name ends in two hyphen-separated parts that are not the service's. Times between a
    service's first and last pod without any pod have load 0.
    """
    service = F.regexp_replace("host_id", r"(?s)-[^-]*-[^-]*\z", "")
    load = (prepared_pods.groupBy("provider", "metric", service.alias("host_id"), F.col("timestamp").alias("bucket"))
            .agg((F.sum("value") / 100).alias("value")))
    return regular_grid(load, step_seconds).fillna(0.0, ["value"])


def fill_time(prepared: DataFrame, full: float = 100.0, least_slope: float = 0.001) -> DataFrame:
    """Days until each host's straight line through its daily peaks reaches ``full``.

    0 where the line is there already; null where it rises by less than ``least_slope`` a day.
    """
    peaks = prepared.groupBy("host_id", F.unix_date(F.to_date("timestamp")).alias("day")).agg(F.max("value").alias("peak"))
    line = (peaks.where(F.col("peak").isNotNull()).groupBy("host_id")
            .agg(F.count(F.lit(1)).alias("n_days"), F.regr_slope("peak", "day").alias("slope"),
                 F.avg("peak").alias("_mean"), (F.max("day") - F.avg("day")).alias("_ahead"))
            .withColumn("level", F.col("_mean") + F.coalesce("slope", F.lit(0.0)) * F.col("_ahead")))
    days = (F.when(F.col("level") >= full, 0.0)
            .when(F.col("slope") >= least_slope, (full - F.col("level")) / F.col("slope")))
    return line.select("host_id", "n_days", "slope", "level", days.alias("days_to_full"))
