"""The daily forecast run again over the whole history, each run seeing only what came before it.

Samples are averaged by bucket once. A task then holds the buckets of one series and makes all of its runs from them, so the
history isn't copied for each run. Only the bucket in which a run's look-back starts is averaged anew, from the samples inside.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.timecols import add_seconds, floor_to_step
from fleetcast.operators import forecast as fc
from fleetcast.operators import models
from fleetcast.operators.series import resample

SCHEMA = ("run_at timestamp_ntz, provider string, metric string, host_id string, model string, n_eval bigint, mae double, "
          "rmse double, bias double, coverage double")
COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]


def daily_runs(series: DataFrame, run_hour: int = 17, months: int = 3) -> DataFrame:
    """(provider, metric, run_at, start): a run on every date from a pair's first sample on, and where its look-back starts."""
    pair = ["provider", "metric"]
    # The first run that sees a sample is the next one after it.
    seen_by = F.date_trunc("day", add_seconds("timestamp", F.lit((24 - run_hour) * 3600))).cast("timestamp_ntz")
    latest = series.groupBy(*pair, seen_by.alias("day")).agg(F.max("timestamp").alias("latest"))
    following = F.lead("day").over(Window.partitionBy(*pair).orderBy("day"))
    day = F.make_dt_interval(F.lit(1))
    # Days without samples repeat the latest time of the day before.
    until = F.coalesce(following - day, F.col("day"))
    return (latest.withColumn("until", until).withColumn("day", F.explode(F.sequence("day", "until", day)))
            .select(*pair, add_seconds("day", F.lit(run_hour * 3600)).alias("run_at"),
                    (F.col("latest") - F.make_ym_interval(F.lit(0), F.lit(months))).alias("start")))


def forecast_replay(series: DataFrame, run_hour: int = 17, months: int = 3, horizon: int = fc.HORIZON,
                    step_seconds: int = fc.STEP_SECONDS) -> DataFrame:
    """Errors of each run's first-order autoregression against the bucket means that followed, per series.

    A run has no row for a series without a bucket at any time that it forecast.
    """
    buckets = resample(series, step_seconds)
    runs = daily_runs(series, run_hour, months)
    first = floor_to_step("start", step_seconds)
    partial = (series.where(F.col("value").isNotNull()).withColumn("bucket", floor_to_step("timestamp", step_seconds))
               .join(runs.withColumn("bucket", first), ["provider", "metric", "bucket"]).where(F.col("timestamp") > F.col("start"))
               .groupBy(*fc.KEY, "run_at").agg(F.avg("value").alias("first_value")))
    spans = buckets.groupBy(*fc.KEY).agg(F.min("bucket").alias("born"), F.max("bucket").alias("died"))
    tasks = (spans.join(runs, ["provider", "metric"]).where((F.col("run_at") > F.col("born")) & (F.col("run_at") <= F.col("died")))
             .join(partial, [*fc.KEY, "run_at"], "left")
             .select(*[F.col(c).alias(c) for c in fc.KEY], "run_at", first.alias("first_bucket"), "first_value"))

    def seconds(column: pd.Series) -> np.ndarray:
        return column.to_numpy().astype("datetime64[s]").astype(np.int64)

    def replay(seen: pd.DataFrame, todo: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(seen) and len(todo):
            seen = seen.sort_values("bucket")
            at, values, key = seconds(seen["bucket"]), seen["value"].to_numpy(), tuple(seen.iloc[0][fc.KEY])
            for run_at, run, start, value in zip(todo["run_at"], seconds(todo["run_at"]), seconds(todo["first_bucket"]), todo["first_value"]):
                low, high = np.searchsorted(at, start, side="right"), np.searchsorted(at, run)
                times, known = at[low:high], values[low:high]
                if not np.isnan(value):
                    times, known = np.r_[start, times], np.r_[value, known]
                if not len(times):
                    continue
                after = slice(high, np.searchsorted(at, times[-1] + horizon * step_seconds, side="right"))
                actual = values[after]
                if not len(actual):
                    continue
                made = models.autoreg(np.interp(np.arange(times[0], times[-1] + 1, step_seconds), times, known), horizon)
                h = (at[after] - times[-1]) // step_seconds - 1
                error = made.value[h] - actual
                inside = (actual >= made.lower[h]) & (actual <= made.upper[h])
                rows.append((run_at, *key, made.model, len(actual), np.abs(error).mean(), np.sqrt((error ** 2).mean()), error.mean(), inside.mean()))
        return pd.DataFrame(rows, columns=COLUMNS)

    return buckets.groupBy(*fc.KEY).cogroup(tasks.groupBy(*fc.KEY)).applyInPandas(replay, SCHEMA)
