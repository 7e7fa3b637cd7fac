"""Regular, gap-filled series from the clean series table.

The chain is look-back -> bucket means -> complete grid -> linear interpolation. Bucket means
are an aggregation on (series, bucket), which spreads even a very hot host over many tasks. The
grid and the interpolation are produced together from one ordered pass per series: each present
bucket looks ahead to the next present bucket (``lead``) and emits itself plus the missing
buckets in between, so no grid skeleton is generated and joined back. After bucketing, a series
is bounded by its look-back length (about 26,000 five-minute points for three months).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.catalog import SERIES_KEY
from fleetcast.functions.timecols import add_seconds, floor_to_step, steps_between

KEY = list(SERIES_KEY)
STEP_SECONDS = 300
SERIES_COLUMNS = ["provider", "metric", "host_id", "timestamp", "value"]


def lookback(series: DataFrame, months: int = 3, as_of=None) -> DataFrame:
    """Rows newer than ``as_of`` minus ``months`` calendar months.

    ``as_of`` defaults to each pair's latest timestamp. The per-pair maxima form a table with
    one row per provider and metric (bounded by the metric catalog), so it is broadcast.
    """
    interval = F.make_ym_interval(F.lit(0), F.lit(months))
    if as_of is not None:
        start = F.lit(as_of).cast("timestamp_ntz") - interval
        return series.where(F.col("timestamp") > start)
    latest = series.groupBy("provider", "metric").agg(F.max("timestamp").alias("_as_of"))
    return (series.join(F.broadcast(latest), ["provider", "metric"])
            .where(F.col("timestamp") > F.col("_as_of") - interval)
            .select(*series.columns))


def resample(series: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Mean and count of the non-null values of each series per bucket; empty buckets dropped."""
    return (series.where(F.col("value").isNotNull())
            .groupBy(*KEY, floor_to_step("timestamp", step_seconds).alias("bucket"))
            .agg(F.avg("value").alias("value"), F.count("value").alias("n_samples")))


def _with_next_bucket(resampled: DataFrame, step_seconds: int) -> DataFrame:
    """Each present bucket with the number of grid steps to the next present bucket (1 at the end)
    and the value found there."""
    w = Window.partitionBy(*KEY).orderBy("bucket")
    nxt = F.lead("bucket").over(w)
    # The grid expands each series many times over, so adaptive execution must not merge these
    # partitions by the (small) size of the bucket rows: an explicit count keeps the later
    # per-series stages parallel. The window needs this exchange anyway.
    parts = int(resampled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return resampled.repartition(parts, *KEY).select(
        *KEY, "bucket", "value",
        F.coalesce(steps_between(F.col("bucket"), nxt, step_seconds), F.lit(1)).alias("_gap"),
        F.lead("value").over(w).alias("_next_value"))


def _expand(with_next: DataFrame, step_seconds: int, value: Column) -> DataFrame:
    k = F.col("_k")
    return (with_next
            .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_gap") - 1)).alias("_k"))
            .select(*KEY, add_seconds("bucket", k * step_seconds).alias("timestamp"), value.alias("value")))


def regular_grid(resampled: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Every grid time from each series' first to last bucket; null where no bucket exists."""
    return _expand(_with_next_bucket(resampled, step_seconds), step_seconds,
                   F.when(F.col("_k") == 0, F.col("value")))


def gridded_interpolated(resampled: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """The complete grid with gaps filled linearly between the surrounding buckets.

    Bucket means are never null, so the values around a gap are the bucket and its successor.
    """
    frac = F.col("_k") / F.col("_gap")
    filled = F.when(F.col("_k") == 0, F.col("value")).otherwise(
        F.col("value") + (F.col("_next_value") - F.col("value")) * frac)
    return _expand(_with_next_bucket(resampled, step_seconds), step_seconds, filled)


def interpolate_linear(df: DataFrame, partition_cols, order_col: str, value_cols, position_col: str | None = None) -> DataFrame:
    """Fill nulls of ``value_cols`` by linear interpolation over row position within each partition.

    Nulls before the first known value stay null; nulls after the last known value take it.
    Uses two running frames (ascending and descending), each linear in the partition size;
    a forward-looking unbounded frame would be quadratic.
    """
    parts = list(partition_cols)
    asc = Window.partitionBy(*parts).orderBy(order_col)
    pos = F.col(position_col) if position_col else F.row_number().over(asc)
    out = df.withColumn("_pos", pos.cast("double"))
    run_asc = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_desc = Window.partitionBy(*parts).orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # All columns of one direction together: each direction sorts once. Only gaps keep their neighbours, so that rows stay short.
    for name, frame in (("_prev_", run_asc), ("_next_", run_desc)):
        out = out.withColumns({f"{name}{c}": F.when(F.col(c).isNull(), F.last(F.when(F.col(c).isNotNull(), F.struct(
            F.col("_pos").alias("p"), F.col(c).alias("v"))), ignorenulls=True).over(frame)) for c in value_cols})
    for c in value_cols:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        between = prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_pos") - prev["p"]) / (nxt["p"] - prev["p"])
        filled = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(prev.isNull(), F.lit(None))
                  .when(nxt.isNull(), prev["v"])
                  .otherwise(between))
        out = out.withColumn(c, filled)
    return out.drop("_pos", *[f"_prev_{c}" for c in value_cols], *[f"_next_{c}" for c in value_cols])


def prepared_series(series: DataFrame, months: int = 3, as_of=None, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Model-ready series: look-back, bucket means, complete grid, interpolation."""
    return gridded_interpolated(resample(lookback(series, months, as_of), step_seconds), step_seconds)


def holdout_split(prepared: DataFrame, horizon: int = 288, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Tag the last ``horizon`` grid points of each series 'validate' and the rest 'train'.

    On a complete grid the number of later points is the time distance in steps, so the split
    needs only the series' last time (an unordered window, no sort).
    """
    last = F.max("timestamp").over(Window.partitionBy(*KEY))
    later = steps_between(F.col("timestamp"), last, step_seconds)
    return prepared.withColumn("split", F.when(later < horizon, "validate").otherwise("train"))


def gap_report(resampled: DataFrame, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Missing buckets per series, from the distances between consecutive present buckets."""
    nxt = _with_next_bucket(resampled, step_seconds)
    return (nxt.groupBy(*KEY)
            .agg(F.min("bucket").alias("first_ts"), F.max("bucket").alias("last_ts"),
                 F.sum(F.col("_gap") - 1).alias("n_missing"), F.max(F.col("_gap") - 1).alias("longest_gap"))
            .select(*KEY,
                    (steps_between(F.col("first_ts"), F.col("last_ts"), step_seconds) + 1).alias("n_grid"),
                    F.col("n_missing").cast("bigint").alias("n_missing"),
                    (F.col("n_missing") / (steps_between(F.col("first_ts"), F.col("last_ts"), step_seconds) + 1)).alias("missing_share"),
                    F.col("longest_gap").cast("bigint").alias("longest_gap"),
                    "first_ts", "last_ts"))


def host_inventory(series: DataFrame) -> DataFrame:
    """Distinct hosts per provider and metric, counted and listed in code-point order.

    Hosts are made distinct first, so the list per pair grows with the fleet, not the rows.
    """
    hosts = series.select("provider", "metric", "host_id").distinct()
    return (hosts.groupBy("provider", "metric")
            .agg(F.count("host_id").alias("n_hosts"), F.array_sort(F.collect_list("host_id")).alias("hosts")))
