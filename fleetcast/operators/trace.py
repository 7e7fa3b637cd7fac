"""Machine trace operators: cleaning, ordering, tails, filling and per-machine series.

One machine can hold a large share of all trace rows, so nothing here sorts a machine's raw
rows in one task. Rows are dealt once, by machine and hour of the trace. Repeated samples meet there, and positions in
(time_stamp, seq) order come from the rank within the hour and a running sum of the hours' counts. Per-machine
windows run only on bounded inputs: hours, or a tail of fixed length.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.cells import nan_to_null
from fleetcast.functions.timecols import add_seconds, floor_to_step
from fleetcast.operators.series import interpolate_linear
from fleetcast.sources.trace import TRACE_COLUMNS, TRACE_DOUBLE_COLUMNS

TRACE_ORIGIN = _dt.datetime(2026, 9, 1)
DEFAULT_AS_OF = _dt.datetime(2026, 12, 1)
TAIL_ROWS = 187_962
HOUR_SECONDS = 3600
#: Samples that one task cleans and orders (about 200 bytes each), at any length of the trace.
TASK_SAMPLES = 500_000
VALUE_COLUMNS = [c for c in TRACE_COLUMNS if c not in ("seq", "machine_id", "time_stamp")]
CLEAN_COLUMNS = ["seq", "machine_id", "ts", "time_stamp", *VALUE_COLUMNS]
FILLED_COLUMNS = ["cpu_util_percent", "mem_util_percent", "net_in", "net_out"]
RESOURCE_OF_METRIC = {"cpu": "cpuRes", "mem": "memory", "net": "network"}


def _ts_literal(value: _dt.datetime):
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _hour():
    return F.floor(F.col("time_stamp") / HOUR_SECONDS).alias("hour")


def task_count(raw: DataFrame) -> int:
    """Tasks among which a raw trace is dealt, so that each holds about as many samples at any length of the trace."""
    return max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // TASK_SAMPLES))


def clean_trace(raw: DataFrame, origin: _dt.datetime = TRACE_ORIGIN) -> DataFrame:
    """Distinct samples (NaN read as null), each kept under the smallest seq of its copies, and the ``hour`` of the trace they lie in.

    Copies are rare, so rows are dealt before they are grouped: grouping them where they are read would hold nearly every row of
    a file split in memory. Neighbouring samples stay together, which packs well, and positions need no further shuffle of the rows.
    """
    values = raw.select("seq", "machine_id", "time_stamp", _hour(),
                        *[nan_to_null(c).alias(c) if c in TRACE_DOUBLE_COLUMNS else F.col(c) for c in VALUE_COLUMNS])
    deduped = values.repartition(task_count(raw), "machine_id", "hour").groupBy("machine_id", "hour", "time_stamp", *VALUE_COLUMNS).agg(F.min("seq").alias("seq"))
    return deduped.select("seq", "machine_id", add_seconds(_ts_literal(origin), F.col("time_stamp")).alias("ts"),
                          "time_stamp", *VALUE_COLUMNS, "hour")


def distinct_samples(raw: DataFrame) -> DataFrame:
    """``seq``, machine_id, time_stamp and ``hour`` of the rows of ``clean_trace``, for what needs no values.

    Values only tell copies from other samples of the same machine and second, so a hash of them is shuffled in their place. NaN stands
    for null, as both are the same here and a hash skips nulls.
    """
    values = [F.coalesce(c, F.lit(float("nan"))) if c in TRACE_DOUBLE_COLUMNS else F.struct(F.isnull(c), F.col(c)) for c in VALUE_COLUMNS]
    keys = raw.select("seq", "machine_id", "time_stamp", _hour(), F.xxhash64(*values).alias("values"))
    return keys.repartition(task_count(raw), "machine_id", "hour").groupBy("machine_id", "hour", "time_stamp", "values").agg(
        F.min("seq").alias("seq")).drop("values")


def ordered_positions(trace: DataFrame, tail: int | None = None) -> DataFrame:
    """Rows with ``pos`` (0-based, by time_stamp then seq, per machine) and ``n`` (rows kept).

    With ``tail`` only each machine's last ``tail`` rows are kept and numbered from 0.
    """
    # Both sides of the join below read the same shuffle of a clean trace, as they use the same rows and, by counting seq, the same columns.
    if "hour" not in trace.columns:
        trace = trace.select("*", _hour())
    trace = trace.where(F.col("machine_id").isNotNull() & F.col("time_stamp").isNotNull() & F.col("hour").isNotNull())
    rows = F.count("seq") + F.count_if(F.col("seq").isNull())
    counts = trace.groupBy("machine_id", "hour").agg(rows.alias("_cnt"))
    w = Window.partitionBy("machine_id").orderBy("hour")
    counts = counts.select(
        "machine_id", "hour", "_cnt",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy("machine_id")).alias("_total"))
    skip = F.greatest(F.col("_total") - tail, F.lit(0)) if tail is not None else F.lit(0)
    counts = counts.withColumn("_skip", skip)
    if tail is not None:
        counts = counts.where(F.col("_before") + F.col("_cnt") > F.col("_skip"))
    rank = F.row_number().over(Window.partitionBy("machine_id", "hour").orderBy("time_stamp", "seq")) - 1
    numbered = trace.withColumn("_rank", rank).join(counts, ["machine_id", "hour"]).withColumn("_abs", F.col("_before") + F.col("_rank"))
    if tail is not None:
        numbered = numbered.where(F.col("_abs") >= F.col("_skip"))
    return (numbered.withColumn("pos", (F.col("_abs") - F.col("_skip")).cast("bigint"))
            .withColumn("n", (F.col("_total") - F.col("_skip")).cast("bigint"))
            .drop("hour", "_cnt", "_before", "_total", "_skip", "_rank", "_abs"))


def tail(trace: DataFrame, n: int = TAIL_ROWS) -> DataFrame:
    """Each machine's last ``n`` rows in (time_stamp, seq) order, with their position."""
    return ordered_positions(trace, n)


def time_axis(trace: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF, step_seconds: int = 60) -> DataFrame:
    """Synthetic, evenly spaced times ending at ``as_of`` for each machine's ordered samples."""
    pos = ordered_positions(trace)
    back = (F.col("n") - 1 - F.col("pos")) * step_seconds
    return pos.select("seq", "machine_id", "pos", add_seconds(_ts_literal(as_of), -back).alias("synthetic_ts"))


def net_mean_expr(net_in="net_in", net_out="net_out"):
    a, b = F.col(net_in), F.col(net_out)
    return F.coalesce((a + b) / 2, a, b)


def net_mean(trace: DataFrame) -> DataFrame:
    """Network use as the mean of inbound and outbound, skipping a missing side."""
    return trace.select("seq", "machine_id", net_mean_expr().alias("net"))


def interpolate_trace(tailed: DataFrame, tasks: int) -> DataFrame:
    """Fill CPU, memory and network columns by linear interpolation over sample position.

    Runs one window per machine over its tail, which is bounded by the tail length. Rows are dealt by machine among ``tasks`` tasks
    with the columns needed, before the windows add theirs.
    """
    dealt = tailed.select("seq", "machine_id", "pos", *FILLED_COLUMNS).repartition(tasks, "machine_id")
    filled = interpolate_linear(dealt, ["machine_id"], "pos", FILLED_COLUMNS, position_col="pos")
    return filled.select("seq", "machine_id", "pos", *FILLED_COLUMNS)


def metric_series(filled: DataFrame) -> DataFrame:
    """Three series per machine (cpu, mem, net) from the filled trace."""
    entries = F.array(
        F.struct(F.lit("cpu").alias("metric"), F.col("cpu_util_percent").alias("value")),
        F.struct(F.lit("mem").alias("metric"), F.col("mem_util_percent").alias("value")),
        F.struct(F.lit("net").alias("metric"), net_mean_expr().alias("value")))
    return filled.select("machine_id", "pos", "seq", F.inline(entries)).select("machine_id", "metric", "pos", "seq", "value")


def resample_minutes(trace: DataFrame, step_seconds: int = 60) -> DataFrame:
    """Per machine and minute of the recorded time: means of non-null values and row count."""
    return (trace.groupBy("machine_id", floor_to_step("ts", step_seconds).alias("minute"))
            .agg(F.avg("cpu_util_percent").alias("cpu"), F.avg("mem_util_percent").alias("mem"),
                 F.avg("net_in").alias("net_in"), F.avg("net_out").alias("net_out"),
                 F.count(F.lit(1)).alias("n")))


def late_samples(raw: DataFrame, chunk_size: int = 1 << 16) -> DataFrame:
    """Rows whose time stamp is earlier than some earlier row (smaller seq) of the same machine.

    The running maximum over file order is a two-level scan: within fixed seq chunks, and over
    the per-chunk maxima of earlier chunks. A machine's rows are never sorted in one task.
    """
    chunk = F.floor(F.col("seq") / chunk_size)
    rows = raw.select("seq", "machine_id", "time_stamp", chunk.alias("_chunk"))
    within = Window.partitionBy("machine_id", "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_prev_in_chunk", F.max("time_stamp").over(within))
    chunk_max = rows.groupBy("machine_id", "_chunk").agg(F.max("time_stamp").alias("_cmax"))
    earlier = Window.partitionBy("machine_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select("machine_id", "_chunk", F.max("_cmax").over(earlier).alias("_prior"))
    prev_max = F.greatest(F.col("_prev_in_chunk"), F.col("_prior"))
    return (rows.join(prior, ["machine_id", "_chunk"])
            .withColumn("_prev_max", prev_max)
            .where(F.col("_prev_max") > F.col("time_stamp"))
            .select("seq", "machine_id", "time_stamp", (F.col("_prev_max") - F.col("time_stamp")).alias("lateness_s")))


def machine_coverage(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per machine: raw and distinct sample counts, span, largest gap and missing CPU values."""
    raw_stats = raw.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("time_stamp").alias("first_ts"), F.max("time_stamp").alias("last_ts"))
    clean_stats = clean.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_samples"), F.count_if(F.col("cpu_util_percent").isNull()).alias("n_cpu_missing"))
    stamps = raw.select("machine_id", "time_stamp").distinct()
    gap = F.col("time_stamp") - F.lag("time_stamp").over(Window.partitionBy("machine_id").orderBy("time_stamp"))
    gaps = stamps.select("machine_id", gap.alias("_gap")).groupBy("machine_id").agg(
        F.coalesce(F.max("_gap"), F.lit(0)).alias("max_gap_s"))
    return (raw_stats.join(clean_stats, "machine_id", "left").join(gaps, "machine_id", "left")
            .select("machine_id", "n_rows", F.coalesce("n_samples", F.lit(0)).cast("bigint").alias("n_samples"),
                    "first_ts", "last_ts", F.col("max_gap_s").cast("bigint").alias("max_gap_s"),
                    F.coalesce("n_cpu_missing", F.lit(0)).cast("bigint").alias("n_cpu_missing")))


def spec_orphans(raw: DataFrame, spec: DataFrame) -> DataFrame:
    """Trace machines without a spec row and spec rows without trace samples."""
    traced = raw.select("machine_id").distinct().withColumn("_t", F.lit(True))
    specced = spec.select("machine_id").distinct().withColumn("_s", F.lit(True))
    both = traced.join(specced, "machine_id", "full")
    return (both.where(F.col("_t").isNull() | F.col("_s").isNull())
            .select("machine_id", F.when(F.col("_s").isNull(), "no_spec").otherwise("no_trace").alias("kind")))
