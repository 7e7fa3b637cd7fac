"""Streaming ingest of the machine trace and the running per-machine peaks.

The stream only adds to a record of samples, each batch reduced to its distinct ones, so a batch
costs what it holds and a stop in mid-write loses nothing. Reading the clean trace removes repeats
across batches. The peak tracker is a plain streaming aggregation whose state is one row per machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetcast.functions.cells import nan_to_null
from fleetcast.operators import trace as tr
from fleetcast.sources.trace import TRACE_DOUBLE_COLUMNS

TRACE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("machine_id", T.StringType()),
    T.StructField("time_stamp", T.LongType()), T.StructField("cpu_util_percent", T.DoubleType()),
    T.StructField("mem_util_percent", T.DoubleType()), T.StructField("mem_gps", T.DoubleType()),
    T.StructField("mkpi", T.LongType()), T.StructField("net_in", T.DoubleType()),
    T.StructField("net_out", T.DoubleType()), T.StructField("disk_io_percent", T.DoubleType()),
])


def merge_trace_batch(batch: DataFrame, out_dir: str) -> None:
    """Add a batch's distinct samples to the record; a batch may be added again after a stop."""
    tr.clean_trace(batch).select(*tr.CLEAN_COLUMNS).write.mode("append").parquet(f"{out_dir.rstrip('/')}/trace")


def start_trace_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    raw = spark.readStream.schema(TRACE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    writer = (raw.writeStream.foreachBatch(lambda b, i: merge_trace_batch(b, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean_trace(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean trace so far: each distinct sample of the record under the smallest seq of its copies."""
    return tr.clean_trace(spark.read.schema(TRACE_SCHEMA).parquet(f"{out_dir.rstrip('/')}/trace")).select(*tr.CLEAN_COLUMNS)


def peak_aggregation(raw: DataFrame) -> DataFrame:
    """Running maxima per machine (NaN read as null) and the rows seen, repeats included."""
    clean = raw.select("machine_id", "time_stamp", *[nan_to_null(c).alias(c) for c in TRACE_DOUBLE_COLUMNS])
    return clean.groupBy("machine_id").agg(
        F.max("cpu_util_percent").alias("max_cpu"), F.max("mem_util_percent").alias("max_mem"),
        F.max("net_in").alias("max_net_in"), F.max("net_out").alias("max_net_out"),
        F.max("time_stamp").alias("last_time_stamp"), F.count(F.lit(1)).alias("n_rows"))


def start_peak_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = 1, available_now: bool = True) -> StreamingQuery:
    """Maintain the peak table; each batch rewrites the (one row per machine) result table."""
    raw = spark.readStream.schema(TRACE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    path = f"{out_dir.rstrip('/')}/trace_peak"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = (peak_aggregation(raw).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
