"""Streaming and incremental ingest of the metric files.

``start_metric_stream`` reads each metric table's folder as a file stream (new files are new
arrivals), unions them into one stream of raw rows tagged with their table, and merges every
micro-batch into the stored tables with ``SeriesTables.merge``. Progress is kept in the stream's
checkpoint, and the merge is idempotent, so a restart neither loses nor double counts rows.

``run_incremental_ingest`` does the same for explicitly given batches, recording each committed
batch id so that a restarted run skips batches already merged.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetcast.sources.metrics import EXPECTED_VALUE_COLUMNS
from fleetcast.session import path_exists
from fleetcast.streaming.merge import SeriesTables

MAX_VALUE_COLUMNS = max(len(c) for c in EXPECTED_VALUE_COLUMNS.values())


def metric_file_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField("datetime", T.TimestampNTZType()), T.StructField("host_name", T.StringType())]
                        + [T.StructField(c, T.StringType()) for c in EXPECTED_VALUE_COLUMNS[table]])


def _tagged(df: DataFrame, table: str) -> DataFrame:
    cols = EXPECTED_VALUE_COLUMNS[table]
    return df.select(F.lit(table).alias("source_table"), "datetime", "host_name",
                     *[(F.col(cols[i]) if i < len(cols) else F.lit(None).cast("string")).alias(f"v{i}")
                       for i in range(MAX_VALUE_COLUMNS)])


def split_tagged(batch: DataFrame, tables=None) -> dict[str, DataFrame]:
    """Raw per-table frames back from a batch of tagged rows."""
    out = {}
    for table in tables or EXPECTED_VALUE_COLUMNS:
        cols = EXPECTED_VALUE_COLUMNS[table]
        out[table] = (batch.where(F.col("source_table") == table)
                      .select("datetime", "host_name", *[F.col(f"v{i}").alias(c) for i, c in enumerate(cols)]))
    return out


def start_metric_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        tables=None, max_files_per_trigger: int = 1, available_now: bool = True,
                        keep_resample: bool = True, keep_latest: bool = True) -> StreamingQuery:
    """Start the stream over ``source_dir/<table>/`` folders; every batch is merged into ``out_dir``."""
    tables = tuple(tables or EXPECTED_VALUE_COLUMNS)
    streams = [
        _tagged(spark.readStream.schema(metric_file_schema(t)).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(f"{source_dir.rstrip('/')}/{t}"), t)
        for t in tables
    ]
    raw = streams[0]
    for s in streams[1:]:
        raw = raw.unionByName(s)
    sink = SeriesTables(spark, out_dir, keep_resample, keep_latest)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # every table's rows are taken from it twice
        try:
            sink.merge(split_tagged(batch, tables), batch_id)
        finally:
            batch.unpersist()

    writer = raw.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_incremental_ingest(spark: SparkSession, batches: Iterable[tuple[int, dict[str, DataFrame]]], out_dir: str,
                           keep_resample: bool = False, keep_latest: bool = False) -> DataFrame:
    """Merge numbered batches into the series table, skipping batches already committed."""
    sink = SeriesTables(spark, out_dir, keep_resample, keep_latest)
    log = f"{out_dir.rstrip('/')}/_batches"
    for batch_id, tables in batches:
        marker = f"{log}/batch_id={batch_id}"
        if path_exists(spark, f"{marker}/_SUCCESS"):
            continue
        sink.merge(tables, batch_id)
        spark.createDataFrame([(batch_id,)], "batch bigint").coalesce(1).write.mode("overwrite").parquet(marker)
    return sink.series_table()
