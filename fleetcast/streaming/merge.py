"""Idempotent merges of arriving metric rows into stored tables.

State lives in Parquet tables partitioned by provider, metric and day:

* ``observations``: the distinct (key, value) pairs received so far (value may be null), which
  is exactly what a key's clean value needs: the mean of its distinct numeric values;
* ``series``: one row per key, rebuilt only for the day partitions a batch touches;
* ``resample``: five-minute bucket means, rebuilt for the same partitions;
* ``latest``: the newest known value of each series in each batch. Reading it keeps the newest
  of all, so nothing stored is ever replaced.

A batch only adds observations that are not stored yet, so replaying a batch changes nothing.
Partitions a batch touches are recomputed from all stored observations of those partitions, so
a partial earlier attempt is repaired. Stored tables are read with their schema, as one that has
received no valid row yet holds no file, and only for the days that a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators import ingest, series
from fleetcast.session import path_exists

PART = ["provider", "metric", "day"]
HOST = ["provider", "metric", "host_id"]
KEY4 = [*HOST, "timestamp"]

_SERIES_SCHEMA = "host_id string, timestamp timestamp_ntz, value double, provider string, metric string, day date"
STORED_SCHEMAS = {
    "observations": _SERIES_SCHEMA,
    "series": _SERIES_SCHEMA,
    "resample": "host_id string, bucket timestamp_ntz, value double, n_samples long, provider string, metric string, day date",
    "latest": "host_id string, last_ts timestamp_ntz, n_values long, last_value double, provider string, metric string",
}


def write_table(df: DataFrame, path: str, parts: list[str], mode: str = "overwrite") -> None:
    """Write partitions; ``overwrite`` replaces those that ``df`` has rows for and leaves the others.

    Rows are first gathered by partition, so that it gets a few files and not one from every task; large ones are split.
    """
    writer = df.hint("rebalance", *parts).sortWithinPartitions(*parts).write.mode(mode).partitionBy(*parts)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


class SeriesTables:
    """The stored tables under ``out_dir`` and the merge of one batch of raw metric rows."""

    def __init__(self, spark: SparkSession, out_dir: str, keep_resample: bool = True, keep_latest: bool = True):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.keep_resample = keep_resample
        self.keep_latest = keep_latest

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in STORED_SCHEMAS:
            reader = reader.schema(STORED_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def series_table(self) -> DataFrame:
        return self.read("series").select(*ingest.SERIES_COLUMNS)

    def resample_table(self) -> DataFrame:
        return self.read("resample").select(*HOST, "bucket", "value", "n_samples")

    def latest_table(self) -> DataFrame:
        """Each series' newest known value. At equal times the value made of more distinct readings is the later one."""
        newest = F.max(F.struct("last_ts", "n_values", "last_value")).alias("_newest")
        return self.read("latest").groupBy(*HOST).agg(newest).select(*HOST, "_newest.last_ts", "_newest.last_value")

    def merge(self, tables: dict[str, DataFrame], batch_id: int) -> None:
        """Merge one batch given as raw metric frames (keyed by table name)."""
        canonical = ingest.canonical_series(tables)
        bad = ingest.quarantine(tables)
        write_table(bad.withColumn("batch_id", F.lit(batch_id)), self.path("quarantine"), ["batch_id"])
        self.merge_canonical(canonical)

    def merge_canonical(self, canonical: DataFrame) -> None:
        # Cut the batch's lineage once: it is read by the anti-join, the append and the merges.
        obs = canonical.select(*KEY4, "value").distinct().withColumn("day", F.to_date("timestamp")).checkpoint(eager=True)
        touched = obs.select(*PART).distinct()
        # Literal days prune the stored partitions; a batch touches a few.
        days = F.col("day").isin([r["day"] for r in touched.select("day").distinct().collect()])
        obs_path = self.path("observations")
        if path_exists(self.spark, obs_path):
            stored = self.read("observations").where(days).join(F.broadcast(touched), PART, "left_semi")
            cond = [obs[c] == stored[c] for c in KEY4] + [obs["value"].eqNullSafe(stored["value"])]
            fresh = obs.join(stored, cond, "left_anti")
        else:
            fresh = obs
        write_table(fresh.select(*KEY4, "value", "day"), obs_path, PART, mode="append")

        current = self.read("observations").where(days).join(F.broadcast(touched), PART, "left_semi")
        rebuilt = (current.groupBy(*KEY4).agg(F.avg("value").alias("value"), F.count("value").alias("n_values"))
                   .withColumn("day", F.to_date("timestamp")))
        write_table(rebuilt.drop("n_values"), self.path("series"), PART)
        if self.keep_resample:
            merged = self.read("series").where(days).join(F.broadcast(touched), PART, "left_semi")
            buckets = series.resample(merged.select(*ingest.SERIES_COLUMNS))
            write_table(buckets.withColumn("day", F.to_date("bucket")), self.path("resample"), PART)
        if self.keep_latest:
            newest = F.max(F.struct(F.col("timestamp").alias("last_ts"), "n_values", F.col("value").alias("last_value")))
            updates = (rebuilt.where(F.col("value").isNotNull()).join(obs.select(*HOST).distinct(), HOST, "left_semi")
                       .groupBy(*HOST).agg(newest.alias("_newest")).select(*HOST, "_newest.*"))
            write_table(updates, self.path("latest"), ["provider", "metric"], mode="append")
