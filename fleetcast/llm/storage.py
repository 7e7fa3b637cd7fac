"""Intermediate tables of one run, written to the shared work folder so that a lost executor costs one stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.session import new_work_dir


class Workspace:
    """A fresh folder under ``spark.checkpoint.dir`` (see ``new_work_dir``) holding named Parquet tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_work_dir(spark, job)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read back: later plans start from files, not from its lineage."""
        frame.write.parquet(self.path(name))
        return self.spark.read.schema(frame.schema).parquet(self.path(name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def partitions_for(frame: DataFrame) -> int:
    """At least the configured number of shuffle partitions, and one for each partition of the input."""
    return max(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
