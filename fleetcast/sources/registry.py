"""Scan of the forecasting-algorithm registry.

The registry is a small table (one row per registration). It is read whole: from Parquet by
default, or through JDBC from the database that owns it. With JDBC, predicate push-down is off so
that the case-sensitive flag comparison happens in Spark, whatever the database's collation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.sources.metrics import SchemaError, table_path

REGISTRY_COLUMNS = ("row_seq", "PVDR_ID", "USG_AT", "ALGORITHM_NM")


def _checked(df: DataFrame) -> DataFrame:
    missing = [c for c in REGISTRY_COLUMNS if c not in df.columns]
    if missing:
        raise SchemaError(f"algorithm registry: missing columns {missing}")
    return df.select(F.col("row_seq").cast("bigint"), *[F.col(c).cast("string") for c in REGISTRY_COLUMNS[1:]])


def read_registry(spark: SparkSession, data_dir: str, table: str = "algorithm_registry") -> DataFrame:
    return _checked(spark.read.parquet(table_path(data_dir, table)))


def read_registry_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    props = dict(properties or {})
    props.setdefault("pushDownPredicate", "false")
    return _checked(spark.read.jdbc(url, table, properties=props))
