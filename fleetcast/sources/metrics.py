"""Scan of the wide metric files the collectors write.

Each file holds ``datetime``, ``host_name`` and one or two ``mean_*`` value columns kept as the
collector's text. Parquet is the main format; CSV with a header is read with every column as
text, exactly as the collector wrote it, and ``datetime`` is cast afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.catalog import METRIC_CATALOG

# Value columns expected in each metric file.
EXPECTED_VALUE_COLUMNS: dict[str, tuple[str, ...]] = {}
for _pair in METRIC_CATALOG:
    EXPECTED_VALUE_COLUMNS.setdefault(_pair.table, ())
    EXPECTED_VALUE_COLUMNS[_pair.table] += (_pair.column,)


class SchemaError(ValueError):
    """A source lacks a column the jobs need."""


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def check_metric_schema(df: DataFrame, table: str) -> None:
    needed = ("datetime", "host_name") + EXPECTED_VALUE_COLUMNS[table]
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise SchemaError(f"{table}: missing columns {missing}")


def read_metric_table(spark: SparkSession, data_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One metric file with ``datetime`` as timestamp_ntz and value cells as text."""
    if table not in EXPECTED_VALUE_COLUMNS:
        raise ValueError(f"unknown metric table {table!r}")
    path = table_path(data_dir, table, fmt)
    if fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    check_metric_schema(df, table)
    cols = ["datetime", "host_name", *EXPECTED_VALUE_COLUMNS[table]]
    out = df.select(
        F.col("datetime").cast(T.TimestampNTZType()).alias("datetime")
        if fmt == "csv" else F.col("datetime"),
        F.col("host_name").cast("string"),
        *[F.col(c).cast("string") for c in EXPECTED_VALUE_COLUMNS[table]],
    )
    if dict(out.dtypes)["datetime"] != "timestamp_ntz":
        out = out.withColumn("datetime", F.col("datetime").cast(T.TimestampNTZType()))
    return out.select(*cols)


def read_metric_tables(spark: SparkSession, data_dir: str, tables=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    tables = tables or tuple(EXPECTED_VALUE_COLUMNS)
    return {t: read_metric_table(spark, data_dir, t, fmt) for t in tables}
