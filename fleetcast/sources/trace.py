"""Scans of the machine utilisation trace and the instance specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.sources.metrics import SchemaError, table_path

TRACE_DOUBLE_COLUMNS = ("cpu_util_percent", "mem_util_percent", "mem_gps", "net_in", "net_out", "disk_io_percent")
TRACE_COLUMNS = ("seq", "machine_id", "time_stamp", "cpu_util_percent", "mem_util_percent", "mem_gps", "mkpi",
                 "net_in", "net_out", "disk_io_percent")
REQUIRED = ("seq", "machine_id", "time_stamp")
SPEC_COLUMNS = ("machine_id", "vcpu", "cpuPerf", "memory", "network")


def _require_not_null(name: str):
    return F.when(F.col(name).isNull(), F.raise_error(F.lit(f"machine trace: null {name}"))).otherwise(F.col(name))


def read_machine_usage(spark: SparkSession, data_dir: str, table: str = "machine_usage", validate: bool = True) -> DataFrame:
    """The raw trace with fixed types. Key columns are checked lazily, inside the same scan:
    a null ``seq``, ``machine_id`` or ``time_stamp`` fails the job that reads it."""
    df = spark.read.parquet(table_path(data_dir, table))
    missing = [c for c in TRACE_COLUMNS if c not in df.columns]
    if missing:
        raise SchemaError(f"machine trace: missing columns {missing}")
    typed = {
        "seq": F.col("seq").cast("bigint"), "machine_id": F.col("machine_id").cast("string"),
        "time_stamp": F.col("time_stamp").cast("bigint"), "mkpi": F.col("mkpi").cast("bigint"),
        **{c: F.col(c).cast("double") for c in TRACE_DOUBLE_COLUMNS},
    }
    out = df.select(*[typed[c].alias(c) for c in TRACE_COLUMNS])
    if validate:
        out = out.select(*[_require_not_null(c).alias(c) if c in REQUIRED else F.col(c) for c in TRACE_COLUMNS])
    return out


def read_instance_spec(spark: SparkSession, data_dir: str, table: str = "instance_spec") -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, table))
    missing = [c for c in SPEC_COLUMNS if c not in df.columns]
    if missing:
        raise SchemaError(f"instance spec: missing columns {missing}")
    return df.select(F.col("machine_id").cast("string"), F.col("vcpu").cast("int"),
                     F.col("cpuPerf").cast("double"), F.col("memory").cast("double"), F.col("network").cast("double"))
