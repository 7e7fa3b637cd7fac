"""Metric catalog: which provider and metric live in which file and column.

The catalog is a fixed nine-row lookup (it does not grow with the data), so it is safe to
broadcast wherever it is joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class MetricPair:
    provider: str
    metric: str
    table: str
    column: str


# The nine provider/metric pairs, the file each is read from and its value column.
METRIC_CATALOG: tuple[MetricPair, ...] = (
    MetricPair("vm", "cpu", "cpu_usage", "mean_cpu_usage"),
    MetricPair("vm", "memory", "memory_usage", "mean_memory_usage"),
    MetricPair("vm", "network-in", "network_usage", "mean_network_in_bytes"),
    MetricPair("vm", "network-out", "network_usage", "mean_network_out_bytes"),
    MetricPair("vm", "diskio-read", "diskio_usage", "mean_read_bytes"),
    MetricPair("vm", "diskio-write", "diskio_usage", "mean_write_bytes"),
    MetricPair("vm", "filesystem", "filesystem_usage", "mean_filesystem_usage"),
    MetricPair("pod", "cpu", "pod_usage", "mean_cpu_usage"),
    MetricPair("pod", "memory", "pod_usage", "mean_memory_usage"),
)

METRIC_TABLES: tuple[str, ...] = tuple(dict.fromkeys(p.table for p in METRIC_CATALOG))

# Pairs whose values are percentages (used by the utilisation histogram).
PERCENT_PAIRS: tuple[tuple[str, str], ...] = (
    ("vm", "cpu"), ("vm", "memory"), ("vm", "filesystem"), ("pod", "cpu"), ("pod", "memory"),
)

SERIES_KEY = ("provider", "metric", "host_id")

SERIES_SCHEMA = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("host_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
])


def select_pairs(pairs=None) -> tuple[MetricPair, ...]:
    """Catalog entries for the requested (provider, metric) pairs, all nine by default.

    Unknown names are rejected rather than passed through unprojected.
    """
    if pairs is None:
        return METRIC_CATALOG
    wanted = [tuple(p) for p in pairs]
    known = {(p.provider, p.metric): p for p in METRIC_CATALOG}
    unknown = [p for p in wanted if p not in known]
    if unknown:
        raise ValueError(f"unknown provider/metric pairs: {unknown}")
    return tuple(known[p] for p in dict.fromkeys(wanted))
