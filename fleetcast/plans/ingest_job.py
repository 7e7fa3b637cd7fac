"""The metric ingest job: validate and cast the metric files, write the series table.

Output layout under ``out_dir``:

* ``series`` the clean series table, in parts by provider and metric;
* ``quarantine`` rejected rows and cells, in parts by source table.

A rerun for some pairs replaces only their parts, also where the new result is empty, and leaves every other pair in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.catalog import select_pairs
from fleetcast.operators import ingest
from fleetcast.plans.series import _tables_for, metric_tables
from fleetcast.session import new_work_dir
from fleetcast.sources.versions import VersionedTable

SERIES_DIR = "series"
QUARANTINE_DIR = "quarantine"


def series_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_dir}/{SERIES_DIR}", ["provider", "metric"])


def quarantine_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_dir}/{QUARANTINE_DIR}", ["source_table"])


def run_metric_ingest(spark: SparkSession, data_dir: str, out_dir: str, pairs=None, fmt: str = "parquet") -> DataFrame:
    """Run the ingest for ``pairs`` (all nine by default) and return the stored series table."""
    chosen = select_pairs(pairs)
    tables = metric_tables(spark, data_dir, pairs, fmt)
    series = ingest.ingest_series(ingest.canonical_series(tables, pairs))
    stored = series_table(spark, out_dir)
    stored.replace(series.select(*ingest.SERIES_COLUMNS), [(p.provider, p.metric) for p in chosen])
    bad = ingest.quarantine({t: tables[t] for t in _tables_for(pairs)})
    quarantine_table(spark, out_dir).replace(bad, [(t,) for t in _tables_for(pairs)])
    return stored.read()


def metric_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all nine pairs into a fresh folder of the shared work area."""
    return run_metric_ingest(spark, data_dir, new_work_dir(spark, "metric_ingest"))
