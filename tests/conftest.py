"""Shared fixtures: one local Spark session, and DuckDB views over the same Parquet tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from fleetcast.session import build_session

PROJECT_TABLES = ("cpu_usage", "memory_usage", "network_usage", "diskio_usage", "filesystem_usage", "pod_usage",
                  "algorithm_registry", "machine_usage", "instance_spec", "seasonality_runs")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("fleetcast-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetcast-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con
