"""Jobs that write: partition overwrite, resume after a stop, and alternative sources."""

import os

import pytest
from pyspark.sql import functions as F
from fleetcast.operators import registry as reg
from fleetcast.plans import forecasting
from fleetcast.plans import series as S
from fleetcast.sources.registry import read_registry, read_registry_jdbc
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def test_fleet_forecast_overwrites_only_its_pairs(spark, small_dir, tmp_path):
    out = str(tmp_path / "fc")
    first = forecasting.run_fleet_forecast(spark, small_dir, out, pairs=[("vm", "cpu"), ("vm", "memory")])
    rows = first.collect()
    assert {(r.provider, r.metric) for r in rows} == {("vm", "cpu"), ("vm", "memory")}
    assert all(r.predict_min <= r.predict_value <= r.predict_max for r in rows)
    # The registry at this scale resolves vm to Autoreg, so vm rows equal the autoreg forecast.
    assert {r.model for r in rows} <= {"Autoreg", "Naive"}
    forecasting.run_fleet_forecast(spark, small_dir, out, pairs=[("vm", "cpu")])
    stored = forecasting.forecast_table(spark, out).read()
    assert stored.where("metric = 'memory'").count() == sum(1 for r in rows if r.metric == "memory")


def test_csv_and_parquet_scans_agree(spark, small_dir, tmp_path):
    csv_dir = str(tmp_path / "csv")
    for t in ("cpu_usage", "pod_usage"):
        (spark.read.parquet(os.path.join(small_dir, f"{t}.parquet"))
         .withColumn("datetime", F.date_format("datetime", "yyyy-MM-dd HH:mm:ss"))
         .coalesce(1).write.option("header", True).csv(os.path.join(csv_dir, f"{t}.csv")))
    pairs = [("vm", "cpu"), ("pod", "cpu"), ("pod", "memory")]
    from_csv = S.clean_series(spark, csv_dir, pairs, fmt="csv")
    assert_same_rows(from_csv, duck_for(small_dir).sql(f"WITH {S.clean_cte(pairs)} SELECT * FROM clean"),
                     ["provider", "metric", "host_id", "timestamp"])


def test_registry_over_jdbc(spark, small_dir):
    url = "jdbc:derby:memory:fleetcast_registry;create=true"
    try:
        read_registry(spark, small_dir).write.mode("overwrite").jdbc(url, "T_ALGORITHM")
    except Exception as exc:
        pytest.skip(f"embedded Derby is not available: {exc}")
    via_jdbc = read_registry_jdbc(spark, url, "T_ALGORITHM")
    a = {tuple(r) for r in reg.resolve_models(via_jdbc).collect()}
    b = {tuple(r) for r in reg.resolve_models(read_registry(spark, small_dir)).collect()}
    assert a == b
