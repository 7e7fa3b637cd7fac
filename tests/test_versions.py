"""Tables whose parts are replaced at once, with rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from fleetcast.plans import forecasting, ingest_job
from fleetcast.sources.versions import VersionedTable


def test_replaced_parts_switch_at_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), ["metric"])
    rows = lambda *r: spark.createDataFrame(list(r), "value int, metric string")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, "cpu"), (2, "mem")), [("cpu",), ("mem",)])
    before = table.read()
    table.replace(rows((3, "cpu")), [("cpu",)])
    assert {tuple(r) for r in table.read().collect()} == {(3, "cpu"), (2, "mem")}
    # A reader that started earlier still finds its rows.
    assert {tuple(r) for r in before.collect()} == {(1, "cpu"), (2, "mem")}
    table.replace(rows(), [("cpu",)])
    assert [tuple(r) for r in table.read().collect()] == [(2, "mem")]
    with pytest.raises(Exception):
        table.replace(rows((0, "mem"), (1, "mem")).withColumn("value", (F.lit(1) / F.col("value")).cast("int")), [("mem",)])
    assert [tuple(r) for r in table.read().collect()] == [(2, "mem")]
    table.replace(rows(), [("mem",)])
    assert table.read().count() == 0 and table.read().columns == ["value", "metric"]


def test_manifest_numbers_are_taken_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), ["metric"])
    assert table._publish(1, {"schema": None, "parts": []}) and not table._publish(1, {"schema": None, "parts": [1]})
    assert table._latest() == (1, {"schema": None, "parts": []})


def test_jobs_replace_pairs_that_have_no_rows_any_more(spark, small_dir, tmp_path):
    schema = spark.read.parquet(f"{small_dir}/cpu_usage.parquet").schema
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/empty/cpu_usage.parquet")
    spark.read.parquet(f"{small_dir}/algorithm_registry.parquet").write.parquet(f"{tmp_path}/empty/algorithm_registry.parquet")
    for run in (forecasting.run_fleet_forecast, ingest_job.run_metric_ingest):
        out = str(tmp_path / run.__name__)
        assert run(spark, small_dir, out, pairs=[("vm", "cpu")]).count() > 0
        assert run(spark, f"{tmp_path}/empty", out, pairs=[("vm", "cpu")]).count() == 0
    assert ingest_job.quarantine_table(spark, out).read().count() == 0
