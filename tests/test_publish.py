"""Targets that are replaced as a whole, with rows and a store made up for the test."""

import json
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetcast.plans import forecasting
from fleetcast.sources.publish import ClientTargets, TableTargets


class Folder(ClientTargets):
    """One file for each task, and a list of the files that count."""

    def __init__(self, path):
        self.path = str(path)

    def stage(self, target, attempt, rows):
        place = Path(self.path, f"{target}-{attempt}")
        with place.open("w") as file:
            for row in rows:
                if row["host_id"] == "broken":
                    raise OSError("made up for the test")
                file.write(json.dumps([row["host_id"], row["predict_value"]]) + "\n")
        return str(place)

    def publish(self, target, staged):
        draft = Path(self.path, f"{target}.draft")
        draft.write_text(json.dumps(staged))
        os.replace(draft, Path(self.path, target))

    def discard(self, target, staged):
        Path(self.path, f"{target}.discarded").write_text(json.dumps(staged))

    def read(self, target):
        return sorted(tuple(json.loads(line)) for place in json.loads(Path(self.path, target).read_text()) for line in Path(place).read_text().splitlines())


def forecasts(spark, *hosts):
    rows = spark.createDataFrame([("vm", m, h, float(i)) for i, h in enumerate(hosts) for m in ("cpu", "memory")],
                                 "provider string, metric string, host_id string, predict_value double")
    return rows.repartition(3)


def test_a_failed_write_leaves_the_target_as_it_was(spark, tmp_path):
    store, pairs = Folder(tmp_path), [("vm", "cpu"), ("vm", "memory"), ("vm", "filesystem")]
    forecasting.publish_forecasts(forecasts(spark, "a", "b"), store, pairs)
    cpu, memory, empty = (forecasting.target_name(*p) for p in pairs)
    assert store.read(cpu) == store.read(memory) == [("a", 0.0), ("b", 1.0)] and store.read(empty) == []
    broken = forecasts(spark, "c").union(forecasts(spark, "broken", "d").where("metric = 'memory'"))
    with pytest.raises(Exception):
        forecasting.publish_forecasts(broken, store, pairs)
    assert store.read(cpu) == [("c", 0.0)] and store.read(memory) == [("a", 0.0), ("b", 1.0)]


def test_tables_as_targets(spark, tmp_path):
    targets = TableTargets(spark, str(tmp_path))
    for rows in (forecasts(spark, "a", "b"), forecasts(spark, "c"), forecasts(spark, "c").where(F.lit(False))):
        forecasting.publish_forecasts(rows, targets, [("vm", "cpu")])
        assert sorted(targets.read("metric-vm-prediction-cpu").collect()) == sorted(rows.where("metric = 'cpu'").collect())
