"""Instance types and partners on made-up machines."""

import numpy as np
import pytest

from fleetcast.operators import placement


def test_smallest_type_that_covers_all_needs(spark):
    spec = spark.createDataFrame([("small", 2, 2.0, 8.0, 1.0), ("wide", 2, 2.0, 16.0, 1.0), ("big", 8, 3.0, 64.0, 10.0), ("unknown", None, 3.0, 1.0, 1.0)],
                                 "machine_id string, vcpu int, cpuPerf double, memory double, network double")
    needs = {"big": (4.0 * (1 + 1e-12), 8.5, 1.0), "small": (30.0, 1.0, 1.0), "wide": (1.0, None, 1.0)}
    rows = [(m, r, v) for m, values in needs.items() for r, v in zip(("cpuRes", "memory", "network"), values)]
    got = placement.instance_type_plan(spark.createDataFrame(rows, "machine_id string, resource string, recommended double"), spec)
    assert sorted(map(tuple, got.collect())) == [("big", 8, 2, 16.0, 1.0, 2.0, 6), ("small", 2, None, None, None, None, None)]


def test_partners_example(spark):
    rows = [("a", 1, 8.0), ("a", 2, 2.0), ("b", 1, 1.0), ("b", 2, 6.0), ("alone", 9, 1.0)]
    got = placement.colocation_partners(spark.createDataFrame(rows, "machine_id string, hour int, demand double"), min_hours=2)
    assert sorted(map(tuple, got.collect())) == [("a", 1, "b", 2, 14.0, 9.0, 5.0), ("b", 1, "a", 2, 14.0, 9.0, 5.0)]


@pytest.mark.parametrize("block", [3, 100])
def test_partners_in_blocks_equal_all_pairs(spark, block):
    rng = np.random.default_rng(6)
    use = {f"m{i}": {h: float(rng.integers(0, 9)) for h in range(30) if rng.random() < 0.9} for i in range(14)}
    rows = [(m, h, d) for m, hours in use.items() for h, d in hours.items()]
    want = []
    for m, own in use.items():
        pairs = []
        for p, other in use.items():
            hours = own.keys() & other.keys()
            if p != m and len(hours) >= 24:
                peaks, joint = max(own[h] for h in hours) + max(other[h] for h in hours), max(own[h] + other[h] for h in hours)
                pairs.append((joint - peaks, p, len(hours), peaks, joint, peaks - joint))
        want += [(m, rank, *pair[1:]) for rank, pair in enumerate(sorted(pairs)[:4], 1)]
    demand = spark.createDataFrame(rows, "machine_id string, hour int, demand double")
    assert sorted(map(tuple, placement.colocation_partners(demand, 4, block).collect())) == sorted(want)
