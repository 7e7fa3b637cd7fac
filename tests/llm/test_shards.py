"""Balanced shards: exact counts, gapless slots and few groups apart."""

from collections import Counter, defaultdict

import pytest

from fleetcast.llm import shards


@pytest.mark.parametrize("run_rows", [20_000, 30])
def test_counts_slots_and_groups(spark, monkeypatch, run_rows):
    monkeypatch.setattr(shards, "RUN_ROWS", run_rows)
    rows = [(i, 1 if i % 3 == 0 else i % 97 + 2 if i % 3 == 1 else 1000 + i) for i in range(1207)]
    rows += [(None, None), (None, None), (5, None), (7, 9), (7, 9)]
    found = shards.balanced_shards(spark.createDataFrame(rows, "id long, group long").selectExpr(
        "*", "1 as size", "2 as shard", "3 as run", "4 as row").repartition(5), 8).collect()
    assert sorted(map(str, ((r["id"], r["group"]) for r in found))) == sorted(map(str, rows))
    counts, slots, places = Counter(r["shard"] for r in found), defaultdict(set), defaultdict(set)
    for r in found:
        slots[r["shard"]].add(r["slot"])
        places[r["group"]].add(r["shard"])
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(slots[s] == set(range(n)) for s, n in counts.items())
    small = [g for g in range(2, 99) if g in places]
    # Two thirds of the rows are linked; random shards would part nearly all 97 groups.
    assert sum(len(places[g]) > 1 for g in small) <= 20
    assert len(places[1]) <= 5


def test_fewer_rows_than_shards(spark):
    frame = spark.createDataFrame([(1, 1), (2, 1)], "id long, group long")
    assert sorted(r["slot"] for r in shards.balanced_shards(frame, 8).collect()) == [0, 0]
    assert shards.balanced_shards(frame.limit(0), 8).count() == 0
