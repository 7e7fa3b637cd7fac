"""Mixing: targets against step-by-step resharing, exact budgets and whole copies."""

from collections import Counter, defaultdict

from fleetcast.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size int"


def resharing(sizes: dict) -> dict:
    """Targets by handing out the excess again and again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    total, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        left = total - sum(fixed.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if share[s] >= 2 * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: 2 * sizes[s] for s in over}


def rows():
    made = []
    for i in range(900):
        source = [None, "a", "b", "é", "z", "Z", "big", "big", "big"][i % 9]
        made.append((i, None if i % 50 == 0 else "w " * (i * 7 % 40 if source != "z" else 1), "en", source, 1, "k", 2))
    return [*made, made[7], made[7], (None, "x y z", None, "none", 1, "k", 2), (2000, None, None, "silent", 1, "k", 2)]


def test_amounts(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RANGE_ROWS", 40)
    data = rows()
    found = mixing.mix_amounts(spark.createDataFrame(data, SCHEMA).repartition(6)).collect()
    assert len(found) == len(data)
    sizes, taken, targets = Counter(), Counter(), {}
    for _, text, _, source, *_ in data:
        sizes[source] += len((text or "").split())
    for r in found:
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"] and r["source_size"] == sizes[r["source"]]
    expected = resharing(sizes)
    assert all(abs(targets[s] - expected[s]) < 1e-6 and abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    again = mixing.mix_amounts(spark.createDataFrame(data[::-1], SCHEMA)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_whole_documents_follow_the_amounts(spark):
    frame = spark.createDataFrame(rows(), SCHEMA)
    mixed = mixing.mix_documents(frame)
    assert mixed.columns == frame.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r["source"]] += len((r["text"] or "").split())
    for r in mixing.mix_amounts(frame).select("source", "target").distinct().collect():
        assert abs(words[r["source"]] - r["target"]) <= 40
    assert mixing.mix_documents(frame.limit(0)).count() == 0
