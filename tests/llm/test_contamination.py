"""Suffix-automaton matching against a search for every window in every document."""

import random
import re
from hashlib import sha256

import pytest

from fleetcast.llm import contamination as c


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    names.add(name)
    names = sorted(str(n) for n in names if n is not None)
    return len(own), len(hit), len(names), sha256(",".join(names).encode()).hexdigest(), bool(hit)


@pytest.mark.parametrize("part", [1_000_000, 30])
def test_equals_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(c, "AUTOMATON_WORDS", part)
    rng = random.Random(part)
    pick = lambda n, k: rng.choice([" ", ", ", "-"]).join(rng.choice(["a", "B", "b", "é", "d7"][:k]) for _ in range(n))
    items = [(i, pick(rng.choice([2, 3, 5, 6, 9, 14]), rng.choice([2, 5]))) for i in range(14)]
    items += [(3, "same id other text é"), (None, "an item without id"), (50, None), (51, "..."), (52, items[0][1])]
    docs = [(i, pick(rng.randrange(0, 60), 5) + rng.choice(["", " zz " + items[i % 14][1]]), "k") for i in range(120)]
    docs += [(900, None, "k"), (901, "", "k"), (None, "AN ITEM without id", "k"), (5, "é", "k")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string").repartition(4)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(r) for r in c.contamination(frame, bench, 5).collect()]
    assert sorted(found, key=str) == sorted(((d, *brute(t, items, 5)) for d, t, _ in docs), key=str)


def test_spans_are_removed_and_clean_texts_kept(spark):
    docs = [(1, "Before it. One two THREE four five! After it all goes on.", 7), (2, "one two three four five", 7), (3, None, 7), (4, "clean é", 7)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, n int")
    bench = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    found = {r["doc_id"]: r["text"] for r in c.remove_benchmark_text(frame, bench, 5).collect()}
    assert found == {1: "Before it. ! After it all goes on.", 3: None, 4: "clean é"}
    assert c.contamination(frame, bench.limit(0)).where("contaminated").count() == 0
