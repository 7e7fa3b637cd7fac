"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcast.llm import near_duplicates
from fleetcast.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, key string"


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def brute(rows, width, percent):
    sets = [shingles(r[1], width) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {}
    for g, r in zip(group, rows):
        smallest[g] = min(smallest.get(g, r[0]), r[0])
    return sorted((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group))


def made_up_rows(seed, n=260):
    """Random texts with exact copies, light edits, a crowd of heavier edits and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Éa", "ünd", "THE"]
    base = [rng.choice(vocabulary) for _ in range(60)]
    texts = [None, "", " \t\n", "one", "ONE", "one two", "a b c d e", " "]
    for i in range(n):
        kind = i % 5
        if kind == 0 or len(texts) < 12:
            words = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 8, 20, 40, 90]))]
        elif kind == 1:
            words = (rng.choice(texts[8:]) or "x").split()
        elif kind == 2:
            words = (rng.choice(texts[8:]) or "x").split()
            words[rng.randrange(len(words))] = "edited"
        else:
            words = list(base)
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    ids = rng.sample(range(10_000), len(texts))
    return [(d, t, None, "s", 1, 7, "k") for d, t in zip(ids, texts)]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (2, 60)])
def test_groups_equal_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 6)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 3000)
    rows = made_up_rows(width)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), width, percent)
    assert sorted(map(tuple, found.collect())) == brute(rows, width, percent)


def test_empty_table_and_kept_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0
    text = "some words that are long enough to make several shingles of five"
    rows = [(3, text, None, None, 1, 1, ""), (1, text.upper(), "en", None, 1, 1, ""), (2, None, None, None, 0, 1, ""),
            (None, "a text without an id", None, None, 0, 1, "")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, None}


def test_rows_are_kept_by_id_and_text(spark):
    text, other = "some words that are long enough to make several shingles of five", "quite another text with its own words that no one has copied"
    unnamed = "a third text whose rows have no id at all but equal words"
    rows = [(1, text), (1, text), (2, text), (2, other), (None, text), (None, unnamed), (None, unnamed), (3, None), (3, None), (None, None), (None, None)]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text), (2, other), (None, unnamed), (3, None), (None, None), (None, None)], key=str)


def test_groups_do_not_depend_on_the_type_of_ids(spark):
    text = " ".join(f"word{i}" for i in range(200))
    frame = spark.createDataFrame([(1, text), (2, text + " end"), (3, "something else entirely")], "doc_id int, text string").repartition(3)
    for ids in ("int", "long", "short"):
        found = near_duplicate_groups(frame.withColumn("doc_id", F.col("doc_id").cast(ids)), width=3, percent=90).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == {1: 1, 2: 1, 3: 3}


def test_strangers_in_long_lists_form_no_cluster(spark, monkeypatch):
    """Texts put together from a few made-up sentences share long lists, but only edits of the same text may link."""
    rng, compared = random.Random(5), []
    sentences = [" ".join(f"s{i}w{k}" for k in range(12)) for i in range(40)]
    texts = [" ".join(rng.sample(sentences, 8)) for _ in range(250)]
    texts += [f"{texts[0]} end{i}" for i in range(20)]
    rows = [(i, text, None, "s", 1, 7, "k") for i, text in enumerate(texts)]
    block_links = near_duplicates._block_links

    def spy(members, *args):
        compared.extend(members.collect())
        return block_links(members, *args)

    monkeypatch.setattr(near_duplicates, "SHORT_LIST", 6)
    monkeypatch.setattr(near_duplicates, "_block_links", spy)
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), 3, 80)
    assert sorted(map(tuple, found.collect())) == brute(rows, 3, 80)
    assert len(compared) == 21


def test_counting_shingles_needs_no_copies():
    values = np.random.default_rng(3).integers(0, 1 << 22, 1 << 20).astype(np.uint64)
    expected, times = np.unique(values, return_counts=True)
    tracemalloc.start()
    found, often, distinct = near_duplicates._repeated(values)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == expected[times > 1].tolist() and often.tolist() == times[times > 1].tolist() and distinct == len(expected)
    assert peak < values.nbytes
