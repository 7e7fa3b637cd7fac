"""Phrases against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetcast.llm import phrases
from fleetcast.llm.phrases import collocations


def expected(rows, least, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        kept = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in frequent.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("dense", [True, False])
def test_phrases_equal_plain_counts(spark, monkeypatch, dense):
    monkeypatch.setattr(phrases, "CELLS_A_PAIR", 10 ** 9 if dense else 1)
    monkeypatch.setattr(phrases, "HELD_PAIRS", 500)
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "ÉTÉ", "été", "x", "state", "art", "-", "new york", "a\tb", "rare%d"]
    rows = [(i, "".join(rng.choice(vocabulary).replace("%d", str(i)) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(rng.randrange(80))),
             rng.choice(["en", "fr", None])) for i in range(250)]
    rows += [(1, None, "en"), (2, "", None), (3, "one two", "de"), (4, "of the state " * 20_000, "en")] + rows[:20]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("key", phrases.F.lit(1)).repartition(3)
    found = collocations(frame, top=40)
    assert sorted(map(tuple, found.collect())) == expected(rows, 30, 40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
