"""Recurring lines on small documents made up for the test."""

import random
import re
from collections import defaultdict

from fleetcast.llm import line_templates
from fleetcast.llm.line_templates import drop_recurring_lines


def test_templates_recurring_across_documents_go(spark):
    own = "this line number {} stands only here and is kept {}"
    rows = [(i, f"{'alpha beta gamma delta'.split()[i % 4]} own words of document {i} {'x' * i} stay\n"
                f"Page {i} of 20 printed on server{i}.example\nshort\nyes no", 1, "k") for i in range(5)]
    rows += [(10, "a copied text of many words\nwith two lines in it", 1, "k")] * 2 + [(11, "a copied text of many words\nwith two lines in it", 1, "k")]
    rows += [(20, None, 1, "k"), (21, "", 1, "k"), (None, own, 1, "k")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, leaf int, row string")
    found = drop_recurring_lines(frame).collect()
    assert len(found) == len(rows)
    dropped = {r["doc_id"]: r["n_dropped"] for r in found}
    assert sorted(dropped[i] for i in range(5)) == [0, 3, 3, 3, 3]
    assert all("Page" not in r["text"] and r["text"].endswith("stay") for r in found if r["n_dropped"])
    assert dropped[10] == dropped[11] == dropped[20] == dropped[None] == 0
    assert drop_recurring_lines(frame.drop("row").limit(0)).count() == 0


def kept_texts(spark, texts, **settings):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in drop_recurring_lines(frame, **settings).orderBy("doc_id").collect()]


def test_any_white_space_separates_tokens(spark):
    same = ["name of the\tfirst column", "name  of the first column", " name\tof\tthe\tfirst\tcolumn\r", "name of the first column"]
    assert kept_texts(spark, [f"{'abcd'[i]}\n{line}" for i, line in enumerate(same)]) == [f"a\n{same[0]}", "b", "c", "d"]


def test_two_texts_are_enough_and_short_lines_recur_exactly(spark):
    passage = " ".join(f"word{'abcdefgh'[i % 8]}{'xyz' * (i % 5)}" for i in range(60))
    found = kept_texts(spark, [f"one\n{passage}\n\nAll rights reserved.\nRoom 7", f"two\n{passage}\n\nall rights reserved.\nRoom 8"])
    assert found == [f"one\n{passage}\n\nAll rights reserved.\nRoom 7", "two\n\nRoom 8"]


def test_a_leaf_holds_many_templates(spark):
    names = ["anna", "bert", "cleo", "dora"]
    families = ["this page was written by {} for all readers", "this page was last printed under {} in spring",
                "this page was never seen before {} came home", "this page was lost when old {} moved away"]
    texts = [f"{name}\n" + "\n".join(f.format(name) for f in families) + f"\nthis page was {name} {name}x {name}y {name}z {name}q {name}w"
             for name in names]
    found = kept_texts(spark, texts, varied_documents=4)
    assert found[0] == texts[0] and found[1:] == [f"{t.splitlines()[0]}\n{t.splitlines()[-1]}" for t in texts[1:]]
    assert kept_texts(spark, texts) == texts


def test_short_statements_with_other_words_stay(spark):
    places = ["France", "Spain", "Kenya", "Peru", "Japan", "Chile", "Ghana", "Nepal", "Malta", "Cuba", "Iran", "Togo"]
    texts = [f"The capital of {p}\nI was born in {p}\nThe same old line" for p in places]
    assert kept_texts(spark, texts) == [texts[0]] + [t.rpartition("\n")[0] for t in texts[1:]]


def plain(texts, least, varied, varied_tokens):
    """What stays of each text by the same rules, compared line by line."""

    def form(line):
        words = line.lower().split()
        return tuple("<*>" if len(words) >= 4 and re.search("[0-9@]", w) else w for w in words)

    lines = [[form(line) for line in t.split("\n")] for t in texts]
    leaves = defaultdict(set)
    for f in {f for t in lines for f in t if len(f) >= varied_tokens}:
        leaves[len(f), f[:3]].add(f)
    template = {}
    for leaf in leaves.values():
        for f in leaf:
            fixed = [w if sum(g[i] == w for g in leaf) >= varied else None for i, w in enumerate(f)]
            if len(f) - fixed.count(None) >= line_templates.AGREEMENT * len(f):
                template[f] = tuple(fixed)
    holders = defaultdict(set)
    for i, t in enumerate(lines):
        for f in t:
            if f:
                holders[f].add(i)
                if f in template:
                    holders["varied", template[f]].add(i)
    copies = lambda holder: len({texts[i] for i in holder})
    kept = []
    for i, t in enumerate(lines):
        firsts = [[min(holders[key]) for key, enough in ((f, least), (("varied", template.get(f)), varied)) if copies(holders.get(key, ())) >= enough] for f in t]
        kept.append("\n".join(line for line, first in zip(texts[i].split("\n"), firsts) if not first or min(first) == i))
    return kept


def test_equals_plain_comparison(spark):
    rng = random.Random(8)
    words = ["the", "The", "a", "b1", "c", "d@e", "f", "ö"]
    texts = ["\n".join(" ".join(rng.choice(words[:2 + k] if rng.random() < 0.9 else words) for k in range(rng.choice([0, 1, 3, 5, 6])))
                       for _ in range(rng.randrange(1, 7))) for _ in range(120)]
    texts += texts[:5] + ["one " * 100_000 + "\nthe the the"]
    assert kept_texts(spark, texts, varied_documents=4, varied_tokens=5) == plain(texts, 2, 4, 5)


def test_filters_use_finished_lines(spark):
    docs = spark.createDataFrame([(1, "one  line of\ttext")], "row long, text string")
    plan = line_templates._lines(docs).where("spaces >= 3")._jdf.queryExecution().optimizedPlan().toString()
    filters = [step for step in plan.splitlines() if "Filter" in step]
    assert filters and not any("regexp_replace" in step for step in filters)
