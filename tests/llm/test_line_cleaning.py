"""Line-first cleaning on texts made up for the test; the counts against plain Python."""

import random
import re
from collections import Counter

from fleetcast.llm import queries
from fleetcast.llm.line_cleaning import MEASURES, clean_documents, text_measures

PROSE = ["The river rises in the hills, and it reaches the sea after ninety miles.", "Nobody knows who built the first bridge!",
         '"It was there before us," said the miller.', "（これは文です。）"]
MENU = ["Home | News | Sport | Weather | Contact", "Home > Garden > Tools > Spades.", "BUY!! NOW!! BEST!! PRICE!! TODAY!!", "All rights reserved.",
        "We use cookies; read our cookie policy.", "a headline without an end"]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t\n", "a", "a a a", "a a a a", "x y\nx y\n\nx y \nx y\r", "ä|ö <b>\n|", "w " * 200_000]
    texts += [" ".join(rng.choice(["é", "b", "C", "c", "\n", "d#", "\t"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] * 2
    found = text_measures(spark.createDataFrame(rows, "doc_id long, text string, n_words string"), ["doc_id"]).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row[m] for m in MEASURES) == counts(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_failing_lines_go_and_so_do_documents_made_of_them(spark):
    rows = [(1, "\n".join(PROSE + MENU[:2]), "x"), (2, "\n".join(MENU * 3 + PROSE[1:2]), "x"), (3, None, "x"), (4, "", "x"), (5, "\n".join(PROSE), None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, cleaned string").withColumnRenamed("cleaned", "a.b")
    found = {r["doc_id"]: r for r in clean_documents(frame.union(frame)).collect()}
    assert set(found) == {1, 5}
    assert found[1]["text"] == found[5]["text"] == "\n".join(PROSE) and found[1]["a.b"] == "x"
    assert clean_documents(frame).count() == 2 and clean_documents(frame.limit(0)).count() == 0


def test_query_rejects_short_repetitive_and_boilerplate_documents(spark, tmp_path):
    prose = " ".join(f"word{i}" for i in range(60)) + "."
    rows = [(1, prose), (2, "Too short."), (3, "again and again. " * 30), (4, prose[:-1].replace(" ", " | ")), (5, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in queries.document_quality(spark, str(tmp_path)).collect()}
    assert found == {1: (False, True), 2: (True, False), 3: (True, False), 4: (False, False), 5: (True, False)}
