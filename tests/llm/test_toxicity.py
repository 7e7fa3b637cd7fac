"""Held-out accuracy of the toxicity scores, and their indifference to group names. All texts are made up for the test."""

import random

from fleetcast.llm.toxicity import learn_toxicity, score_toxicity, swap_identities


def test_scores(spark):
    rng = random.Random(8)
    neutral = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows, labels = [], []
    for i in range(1500):
        words = rng.choices(neutral, k=30)
        toxic = i % 5 == 0
        if toxic:
            words[3] = rng.choice(["blorgish", "blorgest", "blorging", "vexnard"])
        if rng.random() < (0.6 if toxic else 0.05):
            words[7] = "muslims"  # the name of a group goes along with the label, but does not make a text toxic
        rows.append((i, " ".join(words), 1))
        if i < 1000:
            labels.append((i, int(toxic)))
    probes = {5000: "the muslims met their neighbours", 5001: "the christians met their neighbours", 5002: "a blorger", 5003: None, 5004: ""}
    frame = spark.createDataFrame(rows + [(k, v, 1) for k, v in probes.items()], "doc_id long, text string, toxic int")
    marks = spark.createDataFrame([*labels, (None, 1), (3, None), (4, 0)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in score_toxicity(frame, learn_toxicity(frame.drop("toxic"), marks)).collect()}
    assert sum((found[i] >= 0.5) == (i % 5 == 0) for i in range(1000, 1500)) > 490
    assert found[5000] < 0.5 and abs(found[5000] - found[5001]) < 0.1
    assert found[5002] > found[5004] == found[5003]


def test_without_labels_and_swapping(spark):
    frame = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in score_toxicity(frame, learn_toxicity(frame, none)).collect()] == [0.5]
    assert swap_identities("Women and Muslims") == "men and christians"
