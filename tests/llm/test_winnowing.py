"""Winnowing against a direct implementation, its match guarantee, and edits across run borders."""

import random
from hashlib import sha256

from fleetcast.llm.winnowing import GRAM, WINDOW, edit_likeness, fingerprints, winnow


def test_windows_positions_and_guarantee():
    rng = random.Random(2)
    texts = ["", "a", "é" * 10, "x" * 500, "ab" * 300, *("".join(rng.choices("abcdé🙂 ", k=rng.randrange(1, 700))) for _ in range(40))]
    kept = winnow(texts)
    for text, (hashes, positions) in zip(texts, kept):
        # Equal runs of characters have equal hashes, so the hash of each run can be read off one-run texts.
        grams = [int(winnow([text[i:i + GRAM]])[0][0][0]) for i in range(max(len(text) - GRAM + 1, min(len(text), 1)))]
        expected = []
        for i in range(max(len(grams) - WINDOW + 1, min(len(grams), 1))):
            window = grams[i:i + WINDOW]
            at = i + max(j for j, h in enumerate(window) if h == min(window))
            if not expected or expected[-1] != at:
                expected.append(at)
        assert positions.tolist() == expected and hashes.tolist() == [grams[i] for i in expected]
    shared = "".join(rng.choices("abcdefghij", k=GRAM + WINDOW - 1))
    a, b = winnow(["".join(rng.choices("klmn", k=99)) + shared, shared + "".join(rng.choices("opqr", k=77))])
    assert set(a[0].tolist()) & set(b[0].tolist())


def test_edits_follow_doc_id_order(spark):
    rng = random.Random(4)
    texts = [None, "", "abc", *("".join(rng.choices("abcd efé", k=rng.randrange(1, 900))) for _ in range(150))]
    rows = [(i * 3 - 20, t, 1) for i, t in enumerate(texts)] + [(None, "no id but text", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, run int").repartition(6)
    found = {r["doc_id"]: r for r in edit_likeness(frame).collect()}
    assert len(found) == len(rows)
    rows.sort(key=lambda r: (r[0] is not None, r[0]))
    for (doc_id, text, _), (_, follower, _) in zip(rows, [*rows[1:], rows[0]]):
        text, follower = text or "", follower or ""
        m = len(text) // 4
        edited = text[:len(text) - m] + follower[:m]
        r = found[doc_id]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= r["near_next"] <= 1 and (text != edited or r["near_edited"] == 1)
    long = [r for r in found.values() if r["n_chars"] > 400]
    assert sum(r["near_edited"] > r["near_next"] + 0.2 for r in long) > 0.95 * len(long)
    assert edit_likeness(frame.limit(0)).count() == 0 and fingerprints(frame).count() == len(rows)


def test_large_and_repeated_ids_keep_their_followers(spark):
    rng = random.Random(6)
    rows = [((1 << 60) + i * i, "".join(rng.choices("abcd ", k=40))) for i in range(500)]
    rows += rows[:30] + [(None, "no id")] * 3
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = {(r["doc_id"], r["edited_sha256"]) for r in edit_likeness(frame).collect()}
    order = sorted(dict.fromkeys(rows), key=lambda r: (r[0] is not None, r[0] or 0))
    edited = lambda row, after: (row[0], sha256((row[1][:len(row[1]) - len(row[1]) // 4] + after[1][:len(row[1]) // 4]).encode()).hexdigest())
    repeated = {edited(row, row) for row in rows if rows.count(row) > 1}
    assert found == {edited(row, after) for row, after in zip(order, [*order[1:], order[0]])} | repeated
    assert edit_likeness(frame).count() == len(rows)
