"""Piece probabilities against all segmentations, and held-out accuracy on made-up languages."""

import math
import random

import numpy as np

from fleetcast.llm.language import MAX_WORD, UNDETERMINED, UNKNOWN_BYTE, PieceModel, learn_languages, predict_language, word_parts

PIECES = sorted(p.encode() for p in ["a", "b", "ab", "ba", "é", "la", "lo", "ki", "ka", "ru", "shi", "un", "en", "der", "ich"])


def segmentations(word, chance):
    if not word:
        return 1.0
    return sum(chance.get(word[:k], UNKNOWN_BYTE if k == 1 else 0) * segmentations(word[k:], chance) for k in range(1, len(word) + 1))


def test_forward_pass_sums_all_segmentations():
    rng = np.random.default_rng(1)
    weights = rng.random((len(PIECES), 2))
    words = [w.encode() for w in ["a", "abab", "baé", "xab", "deric", "ababababab", "é"]]
    found = PieceModel(PIECES, ["x", "y"], weights).log_probabilities(words)
    for word, row in zip(words, found):
        for k in range(2):
            assert math.isclose(row[k], math.log(segmentations(word, dict(zip(PIECES, weights[:, k])))), rel_tol=1e-9)


def test_expected_counts_add_up():
    model = PieceModel(PIECES, ["x"], np.full((len(PIECES), 1), 0.1))
    used = model.expected_counts([b"a", b"b"], np.array([[3.0], [2.0]]))
    assert math.isclose(used.sum(), 5)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(6)
    syllables = {"p": ["la", "lo", "ba", "ab"], "q": ["ki", "ka", "ru", "shi"], "r": ["un", "en", "der", "ich"]}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randrange(1, 5))) for _ in range(rng.randrange(4, 60))).title()

    rows = [(i, text("pqr"[i % 3]), "pqr"[i % 3] if i % 4 else None, 5) for i in range(300)]
    odd = [(1000, None, "p", 5), (1001, "123 !?", "q", 5), (1002, "", None, 5), (None, "kirushi " * 50_000, None, 5)]
    frame = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score_before int").repartition(3)
    model = learn_languages(frame, PIECES)
    found = {r["doc_id"]: r for r in predict_language(frame, model, ["text"]).collect()}
    assert all(found[i]["lang_pred"] == "pqr"[i % 3] and 0 <= found[i]["score"] <= 1 for i in range(300))
    assert all(found[i]["lang_pred"] == UNDETERMINED for i in (1000, 1001, 1002)) and found[None]["lang_pred"] == "q"
    assert learn_languages(frame.limit(0), PIECES) is None
    assert {r["lang_pred"] for r in predict_language(frame, None).collect()} == {UNDETERMINED}


def test_languages_without_spaces_are_learned(spark):
    rng = random.Random(2)
    letters = {"s": "天地人你我他大小上下", "t": "กขคงจฉชซฌญ", "p": "abdelo"}
    pieces = sorted({c.encode() for own in letters.values() for c in own})
    rows = [(i, "".join(rng.choices(letters["stp"[i % 3]], k=rng.randrange(40, 90))), "stp"[i % 3]) for i in range(90)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(frame, pieces)
    assert model.languages == ["p", "s", "t"]
    assert all(r["lang_pred"] == r["lang"] for r in predict_language(frame, model, ["lang"]).collect())
    for _, text, _ in rows:
        parts = word_parts(text.encode())
        assert "".join(p.decode() for p in parts) == text and all(0 < len(p) <= MAX_WORD for p in parts)
