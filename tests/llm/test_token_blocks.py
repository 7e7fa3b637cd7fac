"""Token blocks: exact round trip against the tokenizer on whole texts."""

import os
import random

import numpy as np
import pytest

from fleetcast.llm import token_blocks
from fleetcast.llm.storage import Workspace

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer files")


def test_planes_round_trip():
    ids = np.random.default_rng(1).integers(0, 1 << 32, 70_001, dtype=np.uint32)
    for part in (ids, ids[:1], ids[:0]):
        assert np.array_equal(token_blocks.from_planes(*token_blocks.to_planes(part)), part)


def test_written_ids_equal_the_tokenizers(spark, monkeypatch):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    odd = ["don't", "É́a", "é", "x y", "a b", "12,5", "naïve", "THE", "the", "\x1c", "日本語", "a\x85b", "🙂!", "Straße"]
    texts = [None, "", "  ", " ".join(odd), "word " * 30_000]
    texts += [rng.choice([" ", "\n", "\t "]).join(rng.choices(odd, k=rng.randrange(1, 40))) for _ in range(200)]
    ids = rng.sample(range(-50, 5000), len(texts) - 1) + [None]
    rows = [(d, t, "extra") for d, t in zip(ids, texts)]
    path = Workspace(spark, "test-tokens").path("t")
    token_blocks.write_token_blocks(spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(7), path, TOKENIZER, 2)
    found = {r["doc_id"]: r for r in token_blocks.read_token_blocks(spark, path).collect()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        row = found.pop(doc_id)
        assert np.frombuffer(row["ids"], "<u4").tolist() == expected
        assert (row["start"], row["n_tokens"]) == (start, len(expected))
        start += len(expected)
    assert not found


def test_empty_table(spark):
    path = Workspace(spark, "test-tokens").path("empty")
    token_blocks.write_token_blocks(spark.createDataFrame([], "doc_id long, text string"), path, TOKENIZER, 2)
    assert token_blocks.read_token_blocks(spark, path).count() == 0
