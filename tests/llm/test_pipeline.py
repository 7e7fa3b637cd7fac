"""The whole pipeline on a few documents made up for the test."""

import os
import random

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    words = ["the", "river", "stone", "walks", "over", "green", "fields", "with", "some", "birds", "and", "wind"]
    item = "which planet has the largest number of known moons in our system"
    rows = [(i, " ".join(rng.choices(words, k=60)), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100, rows[5][1], "en", "s1", 1), (101, "12 34", None, "s1", 1), (102, None, None, None, None), (103, rows[7][1][:99] + " " + item, "en", "s0", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        seen[name] = docs.collect()
    ids = {name: {r["doc_id"] for r in found} for name, found in seen.items()}
    assert ids["language"] == {r[0] for r in rows} - {101, 102}
    assert ids["near_duplicates"] == ids["language"] - {100} and ids["decontamination"] == ids["near_duplicates"]
    assert all(item not in r["text"] for r in seen["decontamination"])
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(tokens) == len(seen["source_mix"]) > 0


def test_a_corpus_without_languages_is_kept(spark, tmp_path):
    rows = [(1, "some words", None), (2, "12 34", None), (3, None, None), (None, "天地", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in corpus_pipeline.identify_language(spark, docs, str(tmp_path)).collect()} == {rows[0], rows[3]}


def test_language_stage_keeps_columns_of_any_name(spark, tmp_path):
    rows = [(1, "some plain words", "en", 1, 2, 3, 4), (2, "des mots", "fr", 1, 2, 3, 4), (3, "more plain words", None, 1, 2, 3, 4), (4, None, "en", 1, 2, 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int, lang_pred int, _lower int, `a.b` int")
    found = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert found.columns == docs.columns and {tuple(r) for r in found.collect()} == {*rows[:2], (*rows[2][:2], "en", *rows[2][3:])}
    assert corpus_pipeline.identify_language(spark, docs.limit(0), str(tmp_path)).count() == 0
