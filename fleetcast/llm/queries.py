"""Queries over a folder of tables: each applies one corpus operator to the whole ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.contamination import contamination
from fleetcast.llm.language import learn_languages, predict_language, read_pieces
from fleetcast.llm.line_cleaning import clean_lines, loses_little, text_measures
from fleetcast.llm.line_templates import drop_recurring_lines
from fleetcast.llm.manifest import fold, merkle_manifest, proof_digest, record_digest
from fleetcast.llm.mixing import mix_amounts
from fleetcast.llm.near_duplicates import near_duplicate_groups
from fleetcast.llm.personal_data import personal_data
from fleetcast.llm.phrases import collocations
from fleetcast.llm.shards import balanced_shards
from fleetcast.llm.storage import Workspace, documents
from fleetcast.llm.token_blocks import read_token_blocks, write_token_blocks
from fleetcast.llm.toxicity import learn_toxicity, score_toxicity
from fleetcast.llm.winnowing import edit_likeness

#: The end-of-document id of the token files.
END_ID = 2


def token_blocks(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token blocks, read them back, and return each document's position and checksum."""
    path = Workspace(spark, "token-blocks").path("corpus")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_blocks(documents(spark, data_dir), path, tokenizer_path, END_ID)
    return read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: distinct three-word shingles, Jaccard similarity of 0.9 or more."""
    return near_duplicate_groups(documents(spark, data_dir), width=3, percent=90)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes from each document."""
    return mix_amounts(documents(spark, data_dir)).drop("source")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data(documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, equal texts together where the counts allow it."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        F.col("doc_id").alias("id"), F.xxhash64("text", F.octet_length(text)).alias("group"),
        (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return balanced_shards(rows, 24).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def recurring_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines whose template recurs across documents."""
    return drop_recurring_lines(documents(spark, data_dir)).select("doc_id", "n_lines", "n_dropped", "text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, of an edited version of each, and their likeness."""
    return edit_likeness(documents(spark, data_dir))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in all documents."""
    return contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), window=10)


def language_model(docs: DataFrame, vocabulary_path: str | None = None):
    """Languages learned from the documents that ``document_languages`` does not hold out."""
    pieces = read_pieces(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return learn_languages(docs.where(~_fold(4, 2)), pieces)


def _fold(parts: int, part: int):
    """Whether a document belongs to one of ``parts`` folds by its id; a null id belongs to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """The language of all documents; a quarter of them is held out of the learning."""
    docs = documents(spark, data_dir)
    held_out = docs.withColumn("held_out", _fold(4, 2))
    return predict_language(held_out, language_model(docs, vocabulary_path), ["held_out"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of all documents; labels of a fifth of them are held out of the learning."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn_toxicity(docs, labels.where(~_fold(5, 0)))
    return score_toxicity(docs, model).select(
        "doc_id", _fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _lower_ascii(text):
    """A-Z as a-z; other letters stay."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, capitals, capitals.lower()))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proof for each document that it belongs to the dataset, checked after a third of the texts was altered.

    The alteration lower-cases A-Z. Proofs stay those of the original rows, so a document whose text really changed fails.
    """
    docs = documents(spark, data_dir)
    fields = lambda text: record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, fields(_lower_ascii(F.col("text"))))
    rows = docs.select("doc_id", "lang", fields(F.col("text")).alias("digest"), altered.alias("altered"))
    proofs = merkle_manifest(rows, "lang", ["doc_id"], "digest", ["doc_id", "altered"])
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                         fold(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it is kept: long and varied enough, and mostly made of good lines."""
    docs = documents(spark, data_dir)
    judged = docs.select("doc_id", "text", loses_little(F.col("text"), clean_lines(F.col("text"))).alias("good"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_measures(judged, ["doc_id", "good"]).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & F.col("good")).drop("good")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(documents(spark, data_dir))
