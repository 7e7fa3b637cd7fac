"""From raw documents to token files: language, near duplicates, benchmark text, source mix, tokens.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that the next stage reads as its
documents. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.contamination import remove_benchmark_text
from fleetcast.llm.language import UNDETERMINED, has_letters, learn_languages, predict_language, read_pieces
from fleetcast.llm.mixing import mix_documents
from fleetcast.llm.near_duplicates import keep_one_of_each_group
from fleetcast.llm.queries import END_ID
from fleetcast.llm.storage import Workspace, documents
from fleetcast.llm.token_blocks import read_token_blocks, write_token_blocks


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language (no text or no letters); name the language where it is missing.

    Without any labelled text there is nothing to learn from, and languages stay missing.
    """
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model = learn_languages(docs, pieces)
    if model is None:
        return docs.where(has_letters("text"))
    # The caller's columns travel in one struct, whatever their names.
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    named = F.coalesce("row.lang", "lang_pred")
    return predict_language(rows, model, ["row"]).where(F.col("lang_pred") != UNDETERMINED).select(
        *[named.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group: five-word shingles, similarity of 0.8 or more."""
    return keep_one_of_each_group(docs, width=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; drop documents that are mostly such passages."""
    cleaned = remove_benchmark_text(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and cut each source so that the sources reach their target weights."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return where each document lies in them."""
    path = Workspace(spark, "corpus-tokens").path("corpus")
    write_token_blocks(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return read_token_blocks(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage starts."""
    space, docs = Workspace(spark, "corpus-pipeline"), documents(spark, data_dir)
    for name, stage in STAGES:
        docs = space.keep(stage(spark, docs, data_dir), name)
    return docs
