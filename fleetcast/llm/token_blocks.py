"""Token ids of a corpus in byte-plane blocks, in doc_id order, with a chunk index.

The documents are dealt into ranges of doc_id, one per task, and each task writes one shard, so ids
never travel between machines. A shard is a run of chunks; a chunk holds whole documents. Its
unsigned 32-bit ids are cut into fixed-size blocks, each block is transposed into four byte planes
(equal bytes of neighbouring ids then lie together) and each plane is compressed with zstandard.

Chunks are rows of Parquet files, so the format works in any storage Spark reaches and a retried
task leaves no half-written file. All columns but ``planes`` form the chunk index: a reader finds
the chunk of a document, and the bytes of a plane in it, without touching the ids. The table
``shards`` beside it holds the number of ids before each shard.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.words import WHITE_SPACE, hash_words, slices

BLOCK_IDS = 1 << 15
CHUNK_IDS = 1 << 19
#: Distinct words whose ids a worker remembers (about 30 bytes each).
REMEMBERED_WORDS = 2_000_000

CHUNKS = ("shard int, chunk int, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "plane_bytes array<int>, planes binary")


def to_planes(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """Compressed byte planes of all blocks, one after another, and the length of each."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    parts = [squeeze(np.ascontiguousarray(plane)) for start in range(0, len(ids), BLOCK_IDS)
             for plane in ids[start:start + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T]
    return b"".join(parts), [len(p) for p in parts]


def from_planes(planes: bytes, plane_bytes: list[int]) -> np.ndarray:
    expand, at, blocks = zstandard.ZstdDecompressor().decompress, 0, []
    for k in range(0, len(plane_bytes), 4):
        rows = []
        for size in plane_bytes[k:k + 4]:
            rows.append(np.frombuffer(expand(planes[at:at + size]), np.uint8))
            at += size
        blocks.append(np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


class WordIds:
    """Token ids of whole texts for a tokenizer that never joins words across white space.

    Every distinct word is encoded once and remembered; texts are then assembled from the ids of
    their words, which gives what encoding the whole text gives.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self):
        self.words = np.zeros(0, np.uint64)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]):
        encoded = [e.ids for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts = len(self.ids) + np.cumsum(counts) - counts
        at = np.searchsorted(self.words, hashes)
        self.words = np.insert(self.words, at, hashes)
        self.starts, self.counts = np.insert(self.starts, at, starts), np.insert(self.counts, at, counts)
        self.ids = np.concatenate([self.ids, np.fromiter((i for e in encoded for i in e), np.uint32, int(counts.sum()))])

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice of documents, each closed by ``end_id``, and the bounds of the documents."""
        # Case is part of the word here: the tokenizer decides what it means.
        hashes, starts, ends, firsts = hash_words(data, offsets, WHITE_SPACE, fold_case=False)
        distinct, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            if len(self.words) > REMEMBERED_WORDS:
                self._forget()
                new[:] = True
            raw = data.tobytes()
            self._learn(distinct[new], [raw[starts[i]:ends[i]].decode() for i in example[new]])
        at = np.searchsorted(self.words, distinct)
        begin, count = self.starts[at][inverse], self.counts[at][inverse]
        before = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(begin - before[:-1], count) + np.arange(before[-1])]
        closes = before[firsts]
        return np.insert(ids, closes[1:], np.uint32(end_id)), closes + np.arange(len(closes))


@cache
def _encoder(tokenizer_json: str) -> WordIds:
    """One per worker process, so that later tasks find the words of earlier ones."""
    return WordIds(tokenizer_json)


def write_token_blocks(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text (null: empty) and write ``path``/chunks and ``path``/shards.

    ``tokenizer_path`` is a file of the tokenizers library, read where this is called. Documents follow
    ascending doc_id, a null doc_id first; rows that share one are ordered by text. ``end_id`` closes
    each document. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encode(batches):
        encoder = _encoder(shared.value)
        shard, first, chunk = TaskContext.get().partitionId(), 0, 0
        doc_ids, lengths, held, size = [], [], [], 0

        def row():
            ids = np.concatenate(held)
            planes, sizes = to_planes(ids)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "chunk": chunk, "first": first, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": lengths,
                "plane_bytes": sizes, "planes": planes}], schema=schema)

        schema = pa.schema([("shard", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                            ("plane_bytes", pa.list_(pa.int32())), ("planes", pa.binary())])
        for batch in batches:
            for begin, end, data, offsets in slices(batch.column("text"), 1_000_000):
                ids, bounds = encoder.encode(data, offsets, end_id)
                held.append(ids)
                size += len(ids)
                doc_ids += batch.column("doc_id").slice(begin, end - begin).to_pylist()
                lengths += np.diff(bounds).tolist()
                if size >= CHUNK_IDS:
                    yield row()
                    first, chunk = first + size, chunk + 1
                    doc_ids, lengths, held, size = [], [], [], 0
        if held:
            yield row()

    order = [F.col("doc_id"), F.xxhash64("text")]
    ranges = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.mapInArrow(encode, CHUNKS).write.option("compression", "uncompressed").parquet(f"{path}/chunks")
    sizes = spark.read.schema(CHUNKS).parquet(f"{path}/chunks").groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    # One row for each shard.
    sizes.select("shard", "n_ids", (F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")).alias("start")).coalesce(
        1).write.parquet(f"{path}/shards")


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): start counts the ids of all documents before, ids are little-endian 32-bit."""

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"], row["plane_bytes"])
                bounds = np.concatenate([[0], np.cumsum(row["lengths"])]).astype(np.int64)
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(np.full(n, row["shard"], np.int32)),
                    pa.array(row["first"] + bounds[:-1]), pa.array(np.diff(bounds)),
                    pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])],
                    ["doc_id", "shard", "at", "n_tokens", "ids"])

    shards = spark.read.parquet(f"{path}/shards").select("shard", F.col("start").alias("base"))
    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks").mapInArrow(
        decode, "doc_id long, shard int, at long, n_tokens long, ids binary")
    return chunks.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids")
