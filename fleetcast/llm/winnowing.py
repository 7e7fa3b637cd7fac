"""Fingerprints of documents by winnowing, and how much of them survives an edit.

Every run of ``GRAM`` characters has a hash; each window of ``WINDOW`` neighbouring hashes keeps its
smallest, the rightmost of equal ones. Two texts that share ``GRAM + WINDOW - 1`` characters in a row
therefore share a kept hash, and the kept positions say where.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.words import _power_tables, mix

GRAM = 16
#: Hashes in a window; a power of two.
WINDOW = 64
_SLICE_CHARS = 1_000_000
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _winnow(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    gap = GRAM + WINDOW  # no window sees two texts
    chars = np.frombuffer(("\0" * gap).join([*texts, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    firsts = np.concatenate([[0], np.cumsum(lengths + gap)])[:-1]
    n = len(chars)
    power, inverse = _power_tables(n)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(chars + np.uint64(1)) * power[:n])])
    hashes = np.full(n, _NONE)
    grams = mix((total[GRAM:] - total[:-GRAM]) * inverse[:n - GRAM + 1]) >> np.uint64(32)
    # Hash above, distance from the end below: the smallest value is the smallest hash and, among equals, the last.
    hashes[:len(grams)] = (grams << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(len(grams), dtype=np.uint64))
    inside = np.zeros(n + 1, np.int64)
    full = lengths > 0
    counts = np.maximum(lengths - GRAM + 1, 1)[full]
    np.add.at(inside, firsts[full], 1)
    np.add.at(inside, firsts[full] + counts, -1)
    hashes[np.cumsum(inside)[:-1] == 0] = _NONE
    smallest, step = hashes, 1
    while step < WINDOW:
        smallest = smallest.copy()
        smallest[:-step] = np.minimum(smallest[:-step], smallest[step:])
        step *= 2
    found = []
    for first, length in zip(firsts.tolist(), lengths.tolist()):
        windows = smallest[first:first + max(length - GRAM - WINDOW + 2, min(length, 1))]
        kept = windows[np.concatenate([[True], windows[1:] != windows[:-1]])] if len(windows) else windows
        found.append(((kept >> np.uint64(32)).astype(np.uint32), 0xFFFFFFFF - (kept & np.uint64(0xFFFFFFFF)).astype(np.int64) - first))
    return found


def winnow(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(kept hashes, their positions in characters) of each text. An empty text keeps nothing, a short one a single hash."""
    found, held, size = [], [], 0
    for text in texts:
        held.append(text)
        size += len(text) + GRAM + WINDOW
        if size >= _SLICE_CHARS:
            found += _winnow(held)
            held, size = [], 0
    return found + (_winnow(held) if held else [])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of the distinct hashes of two fingerprints; 1 if both are empty."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common)


def _written(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, hashes, positions) for each row: what winnowing keeps of the whole text. Null counts as empty."""

    def scan(batches):
        for batch in batches:
            kept = winnow([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([h.astype(np.int64) for h, _ in kept], pa.list_(pa.int64())),
                pa.array([p for _, p in kept], pa.list_(pa.int64()))], ["doc_id", "hashes", "positions"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        scan, "doc_id long, hashes array<long>, positions array<long>")


def _with_followers(docs: DataFrame) -> DataFrame:
    """Rows in runs of neighbouring doc_ids, each run closed by the first row of the next one (guest = 1).

    The last run is followed by the first row of all. Run borders lie near quantiles of doc_id, a few for each
    shuffle partition, so no run grows with the table. They need not be ids themselves.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    borders = sorted({int(b) for b in docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)})
    cuts = np.array(borders, np.int64)

    @F.pandas_udf("int")
    def run_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right").astype(np.int32))

    order = ["doc_id", F.xxhash64("text")]
    # A null among the ids would turn a whole batch into doubles.
    dealt = docs.withColumn("run", F.when(F.col("doc_id").isNull(), 0).otherwise(run_of(F.coalesce("doc_id", F.lit(0)))))
    # One row for each run: where its own first row goes.
    runs = Window.orderBy("run")
    firsts = dealt.groupBy("run").agg(F.min(F.struct(F.col("doc_id"), order[1].alias("hash"))).alias("first")).select(
        "run", "first", F.lag("run").over(runs).alias("earlier"), F.max("run").over(Window.partitionBy()).alias("last"))
    guests = dealt.join(F.broadcast(firsts), "run").where(
        F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (order[1] == F.col("first.hash"))).dropDuplicates(["run"])
    rows = dealt.withColumn("guest", F.lit(0)).union(guests.select(
        "doc_id", "text", F.coalesce("earlier", "last"), F.when(F.col("earlier").isNull(), 2).otherwise(1)))
    return rows.repartition("run").sortWithinPartitions("run", "guest", *order)


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How a fingerprint answers to an edit and to another document, for every row of ``docs``.

    The edited text has its last quarter (rounded down) replaced by as many first characters of the document with the
    next doc_id, or all it has; the last document is followed by the first. Null ids come first, rows with the same id
    are ordered by text, and a null text counts as empty. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (kept hashes in text order, eight hexadecimal digits each), near_edited and near_next (0 to 1).
    """
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(batches):
        held = None  # the last row so far waits for its follower
        for batch in batches:
            rows = list(zip(batch.column("doc_id").to_pylist(), [t or "" for t in batch.column("text").to_pylist()],
                            batch.column("guest").to_pylist()))
            rows = [held, *rows] if held else rows
            held = rows[-1]
            kept = [h for h, _ in winnow([r[1] for r in rows])]
            pairs = [i for i in range(len(rows) - 1) if not rows[i][2]]
            edited = []
            for i in pairs:
                text, m = rows[i][1], len(rows[i][1]) // 4
                edited.append(text[:len(text) - m] + rows[i + 1][1][:m])
            changed = [h for h, _ in winnow(edited)]
            yield pa.RecordBatch.from_arrays([
                pa.array([rows[i][0] for i in pairs], pa.int64()), pa.array([len(rows[i][1]) for i in pairs], pa.int64()),
                pa.array([sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([_written(kept[i]) for i in pairs], pa.string()), pa.array([_written(h) for h in changed], pa.string()),
                pa.array([likeness(kept[i], h) for i, h in zip(pairs, changed)], pa.float64()),
                pa.array([likeness(kept[i], kept[i + 1]) for i in pairs], pa.float64())],
                [c.split()[0] for c in schema.split(", ")])

    return _with_followers(docs).select("doc_id", "text", "guest").mapInArrow(compare, schema)
