"""Phrases of two to four words that occur together more often than their parts let expect.

Phrases are counted one length after another. A phrase can only be frequent if the two phrases of one word less
inside it are, so every pass over the texts pairs neighbouring frequent units: words first, then the
frequent pairs, then triples. A pair of units is counted by tiles. Units are ranked by frequency, and the
ranks are cut into tiles of ``SIDE`` x ``SIDE`` pairs. Tiles that many pairs fall into are dense arrays, addressed by rank; all other
pairs go to sorted lists of coordinates. Spark adds up what the tasks have counted.

What tasks get to know of the frequent units has a fixed size at any scale: the commonest ones with their ranks, and a
bit table that rules out most of the rare ones. Whatever it lets through is counted exactly and dropped later.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.storage import Workspace
from fleetcast.llm.words import hash_words, mix, slices

PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
GAPS = b" \t"
#: Units with a rank, and the side of a tile of pairs.
RANKED, SIDE = 4096, 1024
#: A tile is dense if one pair in so many cells falls into it.
CELLS_A_PAIR = 128
#: Bits that tell rare units from frequent ones.
FILTER_BITS = 1 << 25
#: Pairs that are sorted together.
HELD_PAIRS = 3_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


def _joined_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of a unit made of two overlapping ones."""
    return mix(left * _STEP + right)


class _Known:
    """Frequent units of one length: a bit table of all, and the ranks of the commonest."""

    def __init__(self, bits: np.ndarray, ranked: np.ndarray):
        self.bits, self.ranked = bits, ranked
        self.slots = np.zeros(1 << 20, np.int16)
        self.slots[(ranked >> np.uint64(44))[::-1]] = np.arange(len(ranked), dtype=np.int16)[::-1]

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys & np.uint64(FILTER_BITS - 1)
        return (self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """Ranks from 0; -1 without one."""
        if not len(self.ranked):
            return np.full(len(keys), -1)
        found = self.slots[keys >> np.uint64(44)].astype(np.int64)
        return np.where(self.ranked[found] == keys, found, -1)


class _PairCounts:
    """Counts pairs of units over a whole task."""

    def __init__(self, known: _Known):
        self.known, self.tiles, self.held, self.size = known, {}, [], 0

    def add(self, left: np.ndarray, right: np.ndarray):
        a, b = self.known.rank(left), self.known.rank(right)
        across = RANKED // SIDE
        tile = np.where((a >= 0) & (b >= 0), a // SIDE * across + b // SIDE, across * across)
        for t in np.flatnonzero(np.bincount(tile, minlength=across * across + 1)[:-1] * CELLS_A_PAIR >= SIDE * SIDE).tolist():
            inside = tile == t
            counted = np.bincount(a[inside] % SIDE * SIDE + b[inside] % SIDE, minlength=SIDE * SIDE)
            self.tiles[t] = self.tiles.get(t, 0) + counted
            tile[inside] = -1
        rest = tile >= 0
        self.held.append((left[rest], right[rest]))
        self.size += int(rest.sum())

    def sparse(self):
        """The sorted coordinates held so far, each once with its count."""
        if self.size:
            left, right = (np.concatenate(side) for side in zip(*self.held))
            order = np.argsort(_joined_key(left, right))
            left, right = left[order], right[order]
            first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
            yield left[first], right[first], np.diff(np.append(first, len(left)))
        self.held, self.size = [], 0

    def dense(self):
        across = RANKED // SIDE
        for t, counted in self.tiles.items():
            cells = np.flatnonzero(counted)
            yield (self.known.ranked[t // across * SIDE + cells // SIDE], self.known.ranked[t % across * SIDE + cells % SIDE], counted[cells])


def _words(batch: pa.RecordBatch):
    """Of each slice: (its rows, word keys by language, whether the next word follows in the same piece, word bounds, bytes)."""
    language = batch.column("language").to_numpy(zero_copy_only=False).view(np.uint64)
    for begin, end, data, offsets in slices(batch.column("text")):
        hashes, starts, ends, firsts = hash_words(data, offsets, PIECE_ENDS + GAPS)
        owner = begin + np.repeat(np.arange(end - begin), np.diff(firsts))
        breaks = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(PIECE_ENDS, np.uint8)), dtype=np.int32)])
        follows = (owner[1:] == owner[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1]])
        yield owner, mix(hashes ^ language[owner]), follows, starts, ends, data


def _count_words(batches):
    """(lang, word, key, n) of the words of each slice, A-Z lower-cased."""
    for batch in batches:
        for owner, keys, _, starts, ends, data in _words(batch):
            distinct, example, n = np.unique(keys, return_index=True, return_counts=True)
            size = ends[example] - starts[example]
            bounds = np.concatenate([[0], np.cumsum(size)])
            letters = data[np.repeat(starts[example] - bounds[:-1], size) + np.arange(bounds[-1])]
            letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
            words = pa.Array.from_buffers(pa.string(), len(size), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(owner[example])), words, pa.array(distinct.view(np.int64)),
                                              pa.array(n)], ["lang", "word", "key", "n"])


def _count_pairs(shared):
    """Counts neighbouring units; ``shared`` holds the frequent units of every length so far."""

    def count(batches):
        levels = shared.value
        counts = _PairCounts(levels[-1])
        rows = lambda parts: (pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(n.astype(np.int64))],
                                                         ["head", "tail", "n"]) for a, b, n in parts)
        for batch in batches:
            for _, units, follows, *_ in _words(batch):
                frequent = levels[0].has(units)
                both = follows & frequent[1:] & frequent[:-1]
                for known in levels[1:]:
                    units = _joined_key(units[:-1], units[1:])
                    frequent = both.copy()
                    frequent[both] = known.has(units[both])
                    both = frequent[1:] & frequent[:-1]
                at = np.flatnonzero(both)
                if len(at):
                    counts.add(units[at], units[at + 1])
                if counts.size >= HELD_PAIRS:
                    yield from rows(counts.sparse())
        yield from rows(counts.sparse())
        yield from rows(counts.dense())

    return count


def _known(units: DataFrame) -> _Known:
    """What tasks need of the frequent units: at most ``RANKED`` keys and ``FILTER_BITS`` bits, whatever the data."""
    at = F.col("key").bitwiseAND(FILTER_BITS - 1)
    words = units.groupBy(F.shiftright(at, 6).alias("place")).agg(F.expr(
        f"bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[words["place"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    ranked = units.orderBy(F.desc("a"), "key").select("key").limit(RANKED).toArrow()["key"].to_numpy()
    return _Known(bits, ranked.view(np.uint64))


def _with_key(pairs: DataFrame) -> DataFrame:
    def add(batches):
        for batch in batches:
            head, tail = (batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("head", "tail"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_joined_key(head, tail).view(np.int64))], [*batch.schema.names, "key"])

    return pairs.mapInArrow(add, "head long, tail long, a long, key long")


def frequent_phrases(docs: DataFrame, least: int, longest: int, space: Workspace) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with ``least`` occurrences, and the number of all words, by language.

    The first table is (lang, words, key, a); ``words`` is an array.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text")).withColumn("language", F.xxhash64("lang"))
    words = space.keep(texts.mapInArrow(_count_words, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(
        F.sum("n").alias("a")), "words")
    units = words.where(F.col("a") >= least).select("lang", F.array("word").alias("words"), "key", "a")
    levels, everything = [], units
    for length in range(2, longest + 1):
        levels.append(_known(units))
        shared = docs.sparkSession.sparkContext.broadcast(levels)
        counted = texts.select("text", "language").mapInArrow(_count_pairs(shared), "head long, tail long, n long")
        pairs = _with_key(counted.groupBy("head", "tail").agg(F.sum("n").alias("a")).where(F.col("a") >= least))
        head = units.select("lang", F.col("words").alias("front"), F.col("key").alias("head"))
        tail = units.select(F.slice("words", -1, 1).alias("last"), F.col("key").alias("tail"))
        units = space.keep(pairs.join(head, "head").join(tail, "tail").select(
            "lang", F.concat("front", "last").alias("words"), "key", "a"), f"phrases-{length}")
        everything = everything.union(units)
    return everything, words.groupBy("lang").agg(F.sum("a").alias("n"))


def _wide(count: str):
    """A count that can be multiplied without overflow."""
    return F.col(count).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, scale: int = 2_000_000, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends, and these into words at spaces and tabs; a phrase lies in one piece.
    A phrase of ``a`` occurrences, ``least`` or more, is cut where ``scale * a / (l + r)`` is lowest, with the
    occurrences of both parts, and that is its score. A phrase goes if a longer one around it has ``covered`` percent of its occurrences or more.
    Documents without a language share one (``und``); a null text has no words; repeated rows count each. ``n`` counts all words of the
    language. Phrases of equal score follow by occurrences, then by their bytes. An empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "phrases")
    units, totals = frequent_phrases(docs, least, longest, space)
    phrases = units.where(F.size("words") > 1)
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    named = units.select("lang", F.array_join("words", " ").alias("part"), F.col("a").alias("times"))
    cuts = phrases.select("lang", part(F.lit(1), F.size("words")).alias("phrase"), "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.size("words")).alias("tail"))
    counted = cuts.join(named.select("lang", F.col("part").alias("head"), F.col("times").alias("l")), ["lang", "head"]).join(
        named.select("lang", F.col("part").alias("tail"), F.col("times").alias("r")), ["lang", "tail"]).withColumn("wide", _wide("a") * scale).withColumn(
        "both", _wide("l") + _wide("r"))
    scored = counted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("wide div both").alias("score"), "k", "l", "r")).alias("cut"))
    # Every shorter phrase inside a phrase, with the occurrences of the longer one.
    inner = phrases.where(F.size("words") > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("length")).select(
        "lang", "words", "a", "length", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)).alias("start"))
    around = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = scored.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * _wide("longer") < covered * _wide("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = left.select("lang", "phrase", "a", "cut.*").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
