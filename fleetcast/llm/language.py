"""Language identification by unigram pieces, summed over all segmentations of each word.

Each language has a probability for every piece of a fixed public vocabulary. The probability of a
word is the sum over all ways to cut it into pieces, found by a forward pass; the document's words
add up their logarithms. Probabilities are learned by expectation maximisation: each step is a Spark
job over the word counts of a bounded sample, and only the table of pieces returns from it.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.llm.storage import Workspace
from fleetcast.llm.words import hash_words, slices

#: Everything in ASCII but letters.
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Documents of each language that the probabilities are learned from.
SAMPLE_DOCUMENTS = 1500
STEPS = 4
MAX_PIECE = 12
#: Longer words are learned and scored in parts of at most so many bytes.
MAX_WORD = 32
#: Probability of a byte that no piece covers, in every language.
UNKNOWN_BYTE = 1e-7
UNDETERMINED = "und"
_REMEMBERED_WORDS = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[bytes]:
    """Distinct letter pieces in lower case from a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as file:
        tokens = {base64.b64decode(line.split()[0]).strip(b" ").lower() for line in file if line.strip()}
    return sorted(t for t in tokens if 0 < len(t) <= MAX_PIECE and not set(t) & set(NOT_LETTERS))


def word_parts(word: bytes) -> list[bytes]:
    """The word in parts of at most ``MAX_WORD`` bytes, cut between characters. Some languages write whole sentences as one word."""
    parts, at = [], 0
    while len(word) - at > MAX_WORD:
        # The bytes of a character after its first are 10xxxxxx, three at most.
        end = at + MAX_WORD
        end -= next((k for k in range(4) if word[end - k] & 0xC0 != 0x80), 0)
        parts.append(word[at:end])
        at = end
    return [*parts, word[at:]]


def _piece_hashes(table: np.ndarray, end: int, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes before column ``end`` in every row."""
    value = np.zeros(len(table), np.uint64)
    for k in range(end - size, end):
        value = (value + table[:, k] + np.uint64(1)) * _BASE
        value ^= value >> np.uint64(29)
    return value


class PieceModel:
    """Piece probabilities of all languages: ``weights`` has a row for each piece and a column for each language."""

    def __init__(self, pieces: list[bytes], languages: list[str], weights: np.ndarray):
        self.languages, hashes = languages, np.zeros(len(pieces), np.uint64)
        for size in {len(p) for p in pieces}:
            own = [i for i, p in enumerate(pieces) if len(p) == size]
            table = np.frombuffer(b"".join(pieces[i] for i in own), np.uint8).reshape(-1, size).astype(np.uint64)
            hashes[own] = _piece_hashes(table, size, size)
        self.order = np.argsort(hashes)
        self.hashes, self.weights = hashes[self.order], weights[self.order]

    def _pieces(self, words: list[bytes]):
        """(rows, piece or -1) for each end and size of a piece; words come in order of length, longest first."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max(initial=0))
        table = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width).astype(np.uint64)
        for end in range(1, width + 1):
            n = int(np.searchsorted(-lengths, -end, side="right"))
            for size in range(1, min(end, MAX_PIECE) + 1):
                hashes = _piece_hashes(table[:n], end, size)
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                yield end, size, n, np.where(self.hashes[at] == hashes, at, -1)

    def _forward(self, words: list[bytes], found: list) -> np.ndarray:
        sums = np.zeros((max(map(len, words)) + 1, len(words), len(self.languages)))
        sums[0] = 1
        for end, size, n, piece in found:
            chance = np.where(piece[:, None] >= 0, self.weights[piece], UNKNOWN_BYTE if size == 1 else 0)
            sums[end, :n] += sums[end - size, :n] * chance
        return sums

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Logarithm of each word's probability in each language, over all of its segmentations."""
        out = np.zeros((len(words), len(self.languages)))
        parts = [(i, part) for i, w in enumerate(words) for part in word_parts(w)]
        parts.sort(key=lambda p: -len(p[1]))
        for start in range(0, len(parts), 50_000):
            chunk = parts[start:start + 50_000]
            own = [w for _, w in chunk]
            sums = self._forward(own, self._pieces(own))
            np.add.at(out, [i for i, _ in chunk], np.log(sums[[len(w) for w in own], np.arange(len(own))]))
        return out

    def expected_counts(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in each language's words; ``counts`` has a row for each word."""
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        words, counts = [words[i] for i in order], counts[order]
        found = list(self._pieces(words))
        forward, lengths = self._forward(words, found), np.array([len(w) for w in words])
        backward = np.zeros_like(forward)
        backward[lengths, np.arange(len(words))] = 1
        share, used = counts / forward[lengths, np.arange(len(words))], np.zeros_like(self.weights)
        for end, size, n, piece in reversed(found):
            chance = np.where(piece[:, None] >= 0, self.weights[piece], UNKNOWN_BYTE if size == 1 else 0)
            through = backward[end, :n] * chance
            backward[end - size, :n] += through
            uses, known = through * forward[end - size, :n] * share[:n], piece >= 0
            for k in range(used.shape[1]):
                used[:, k] += np.bincount(piece[known], uses[known, k], len(used))
        return used


def learn_languages(labelled: DataFrame, pieces: list[bytes]) -> PieceModel | None:
    """Piece probabilities from (doc_id, text, lang); None if no row has both text and language.

    Of each language the ``SAMPLE_DOCUMENTS`` with the smallest hash of doc_id count.
    """
    spark, space = labelled.sparkSession, Workspace(labelled.sparkSession, "language")
    known = labelled.where("text is not null and lang is not null").select(
        "lang", "text", F.xxhash64("doc_id").alias("draw"))
    # The hash bound that admits about enough documents; the row number makes it exact.
    totals = known.groupBy("lang").agg(F.count("*").alias("n"))
    near = known.join(F.broadcast(totals), "lang").where(
        (F.shiftrightunsigned("draw", 1) / float(1 << 63)) * F.col("n") <= 2 * SAMPLE_DOCUMENTS)
    sample = near.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))).where(
        F.col("place") <= SAMPLE_DOCUMENTS)
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[\x00-\x60\x7B-\x7F]+")).alias("word")).where("word <> ''")
    whole = space.keep(words.groupBy("lang", "word").agg(F.count("*").alias("n")), "whole-words")

    def cut(batches):
        for batch in batches:
            rows = [(lang, part.decode(), n) for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)) for part in word_parts(word.encode())]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                                              pa.array([r[2] for r in rows], pa.int64())], ["lang", "word", "n"])

    long = F.octet_length("word") > MAX_WORD
    counts = space.keep(whole.where(~long).union(whole.where(long).mapInArrow(cut, "lang string, word string, n long")), "words")
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    if not languages:
        return None
    weights = np.full((len(pieces), len(languages)), 1 / len(pieces))
    table = space.keep(counts.groupBy("word").pivot("lang", languages).agg(F.sum("n")).fillna(0).repartition(
        spark.sparkContext.defaultParallelism), "table").toDF("word", *[f"l{k}" for k in range(len(languages))])
    for _ in range(STEPS):
        model = PieceModel(pieces, languages, weights)
        shared = spark.sparkContext.broadcast(model)

        def expect(batches, shared=shared):
            for batch in batches:
                n = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1).astype(float)
                used = shared.value.expected_counts([w.encode() for w in batch.column(0).to_pylist()], n)
                piece, language = np.nonzero(used)
                yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(used[piece, language])],
                                                 ["piece", "language", "used"])

        sums = table.mapInArrow(expect, "piece long, language long, used double").groupBy("piece", "language").agg(
            F.sum("used").alias("used")).toArrow()
        used = np.full_like(weights, 0.01)
        used[model.order[sums["piece"].to_numpy()], sums["language"].to_numpy()] += sums["used"].to_numpy()
        weights = used / used.sum(axis=0)
    return PieceModel(pieces, languages, weights)


class _Scorer:
    """Scores whole texts; every distinct word is scored once for each worker process."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self):
        self.words, self.scores = np.zeros(0, np.uint64), np.zeros((0, len(self.model.languages)), np.float32)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        hashes, starts, ends, firsts = hash_words(data, offsets, NOT_LETTERS)
        distinct, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) > _REMEMBERED_WORDS:
            self._forget()
        new = ~np.isin(distinct, self.words, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            scores = self.model.log_probabilities([raw[starts[i]:ends[i]].lower() for i in example[new]])
            at = np.searchsorted(self.words, distinct[new])
            self.words, self.scores = np.insert(self.words, at, distinct[new]), np.insert(self.scores, at, scores, axis=0)
        scores = self.scores[np.searchsorted(self.words, distinct)][inverse].astype(float)
        return np.diff(np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0)])[firsts], axis=0)


_scorers: dict[str, _Scorer] = {}


def has_letters(text: str) -> Column:
    """Whether a text column holds a letter of any script; false for null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def predict_language(docs: DataFrame, model: PieceModel | None, extra: list[str] = ()) -> DataFrame:
    """(doc_id, extra columns, lang_pred, score) for each row of ``docs``.

    ``score`` is the predicted language's posterior under equal priors. A text that is null or has no letter is ``und``
    with score 0, as is every text without a model.
    """
    spark, name = docs.sparkSession, Workspace(docs.sparkSession, "scorer").root
    shared = spark.sparkContext.broadcast(model)
    kept = [F.col(f"`{c}`") for c in extra]
    frame = docs.select(F.col("doc_id").cast("long"), *kept, has_letters("text").alias("_lettered"), F.lower("text").alias("_lower"))
    schema = T.StructType([*frame.schema.fields[:-2], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def predict(batches):
        if shared.value is not None and name not in _scorers:
            _scorers.clear()
            _scorers[name] = _Scorer(shared.value)
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("_lower")):
                part, n = batch.slice(first, end - first), end - first
                best, score = np.full(n, UNDETERMINED, object), np.zeros(n)
                sure = part.column("_lettered").to_numpy(zero_copy_only=False).astype(bool)
                if shared.value is not None:
                    sums = _scorers[name](data, offsets)
                    top = sums.argmax(axis=1)
                    chance = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
                    best[sure], score[sure] = np.array(shared.value.languages, object)[top[sure]], chance[sure]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(best, pa.string()), pa.array(score)],
                                                 [*part.schema.names[:-2], "lang_pred", "score"])

    return frame.mapInArrow(predict, schema)
