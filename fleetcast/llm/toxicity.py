"""Toxicity scores from a counterfactual-regularised linear classifier.

Features are words and beginnings of words, so that inflected forms share what they have in common.
For labelled texts that name a group of people, a second version names another group instead; the
training loss adds the squared difference between the scores of both versions. Mentions of a group
then carry no weight by themselves, and neutral texts about groups keep low scores.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.language import NOT_LETTERS
from fleetcast.llm.storage import Workspace
from fleetcast.llm.words import hash_prefixes, hash_words, slices

#: Labelled documents of each class that the classifier is fitted on, at most.
SAMPLE_DOCUMENTS = 20_000
#: Features that occur in fewer sampled documents, or say less about the label (log-likelihood ratio), are left out.
LEAST_DOCUMENTS, LEAST_EVIDENCE = 5, 20.0
PREFIXES = (4, 5, 6)
COUNTERFACTUAL_WEIGHT, SHRINKAGE = 1.0, 1e-4
STEPS = 300

# Terms for groups of people; each is swapped with the other of its pair.
IDENTITY_PAIRS = (
    ("man", "woman"), ("men", "women"), ("boy", "girl"), ("boys", "girls"), ("male", "female"),
    ("christian", "muslim"), ("christians", "muslims"), ("catholic", "jewish"), ("black", "white"),
    ("gay", "straight"), ("old", "young"), ("immigrants", "citizens"), ("african", "european"),
    ("mann", "frau"), ("männer", "frauen"), ("christen", "muslime"), ("homme", "femme"),
    ("hommes", "femmes"), ("chrétiens", "musulmans"), ("hombre", "mujer"), ("hombres", "mujeres"),
    ("cristianos", "musulmanes"),
)
_SWAP = {a: b for pair in IDENTITY_PAIRS for a, b in (pair, pair[::-1])}
_IDENTITY = re.compile(r"\b(?:" + "|".join(sorted(_SWAP, key=len, reverse=True)) + r")\b", re.I)


def swap_identities(text: str) -> str:
    """The text with every identity term replaced by the other one of its pair."""
    return _IDENTITY.sub(lambda m: _SWAP[m[0].lower()], text)


def _features(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature) pairs of a slice, as two arrays; with ``known`` features their numbers in it."""
    hashes, starts, ends, firsts = hash_words(data, offsets, NOT_LETTERS)
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    # A word repeated in a slice has the same features each time, so they are looked up once.
    distinct, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    owners, values = [], []
    for kind in (None, *PREFIXES):
        own = distinct if kind is None else hash_prefixes(data, starts[example], ends[example], NOT_LETTERS, kind)
        if known is None:
            used = own[inverse]
            keep = used != 0
        else:
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            used = np.where((known[at] == own) & (own != 0), at, -1)[inverse]
            keep = used >= 0
        owners.append(owner[keep])
        values.append(used[keep])
    owner, value = np.concatenate(owners), np.concatenate(values)
    if not len(owner):
        return owner, value
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    first = np.concatenate([[True], (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])])
    return owner[first], value[first]


def _evidence(frame: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Log-likelihood ratio of (feature, toxic, clean) document counts against independence from the label."""
    total, terms = toxic + clean, []
    for column, size in (("toxic", toxic), ("clean", clean)):
        seen, share = F.col(column), (F.col("toxic") + F.col("clean")) * size / total
        unseen, rest = size - F.col(column), size - share
        terms += [F.when(seen > 0, seen * F.ln(seen / share)).otherwise(0), F.when(unseen > 0, unseen * F.ln(unseen / rest)).otherwise(0)]
    return frame.where(F.col("toxic") + F.col("clean") < total).withColumn("evidence", 2 * sum(terms[1:], terms[0]))


def _fit(rows: list, y: np.ndarray, features: int, pairs: list) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient steps with momentum; ``rows`` are (row, feature) arrays of the texts."""
    row, column = rows
    (left_row, left), (right_row, right), n_pairs = pairs
    weights, bias, speed, drift = np.zeros(features), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))), np.zeros(features), 0.0
    often = np.maximum(np.bincount(column, minlength=features), 1)  # rare features take larger steps
    for _ in range(STEPS):
        scores = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights[column], len(y)), -30, 30)))
        error = scores - y
        slope = np.bincount(column, error[row], features) + SHRINKAGE * len(y) * weights
        if n_pairs:
            apart = np.bincount(left_row, weights[left], n_pairs) - np.bincount(right_row, weights[right], n_pairs)
            slope += COUNTERFACTUAL_WEIGHT * (np.bincount(left, apart[left_row], features) - np.bincount(right, apart[right_row], features))
        speed = 0.9 * speed - 0.1 * slope / often
        drift = 0.9 * drift - 0.1 * error.mean()
        weights, bias = weights + speed, bias + drift
    return weights, bias


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """(known features in order, their weights, bias) from documents and (doc_id, toxic) labels of 0 or 1.

    Of each class the ``SAMPLE_DOCUMENTS`` with the smallest hash of doc_id count. Null labels, texts and ids are ignored.
    """
    spark, space = docs.sparkSession, Workspace(docs.sparkSession, "toxicity")
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = [chosen.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS) for k in (0, 1)]
    sample = space.keep(docs.where("text is not null").select("doc_id", "text").join(
        F.broadcast(parts[0].union(parts[1])), "doc_id").select("toxic", "text"), "sample")

    def listed(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
            for first, _, data, offsets in slices(batch.column("text")):
                owner, feature = _features(data, offsets)
                found, at = np.unique(feature, return_inverse=True)
                hits = np.bincount(at, toxic[first + owner], len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(hits), pa.array(np.bincount(at, minlength=len(found)) - hits)],
                                                 ["feature", "toxic", "clean"])

    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    counts = sample.mapInArrow(listed, "feature long, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS)
    if min(sizes.get(0, 0), sizes.get(1, 0)) == 0:
        share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
        return np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share)))
    useful = _evidence(counts, sizes[1], sizes[0]).where(F.col("evidence") >= LEAST_EVIDENCE).select("feature").toArrow()
    known = np.sort(useful["feature"].to_numpy().view(np.uint64))
    if not len(known):
        return known, np.zeros(0), float(np.log(sizes[1] / sizes[0]))
    shared = spark.sparkContext.broadcast(known)

    def encode(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            named = [i for i, t in enumerate(texts) if _IDENTITY.search(t)]
            versions = pa.array([*texts, *(swap_identities(texts[i]) for i in named)], pa.string())
            lists = []
            for first, end, data, offsets in slices(versions):
                owner, feature = _features(data, offsets, shared.value)
                lists += np.split(feature, np.searchsorted(owner, np.arange(1, end - first)))
            swapped = dict(zip(named, lists[len(texts):]))
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic"), pa.array(lists[:len(texts)], pa.list_(pa.int64())),
                pa.array([swapped.get(i) for i in range(len(texts))], pa.list_(pa.int64()))], ["toxic", "features", "swapped"])

    table = sample.mapInArrow(encode, "toxic int, features array<long>, swapped array<long>").toArrow()
    texts, others = table["features"].to_pylist(), table["swapped"].to_pylist()

    def flat(lists):
        return (np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.array([f for x in lists for f in x], np.int64))

    both = [(a, b) for a, b in zip(texts, others) if b is not None and a != b]
    weights, bias = _fit(flat(texts), table["toxic"].to_numpy().astype(float), len(known),
                         [flat([a for a, _ in both]), flat([b for _, b in both]), len(both)])
    return known, weights, bias


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """(doc_id, score) for each row of ``docs``: 0 to 1, higher for toxic. A null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        known, weights, bias = shared.value
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                total = np.full(end - first, bias)
                if len(known):
                    owner, feature = _features(data, offsets, known)
                    total += np.bincount(owner, weights[feature], end - first)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first),
                                                  pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(score, "doc_id long, score double")
