"""Mixing of sources to target weights, counted in words.

Every document gets a hash-random key. Within each source the documents follow their keys, and
running sums of words say where the source's budget ends: whole epochs first, then the documents
before the cut. Running sums are made from sums of narrow key ranges and a sum inside each range,
so a source with a third of all rows is spread over as many tasks as its size asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.storage import Workspace

#: Weights of the sources in ascending order, repeating.
WEIGHTS = (3, 1, 2)
#: Documents in a key range, about.
RANGE_ROWS = 20_000


def _key(seed: int):
    """A number from 0 to 2**40 that depends on nothing but the seed and the row."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), F.lit(1 << 40))


def source_targets(sources: DataFrame, share: float, most: float, weights=WEIGHTS) -> DataFrame:
    """Adds to (source, n_docs, source_size) each source's number and target, one row for each source.

    The sources share ``share`` times all words by weight. No target exceeds ``most`` times its source; what is
    over goes to the others by weight. Filling the sources in the order of their room for a unit of weight
    finds the level at which all of it is placed.
    """
    everything, fill = Window.partitionBy(), Window.orderBy("room", "number")
    weighed = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int")))
    weighed = weighed.withColumn("limit", F.col("source_size") * F.lit(float(most))).withColumn("room", F.col("limit") / F.col("weight"))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - (F.sum("limit").over(fill) - F.col("limit"))
    levels = weighed.withColumn("level", left / (F.sum("weight").over(everything) - F.sum("weight").over(fill) + F.col("weight")))
    level = F.min(F.when(F.col("room") > F.col("level"), F.struct("room", "number", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least("limit", F.coalesce(F.col("weight") * level, "limit"))).select(
        "source", "number", "n_docs", "source_size", "target")


def _placed(docs: DataFrame, share: float, most: float, seed: int) -> DataFrame:
    """Each document's size, its source's figures, and the words of its source before it in key order."""
    space = Workspace(docs.sparkSession, "mixing")
    sized = space.keep(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
                                   .cast("long").alias("size"), _key(seed).alias("key")), "sizes")
    sources = space.keep(source_targets(sized.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")), share, most), "targets")
    ranges = F.ceil(F.col("n_docs") / RANGE_ROWS)
    dealt = sized.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "part", F.floor(F.col("key") * ranges / F.lit(float(1 << 40))))
    sums = dealt.groupBy("number", "part").agg(F.sum("size").alias("words"))
    sums = sums.select("number", "part", (F.sum("words").over(Window.partitionBy("number").orderBy("part")) - F.col("words")).alias("earlier"))
    inside = Window.partitionBy("number", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return dealt.join(sums, ["number", "part"]).withColumn("before", F.col("earlier") + F.sum("size").over(inside) - F.col("size")).withColumn(
        "budget", F.round("target").cast("long")).withColumn("epochs", F.coalesce(F.expr("budget div nullif(source_size, 0)"), F.lit(0))).withColumn(
        "rest", F.col("budget") - F.col("epochs") * F.col("source_size"))


def mix_amounts(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """Words that the mix takes from each document: (doc_id, source, size, source_size, target, taken).

    ``size`` counts the words of the text (null: 0). ``taken`` sums to the rounded target of each source: whole
    repeats, then the first words of the last document before the cut. A null source is a source of its own and
    comes last. Repeated rows count each by itself, and the same input always gives the same mix.
    """
    return _placed(docs, share, most, seed).select("doc_id", "source", "size", "source_size", "target", (
        F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))).alias("taken"))


def mix_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: whole documents, as often as the mix repeats them.

    The document at the cut is taken if at least half of it fits. The cut of each source is a key, so the texts
    are filtered where they are read and never shuffled.
    """
    placed = _placed(docs, share, most, seed)
    cuts = placed.groupBy("source", "epochs").agg(
        F.max(F.when(F.col("before") + F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("cut"))
    cuts = cuts.select(F.col("source").alias("mix_source"), "epochs", "cut")
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source", _key(seed).alias("key"))
    copies = (F.col("epochs") + F.coalesce((F.col("key") <= F.col("cut")).cast("int"), F.lit(0))).cast("int")
    return numbered.join(cuts, F.col("source").eqNullSafe(F.col("mix_source"))).withColumn("copies", copies).where(
        "copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
