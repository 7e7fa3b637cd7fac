"""Connected components of a distributed edge table by alternating star contractions.

Each step hangs the neighbours of a node onto its smallest neighbour, first the larger ones and
then the smaller ones, until every component is a star around its smallest node. The number of
steps grows with the logarithm of the component size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.storage import Workspace


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def component_roots(edges: DataFrame, space: Workspace, name: str = "components") -> DataFrame:
    """From edges (a, b) the table (node, root): every node that is not its component's smallest, once."""
    stars = space.keep(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                       .distinct(), f"{name}-0")
    before, step = _state(stars), 0
    while before[0]:
        step += 1
        both = stars.select(F.col("node").alias("u"), F.col("root").alias("v")).union(
            stars.select(F.col("root").alias("u"), F.col("node").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("node"), F.col("m").alias("root")).union(
            lowest.select(F.col("u").alias("node"), F.col("m").alias("root"))).distinct()
        stars = space.keep(small, f"{name}-{step}")
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars
