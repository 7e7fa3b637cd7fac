"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to it.

Rows are the leaves of a tree for each group. Runs of ``FANOUT`` neighbours get a common digest until one is left,
and the groups' digests are the leaves of the last tree. The rank of a leaf, written in digits to
the base ``FANOUT``, is its way through the tree: grouping the last digit away forms the runs, and each
run nests the structs of its members. Three digits make a block of at most 512 leaves, which is one row. Blocks are the
leaves of the next tier, so no row and no task ever holds a whole tree. On the way back the blocks
are exploded into proofs; only what lies above a block is joined to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.storage import Workspace

FANOUT = 8
#: Digits of the rank inside a block.
LEVELS = 3
BLOCK = FANOUT ** LEVELS
#: What stands beside a node, level by level from the leaf to the root.
PATH = "array<struct<left: string, right: string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])
                  .cast("binary"), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]).cast("binary"), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings on the path, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "").cast("binary"), 256)


def _ranked(nodes: DataFrame, order: list[str], space: Workspace, name: str) -> DataFrame:
    """Adds the rank in the tree, from 0, and the size of the tree to (tree, digest, item).

    Rows are dealt to sorted ranges, so a large tree is numbered by many tasks: a row's place inside its range is
    known when it is written, and counts of the ranges give the rest.
    """
    keys = [F.col("tree").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    placed = space.keep(nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(
        "place", F.monotonically_increasing_id()), f"{name}-placed")
    part = F.shiftright("place", 33)
    whole = Window.partitionBy("tree")
    runs = placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        F.col("tree").alias("run_tree"), "part", "first", F.sum("n").over(whole).alias("size"),
        (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("earlier"))
    return placed.join(runs, F.col("tree").eqNullSafe(F.col("run_tree")) & (part == F.col("part"))).select(
        "tree", (F.col("place") - F.col("first") + F.col("earlier")).alias("rank"), "size", "digest", "item")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, block, size, digest, run) from (tree, rank, size, digest, item): the runs of a block, nested.

    ``size`` counts the nodes of the tree at the level of the rows. A tree that is down to one node keeps its digest.
    """
    digit = lambda level: F.shiftright("rank", 3 * level).bitwiseAND(FANOUT - 1).cast("int")
    grouped = nodes.select("tree", "size", F.shiftright("rank", 3 * LEVELS).alias("block"), *[digit(i).alias(f"digit{i}") for i in range(LEVELS)],
                           F.struct("digest", "item").alias("node")).repartition("tree", "block")
    for level in range(LEVELS):
        above = [f"digit{i}" for i in range(level + 1, LEVELS)]
        run = F.transform(F.array_sort(F.collect_list(F.struct(f"digit{level}", "node"))), lambda member: member["node"])
        joined = F.array_join(F.col("run")["digest"], "").cast("binary")
        grouped = grouped.groupBy("tree", "block", "size", *above).agg(run.alias("run")).withColumn(
            "digest", F.when(F.col("size") > FANOUT ** level, F.sha2(joined, 256)).otherwise(F.col("run")[0]["digest"]))
        if above:
            grouped = grouped.select("tree", "block", "size", *above, F.struct("digest", "run").alias("node"))
    return grouped.select("tree", "block", "size", "digest", "run")


def _members(run: Column, path: Column, size: Column, level: int = LEVELS - 1) -> Column:
    """All leaves below a run as an array of (digest, item, path)."""

    def beside(k: Column) -> Column:
        left = F.array_join(F.slice(run["digest"], F.lit(1), k), "")
        right = F.array_join(F.slice(run["digest"], k + 2, F.lit(FANOUT)), "")
        return F.concat(F.when(size > FANOUT ** level, F.array(F.struct(left.alias("left"), right.alias("right")))).otherwise(
            F.array().cast(PATH)), path)

    if level == 0:
        return F.transform(run, lambda leaf, k: F.struct(leaf["digest"].alias("digest"), leaf["item"].alias("item"), beside(k).alias("path")))
    return F.flatten(F.transform(run, lambda node, k: _members(node["run"], beside(k), size, level - 1)))


def _roll_up(nodes: DataFrame, space: Workspace, name: str) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every tier and the digest of each tree: (tree, digest)."""
    tiers = []
    while True:
        blocks = space.keep(_blocks(nodes), f"{name}-tier-{len(tiers)}")
        tiers.append(blocks)
        if blocks.where(F.col("size") > BLOCK).isEmpty():
            return tiers, blocks.select("tree", "digest")
        nodes = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest",
                              F.col("block").alias("item"))


def _proofs(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """(digest, item, path, top) of all leaves, from (top_tree, top, above): what is known of each tree's root."""
    known = tops.withColumn("top_block", F.lit(0).cast("long"))
    for at in range(len(tiers) - 1, -1, -1):
        joined = tiers[at].join(known, F.col("tree").eqNullSafe(F.col("top_tree")) & (F.col("block") == F.col("top_block")))
        known = joined.select("tree", "top", F.explode(_members(F.col("run"), F.col("above"), F.col("size"))).alias("leaf")).select(
            F.col("tree").alias("top_tree"), "top", "leaf.*")
        if at:
            known = known.select("top_tree", "top", F.col("path").alias("above"), F.col("item").alias("top_block"))
    return known


def merkle_manifest(rows: DataFrame, tree: str, order: list[str], digest: str, carried: list[str]) -> DataFrame:
    """(``carried`` columns, leaf, subroot, root, path) of every row.

    ``rows`` holds a digest (lower-case hex) for each row. The leaves of a tree are the rows with one value of ``tree``, ascending by ``order`` and then by
    digest, so repeated rows are leaves of their own. Trees follow one another by the bytes of their names; a null
    value is a tree too, the first. ``fold(leaf, path)`` gives the root. An empty table gives no rows.
    """
    space = Workspace(rows.sparkSession, "manifest")
    item = F.struct(*[F.col(f"`{c}`") for c in carried])
    leaves = rows.select(F.col(f"`{tree}`").alias("tree"), F.col(f"`{digest}`").alias("digest"), item.alias("item"),
                         *[F.col(f"`{c}`").alias(f"order{i}") for i, c in enumerate(order)])
    tiers, subroots = _roll_up(_ranked(leaves, [*[f"order{i}" for i in range(len(order))], "digest"], space, "rows"), space, "rows")
    names = subroots.select(F.lit(0).alias("tree"), "digest", F.col("tree").alias("item"))
    upper, root = _roll_up(_ranked(names, ["item"], space, "trees"), space, "trees")
    tops = _proofs(upper, root.select(F.col("tree").alias("top_tree"), F.col("digest").alias("top"), F.array().cast(PATH).alias("above")))
    tops = tops.select(F.col("item").alias("top_tree"), F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"),
                       F.col("path").alias("above"))
    return _proofs(tiers, space.keep(tops, "tops")).select("item.*", F.col("digest").alias("leaf"), "top.subroot", "top.root", "path")
