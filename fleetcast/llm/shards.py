"""Shards of equal row counts that keep linked documents together: balanced label propagation.

Documents start in random shards. In each step the documents of a group look at their neighbours
(the other documents of the group) and move towards the shard that holds most of them, but only as
many as the shard's quota admits. A last step evens the row counts out exactly, moving unlinked
documents first, and numbers the rows of every shard.

All steps but the first and the last work on sums of (group, shard), so a group with a third of all
rows counts as a few rows, and such a group fills several shards in one piece each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.storage import Workspace

#: Rows that one task numbers at once, about.
RUN_ROWS = 20_000


def _propagate(cells: DataFrame, step: int, quota: Column) -> DataFrame:
    """One step over (group, origin, shard, n): where the rows of ``group`` that began in ``origin`` are now."""
    held = cells.groupBy("group", "shard").agg(F.sum("n").alias("n"))
    full = held.groupBy("shard").agg((F.sum("n") >= quota).alias("full"))  # one row for each shard
    wish = held.join(F.broadcast(full), "shard").groupBy("group").agg(
        F.max_by("shard", F.struct(~F.col("full"), "n", -F.col("shard"))).alias("wish"), F.sum("n").alias("all"), F.min("full").alias("full"))
    wish = wish.where("not full").drop("full")
    moves = cells.join(wish, "group", "left").withColumn("moves", F.col("shard") != F.coalesce("wish", "shard"))
    # One row for each shard: its quota less the linked rows that stay, over the rows that want to come.
    stay = moves.where("not moves").groupBy("shard").agg(F.sum("n").alias("stays"))
    come = moves.where("moves").groupBy(F.col("wish").alias("shard")).agg(F.sum("n").alias("comes"))
    admitted = come.join(stay, "shard", "left").select(
        F.col("shard").alias("wish"), ((quota - F.coalesce("stays", F.lit(0))) / F.col("comes")).alias("admitted"))
    # A group moves as a whole unless it would fill much of a shard by itself.
    draw = F.pmod(F.when(F.col("all") * 4 > quota, F.xxhash64(F.lit(step), "group", "origin")).otherwise(
        F.xxhash64(F.lit(step), "group")), F.lit(1_000_000)) / 1_000_000
    return moves.join(F.broadcast(admitted), "wish", "left").select("group", "origin", F.when(
        F.col("moves") & (draw < F.col("admitted")), F.col("wish")).otherwise(F.col("shard")).alias("shard"), "n")


def _numbered(rows: DataFrame, by: list[str], order: list[str], run: str) -> DataFrame:
    """Adds ``rank``, gapless from 0 within ``by`` and ordered by ``run`` first; one task sees one run."""
    runs = rows.groupBy(*by, run).agg(F.count("*").alias("rows"))
    before = runs.select(*by, run, (F.sum("rows").over(Window.partitionBy(*by).orderBy(run)) - F.col("rows")).alias("before"))
    inside = F.row_number().over(Window.partitionBy(*by, run).orderBy(*order))
    return rows.withColumn("inside", inside).join(before, [*by, run]).withColumn(
        "rank", F.col("before") + F.col("inside") - 1).drop("inside", "before")


def balanced_shards(rows: DataFrame, shards: int, steps: int = 6) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to rows with an ``id`` and a ``group``.

    Rows of a group are linked with each other; a null group links with nothing. Row counts of shards differ by one
    at most. Repeated rows are placed one by one, and earlier columns named shard or slot are replaced.
    """
    space = Workspace(rows.sparkSession, "shards")
    # The caller's columns travel in one, so that no name can clash.
    columns = rows.columns
    rows = space.keep(rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), "id", "group",
                                  F.pmod(F.xxhash64("id", "group"), F.lit(shards)).cast("int").alias("origin")), "rows")
    total = rows.count()
    quota = F.lit(max(1, total // shards))
    groups = rows.where("group is not null").groupBy("group", "origin").agg(F.count("*").alias("n"))
    sizes = groups.groupBy("group").agg(F.sum("n").alias("size")).where("size > 1")
    cells = space.keep(groups.join(sizes, "group").select("group", "origin", F.col("origin").alias("shard"), "n", "size"), "cells-0")
    sizes = cells.select("group", "origin", "size")
    cells = cells.drop("size")
    for step in range(1, steps + 1):
        moved = space.keep(_propagate(cells, step, quota), f"cells-{step}")
        changed = moved.join(cells.withColumnRenamed("shard", "was"), ["group", "origin"]).where("shard <> was").limit(1).count()
        cells = moved
        if not changed:
            break

    # Linked rows first, each group in one run of the order or, if it is large, in several that follow each other.
    linked = cells.join(sizes, ["group", "origin"]).select("group", "origin", F.col("shard").alias("moved"), "size")
    runs = max(1, total // shards // RUN_ROWS)
    place = F.struct(
        F.col("size").isNull().alias("single"),
        F.when(F.col("size") > RUN_ROWS, F.col("group")).alias("large"),
        F.pmod(F.when(F.col("size") > RUN_ROWS, F.xxhash64("id")).when(F.col("size").isNull(), F.xxhash64("id", "group")).otherwise(
            F.xxhash64("group")), F.when(F.col("size") > RUN_ROWS, F.ceil(F.col("size") / RUN_ROWS)).otherwise(runs)).alias("part"))
    placed = rows.join(linked, ["group", "origin"], "left").withColumn("shard", F.coalesce("moved", "origin")).withColumn("run", place)
    ranked = space.keep(_numbered(placed, ["shard"], ["group", "id"], "run").select(*rows.columns, "shard", "rank"), "ranked")

    # Rows beyond a shard's share fill the others up, in the order of both. One row for each shard.
    share = F.lit(total // shards) + (F.col("shard") < total % shards).cast("int")
    held = rows.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard")).join(
        ranked.groupBy("shard").agg(F.count("*").alias("rows")), "shard", "left").fillna(0, "rows").withColumn("share", share)
    running = Window.orderBy("shard")
    held = held.select("shard", "rows", "share", F.greatest(F.col("rows") - F.col("share"), F.lit(0)).alias("over"),
                       F.greatest(F.col("share") - F.col("rows"), F.lit(0)).alias("room"))
    held = held.select("*", (F.sum("over").over(running) - F.col("over")).alias("over_before"),
                       (F.sum("room").over(running) - F.col("room")).alias("room_before"))
    surplus = ranked.join(F.broadcast(held.select("shard", "share", "over_before")), "shard").withColumn(
        "place", F.when(F.col("rank") >= F.col("share"), F.col("over_before") + F.col("rank") - F.col("share")))
    free = F.broadcast(held.where("room > 0").select(F.col("shard").alias("new"), "rows", "room_before", "room"))
    # The free places of all shards in one row, for a lookup instead of a join by range.
    free = free.agg(F.sort_array(F.collect_list(F.struct("room_before", "room", "new", "rows"))).alias("free"))
    target = F.element_at(F.filter("free", lambda x: (x["room_before"] <= F.col("place")) & (F.col("place") < x["room_before"] + x["room"])), 1)
    settled = surplus.join(F.broadcast(free)).withColumn("target", F.when(F.col("place").isNotNull(), target))
    return settled.select(*[F.col(f"row.`{c}`") for c in columns if c not in ("shard", "slot")], F.coalesce("target.new", "shard").alias("shard"), F.coalesce(
        F.col("target.rows") + F.col("place") - F.col("target.room_before"), "rank").alias("slot"))
