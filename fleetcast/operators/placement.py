"""Where machines could go: the smallest instance type that covers their needs, and partners with other busy hours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAME = 1e-9  # relative difference below which a need and a size are equal
TYPES_TO_BROADCAST = 50_000
BLOCK_MACHINES = 256
MIN_SHARED_HOURS = 24
TYPE_COLUMNS = ["vcpu", "memory", "network", "cpuPerf"]


def instance_type_plan(recommendations: DataFrame, spec: DataFrame) -> DataFrame:
    """The least type in use (by vcpu, then memory, network and per-core performance) that covers each machine's recommended sizes.

    Machines without a recommendation for all three resources are left out; a machine that no type covers has null new sizes.
    A type without sizes stands for none, so that every machine finds one and its needs are worked out once. Types are few next to machines. They are sent to every task once their number is checked; more of them are joined by shuffling.
    """
    need = {"cpuRes": "_cpu", "memory": "_mem", "network": "_net"}
    needs = (recommendations.where(F.col("recommended").isNotNull()).groupBy("machine_id")
             .agg(*[F.max(F.when(F.col("resource") == r, F.col("recommended"))).alias(c) for r, c in need.items()])
             .dropna(subset=list(need.values())))
    types = spec.select(*TYPE_COLUMNS).dropna().distinct()
    none = spec.sparkSession.range(1).select(*[F.lit(None).cast(spec.schema[c].dataType).alias(c) for c in TYPE_COLUMNS])
    types = types.union(none)
    if types.limit(TYPES_TO_BROADCAST + 1).count() <= TYPES_TO_BROADCAST:
        types = F.broadcast(types)

    def covers(size, wanted: str):
        return (size >= F.col(wanted)) | (F.col(wanted) - size < SAME * F.abs(F.col(wanted)))

    fits = covers(F.col("vcpu") * F.col("cpuPerf"), "_cpu") & covers(F.col("memory"), "_mem") & covers(F.col("network"), "_net")
    known = F.when(F.col("vcpu").isNotNull(), F.struct(*TYPE_COLUMNS))
    chosen = needs.join(types, fits | F.col("vcpu").isNull()).groupBy("machine_id").agg(F.min(known).alias("new"))
    return (chosen.join(spec.select("machine_id", "vcpu"), "machine_id")
            .select("machine_id", "vcpu", F.col("new.vcpu").alias("new_vcpu"), F.col("new.memory").alias("new_memory"),
                    F.col("new.network").alias("new_network"), F.col("new.cpuPerf").alias("new_cpu_perf"),
                    (F.col("vcpu") - F.col("new.vcpu")).alias("saved_vcpu")))


def colocation_partners(demand: DataFrame, k: int = 5, block_machines: int = BLOCK_MACHINES,
                        min_hours: int = MIN_SHARED_HOURS) -> DataFrame:
    """The ``k`` partners with which each machine saves most capacity on a shared server.

    ``demand`` has one row for each machine_id and hour. Over the hours that two machines share, the saving is the sum of their
    highest demands less the highest sum of both. Machines are dealt into blocks, and each task compares one block with another,
    hours by hours in arrays: every pair counts, and a task holds two blocks at any size of the fleet. Equal savings are ordered
    by name. Pairs with fewer than ``min_hours`` shared hours don't count.
    """
    profiles = demand.groupBy("machine_id").agg(F.collect_list("hour").alias("hours"), F.collect_list("demand").alias("demands"))
    blocks = -(-demand.select("machine_id").distinct().count() // block_machines) or 1
    left = profiles.withColumn("a", F.pmod(F.xxhash64("machine_id"), F.lit(blocks)))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    # New columns, as both sides come from one table.
    right = left.select(every.alias("a"), F.col("a").alias("b"), *[F.col(c).alias(c) for c in profiles.columns])
    left = left.withColumn("b", every)

    def compare(mine: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        columns = ["machine_id", "partner_id", "n_hours", "sum_of_peaks", "joint_peak", "saving"]
        if mine.empty or others.empty:
            return pd.DataFrame(columns=columns)
        others = others.sort_values("machine_id")
        hours = np.unique(np.concatenate([*mine["hours"], *others["hours"]]))

        def grid(rows: pd.DataFrame) -> np.ndarray:
            out = np.full((len(rows), len(hours)), np.nan)
            for line, at, values in zip(out, rows["hours"], rows["demands"]):
                line[np.searchsorted(hours, at)] = values
            return out

        names, theirs, found = others["machine_id"].to_numpy(), grid(others), []
        for name, own in zip(mine["machine_id"], grid(mine)):
            both = own + theirs
            shared = ~np.isnan(both)
            n = shared.sum(axis=1)
            peaks = np.where(shared, own, -np.inf).max(axis=1) + np.where(shared, theirs, -np.inf).max(axis=1)
            joint = np.where(shared, both, -np.inf).max(axis=1)
            able = np.flatnonzero((n >= min_hours) & (names != name))
            saving = np.round(peaks[able] - joint[able], 6)
            for i in np.argsort(-saving, kind="stable")[:k]:
                found.append((name, names[able[i]], n[able[i]], peaks[able[i]], joint[able[i]], saving[i]))
        return pd.DataFrame(found, columns=columns)

    best = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(
        compare, "machine_id string, partner_id string, n_hours bigint, sum_of_peaks double, joint_peak double, saving double")
    # Each block sends its best k, so ranking them again gives the best k of the fleet.
    top = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("saving")).alias("order"), "partner_id", "n_hours", "sum_of_peaks",
                                                       "joint_peak", "saving"))), 1, k)
    return (best.groupBy("machine_id").agg(top.alias("top")).select("machine_id", F.posexplode("top").alias("at", "p"))
            .select("machine_id", (F.col("at") + 1).alias("rank"), "p.partner_id", "p.n_hours", "p.sum_of_peaks", "p.joint_peak", "p.saving"))
