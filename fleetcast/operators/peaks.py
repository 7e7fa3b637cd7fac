"""How high the peak of a forecast may get.

The bound of each step holds for that step alone; the largest of them says little about the highest of 288 values. Whole
future paths are simulated instead, and the quantiles of their maxima returned. All series share the same random
numbers, drawn from a fixed seed, so results don't depend on partitioning.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.operators import forecast as fc

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
PATHS = 20_000
SEED = 11


@cache
def _errors(horizon: int) -> np.ndarray:
    """Standard normal errors (step, path); each path has a mirror image, which steadies the quantiles."""
    half = np.random.default_rng(SEED).standard_normal((horizon, PATHS // 2))
    return np.concatenate([half, -half], axis=1)


def path_maxima(c: float, phi: float, sigma: float, last: float, horizon: int) -> np.ndarray:
    """The largest value of each simulated path y_h = c + phi * y_(h-1) + e_h."""
    level, highest = np.full(PATHS, last), np.full(PATHS, -np.inf)
    for errors in _errors(horizon):
        level = c + phi * level + sigma * errors
        np.maximum(highest, level, out=highest)
    return highest


def forecast_peak_quantiles(prepared: DataFrame, horizon: int = fc.HORIZON) -> DataFrame:
    """(provider, metric, host_id, p50, p90, p99): quantiles of each series' highest value over the horizon.

    The series follow the first-order autoregression fitted to them. One without errors has a single path, and
    one too short for a fit keeps its last value.
    """
    naive = F.col("n") < fc.MIN_AUTOREG_POINTS
    fit = fc.autoreg_fit(prepared).select(
        *fc.KEY, "y_last", F.when(naive | F.col("phi").isNull(), 0.0).otherwise(F.col("c")).alias("c"),
        F.when(naive | F.col("phi").isNull(), 1.0).otherwise(F.col("phi")).alias("phi"), F.when(naive, 0.0).otherwise(F.col("sigma")).alias("sigma"))

    def simulate(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                if r.sigma > 0:
                    found = np.quantile(path_maxima(r.c, r.phi, r.sigma, r.y_last, horizon), list(QUANTILES.values()))
                else:
                    level, found = r.y_last, [-np.inf] * len(QUANTILES)
                    for _ in range(horizon):
                        level = r.c + r.phi * level
                        found = [max(found[0], level)] * len(QUANTILES)
                rows.append((r.provider, r.metric, r.host_id, *found))
            yield pd.DataFrame(rows, columns=[*fc.KEY, *QUANTILES])

    parts = max(int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions")), prepared.sparkSession.sparkContext.defaultParallelism)
    return fit.repartition(parts, *fc.KEY).mapInPandas(simulate, "provider string, metric string, host_id string, p50 double, p90 double, p99 double")
