"""Model choice from the algorithm registry.

A registry row is active when its flag is exactly 'Y'. Its provider is 'vm' when the provider
id contains 'openstack' (case-sensitive) and 'pod' otherwise. Each provider uses the name of its
latest active registration; when either provider has none, both fall back to 'Prophet'. Names
other than the three known models run the Prophet-style model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROVIDERS = ("vm", "pod")
KNOWN_MODELS = ("Prophet", "Autoreg", "Auto arima")
DEFAULT_MODEL = "Prophet"


def active_algorithms(registry: DataFrame) -> DataFrame:
    """Active registry rows with the provider each one configures."""
    active = registry.where((F.col("USG_AT") == "Y") & F.col("PVDR_ID").isNotNull())
    return active.select(
        "row_seq",
        F.col("PVDR_ID").alias("pvdr_id"),
        F.when(F.col("PVDR_ID").contains("openstack"), "vm").otherwise("pod").alias("provider"),
        F.col("ALGORITHM_NM").alias("algorithm_nm"),
    )


def resolve_models(registry: DataFrame) -> DataFrame:
    """Exactly two rows, vm and pod: the registered name and the model that will run.

    All inputs here are bounded: the latest registration per provider is at most two rows, and
    the provider list is a two-row literal, so the joins are broadcast.
    """
    spark = registry.sparkSession
    latest = (active_algorithms(registry).groupBy("provider")
              .agg(F.max_by("algorithm_nm", "row_seq").alias("registered")))
    providers = spark.createDataFrame([(p,) for p in PROVIDERS], "provider string")
    both = providers.join(F.broadcast(latest.withColumn("_has", F.lit(1))), "provider", "left")
    n_with_rows = F.count("_has").over(Window.partitionBy(F.lit(0)))
    resolved = both.select(
        "provider",
        F.when(n_with_rows == len(PROVIDERS), F.col("registered")).otherwise(F.lit(DEFAULT_MODEL)).alias("algorithm_nm"))
    return resolved.select(
        "provider", "algorithm_nm",
        F.when(F.col("algorithm_nm").isin(*KNOWN_MODELS), F.col("algorithm_nm")).otherwise(DEFAULT_MODEL).alias("model"))
