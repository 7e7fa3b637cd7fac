"""From wide collector files to the clean long series table.

``canonical_series`` projects every file to (provider, metric, host_id, timestamp, value) with
one row per input row and pair. ``ingest_series`` collapses it to one row per key, averaging the
distinct numeric values so that repeated rows count once and conflicting re-sends are averaged.
Quarantine, quality and duplicate reports describe what the validation rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.catalog import METRIC_CATALOG, select_pairs
from fleetcast.functions.cells import finite, is_bad_number, is_blank, parse_number, parse_trimmed, trimmed
from fleetcast.sources.metrics import EXPECTED_VALUE_COLUMNS

SERIES_COLUMNS = ["provider", "metric", "host_id", "timestamp", "value"]
KEY4 = ["provider", "metric", "host_id", "timestamp"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def canonical_series(tables: dict[str, DataFrame], pairs=None) -> DataFrame:
    """Long form of the metric files, one row per input row and pair, without cleaning.

    Without ``pairs``, every pair whose file is among ``tables`` is projected.

    A file holding two pairs is scanned once and each row is expanded into two, so that the
    scan (and its column pruning) is shared.
    """
    by_table: dict[str, list] = {}
    chosen = select_pairs(pairs) if pairs is not None else [p for p in METRIC_CATALOG if p.table in tables]
    for pair in chosen:
        by_table.setdefault(pair.table, []).append(pair)
    frames = []
    for table, table_pairs in by_table.items():
        # Trim, parse and range-check in separate projections so each cell is trimmed once.
        df = (tables[table].where(F.col("host_name").isNotNull())
              .select("host_name", "datetime", *[trimmed(p.column).alias(f"_t{i}") for i, p in enumerate(table_pairs)])
              .select("host_name", "datetime", *[parse_trimmed(f"_t{i}").alias(f"_r{i}") for i in range(len(table_pairs))])
              .select("host_name", "datetime", *[finite(f"_r{i}").alias(f"_v{i}") for i in range(len(table_pairs))]))
        entries = F.array(*[
            F.struct(F.lit(p.provider).alias("provider"), F.lit(p.metric).alias("metric"),
                     F.col(f"_v{i}").alias("value"))
            for i, p in enumerate(table_pairs)
        ])
        frames.append(
            df.select(F.col("host_name").alias("host_id"), F.col("datetime").alias("timestamp"),
                      F.inline(entries))
            .select(*SERIES_COLUMNS))
    return _union(frames)


def ingest_series(canonical: DataFrame) -> DataFrame:
    """One row per key with the mean of the key's distinct numeric values (null if none).

    The distinct values are gathered as a set per key (built map-side, so raw rows cross the
    network once, hashed on the key); repeats are rare, so the sets hold one or two values.
    Adding 0.0 turns -0.0 into 0.0 so that set membership matches SQL's DISTINCT.
    """
    values = F.collect_set(F.col("value") + F.lit(0.0))
    mean = F.when(F.size("_vals") > 0,
                  F.aggregate("_vals", F.lit(0.0), lambda acc, x: acc + x) / F.size("_vals"))
    return (canonical.groupBy(*KEY4).agg(values.alias("_vals"))
            .select(*KEY4, mean.alias("value")))


def quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a null host and value cells that are present but not a finite number."""
    frames = []
    for table, columns in EXPECTED_VALUE_COLUMNS.items():
        if table not in tables:
            continue
        df = tables[table]
        entries = [
            F.struct(F.lit("host_name").alias("column_name"), F.lit(None).cast("string").alias("raw_value"),
                     F.lit("null_host").alias("reason"),
                     F.col("host_name").isNull().alias("bad"))
        ] + [
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                     F.lit("not_a_number").alias("reason"), is_bad_number(c).alias("bad"))
            for c in columns
        ]
        frames.append(
            df.select(F.lit(table).alias("source_table"), "datetime", "host_name", F.inline(F.array(*entries)))
            .where("bad")
            .drop("bad"))
    return _union(frames)


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity (nulls compare equal in grouping).

    Most rows are distinct, so they are dealt by host and time before they are grouped, not held where they are read.
    """
    return df.repartition("host_name", "datetime").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def data_quality(tables: dict[str, DataFrame]) -> DataFrame:
    """Per file and value column: rows, null hosts, blank and bad cells, repeats, conflicts.

    Each file is reduced once to its distinct rows with multiplicities; every count is then an
    aggregate over that (much smaller or equal) table, so the raw rows are shuffled only once.
    """
    frames = []
    for table, columns in EXPECTED_VALUE_COLUMNS.items():
        if table not in tables:
            continue
        distinct = _distinct_rows(tables[table])
        counts = distinct.agg(
            F.sum("n_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.sum(F.when(F.col("host_name").isNull(), F.col("n_copies")).otherwise(0)).alias("n_null_host"),
            *[F.sum(F.when(is_blank(c), F.col("n_copies")).otherwise(0)).alias(f"missing_{i}")
              for i, c in enumerate(columns)],
            *[F.sum(F.when(is_bad_number(c), F.col("n_copies")).otherwise(0)).alias(f"bad_{i}")
              for i, c in enumerate(columns)],
        ).withColumn("_one", F.lit(1))
        conflicts = (distinct.where(F.col("host_name").isNotNull())
                     .groupBy("host_name", "datetime")
                     .agg(*[F.count_distinct(parse_number(c)).alias(f"nv_{i}") for i, c in enumerate(columns)])
                     .agg(*[F.count_if(F.col(f"nv_{i}") > 1).alias(f"conflict_{i}") for i in range(len(columns))])
                     .withColumn("_one", F.lit(1)))
        # One row for the file, then one for each of its value columns.
        frames.append(counts.join(conflicts, "_one").select(F.inline(F.array(*[F.struct(
            F.lit(table).alias("source_table"), F.lit(c).alias("column_name"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce("n_null_host", F.lit(0)).cast("bigint").alias("n_null_host"),
            F.coalesce(f"missing_{i}", F.lit(0)).cast("bigint").alias("n_missing"),
            F.coalesce(f"bad_{i}", F.lit(0)).cast("bigint").alias("n_bad"),
            (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("bigint").alias("n_repeat"),
            F.coalesce(f"conflict_{i}", F.lit(0)).cast("bigint").alias("n_conflict")) for i, c in enumerate(columns)]))))
    return _union(frames)


def duplicate_samples(tables: dict[str, DataFrame]) -> DataFrame:
    """Host and time pairs reported more than once, split into exact repeats and conflicts."""
    frames = []
    for table in EXPECTED_VALUE_COLUMNS:
        if table not in tables:
            continue
        distinct = _distinct_rows(tables[table].where(F.col("host_name").isNotNull()))
        frames.append(
            distinct.groupBy("host_name", "datetime")
            .agg(F.sum("n_copies").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(table).alias("source_table"), "host_name", "datetime", "n_rows", "n_distinct",
                    F.when(F.col("n_distinct") == 1, "repeat").otherwise("conflict").alias("kind")))
    return _union(frames)


__all__ = ["canonical_series", "ingest_series", "quarantine", "data_quality", "duplicate_samples",
           "SERIES_COLUMNS", "KEY4", "METRIC_CATALOG"]
