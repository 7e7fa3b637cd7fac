"""Series preparation queries over the six metric files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.catalog import METRIC_TABLES, select_pairs
from fleetcast.operators import ingest, series
from fleetcast.sources.metrics import read_metric_tables


def _tables_for(pairs) -> tuple[str, ...]:
    return tuple(dict.fromkeys(p.table for p in select_pairs(pairs)))


def metric_tables(spark: SparkSession, data_dir: str, pairs=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    return read_metric_tables(spark, data_dir, _tables_for(pairs), fmt)


def clean_series(spark: SparkSession, data_dir: str, pairs=None, fmt: str = "parquet") -> DataFrame:
    """The clean long series table (one row per provider, metric, host and timestamp)."""
    return ingest.ingest_series(ingest.canonical_series(metric_tables(spark, data_dir, pairs, fmt), pairs))


def canonical_series(spark: SparkSession, data_dir: str, pairs=None) -> DataFrame:
    """Long form of every metric file, one row per input row and pair, without cleaning."""
    return ingest.canonical_series(metric_tables(spark, data_dir, pairs), pairs)


def metric_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a null host and cells that are not finite numbers, with the reason."""
    return ingest.quarantine(read_metric_tables(spark, data_dir, METRIC_TABLES))


def metric_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per metric file and value column."""
    return ingest.data_quality(read_metric_tables(spark, data_dir, METRIC_TABLES))


def duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and time pairs reported more than once: exact repeats or conflicting values."""
    return ingest.duplicate_samples(read_metric_tables(spark, data_dir, METRIC_TABLES))


def recent_series(spark: SparkSession, data_dir: str, pairs=None, months: int = 3, as_of=None) -> DataFrame:
    """The clean series restricted to the last ``months`` calendar months of each pair.

    The look-back filter depends only on the timestamp, which is part of the series key, so it
    is applied to the raw rows before the de-duplicating aggregation and shrinks its shuffle.
    A pair's latest raw timestamp equals its latest clean timestamp.
    """
    raw = ingest.canonical_series(metric_tables(spark, data_dir, pairs), pairs)
    return ingest.ingest_series(series.lookback(raw, months, as_of))


def lookback_window(spark: SparkSession, data_dir: str, months: int = 3, as_of=None) -> DataFrame:
    """The clean series restricted to the last ``months`` calendar months of each pair."""
    return recent_series(spark, data_dir, None, months, as_of)


def resample_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute bucket means of every series."""
    return series.resample(clean_series(spark, data_dir))


def host_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting hosts per provider and metric."""
    return series.host_inventory(clean_series(spark, data_dir))


def regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series on its complete five-minute grid, null where no bucket exists."""
    return series.regular_grid(series.resample(clean_series(spark, data_dir)))


def series_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gridded series with gaps filled by linear interpolation over position."""
    grid = regular_grid(spark, data_dir)
    return series.interpolate_linear(grid, series.KEY, "timestamp", ["value"]).select(*series.SERIES_COLUMNS)


def prepared_series(spark: SparkSession, data_dir: str, pairs=None, months: int = 3) -> DataFrame:
    """Model-ready series: look-back, five-minute means, complete grid, interpolation."""
    return series.gridded_interpolated(series.resample(recent_series(spark, data_dir, pairs, months)))


def holdout_split(spark: SparkSession, data_dir: str, horizon: int = 288) -> DataFrame:
    """Prepared series tagged 'train' or 'validate' (the last ``horizon`` points)."""
    return series.holdout_split(prepared_series(spark, data_dir), horizon)


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing five-minute buckets per series: count, share and longest outage."""
    return series.gap_report(series.resample(clean_series(spark, data_dir)))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the source tables). Tests compare each query
# above with the statement of the same name.
# ---------------------------------------------------------------------------------------------

def _num(cell: str) -> str:
    """DuckDB expression: the cell as a finite double, or null (same rule as ``parse_number``)."""
    t = f"regexp_replace({cell}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def _canon_sql(pairs=None) -> str:
    parts = [
        f"SELECT '{p.provider}' AS provider, '{p.metric}' AS metric, host_name AS host_id, "
        f"datetime AS \"timestamp\", {_num(p.column)} AS value FROM {p.table} WHERE host_name IS NOT NULL"
        for p in select_pairs(pairs)
    ]
    return "\nUNION ALL\n".join(parts)


def clean_cte(pairs=None) -> str:
    return (f"canon AS ({_canon_sql(pairs)}),\n"
            "clean AS (SELECT provider, metric, host_id, \"timestamp\", avg(DISTINCT value) AS value "
            "FROM canon GROUP BY provider, metric, host_id, \"timestamp\")")


def recent_cte(pairs=None, months: int = 3) -> str:
    return (clean_cte(pairs) + ",\n"
            "latest AS (SELECT provider, metric, max(\"timestamp\") AS as_of FROM clean GROUP BY provider, metric),\n"
            "recent AS (SELECT c.provider, c.metric, c.host_id, c.\"timestamp\", c.value FROM clean c "
            "JOIN latest l ON c.provider = l.provider AND c.metric = l.metric "
            f"WHERE c.\"timestamp\" > l.as_of - INTERVAL {months} MONTH)")


def resampled_cte(source: str) -> str:
    return ("resampled AS (SELECT provider, metric, host_id, time_bucket(INTERVAL 5 MINUTE, \"timestamp\") AS bucket, "
            f"avg(value) AS value, count(value) AS n_samples FROM {source} WHERE value IS NOT NULL "
            "GROUP BY provider, metric, host_id, bucket)")


GRID_CTE = """bounds AS (SELECT provider, metric, host_id, min(bucket) AS lo, max(bucket) AS hi FROM resampled GROUP BY provider, metric, host_id),
span AS (SELECT provider, metric, host_id, unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS "timestamp" FROM bounds),
grid AS (SELECT s.provider, s.metric, s.host_id, s."timestamp", r.value FROM span s LEFT JOIN resampled r
         ON r.provider = s.provider AND r.metric = s.metric AND r.host_id = s.host_id AND r.bucket = s."timestamp")"""

INTERP_CTE = """ipos AS (SELECT provider, metric, host_id, "timestamp", value AS v,
        row_number() OVER (PARTITION BY provider, metric, host_id ORDER BY "timestamp") AS pos FROM grid),
inb AS (SELECT *,
        last_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY provider, metric, host_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
        last_value(v IGNORE NULLS) OVER (PARTITION BY provider, metric, host_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
        first_value(CASE WHEN v IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY provider, metric, host_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np,
        first_value(v IGNORE NULLS) OVER (PARTITION BY provider, metric, host_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
        FROM ipos),
prepared AS (SELECT provider, metric, host_id, "timestamp",
        CASE WHEN v IS NOT NULL THEN v WHEN pp IS NULL THEN NULL WHEN np IS NULL THEN pv
             ELSE pv + (nv - pv) * (pos - pp) / (np - pp) END AS value FROM inb)"""


def prepared_cte(pairs=None, months: int = 3) -> str:
    return ",\n".join([recent_cte(pairs, months), resampled_cte("recent"), GRID_CTE, INTERP_CTE])


CANONICAL_SERIES_SQL = f"WITH canon AS ({_canon_sql()}) SELECT * FROM canon"
METRIC_INGEST_SQL = f"WITH {clean_cte()} SELECT * FROM clean"
LOOKBACK_WINDOW_SQL = f"WITH {recent_cte()} SELECT * FROM recent"
RESAMPLE_5M_SQL = f"WITH {clean_cte()}, {resampled_cte('clean')} SELECT * FROM resampled"
HOST_INVENTORY_SQL = (f"WITH {clean_cte()} SELECT provider, metric, count(DISTINCT host_id) AS n_hosts, "
                      "list_sort(list(DISTINCT host_id)) AS hosts FROM clean GROUP BY provider, metric")
REGULAR_GRID_SQL = f"WITH {clean_cte()}, {resampled_cte('clean')}, {GRID_CTE} SELECT * FROM grid"
SERIES_INTERPOLATION_SQL = (f"WITH {clean_cte()}, {resampled_cte('clean')}, {GRID_CTE}, {INTERP_CTE} "
                            "SELECT * FROM prepared")
PREPARED_SERIES_SQL = f"WITH {prepared_cte()} SELECT * FROM prepared"
HOLDOUT_SPLIT_SQL = (f"WITH {prepared_cte()} SELECT *, CASE WHEN row_number() OVER (PARTITION BY provider, metric, host_id "
                     "ORDER BY \"timestamp\" DESC) <= 288 THEN 'validate' ELSE 'train' END AS split FROM prepared")
SERIES_GAP_REPORT_SQL = (f"WITH {clean_cte()}, {resampled_cte('clean')}, {GRID_CTE}, "
                         "runs AS (SELECT *, sum(CASE WHEN value IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY provider, metric, host_id ORDER BY \"timestamp\") AS grp FROM grid), "
                         "gaps AS (SELECT provider, metric, host_id, grp, count(*) FILTER (WHERE value IS NULL) AS len FROM runs GROUP BY ALL) "
                         "SELECT g.provider, g.metric, g.host_id, count(*) AS n_grid, count(*) FILTER (WHERE g.value IS NULL) AS n_missing, "
                         "count(*) FILTER (WHERE g.value IS NULL) / count(*) AS missing_share, "
                         "(SELECT max(len) FROM gaps x WHERE x.provider = g.provider AND x.metric = g.metric AND x.host_id = g.host_id) AS longest_gap, "
                         "min(g.\"timestamp\") AS first_ts, max(g.\"timestamp\") AS last_ts FROM grid g GROUP BY g.provider, g.metric, g.host_id")


def _raw_union(select_for_table) -> str:
    from fleetcast.sources.metrics import EXPECTED_VALUE_COLUMNS
    return "\nUNION ALL\n".join(select_for_table(t, cols) for t, cols in EXPECTED_VALUE_COLUMNS.items())


def _bad(c: str) -> str:
    return f"({c} IS NOT NULL AND regexp_replace({c}, '^\\s+|\\s+$', '', 'g') <> '' AND {_num(c)} IS NULL)"


METRIC_QUARANTINE_SQL = _raw_union(lambda t, cols: "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS source_table, datetime, host_name, 'host_name' AS column_name, CAST(NULL AS VARCHAR) AS raw_value, "
     f"'null_host' AS reason FROM {t} WHERE host_name IS NULL"]
    + [f"SELECT '{t}', datetime, host_name, '{c}', {c}, 'not_a_number' FROM {t} WHERE {_bad(c)}" for c in cols]))

METRIC_DATA_QUALITY_SQL = _raw_union(lambda t, cols: "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source_table, '{c}' AS column_name, "
    f"(SELECT count(*) FROM {t}) AS n_rows, "
    f"(SELECT count(*) FROM {t} WHERE host_name IS NULL) AS n_null_host, "
    f"(SELECT count(*) FROM {t} WHERE {c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '') AS n_missing, "
    f"(SELECT count(*) FROM {t} WHERE {_bad(c)}) AS n_bad, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_repeat, "
    f"(SELECT count(*) FROM (SELECT host_name, datetime FROM {t} WHERE host_name IS NOT NULL GROUP BY host_name, datetime "
    f"HAVING count(DISTINCT {_num(c)}) > 1)) AS n_conflict" for c in cols))

DUPLICATE_SAMPLES_SQL = _raw_union(lambda t, cols: (
    f"SELECT '{t}' AS source_table, host_name, datetime, sum(n) AS n_rows, count(*) AS n_distinct, "
    f"CASE WHEN count(*) = 1 THEN 'repeat' ELSE 'conflict' END AS kind FROM "
    f"(SELECT host_name, datetime, {', '.join(cols)}, count(*) AS n FROM {t} WHERE host_name IS NOT NULL "
    f"GROUP BY ALL) GROUP BY host_name, datetime HAVING sum(n) >= 2"))
