"""Machine trace queries and capacity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators import capacity as cap
from fleetcast.operators import placement
from fleetcast.operators import trace as tr
from fleetcast.session import new_work_dir
from fleetcast.sources.trace import read_instance_spec, read_machine_usage


def _trace_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.clean_trace(read_machine_usage(spark, data_dir))


def clean_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trace_by_hour(spark, data_dir).select(*tr.CLEAN_COLUMNS)


def run_trace_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the clean trace range-partitioned and sorted by (machine_id, time_stamp).

    Range partitioning on the pair keeps each file to one stretch of one machine's samples and
    splits a machine with very many samples over several files.
    """
    clean = clean_trace(spark, data_dir)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    path = f"{out_dir}/trace"
    (clean.repartitionByRange(n, "machine_id", "time_stamp")
     .sortWithinPartitions("machine_id", "time_stamp", "seq")
     .write.mode("overwrite").parquet(path))
    return spark.read.parquet(path).select(*tr.CLEAN_COLUMNS)


def trace_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trace written to a fresh work folder."""
    return run_trace_ingest(spark, data_dir, new_work_dir(spark, "trace_ingest"))


def late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rows older than an earlier row of the same machine in file order."""
    return tr.late_samples(read_machine_usage(spark, data_dir))


def trace_tail(spark: SparkSession, data_dir: str, n: int = tr.TAIL_ROWS) -> DataFrame:
    """Each machine's latest ``n`` clean samples."""
    cols = [c for c in tr.CLEAN_COLUMNS if c != "ts"]
    return tr.tail(_trace_by_hour(spark, data_dir), n).select(*cols)


def trace_time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic one-minute time axis per machine, ending at the default as-of time."""
    return tr.time_axis(tr.distinct_samples(read_machine_usage(spark, data_dir)))


def trace_net_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network use per sample as the mean of inbound and outbound use."""
    return tr.net_mean(clean_trace(spark, data_dir))


def trace_interpolation(spark: SparkSession, data_dir: str, n: int = tr.TAIL_ROWS) -> DataFrame:
    """The tail of each machine with CPU, memory and network gaps filled by position."""
    raw = read_machine_usage(spark, data_dir)
    return tr.interpolate_trace(tr.tail(tr.clean_trace(raw), n), tr.task_count(raw))


def trace_metric_series(spark: SparkSession, data_dir: str, n: int = tr.TAIL_ROWS) -> DataFrame:
    """The filled tail as cpu, mem and net series per machine."""
    return tr.metric_series(trace_interpolation(spark, data_dir, n))


def trace_resample_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute means per machine on recorded times."""
    return tr.resample_minutes(clean_trace(spark, data_dir))


def trace_machine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage per machine: samples, span, largest gap, repeats and missing CPU values."""
    raw = read_machine_usage(spark, data_dir)
    return tr.machine_coverage(raw, tr.clean_trace(raw))


def spec_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace machines without spec and specs without trace."""
    return tr.spec_orphans(read_machine_usage(spark, data_dir), read_instance_spec(spark, data_dir))


def instance_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity per machine and resource."""
    return cap.instance_capacity(read_instance_spec(spark, data_dir))


def rightsize_observed_peak(spark: SparkSession, data_dir: str, window_points: int = 288) -> DataFrame:
    """Recommended capacity from the observed peak of each machine's last 288 samples."""
    peaks = cap.observed_peaks(trace_metric_series(spark, data_dir), window_points)
    return cap.recommend(peaks, instance_capacity(spark, data_dir))


def capacity_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used and spare capacity per machine and resource over the whole trace."""
    return cap.headroom(clean_trace(spark, data_dir), instance_capacity(spark, data_dir))


def fleet_capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of observed-peak recommendations against capacity by resource and vCPU size."""
    return cap.capacity_rollup(rightsize_observed_peak(spark, data_dir), read_instance_spec(spark, data_dir))


def capacity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed peak and the capacity it calls for per machine, resource and day, to see recommendations drift."""
    return cap.daily_recommendations(clean_trace(spark, data_dir), instance_capacity(spark, data_dir))


def fleet_concurrent_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """What pooling would save: the fleet's highest demand in one hour against the sum of all machines' peaks."""
    return cap.concurrent_peak(clean_trace(spark, data_dir), instance_capacity(spark, data_dir))


def instance_type_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest instance type in use that covers each machine's observed peaks."""
    return placement.instance_type_plan(rightsize_observed_peak(spark, data_dir), read_instance_spec(spark, data_dir))


def colocation_partners(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The machines whose CPU peaks fall at other times, so that sharing a server with them saves most capacity."""
    demand = cap.hourly_demand(clean_trace(spark, data_dir), instance_capacity(spark, data_dir))
    return placement.colocation_partners(demand.where(F.col("resource") == "cpuRes"), k)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.
# ---------------------------------------------------------------------------------------------

def _nn(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


_VALUES = "cpu_util_percent, mem_util_percent, mem_gps, mkpi, net_in, net_out, disk_io_percent"
CLEAN_TRACE_CTE = f"""r AS (SELECT seq, machine_id, time_stamp, {_nn('cpu_util_percent')}, {_nn('mem_util_percent')}, {_nn('mem_gps')}, mkpi,
       {_nn('net_in')}, {_nn('net_out')}, {_nn('disk_io_percent')} FROM machine_usage),
clean AS (SELECT min(seq) AS seq, machine_id, TIMESTAMP '2026-09-01 00:00:00' + to_seconds(time_stamp) AS ts, time_stamp, {_VALUES}
       FROM r GROUP BY machine_id, time_stamp, {_VALUES})"""

TRACE_INGEST_SQL = f"WITH {CLEAN_TRACE_CTE} SELECT * FROM clean"

LATE_SAMPLES_SQL = """WITH m AS (SELECT seq, machine_id, time_stamp,
       max(time_stamp) OVER (PARTITION BY machine_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
       FROM machine_usage)
SELECT seq, machine_id, time_stamp, prev - time_stamp AS lateness_s FROM m WHERE prev > time_stamp"""

TAIL_CTE = f"""{CLEAN_TRACE_CTE},
tail AS (SELECT * EXCLUDE (back), n_all - back AS pos FROM (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY time_stamp DESC, seq DESC) AS back,
           least(count(*) OVER (PARTITION BY machine_id), {tr.TAIL_ROWS}) AS n_all FROM clean) WHERE back <= {tr.TAIL_ROWS})"""

TRACE_TAIL_SQL = f"WITH {TAIL_CTE} SELECT seq, machine_id, time_stamp, {_VALUES} FROM tail"

TRACE_TIME_AXIS_SQL = f"""WITH {CLEAN_TRACE_CTE},
p AS (SELECT seq, machine_id, row_number() OVER (PARTITION BY machine_id ORDER BY time_stamp, seq) - 1 AS pos,
       count(*) OVER (PARTITION BY machine_id) AS n FROM clean)
SELECT seq, machine_id, pos, TIMESTAMP '2026-12-01 00:00:00' - to_minutes(n - 1 - pos) AS synthetic_ts FROM p"""

TRACE_NET_MEAN_SQL = f"WITH {CLEAN_TRACE_CTE} SELECT seq, machine_id, coalesce((net_in + net_out) / 2, net_in, net_out) AS net FROM clean"


def _fill(c: str) -> str:
    w_prev = "OVER (PARTITION BY machine_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    w_next = "OVER (PARTITION BY machine_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    pp = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {w_prev}"
    pv = f"last_value({c} IGNORE NULLS) {w_prev}"
    np_ = f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) {w_next}"
    nv = f"first_value({c} IGNORE NULLS) {w_next}"
    return (f"CASE WHEN {c} IS NOT NULL THEN {c} WHEN {pp} IS NULL THEN NULL WHEN {np_} IS NULL THEN {pv} "
            f"ELSE {pv} + ({nv} - {pv}) * (pos - {pp}) / ({np_} - {pp}) END AS {c}")


FILLED_CTE = f"""{TAIL_CTE},
filled AS (SELECT seq, machine_id, pos, {_fill('cpu_util_percent')}, {_fill('mem_util_percent')}, {_fill('net_in')}, {_fill('net_out')} FROM tail)"""

TRACE_INTERPOLATION_SQL = f"WITH {FILLED_CTE} SELECT * FROM filled"

METRIC_SERIES_CTE = f"""{FILLED_CTE},
ms AS (SELECT machine_id, 'cpu' AS metric, pos, seq, cpu_util_percent AS value FROM filled
       UNION ALL SELECT machine_id, 'mem', pos, seq, mem_util_percent FROM filled
       UNION ALL SELECT machine_id, 'net', pos, seq, coalesce((net_in + net_out) / 2, net_in, net_out) FROM filled)"""

TRACE_METRIC_SERIES_SQL = f"WITH {METRIC_SERIES_CTE} SELECT * FROM ms"

TRACE_RESAMPLE_1M_SQL = f"""WITH {CLEAN_TRACE_CTE}
SELECT machine_id, date_trunc('minute', ts) AS minute, avg(cpu_util_percent) AS cpu, avg(mem_util_percent) AS mem,
       avg(net_in) AS net_in, avg(net_out) AS net_out, count(*) AS n FROM clean GROUP BY ALL"""

TRACE_MACHINE_COVERAGE_SQL = f"""WITH {CLEAN_TRACE_CTE},
raw AS (SELECT machine_id, count(*) AS n_rows, min(time_stamp) AS first_ts, max(time_stamp) AS last_ts FROM machine_usage GROUP BY ALL),
cl AS (SELECT machine_id, count(*) AS n_samples, count(*) FILTER (WHERE cpu_util_percent IS NULL) AS n_cpu_missing FROM clean GROUP BY ALL),
st AS (SELECT DISTINCT machine_id, time_stamp FROM machine_usage),
g AS (SELECT machine_id, coalesce(max(time_stamp - prev), 0) AS max_gap_s FROM
      (SELECT *, lag(time_stamp) OVER (PARTITION BY machine_id ORDER BY time_stamp) AS prev FROM st) GROUP BY ALL)
SELECT raw.machine_id, n_rows, n_samples, first_ts, last_ts, max_gap_s, n_cpu_missing
FROM raw JOIN cl USING (machine_id) JOIN g USING (machine_id)"""

SPEC_ORPHANS_SQL = """SELECT DISTINCT machine_id, 'no_spec' AS kind FROM machine_usage WHERE machine_id NOT IN (SELECT machine_id FROM instance_spec)
UNION ALL
SELECT DISTINCT machine_id, 'no_trace' FROM instance_spec WHERE machine_id NOT IN (SELECT machine_id FROM machine_usage)"""

CAPACITY_CTE = """cap AS (SELECT machine_id, 'cpuRes' AS resource, vcpu * cpuPerf AS capacity FROM instance_spec
        UNION ALL SELECT machine_id, 'memory', memory FROM instance_spec
        UNION ALL SELECT machine_id, 'network', network FROM instance_spec)"""

INSTANCE_CAPACITY_SQL = f"WITH {CAPACITY_CTE} SELECT * FROM cap"

OBSERVED_PEAK_CTE = f"""{METRIC_SERIES_CTE}, {CAPACITY_CTE},
recent AS (SELECT *, max(pos) OVER (PARTITION BY machine_id, metric) AS last_pos FROM ms),
pk AS (SELECT machine_id, CASE metric WHEN 'cpu' THEN 'cpuRes' WHEN 'mem' THEN 'memory' ELSE 'network' END AS resource,
       max(value) AS peak_percent FROM recent WHERE pos > last_pos - 288 GROUP BY machine_id, metric HAVING max(value) IS NOT NULL),
rec AS (SELECT pk.machine_id, pk.resource, cap.capacity, pk.peak_percent, pk.peak_percent / 100 * cap.capacity AS recommended
        FROM pk LEFT JOIN cap USING (machine_id, resource))"""

RIGHTSIZE_OBSERVED_PEAK_SQL = f"WITH {OBSERVED_PEAK_CTE} SELECT * FROM rec"

CAPACITY_HEADROOM_SQL = f"""WITH {CLEAN_TRACE_CTE}, {CAPACITY_CTE},
u AS (SELECT machine_id, 'cpuRes' AS resource, cpu_util_percent AS v FROM clean
      UNION ALL SELECT machine_id, 'memory', mem_util_percent FROM clean
      UNION ALL SELECT machine_id, 'network', coalesce((net_in + net_out) / 2, net_in, net_out) FROM clean),
s AS (SELECT machine_id, resource, avg(v) AS mean_percent, max(v) AS max_percent FROM u GROUP BY ALL)
SELECT s.machine_id, s.resource, cap.capacity, mean_percent, max_percent, max_percent / 100 * cap.capacity AS used_peak,
       cap.capacity - max_percent / 100 * cap.capacity AS spare FROM s LEFT JOIN cap USING (machine_id, resource)"""

FLEET_CAPACITY_ROLLUP_SQL = f"""WITH {OBSERVED_PEAK_CTE},
x AS (SELECT rec.*, s.vcpu FROM rec LEFT JOIN instance_spec s USING (machine_id) WHERE rec.capacity IS NOT NULL),
lv AS (SELECT 'size' AS level, resource, vcpu, count(*) AS n_machines, sum(capacity) AS total_capacity,
              sum(recommended) AS total_recommended FROM x GROUP BY resource, vcpu
       UNION ALL SELECT 'total', resource, CAST(NULL AS INT), count(*), sum(capacity), sum(recommended) FROM x GROUP BY resource)
SELECT *, CASE WHEN total_capacity <> 0 THEN total_recommended / total_capacity END AS ratio FROM lv"""

STREAMING_TRACE_PEAK_SQL = f"""WITH {CLEAN_TRACE_CTE.split('clean AS')[0].rstrip().rstrip(',')}
SELECT machine_id, max(cpu_util_percent) AS max_cpu, max(mem_util_percent) AS max_mem, max(net_in) AS max_net_in,
       max(net_out) AS max_net_out, max(time_stamp) AS last_time_stamp, count(*) AS n_rows FROM r GROUP BY machine_id"""

_USE_CTE = f"""{CLEAN_TRACE_CTE}, {CAPACITY_CTE},
used AS (SELECT machine_id, ts, 'cpuRes' AS resource, cpu_util_percent AS v FROM clean
      UNION ALL SELECT machine_id, ts, 'memory', mem_util_percent FROM clean
      UNION ALL SELECT machine_id, ts, 'network', coalesce((net_in + net_out) / 2, net_in, net_out) FROM clean)"""

CAPACITY_TREND_SQL = f"""WITH {_USE_CTE},
days AS (SELECT machine_id, resource, CAST(ts AS DATE) AS day, max(v) AS peak_percent FROM used WHERE v IS NOT NULL GROUP BY ALL),
sized AS (SELECT days.*, capacity, peak_percent / 100 * capacity AS recommended FROM days LEFT JOIN cap USING (machine_id, resource))
SELECT machine_id, resource, day, capacity, peak_percent, recommended,
       recommended - lag(recommended) OVER (PARTITION BY machine_id, resource ORDER BY day) AS change FROM sized"""

#: Without ``peak_hour``, which may be any of the hours that reach the peak.
FLEET_CONCURRENT_PEAK_SQL = f"""WITH {_USE_CTE},
demand AS (SELECT machine_id, resource, date_trunc('hour', ts) AS hour, max(v) / 100 * any_value(capacity) AS d
      FROM used JOIN cap USING (machine_id, resource) WHERE v IS NOT NULL AND capacity IS NOT NULL GROUP BY ALL),
own AS (SELECT resource, count(*) AS n_machines, sum(p) AS sum_of_peaks
      FROM (SELECT resource, machine_id, max(d) AS p FROM demand GROUP BY ALL) GROUP BY resource),
pooled AS (SELECT resource, max(t) AS concurrent_peak FROM (SELECT resource, hour, sum(d) AS t FROM demand GROUP BY ALL) GROUP BY resource)
SELECT resource, n_machines, sum_of_peaks, concurrent_peak, concurrent_peak / nullif(sum_of_peaks, 0) AS ratio FROM own JOIN pooled USING (resource)"""

INSTANCE_TYPE_PLAN_SQL = f"""WITH {OBSERVED_PEAK_CTE},
need AS (SELECT machine_id, max(recommended) FILTER (WHERE resource = 'cpuRes') AS c, max(recommended) FILTER (WHERE resource = 'memory') AS m,
      max(recommended) FILTER (WHERE resource = 'network') AS w FROM rec GROUP BY machine_id HAVING count(DISTINCT resource) FILTER (WHERE recommended IS NOT NULL) = 3),
types AS (SELECT DISTINCT vcpu, cpuPerf, memory, network FROM instance_spec
      WHERE vcpu IS NOT NULL AND cpuPerf IS NOT NULL AND memory IS NOT NULL AND network IS NOT NULL),
fit AS (SELECT need.machine_id, t.*, row_number() OVER (PARTITION BY need.machine_id ORDER BY t.vcpu, t.memory, t.network, t.cpuPerf) AS r
      FROM need JOIN types t ON t.vcpu * t.cpuPerf >= c - 1e-9 * abs(c) AND t.memory >= m - 1e-9 * abs(m) AND t.network >= w - 1e-9 * abs(w))
SELECT need.machine_id, s.vcpu, f.vcpu AS new_vcpu, f.memory AS new_memory, f.network AS new_network, f.cpuPerf AS new_cpu_perf,
       s.vcpu - f.vcpu AS saved_vcpu FROM need JOIN instance_spec s USING (machine_id) LEFT JOIN fit f ON f.machine_id = need.machine_id AND f.r = 1"""

COLOCATION_PARTNERS_SQL = f"""WITH {_USE_CTE},
demand AS (SELECT machine_id, date_trunc('hour', ts) AS hour, max(v) / 100 * any_value(capacity) AS d
      FROM used JOIN cap USING (machine_id, resource) WHERE resource = 'cpuRes' AND v IS NOT NULL AND capacity IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a.machine_id, b.machine_id AS partner_id, count(*) AS n_hours, max(a.d) + max(b.d) AS sum_of_peaks, max(a.d + b.d) AS joint_peak
      FROM demand a JOIN demand b ON a.hour = b.hour AND a.machine_id <> b.machine_id GROUP BY ALL HAVING count(*) >= 24),
ranked AS (SELECT *, round(sum_of_peaks - joint_peak, 6) AS saving FROM pairs)
SELECT machine_id, CAST(row_number() OVER (PARTITION BY machine_id ORDER BY saving DESC, partner_id) AS INT) AS rank,
       partner_id, n_hours, sum_of_peaks, joint_peak, saving FROM ranked QUALIFY rank <= 5"""
