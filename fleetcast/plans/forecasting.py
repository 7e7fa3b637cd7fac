"""Forecast queries and the daily fleet forecast job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.catalog import select_pairs
from fleetcast.operators import arma
from fleetcast.operators import forecast as fc
from fleetcast.operators import peaks as highest
from fleetcast.operators import registry as reg
from fleetcast.operators import replay
from fleetcast.operators import series
from fleetcast.operators.models import autoreg_of_order
from fleetcast.plans.series import clean_series, prepared_series
from fleetcast.session import new_work_dir
from fleetcast.sources.registry import read_registry
from fleetcast.plans.series import prepared_cte
from fleetcast.sources.publish import TableTargets, Targets
from fleetcast.sources.versions import VersionedTable

DEFAULT_FORECAST_PAIRS = (("vm", "cpu"),)
DEFAULT_CPU_CAPACITY = 4 * 3.1  # 4 vCPU at 3.1 GHz per core, the standard instance spec


def active_algorithms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active registry rows and the provider each configures."""
    return reg.active_algorithms(read_registry(spark, data_dir))


def registry_model_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model each provider (vm, pod) runs, with the registry's fallbacks."""
    return reg.resolve_models(read_registry(spark, data_dir))


def autoreg_forecast(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """First-order autoregressive forecast of every prepared series."""
    return fc.autoreg_forecast(prepared_series(spark, data_dir), horizon)


def naive_grouped_forecast(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """Last-value forecast of every prepared series through the grouped model interface."""
    return fc.grouped_forecast(prepared_series(spark, data_dir), "Naive", horizon)


def prophet_forecast(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """Trend plus daily and weekly seasonality forecast of every prepared series."""
    return fc.grouped_forecast(prepared_series(spark, data_dir), "Prophet", horizon)


def arima_forecast(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """Auto-ARIMA forecast of every prepared series."""
    return fc.grouped_forecast(prepared_series(spark, data_dir), "Auto arima", horizon)


def forecast_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest autoregressive forecast per series and when it occurs."""
    return fc.forecast_peak(autoreg_forecast(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """Autoregressive and last-value forecasts scored on each series' held-out points."""
    return fc.backtest(series.holdout_split(prepared_series(spark, data_dir), horizon), horizon)


def forecast_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and for which hosts the daily forecasts would have failed, over the whole history."""
    return replay.forecast_replay(clean_series(spark, data_dir))


def per_host_model_selection(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """The model with the lowest back-test RMSE per host and metric."""
    split = series.holdout_split(prepared_series(spark, data_dir), horizon)
    return fc.select_models(fc.model_backtest(split, horizon))


def forecast_accuracy_by_model(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """Mean back-test error per provider, metric and model, to judge which model the registry should select."""
    split = series.holdout_split(prepared_series(spark, data_dir), horizon)
    return fc.model_accuracy(fc.model_backtest(split, horizon))


def autoreg_order_p_forecast(spark: SparkSession, data_dir: str, order: int = 12, horizon: int = fc.HORIZON) -> DataFrame:
    """Autoregression on the last hour of every prepared series, which follows more than a decay to the mean."""
    return fc.grouped_forecast(prepared_series(spark, data_dir), autoreg_of_order(order), horizon)


def service_load_forecast(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON) -> DataFrame:
    """Next-day load of each pod service in fully used pods; single pods come and go too fast to be forecast."""
    load = fc.service_load(prepared_series(spark, data_dir, pairs=[("pod", "cpu"), ("pod", "memory")]))
    return fc.autoreg_forecast(load, horizon).drop("provider").withColumnRenamed("host_id", "service").select(
        "service", "metric", "timestamp", "predict_value", "predict_min", "predict_max", "model")


def filesystem_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each VM host's file system will be full, by the trend of its daily peaks."""
    return fc.fill_time(prepared_series(spark, data_dir, pairs=[("vm", "filesystem")]))


def forecast_peak_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How high each series' peak over the next day may get."""
    return highest.forecast_peak_quantiles(prepared_series(spark, data_dir))


def arma_exact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model order and coefficients that suit each host's hourly means, with outages left as gaps."""
    return arma.arma_fits(clean_series(spark, data_dir))


def host_cpu_next_day(spark: SparkSession, data_dir: str, horizon: int = fc.HORIZON,
                      capacity: float = DEFAULT_CPU_CAPACITY) -> DataFrame:
    """Next-day CPU need of every VM host from a first-order autoregression."""
    prepared = prepared_series(spark, data_dir, pairs=[("vm", "cpu")])
    fit = fc.autoreg_fit(prepared).where(F.col("n") >= fc.MIN_AUTOREG_POINTS)
    peaks = (fc.autoreg_horizon(fit, horizon).groupBy(*fc.KEY)
             .agg(F.max("predict_value").alias("peak")))
    return (fit.join(peaks, fc.KEY)
            .select("host_id", F.col("n").alias("n_points"), "phi", "c", "peak",
                    (F.col("peak") / 100 * capacity).alias("recommended")))


def forecast_with_models(prepared: DataFrame, models: DataFrame, horizon: int = fc.HORIZON) -> DataFrame:
    """Forecast each series with its provider's model.

    Series whose provider runs Autoreg take the built-in path; the rest go through the grouped
    interface, which reads the model name per series. ``models`` has one row per provider.
    """
    chosen = prepared.join(F.broadcast(models.select("provider", "model")), "provider")
    ar = fc.autoreg_forecast(chosen.where(F.col("model") == "Autoreg").drop("model"), horizon)
    other = fc.grouped_forecast(chosen.where(F.col("model") != "Autoreg"), horizon=horizon, model_col="model")
    return ar.unionByName(other)


def forecast_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """The stored forecasts of all pairs."""
    return VersionedTable(spark, f"{out_dir}/forecast", ["provider", "metric"])


def run_fleet_forecast(spark: SparkSession, data_dir: str, out_dir: str, pairs=DEFAULT_FORECAST_PAIRS,
                       horizon: int = fc.HORIZON) -> DataFrame:
    """Daily forecast job: resolve models, forecast every host of ``pairs``, replace their forecasts.

    A pair without forecasts ends up empty, other pairs stay as they are, and readers see all new forecasts at once.
    Returns the stored rows of the pairs that ran.
    """
    chosen = [(p.provider, p.metric) for p in select_pairs(pairs)]
    models = reg.resolve_models(read_registry(spark, data_dir))
    result = forecast_with_models(prepared_series(spark, data_dir, pairs=chosen), models, horizon)
    table = forecast_table(spark, out_dir)
    table.replace(result.select(*fc.FORECAST_COLUMNS), chosen)
    ran = F.concat_ws("/", "provider", "metric").isin(["/".join(pair) for pair in chosen])
    return table.read().where(ran)


def target_name(provider: str, metric: str) -> str:
    return f"metric-{provider}-prediction-{metric}"


def publish_forecasts(forecasts: DataFrame, targets: Targets, pairs=None) -> None:
    """Replace the target of every pair (all nine by default) by its forecasts; a pair without any leaves its target empty.

    Targets are replaced one after another. An error ends the job: targets done before keep their new rows, the others their old ones.
    """
    for pair in select_pairs(pairs):
        own = forecasts.where((F.col("provider") == pair.provider) & (F.col("metric") == pair.metric))
        targets.replace(target_name(pair.provider, pair.metric), own)


def forecast_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of all pairs as readers find them in their targets, below a fresh folder of the shared work area."""
    folder = new_work_dir(spark, "forecast_publish")
    autoreg_forecast(spark, data_dir).write.parquet(f"{folder}/forecasts")
    targets = TableTargets(spark, f"{folder}/targets")
    publish_forecasts(spark.read.schema(fc.FORECAST_SCHEMA).parquet(f"{folder}/forecasts"), targets)
    names = [target_name(p.provider, p.metric) for p in select_pairs(None)]
    return reduce(DataFrame.union, [targets.read(name).select(F.lit(name).alias("target"), *fc.FORECAST_COLUMNS) for name in names])


def fleet_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast job for the default pair (vm cpu) into a fresh work folder."""
    return run_fleet_forecast(spark, data_dir, new_work_dir(spark, "fleet_forecast"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above.
# ---------------------------------------------------------------------------------------------


ACTIVE_ALGORITHMS_SQL = """SELECT row_seq, PVDR_ID AS pvdr_id,
       CASE WHEN contains(PVDR_ID, 'openstack') THEN 'vm' ELSE 'pod' END AS provider, ALGORITHM_NM AS algorithm_nm
FROM algorithm_registry WHERE USG_AT = 'Y' AND PVDR_ID IS NOT NULL"""

REGISTRY_MODEL_RESOLUTION_SQL = f"""WITH a AS ({ACTIVE_ALGORITHMS_SQL}),
latest AS (SELECT provider, arg_max(algorithm_nm, row_seq) AS registered FROM a GROUP BY provider),
p AS (SELECT * FROM (VALUES ('vm'), ('pod')) t(provider)),
r AS (SELECT p.provider, CASE WHEN (SELECT count(*) FROM latest) = 2 THEN l.registered ELSE 'Prophet' END AS algorithm_nm
      FROM p LEFT JOIN latest l USING (provider))
SELECT provider, algorithm_nm,
       CASE WHEN algorithm_nm IN ('Prophet', 'Autoreg', 'Auto arima') THEN algorithm_nm ELSE 'Prophet' END AS model FROM r"""


def _autoreg_fit_sql(source: str) -> str:
    return f"""lagged AS (SELECT provider, metric, host_id, "timestamp", value AS y,
          lag(value) OVER (PARTITION BY provider, metric, host_id ORDER BY "timestamp") AS x FROM {source}),
fit0 AS (SELECT provider, metric, host_id, count(y) AS n, max("timestamp") AS last_ts, arg_max(y, "timestamp") AS y_last,
          regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy, regr_avgx(y, x) AS xbar,
          regr_avgy(y, x) AS ybar, sum((y - x) * (y - x)) AS rss_walk FROM lagged GROUP BY provider, metric, host_id),
fit AS (SELECT *, CASE WHEN sxx <> 0 THEN sxy / sxx END AS phi,
          ybar - (CASE WHEN sxx <> 0 THEN sxy / sxx END) * xbar AS c,
          CASE WHEN n >= 4 THEN sqrt(greatest(CASE WHEN sxx = 0 THEN rss_walk ELSE syy - sxy * sxy / sxx END, 0) / (n - 3)) END AS sigma
        FROM fit0)"""


def _autoreg_rows_sql(horizon: int = 288) -> str:
    return f"""steps AS (SELECT fit.*, h FROM fit, range(1, {horizon + 1}) t(h)),
pts AS (SELECT *, CASE WHEN phi IS NULL THEN y_last WHEN phi = 1 THEN y_last + c * h
                  ELSE c * (1 - pow(phi, h)) / (1 - phi) + pow(phi, h) * y_last END AS pv,
        1.2816 * sigma * sqrt(CASE WHEN phi IS NULL OR abs(phi) = 1 THEN h ELSE (1 - pow(phi, 2 * h)) / (1 - phi * phi) END) AS half
        FROM steps),
fc AS (SELECT provider, metric, host_id, last_ts + to_seconds(h * 300) AS "timestamp",
       CASE WHEN n < 4 THEN y_last ELSE pv END AS predict_value,
       CASE WHEN n < 4 THEN y_last ELSE pv - half END AS predict_min,
       CASE WHEN n < 4 THEN y_last ELSE pv + half END AS predict_max,
       CASE WHEN n < 4 THEN 'Naive' ELSE 'Autoreg' END AS model, h FROM pts)"""


AUTOREG_FORECAST_SQL = (f"WITH {prepared_cte()}, {_autoreg_fit_sql('prepared')}, {_autoreg_rows_sql()} "
                        "SELECT provider, metric, host_id, \"timestamp\", predict_value, predict_min, predict_max, model FROM fc")

NAIVE_GROUPED_FORECAST_SQL = f"""WITH {prepared_cte()},
l AS (SELECT provider, metric, host_id, max("timestamp") AS last_ts, arg_max(value, "timestamp") AS v FROM prepared GROUP BY ALL)
SELECT provider, metric, host_id, last_ts + to_seconds(h * 300) AS "timestamp", v AS predict_value, v AS predict_min,
       v AS predict_max, 'Naive' AS model FROM l, range(1, 289) t(h)"""

FORECAST_PEAK_SQL = f"""WITH {prepared_cte()}, {_autoreg_fit_sql('prepared')}, {_autoreg_rows_sql()}
SELECT provider, metric, host_id, max(predict_value) AS peak,
       min("timestamp") FILTER (WHERE predict_value = (SELECT max(f2.predict_value) FROM fc f2 WHERE f2.provider = fc.provider
                                AND f2.metric = fc.metric AND f2.host_id = fc.host_id)) AS peak_time,
       max(predict_max) AS peak_upper, any_value(model) AS model
FROM fc GROUP BY provider, metric, host_id"""

HOST_CPU_NEXT_DAY_SQL = f"""WITH {prepared_cte([("vm", "cpu")])}, {_autoreg_fit_sql('prepared')}, {_autoreg_rows_sql()}
SELECT fit.host_id, fit.n AS n_points, fit.phi, fit.c, max(fc.predict_value) AS peak, max(fc.predict_value) / 100 * 12.4 AS recommended
FROM fit JOIN fc USING (provider, metric, host_id) WHERE fit.n >= 4 GROUP BY fit.host_id, fit.n, fit.phi, fit.c"""

FORECAST_BACKTEST_SQL = f"""WITH {prepared_cte()},
sp AS (SELECT *, row_number() OVER (PARTITION BY provider, metric, host_id ORDER BY "timestamp" DESC) AS back FROM prepared),
train AS (SELECT provider, metric, host_id, "timestamp", value FROM sp WHERE back > 288),
actual AS (SELECT provider, metric, host_id, "timestamp", value AS actual FROM sp WHERE back <= 288),
{_autoreg_fit_sql('train')}, {_autoreg_rows_sql()},
ar AS (SELECT fc.*, a.actual FROM fc JOIN actual a USING (provider, metric, host_id, "timestamp") WHERE model = 'Autoreg'),
nv AS (SELECT a.provider, a.metric, a.host_id, f.y_last AS predict_value, f.y_last AS predict_min, f.y_last AS predict_max, a.actual
       FROM fit f JOIN actual a USING (provider, metric, host_id) WHERE f.n >= 4),
scored AS (SELECT 'Autoreg' AS model, provider, metric, host_id, predict_value, predict_min, predict_max, actual FROM ar
           UNION ALL SELECT 'Naive', provider, metric, host_id, predict_value, predict_min, predict_max, actual FROM nv)
SELECT provider, metric, host_id, model, count(*) AS n_eval, avg(abs(predict_value - actual)) AS mae,
       sqrt(avg((predict_value - actual) * (predict_value - actual))) AS rmse,
       avg(CASE WHEN actual <> 0 THEN abs(predict_value - actual) / abs(actual) * 100 END) AS mape,
       avg(CASE WHEN actual >= predict_min AND actual <= predict_max THEN 1.0 ELSE 0.0 END) AS coverage
FROM scored GROUP BY provider, metric, host_id, model"""

SERVICE_LOAD_FORECAST_SQL = f"""WITH {prepared_cte([("pod", "cpu"), ("pod", "memory")])},
named AS (SELECT *, string_split(host_id, '-') AS parts FROM prepared),
load AS (SELECT provider, metric, CASE WHEN len(parts) < 3 THEN host_id ELSE array_to_string(parts[:-3], '-') END AS host_id,
      "timestamp", sum(value) / 100 AS value FROM named GROUP BY ALL),
times AS (SELECT provider, metric, host_id, unnest(generate_series(min("timestamp"), max("timestamp"), INTERVAL 5 MINUTE)) AS "timestamp"
      FROM load GROUP BY provider, metric, host_id),
loads AS (SELECT provider, metric, host_id, "timestamp", coalesce(value, 0) AS value
      FROM times LEFT JOIN load USING (provider, metric, host_id, "timestamp")),
{_autoreg_fit_sql('loads')}, {_autoreg_rows_sql()}
SELECT host_id AS service, metric, "timestamp", predict_value, predict_min, predict_max, model FROM fc"""

FILESYSTEM_FILL_FORECAST_SQL = f"""WITH {prepared_cte([("vm", "filesystem")])},
peaks AS (SELECT host_id, CAST("timestamp" AS DATE) - DATE '2026-01-01' AS day, max(value) AS peak FROM prepared GROUP BY ALL),
line AS (SELECT host_id, count(*) AS n_days, CASE WHEN count(*) > 1 THEN regr_slope(peak, day) END AS slope,
      CASE WHEN count(*) > 1 THEN regr_intercept(peak, day) + regr_slope(peak, day) * max(day) ELSE max(peak) END AS level
      FROM peaks GROUP BY host_id)
SELECT *, CASE WHEN level >= 100 THEN 0 WHEN slope >= 0.001 THEN (100 - level) / slope END AS days_to_full FROM line"""
