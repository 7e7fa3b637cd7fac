"""Properties of queries whose values are not fixed exactly, on the small tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcast.plans import forecasting as FC
from fleetcast.plans import series as S


@pytest.mark.parametrize("query", [FC.prophet_forecast, FC.arima_forecast], ids=["prophet", "arima"])
def test_model_forecasts_cover_every_series(spark, small_dir, query):
    fc = query(spark, small_dir)
    per_series = fc.groupBy("provider", "metric", "host_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.col("predict_value") - F.col("predict_min")).alias("lo"),
        F.min(F.col("predict_max") - F.col("predict_value")).alias("hi")).collect()
    n_series = S.prepared_series(spark, small_dir).select("provider", "metric", "host_id").distinct().count()
    assert len(per_series) == n_series
    assert all(r.n == 288 and r.lo >= -1e-9 and r.hi >= -1e-9 for r in per_series)


def test_model_selection_picks_one_candidate_per_series(spark, small_dir):
    chosen = FC.per_host_model_selection(spark, small_dir).collect()
    keys = [(r.provider, r.metric, r.host_id) for r in chosen]
    assert len(keys) == len(set(keys))
    assert {r.model for r in chosen} <= {"Prophet", "Auto arima", "Autoreg", "Naive"}
