"""Ingest and series preparation against reference SQL on the small and odd-row tables."""

import pytest

from fleetcast.plans import ingest_job
from fleetcast.plans import series as S
from tests.compare import assert_same_rows
from tests.conftest import duck_for

KEY4 = ["provider", "metric", "host_id", "timestamp"]
CASES = [
    ("canonical_series", S.canonical_series, S.CANONICAL_SERIES_SQL, None),
    ("metric_quarantine", S.metric_quarantine, S.METRIC_QUARANTINE_SQL, None),
    ("metric_data_quality", S.metric_data_quality, S.METRIC_DATA_QUALITY_SQL, ["source_table", "column_name"]),
    ("duplicate_samples", S.duplicate_samples, S.DUPLICATE_SAMPLES_SQL, ["source_table", "host_name", "datetime"]),
    ("lookback_window", S.lookback_window, S.LOOKBACK_WINDOW_SQL, KEY4),
    ("resample_5m", S.resample_5m, S.RESAMPLE_5M_SQL, ["provider", "metric", "host_id", "bucket"]),
    ("host_inventory", S.host_inventory, S.HOST_INVENTORY_SQL, ["provider", "metric"]),
    ("regular_grid", S.regular_grid, S.REGULAR_GRID_SQL, KEY4),
    ("series_interpolation", S.series_interpolation, S.SERIES_INTERPOLATION_SQL, KEY4),
    ("prepared_series", S.prepared_series, S.PREPARED_SERIES_SQL, KEY4),
    ("holdout_split", S.holdout_split, S.HOLDOUT_SPLIT_SQL, KEY4),
    ("series_gap_report", S.series_gap_report, S.SERIES_GAP_REPORT_SQL, ["provider", "metric", "host_id"]),
]


@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, name, query, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), duck_for(data_dir).sql(sql), key)


def test_metric_ingest_job_writes_pairs(spark, small_dir, tmp_path):
    out = str(tmp_path / "ingest")
    stored = ingest_job.run_metric_ingest(spark, small_dir, out)
    assert_same_rows(stored, duck_for(small_dir).sql(S.METRIC_INGEST_SQL), KEY4)
    # A rerun for one pair replaces that pair only; the other pairs keep their rows.
    total = stored.count()
    before = stored.where("metric <> 'cpu' OR provider <> 'vm'").count()
    again = ingest_job.run_metric_ingest(spark, small_dir, out, pairs=[("vm", "cpu")])
    assert again.where("metric <> 'cpu' OR provider <> 'vm'").count() == before
    assert again.count() == total
