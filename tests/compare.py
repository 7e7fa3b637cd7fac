"""Order-insensitive comparison of a Spark result with a DuckDB result (vectorised)."""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pandas as pd


def _normalise(series: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(series):
        s = pd.to_datetime(series)
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]")
    if series.dtype == object:
        present = series.dropna()
        if len(present) and all(isinstance(v, (_dt.date, _dt.datetime)) for v in present):
            return pd.to_datetime(series).astype("datetime64[us]")
        def fix(v):
            if isinstance(v, (list, tuple, np.ndarray)):
                return tuple(fix(x) for x in v)
            if isinstance(v, float) and np.isnan(v):
                return None
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                return v.replace(tzinfo=None)
            return v
        return series.map(fix)
    if pd.api.types.is_bool_dtype(series):
        return series.astype(object)
    if pd.api.types.is_integer_dtype(series) or pd.api.types.is_float_dtype(series):
        return series.astype("float64")
    return series


def _prepare(pdf: pd.DataFrame, columns) -> pd.DataFrame:
    out = pd.DataFrame({c: _normalise(pdf[c]) for c in columns})
    return out


def _sortable(df: pd.DataFrame, cols) -> pd.DataFrame:
    keys = {}
    for c in cols:
        s = df[c]
        if s.dtype == object:
            keys[c] = s.map(lambda v: "\x00" if v is None else repr(v) if isinstance(v, tuple) else str(v))
        elif pd.api.types.is_datetime64_any_dtype(s):
            keys[c] = s.astype("int64").where(s.notna(), np.iinfo("int64").min)
        elif pd.api.types.is_float_dtype(s):
            keys[c] = s.round(6).fillna(-1e300)
        else:
            keys[c] = s
    order = pd.DataFrame(keys).sort_values(list(cols), kind="mergesort").index
    return df.loc[order].reset_index(drop=True)


def assert_same_rows(spark_df, duck_rel, key=None, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Both results hold the same rows (as multisets); floats compared with a tolerance."""
    columns = list(spark_df.columns)
    right_raw = duck_rel.df()
    assert sorted(columns) == sorted(right_raw.columns), (columns, list(right_raw.columns))
    left = _prepare(spark_df.toPandas(), columns)
    right = _prepare(right_raw, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)}, duckdb {len(right)}"
    sort_cols = list(key) if key else columns
    left, right = _sortable(left, sort_cols), _sortable(right, sort_cols)
    for c in columns:
        a, b = left[c], right[c]
        if pd.api.types.is_float_dtype(a) and pd.api.types.is_float_dtype(b):
            ok = np.isclose(a.to_numpy(), b.to_numpy(), rtol=rel, atol=abs_tol, equal_nan=True)
        else:
            ok = np.array([(x == y) or (x is None and y is None) or (pd.isna(x) and pd.isna(y)) if not isinstance(x, tuple)
                           else _tuple_close(x, y, rel, abs_tol) for x, y in zip(a, b)])
        if not ok.all():
            i = int(np.argmin(ok))
            raise AssertionError(f"column {c} differs at row {i}:\n spark  {left.iloc[i].to_dict()}\n duckdb {right.iloc[i].to_dict()}")


def _tuple_close(x, y, rel, abs_tol) -> bool:
    if not isinstance(y, tuple) or len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if u is None or v is None:
            if not (u is None and v is None):
                return False
        elif isinstance(u, float) or isinstance(v, float):
            if not np.isclose(u, v, rtol=rel, atol=abs_tol):
                return False
        elif u != v:
            return False
    return True
