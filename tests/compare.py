"""Helpers comparing a Spark result with DuckDB running reference SQL."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame, columns) -> pd.DataFrame:
    df = df[list(columns)].copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c]).astype("datetime64[us]")
    return df


def _sort_key(v):
    if isinstance(v, (list, tuple)):
        return (3, 0.0, repr(v))
    try:
        if pd.isna(v):
            return (0, 0.0, "")
    except (TypeError, ValueError):
        pass
    if isinstance(v, (bool, np.bool_, int, float, np.integer, np.floating)):
        return (1, float(v), "")
    return (2, 0.0, str(v))


def assert_same_rows(spark_df, sql: str, tables_dir: str, sort_by=None, rtol=1e-9, atol=1e-6):
    got = spark_df.toPandas()
    want = duck(tables_dir).execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns) or set(got.columns) == set(want.columns), (
        list(got.columns),
        list(want.columns),
    )
    cols = list(got.columns)
    got, want = _normalise(got, cols), _normalise(want, cols)
    assert len(got) == len(want), (len(got), len(want))
    keys = sort_by or cols
    got = got.iloc[sorted(range(len(got)), key=lambda i: tuple(_sort_key(got[k].iloc[i]) for k in keys))]
    want = want.iloc[sorted(range(len(want)), key=lambda i: tuple(_sort_key(want[k].iloc[i]) for k in keys))]
    got = got.reset_index(drop=True)
    want = want.reset_index(drop=True)
    for c in cols:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a = pd.to_numeric(a, errors="coerce").astype(float).to_numpy()
            b = pd.to_numeric(b, errors="coerce").astype(float).to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            same_inf = np.isinf(a) & np.isinf(b) & (np.sign(a) == np.sign(b))
            close = np.isclose(a, b, rtol=rtol, atol=atol)
            bad = ~(both_nan | same_inf | close)
            assert not bad.any(), (c, got[bad].head(), want[bad].head())
        else:
            a = a.astype(object).where(a.notna(), None).tolist()
            b = b.astype(object).where(b.notna(), None).tolist()
            norm = lambda v: int(v) if isinstance(v, (np.integer, bool, np.bool_)) and not isinstance(v, bool) else v
            a = [norm(v) for v in a]
            b = [norm(v) for v in b]
            mism = [i for i in range(len(a)) if a[i] != b[i]]
            assert not mism, (c, [(a[i], b[i]) for i in mism[:5]])
