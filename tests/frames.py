"""Helpers to compare a Spark result with a DuckDB statement of the same query."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Runs ``sql`` with every Parquet table of ``data_dir`` as a view named after it."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.dt.strftime("%Y-%m-%d")
        elif s.dtype == object and s.map(lambda v: isinstance(v, (dt.date, dt.datetime))).any():
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v)[:10])
        elif s.dtype == object and s.map(lambda v: isinstance(v, (list, np.ndarray))).any():
            out[c] = s.map(lambda v: None if v is None else tuple(np.round(np.asarray(v, dtype=float), 9)))
    return out


def assert_frames_match(
    got: DataFrame | pd.DataFrame, want: pd.DataFrame, key: list[str] | None = None, rtol: float = 1e-7,
    atol: float = 1e-9,
) -> None:
    """Same columns, same rows (as a multiset), numbers equal within tolerance."""
    g = got.toPandas() if isinstance(got, DataFrame) else got
    assert list(g.columns) == list(want.columns), f"columns {list(g.columns)} != {list(want.columns)}"
    assert len(g) == len(want), f"{len(g)} rows != {len(want)} rows"
    g, w = _normal(g), _normal(want)
    order = key or list(g.columns)
    g = g.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    w = w.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], w[c]
        if pd.api.types.is_numeric_dtype(a) and pd.api.types.is_numeric_dtype(b):
            a = a.astype(float).to_numpy()
            b = b.astype(float).to_numpy()
            bad = ~np.isclose(a, b, rtol=rtol, atol=atol, equal_nan=True)
            assert not bad.any(), f"column {c}: {int(bad.sum())} differ, first rows {np.flatnonzero(bad)[:5]}: " \
                f"{a[bad][:5]} vs {b[bad][:5]}"
        else:
            an = a.isna().to_numpy()
            bn = b.isna().to_numpy()
            same = (an & bn) | (~an & ~bn & (a.astype(str).to_numpy() == b.astype(str).to_numpy()))
            assert same.all(), f"column {c}: {int((~same).sum())} differ: {a[~same][:5].tolist()} vs " \
                f"{b[~same][:5].tolist()}"
