"""Comparison helpers for the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

INPUTS = ["points", "point_sets", "point_lines", "point_edits", "cluster_requests"]
DATE_COLUMNS = ("arrival_day", "day", "month")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if c in DATE_COLUMNS:
            df[c] = pd.to_datetime(df[c]).dt.strftime("%Y-%m-%d")
        elif str(df[c].dtype).startswith("datetime64"):
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = df[c].astype("datetime64[us]")
    return df


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Equal as multisets of rows; doubles compared with a relative tolerance."""
    got, exp = _norm(got), _norm(exp)
    assert sorted(got.columns) == sorted(exp.columns), (list(got.columns), list(exp.columns))
    cols = list(got.columns)
    exp = exp[cols]
    assert len(got) == len(exp), (len(got), len(exp))
    g = got.sort_values(cols).reset_index(drop=True)
    x = exp.sort_values(cols).reset_index(drop=True)
    for c in cols:
        a, b = g[c], x[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=1e-12, equal_nan=True)
        else:
            av = a.astype(object).where(a.notna(), None).values
            bv = b.astype(object).where(b.notna(), None).values
            ok = av == bv
        assert ok.all(), f"column {c}: {int((~ok).sum())} rows differ"
