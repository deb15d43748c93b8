"""Run reference SQL in DuckDB over a folder of tables and compare with a Spark result."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    return df


def differences(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                rounded: dict[str, int] | None = None) -> list[str]:
    """Differences between two frames, matched by sorting on ``keys``.

    Floats compare with a small tolerance; columns listed in ``rounded`` (name
    -> decimals) may also differ by one unit of their last decimal, since a
    value that lies exactly on a rounding tie is decided by summation order.
    """
    a, b = _normalise(actual), _normalise(expected)
    if list(a.columns) != list(b.columns):
        return [f"columns {list(a.columns)} != {list(b.columns)}"]
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    a = a.sort_values(keys, na_position="first").reset_index(drop=True)
    b = b.sort_values(keys, na_position="first").reset_index(drop=True)
    out = []
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            tol = 1e-6 + 1e-9 * np.abs(yv)
            if rounded and c in rounded:
                tol = tol + 10.0 ** (-rounded[c]) * 1.0001
            ok = (np.isnan(xv) & np.isnan(yv)) | (np.abs(xv - yv) <= tol)
        else:
            ok = (x.astype(str) == y.astype(str)).to_numpy()
        if not ok.all():
            i = int(np.argmin(ok))
            out.append(f"{c}: {int((~ok).sum())} differ, first {x.iloc[i]!r} != {y.iloc[i]!r}")
    return out
