"""Compare a job's result with DuckDB SQL kept beside the job's code."""

from __future__ import annotations

import datetime as dt
import glob
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

LIBRARY = Path(__file__).resolve().parent.parent / "lodestar"


def sql_for(name: str) -> str:
    hits = sorted(LIBRARY.rglob(f"{name}.sql"))
    assert hits, f"no SQL file for {name}"
    return hits[0].read_text()


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(base_dir, "*.parquet")):
        con.execute(f"CREATE VIEW {Path(f).stem} AS SELECT * FROM '{f}'")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        col = df[c]
        sample = col.dropna()
        if str(col.dtype).startswith("datetime"):
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_localize(None)
            df[c] = pd.to_datetime(col).astype(str).where(col.notna(), None)
        elif col.dtype == object and len(sample) and isinstance(sample.iloc[0], (dt.date, dt.datetime)):
            df[c] = pd.to_datetime(col).astype(str).where(col.notna(), None)
        elif col.dtype == object and len(sample) and isinstance(sample.iloc[0], (list, np.ndarray)):
            df[c] = col.map(
                lambda v: None if v is None else repr([round(float(x), 6) if isinstance(x, float) else
                                                       (str(x) if not isinstance(x, (int, float)) else x) for x in list(v)])
            )
    return df


def assert_same(got: pd.DataFrame, exp: pd.DataFrame, key: list[str], tol: float = 1e-6) -> None:
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    got, exp = _norm(got), _norm(exp)
    assert len(got) == len(exp), (len(got), len(exp))
    if key:
        assert not got.duplicated(key).any(), "duplicate keys in result"
        m = got.merge(exp, on=key, how="outer", suffixes=("_g", "_e"), indicator=True)
        missing = m[m["_merge"] != "both"]
        assert missing.empty, missing.head().to_string()
    else:
        m = got.add_suffix("_g").join(exp.add_suffix("_e"))
    for c in got.columns:
        if c in key:
            continue
        a, b = m[c + "_g"], m[c + "_e"]
        numeric = all(
            pd.api.types.is_numeric_dtype(x.dropna()) and not pd.api.types.is_bool_dtype(x.dropna()) for x in (a, b)
        )
        if numeric and a.dtype != object:
            a2, b2 = pd.to_numeric(a), pd.to_numeric(b)
            same = ((a2 - b2).abs() <= tol * (1 + b2.abs())) | (a2.isna() & b2.isna())
        else:
            same = (a.astype(str) == b.astype(str)) | (a.isna() & b.isna())
        assert same.all(), f"{c}: " + m.loc[~same, key + [c + "_g", c + "_e"]].head().to_string()
