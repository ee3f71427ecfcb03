"""Row comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = ("location_raw", "wifi_raw", "location_score_log", "location_labels", "wifi_labels", "places", "pois",
          "geofences", "zone_periods")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if type(v) is date:
        return pd.Timestamp(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (pd.Timestamp,)):
        if pd.isna(v):
            return None
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        return v.item()
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if a == "NaN" or b == "NaN":
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, np.ndarray)) and pd.isna(v)) else v)
                         for v in rec))
    return out


def assert_same_rows(spark_df, ref: pd.DataFrame, keys=None, tol: float = 1e-6, ordered: bool = False):
    got = spark_df.toPandas()
    assert list(got.columns) == list(ref.columns), (list(got.columns), list(ref.columns))
    cols = list(got.columns)
    a, b = rows_of(got, cols), rows_of(ref, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        def sort_key(r):
            return tuple((x is None, str(x)) for x in r)
        if keys:
            idx = [cols.index(k) for k in keys]
            a.sort(key=lambda r: sort_key([r[i] for i in idx]))
            b.sort(key=lambda r: sort_key([r[i] for i in idx]))
        else:
            a.sort(key=sort_key)
            b.sort(key=sort_key)
    bad = []
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if not _close(x, y, tol):
                bad.append((c, ra, rb))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
