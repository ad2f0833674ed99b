"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["flow_messages", "flow_samples", "forensic_requests", "store_points", "device_inventory"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) if abs(v) < 1e12 else float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64").item()
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        return _norm_value(ts)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if hasattr(v, "__float__") and not isinstance(v, str):
        return _norm_value(float(v))
    return v


def rows_of(df_pd: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df_pd.itertuples(index=False):
        out.append(tuple(_norm_value(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([[r[c] for c in cols] for r in rows], columns=cols, dtype=object)
    return rows_of(pdf)


def assert_same(df, sql: str, tables_dir: str, rel: float = 1e-6):
    got = spark_rows(df)
    exp = rows_of(duck(tables_dir).execute(sql).df().astype(object).where(lambda x: pd.notna(x), None))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}\n{got[:5]}\n{exp[:5]}"
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)
