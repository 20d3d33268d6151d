"""Helpers to compare a Spark result with plain SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("air_readings", "vehicles", "depots", "repair_ledger", "risk_scores")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    import datetime as dt

    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        v = v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(round(v, 2))
    except Exception:
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, digits) + 0.0
    return v


def rows(records, columns, digits=6):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df, digits=6):
    cols = df.columns
    return rows([r.asDict() for r in df.collect()], cols, digits), cols


def duck_rows(con, sql, columns, digits=6):
    pdf: pd.DataFrame = con.execute(sql).fetchdf()
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return rows(pdf.to_dict("records"), columns, digits)


def assert_same(df, con, sql, digits=6):
    got, cols = spark_rows(df, digits)
    want = duck_rows(con, sql, cols, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: spark {g} != sql {w}"
