"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("readings", "csv_lines", "eval_examples", "eval_vectors", "metric_weights", "readings_feed")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(df: pd.DataFrame, digits: int):
    out = []
    for rec in df.astype(object).where(pd.notna(df), None).itertuples(index=False):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 9, ordered: bool = False):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = rows_of(got, digits)
    b = rows_of(expected, digits)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
