"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = (
    "feed_lines",
    "archived_readings",
    "city_temp_lines",
    "timed_value_lines",
    "grade_lines",
    "text_lines",
    "parent_temps",
    "hot_temps",
)


def duckdb_rows(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.value // 1000
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).tz_localize("UTC").value // 1000
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> Counter:
    out = Counter()
    for rec in df[columns].itertuples(index=False, name=None):
        out[tuple(_norm(x) for x in rec)] += 1
    return out


def spark_rows(sdf) -> pd.DataFrame:
    return sdf.toPandas()


def assert_same(sdf, root: str, sql: str, max_shown: int = 5) -> None:
    """Multiset equality of rows (column names and order from the Spark side)."""
    got = spark_rows(sdf)
    want = duckdb_rows(root, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    if g != w:
        extra = list((g - w).items())[:max_shown]
        missing = list((w - g).items())[:max_shown]
        raise AssertionError(
            f"rows differ: spark={sum(g.values())} duckdb={sum(w.values())}\n"
            f"only in spark: {extra}\nonly in duckdb: {missing}"
        )
