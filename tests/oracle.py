"""Comparing a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from taskpulse.sources.schemas import ALL_TABLES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (int, float, decimal.Decimal)) or hasattr(v, "dtype"):
        f = float(v)
        return round(f, 9)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    """Spark result and SQL result hold the same columns and the same rows."""
    a = spark_df.toPandas()
    b = con.execute(sql).df()
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    ra, rb = rows_of(a), rows_of(b)
    assert len(ra) == len(rb), (len(ra), len(rb))
    if not ordered:
        def key(r):
            return tuple((x is None, str(x)) for x in r)
        ra, rb = sorted(ra, key=key), sorted(rb, key=key)
    diff = [(x, y) for x, y in zip(ra, rb) if x != y]
    assert not diff, diff[:5]
