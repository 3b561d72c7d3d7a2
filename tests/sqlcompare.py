"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same parquet tables."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat() + "T00:00:00"
    if hasattr(v, "tolist"):
        t = v.tolist()
        return tuple(_norm(x) for x in t) if isinstance(t, list) else _norm(t)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, cols):
    out = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con.execute(sql).df()


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    want = duck(data_dir, sql)
    got = spark_df.toPandas()
    cols = list(want.columns)
    assert [c for c in cols if c not in got.columns] == []
    a, b = rows(got, cols), rows(want, cols)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b, (set(a) - set(b), set(b) - set(a))
