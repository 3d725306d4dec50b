"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

from runledger.schemas import TABLES


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if value is pd.NaT:
        return None
    if hasattr(value, "item") and not isinstance(value, (list, tuple, str)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_pandas(df: pd.DataFrame) -> list:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def spark_rows(df) -> list:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sort_key(row):
    return tuple((v is None, repr(type(v).__name__), repr(v)) for v in row)


def assert_same(spark_df, con, sql: str, ordered: bool = False):
    got = spark_rows(spark_df)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == spark_df.columns, (names, spark_df.columns)
    expected = [tuple(_norm(v) for v in row) for row in cur.fetchall()]
    if not ordered:
        got = sorted(got, key=sort_key)
        expected = sorted(expected, key=sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        if g != e:
            diff = [(name, gv, ev) for name, gv, ev in zip(names, g, e) if gv != ev]
            raise AssertionError(f"first differing row: {diff} in {g}")
