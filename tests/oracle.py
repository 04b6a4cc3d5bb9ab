"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("videos", "sends", "subscribers", "mail_events", "ad_spend", "facility_extract",
          "contact_export", "order_export", "budgets", "send_recipients")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)


def compare(df, con, sql):
    """Return a list of differences (empty when the results agree)."""
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    cols_got = df.columns
    cols_want = [d[0] for d in con.execute(sql).description]
    problems = []
    if cols_got != cols_want:
        problems.append(f"columns {cols_got} != {cols_want}")
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    if diff:
        problems.append(f"{len(diff)} rows differ, first: spark={diff[0][0]} duckdb={diff[0][1]}")
    return problems
