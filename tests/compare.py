"""Order-free comparison of query results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd

PROJECT_TABLES = ["landed_bars", "bar_requests", "daily_stock_price", "daily_stock_indicator",
                  "company", "constituent_pages", "profile_responses", "etl_job_history",
                  "etl_error_log"]


def norm(x):
    """A value in a form both engines agree on: numbers as Decimal, NaN as None."""
    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        return Decimal(repr(x)).normalize()
    if isinstance(x, bool):
        return x
    if isinstance(x, (int, Decimal)):
        return Decimal(x).normalize()
    if hasattr(x, "item") and not isinstance(x, (str, bytes)):
        return norm(x.item())
    if isinstance(x, pd.Timestamp):
        x = x.to_pydatetime()
    if isinstance(x, dt.datetime):
        if x.tzinfo is not None:
            x = x.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return x
    return x


def rows(values) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in values)


def spark_rows(df) -> Counter:
    return rows([tuple(r) for r in df.collect()])


def duck_connect(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows(cur.fetchall())


def diff(got: Counter, exp: Counter, limit: int = 5) -> str:
    extra = list((got - exp).elements())[:limit]
    lack = list((exp - got).elements())[:limit]
    return (f"{sum((got - exp).values())} unexpected rows, e.g. {extra}; "
            f"{sum((exp - got).values())} missing rows, e.g. {lack}")
