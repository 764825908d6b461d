"""Betas and missing days over a few rows made up here."""

import datetime as dt

from tickerlake import schemas
from tickerlake.operators import series_reports


def prices(spark, rows):
    at = dt.datetime(2026, 1, 1)
    full = [(t, dt.date(2026, 3, d), *[None] * 4, p, 1, True, at) for t, d, p in rows]
    names = ["ticker", "trade_date", "open_price", "high_price", "low_price", "close_price", "adj",
             "volume", "ohlc_valid", "created_at"]
    types = "string,date,double,double,double,double,double,bigint,boolean,timestamp".split(",")
    df = spark.createDataFrame(full, ", ".join(f"{n} {t}" for n, t in zip(names, types)))
    df = df.withColumnRenamed("adj", "adj_close_price")
    return df.select([df[f.name].cast(f.dataType).alias(f.name)
                      for f in schemas.TABLES["daily_stock_price"].fields])


def landed(spark, rows=()):
    return spark.createDataFrame(
        [(1, 1, t, f"2026-03-{d:02}", p, p, p, p, p, 5.0, dt.datetime(2026, 4, 1))
         for t, d, p in rows], schemas.LANDED_BARS)


def test_betas(spark):
    stored = prices(spark, [
        *[("ZQIDX", d, p) for d, p in ((2, 100.0), (3, 110.0), (4, 99.0), (5, 99.0))],
        *[("TWICE", d, p) for d, p in ((2, 100.0), (3, 120.0), (4, 96.0), (5, 96.0))],
        *[("FLAT", d, 7.0) for d in (2, 3, 4, 5)], ("SHORT", 2, 5.0), ("SHORT", 3, 6.0)])
    got = {r.ticker: (r.n_days, r.beta, r.correlation and round(r.correlation, 12))
           for r in series_reports.benchmark_betas(stored, landed(spark)).collect()}
    assert got == {"TWICE": (3, 2.0, 1.0), "FLAT": (3, 0.0, None)}
    assert series_reports.benchmark_betas(stored.where("ticker = 'FLAT'"), landed(spark)).count() == 0


def test_gaps_tell_dropped_bars_from_absent_ones(spark):
    stored = prices(spark, [("ALL", d, 1.0) for d in (2, 3, 4, 5, 6, 9)] + [
        ("GAP", 2, 1.0), ("GAP", 5, 1.0), ("LATE", 5, 1.0)])
    bars = landed(spark, [("GAP", 3, float("nan")), ("GAP", 7, float("nan")), ("GAP", 9, 2.0),
                          ("LATE", 4, float("nan")), ("LATE", 6, 3.0)])
    got = sorted(map(tuple, series_reports.price_gaps(stored, bars).collect()))
    day = [dt.date(2026, 3, d) for d in range(1, 10)]
    assert got == [("GAP", day[2], day[3], 2, 1), ("GAP", day[5], day[5], 1, 0)]
    assert series_reports.price_gaps(stored.limit(0), landed(spark)).count() == 0
