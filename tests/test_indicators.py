"""Indicators over daily series: hand-worked cases and incremental = full recompute."""

import datetime as dt
from decimal import Decimal

import pytest

from tickerlake import schemas
from tickerlake.operators import incremental, indicators

DAY0 = dt.date(2020, 1, 1)
CREATED = dt.datetime(2026, 1, 1)


def stored_prices(spark, closes, volumes=None, ticker="T", created=CREATED):
    volumes = volumes or [1000] * len(closes)
    rows = []
    for i, (p, v) in enumerate(zip(closes, volumes)):
        price = None if p is None else Decimal(str(p))
        rows.append((ticker, DAY0 + dt.timedelta(days=i), price, price, price, price, price, v,
                     True, created))
    return spark.createDataFrame(rows, schemas.DAILY_STOCK_PRICE)


def column(df, name):
    return [r[name] for r in df.orderBy("trade_date").collect()]


def test_daily_return_cases(spark):
    out = indicators.daily_returns(stored_prices(spark, [100, 110, 0, 0, 50]))
    assert column(out, "daily_return") == [None, Decimal("0.1"), Decimal("-1"), None, None]


def test_volume_change_cases(spark):
    out = indicators.volume_change_rates(
        stored_prices(spark, [1, 1, 1, 1], volumes=[1000, 1100, 0, 500]))
    assert column(out, "volume_change_rate") == [None, Decimal("0.1"), Decimal("-1"), None]


def test_moving_average_first_values(spark):
    out = indicators.moving_averages(stored_prices(spark, list(range(1, 122)))).orderBy(
        "trade_date").collect()
    assert out[3].ma5 is None and out[4].ma5 == Decimal("3")
    assert out[18].ma20 is None and out[19].ma20 == Decimal("10.5")
    assert out[58].ma60 is None and out[59].ma60 == Decimal("30.5")
    assert out[118].ma120 is None and out[119].ma120 == Decimal("60.5")


def test_average_rounds_half_away_from_zero_and_null_member_gives_null(spark):
    closes = [0.0001, 0.0002, 0.0002, 0.0002, 0.0002, None, 1, 1, 1, 1, 1]
    out = indicators.moving_averages(stored_prices(spark, closes)).orderBy("trade_date").collect()
    assert out[4].ma5 == Decimal("0.0002")            # 0.00018 rounds up
    assert all(out[i].ma5 is None for i in range(5, 10))
    assert out[10].ma5 == Decimal("1")


def test_negative_change_rounds_away_from_zero(spark):
    out = indicators.daily_returns(stored_prices(spark, [3, 2]))
    assert column(out, "daily_return")[1] == Decimal("-0.333333")


def test_latest_created_row_wins_for_a_repeated_key(spark):
    old = stored_prices(spark, [10, 20], created=CREATED)
    new = stored_prices(spark, [10, 40], created=CREATED + dt.timedelta(days=1)).where(
        f"trade_date = DATE '{DAY0 + dt.timedelta(days=1)}'")
    out = indicators.daily_returns(old.unionByName(new))
    assert column(out, "daily_return") == [None, Decimal("3")]


def batch_rows(spark, prices, start_index, ticker="T"):
    rows = [(ticker, DAY0 + dt.timedelta(days=start_index + i), float(p), float(p) + 1,
             float(p) - 1, float(p), float(p), 1000 + i, True) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "ticker string, trade_date date, open_price double, "
                                 "high_price double, low_price double, close_price double, "
                                 "adj_close_price double, volume long, ohlc_valid boolean")


def test_refresh_start_dates_need_two_dates(spark):
    rows = stored_prices(spark, [1, 2, 3], ticker="C").unionByName(
        stored_prices(spark, [1, 2], ticker="B")).unionByName(
        stored_prices(spark, [1], ticker="A"))
    got = {r.ticker: r.refresh_start_date
           for r in incremental.refresh_start_dates(rows).collect()}
    assert got == {"C": DAY0 + dt.timedelta(days=1), "B": DAY0}


def test_averages_after_leading_nulls(spark):
    import datetime as dt
    from decimal import Decimal

    from tickerlake.operators.indicators import with_indicators
    closes = [None, None, 1, 2, 3, 4, 5]
    rows = [("X", dt.date(2026, 1, i + 1), None if c is None else Decimal(c), 1)
            for i, c in enumerate(closes)]
    frame = spark.createDataFrame(
        rows, "ticker string, trade_date date, adj_close_price decimal(12,4), volume bigint")
    got = [r.ma5 for r in with_indicators(frame).orderBy("trade_date").collect()]
    assert got == [None] * 6 + [Decimal(3)]
