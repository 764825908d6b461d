"""Repair of stored prices over the odd tables and a few rows made up here."""

import datetime as dt
from collections import Counter

from tickerlake import schemas
from tickerlake.operators import quality, repairs
from tickerlake.operators.indicators import backfill_indicators
from tickerlake.plans import jobs
from tickerlake.sources.tables import load
from tickerlake.storage import Store

RUN = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_reasons_and_the_row_that_stays(spark):
    def row(ticker, day, low, high, hour, price="10", volume=1):
        return (ticker, day, price, high, low, price, price, volume, True, f"2026-01-01 {hour:02}:00:00")

    made_up = [row("A", "2026-03-02", "9", "11", 1), row("A", "2026-03-02", "11", "9", 2),  # newer but broken
               row("A", "2026-03-03", "11", "12", 1),          # sound once its flag is false
               row("A", "2026-03-04", "9", "11", 1), row("A", "2026-03-04", "9", "12", 3),
               row("A", "2026-03-05", "9", "11", 1, volume=None), row("NOBODY", "2026-03-02", "9", "11", 1),
               row(None, None, "9", "11", 1)]
    names = schemas.TABLES["daily_stock_price"].fieldNames()
    prices = spark.createDataFrame(made_up, ", ".join(
        f"{n} {'bigint' if n == 'volume' else 'boolean' if n == 'ohlc_valid' else 'string'}" for n in names))
    prices = prices.select([prices[f.name].cast(f.dataType).alias(f.name)
                            for f in schemas.TABLES["daily_stock_price"].fields])
    company = spark.createDataFrame([("A",), ("A",)], "ticker string")
    checked = repairs.checked_prices(prices, company)
    assert sorted(tuple(r.reasons) for r in checked.collect()) == [
        (), (), (), (), ("high_low",), ("no_company",), ("required",), ("required", "no_company")]
    kept = {(str(r.trade_date), int(r.high_price), r.ohlc_valid) for r in repairs.sound_prices(checked).collect()}
    assert kept == {("2026-03-02", 11, True), ("2026-03-03", 12, False), ("2026-03-04", 12, True)}


def test_every_row_is_kept_or_set_aside_and_a_second_repair_changes_nothing(spark, data_dir, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for table in schemas.TABLES:
        store.attach(table, str(data_dir / "odd" / f"{table}.parquet"))
    columns = [c for c in schemas.TABLES["daily_stock_price"].fieldNames() if c != "ohlc_valid"]
    before = counted(load(spark, str(data_dir / "odd"), "daily_stock_price").select(columns))
    jobs.repair_stored_prices(store, RUN)
    prices, aside = store.read("daily_stock_price"), store.read("price_quarantine")
    assert counted(prices.select(columns)) + counted(aside.select(columns)) == before
    assert aside.where("size(reasons) = 0").count() == 0 < aside.count()
    assert quality.price_violations(prices).count() == 0
    assert prices.select(*schemas.KEY).distinct().count() == prices.count() > 0
    indicators = store.read("daily_stock_indicator")
    assert counted(indicators.select(*schemas.INDICATOR_COLUMNS)) == counted(backfill_indicators(prices))

    first = [counted(df) for df in (prices, indicators)]
    n_aside = aside.count()
    jobs.repair_stored_prices(store, RUN + dt.timedelta(days=1))
    assert [counted(store.read(t)) for t in ("daily_stock_price", "daily_stock_indicator")] == first
    assert store.read("price_quarantine").count() == n_aside
