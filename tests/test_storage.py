"""Tables change by commits: together, or not at all, and without touching stored files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake import schemas, storage
from tickerlake.storage import Store

AT = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def prices(spark, *days, close=1):
    rows = [(ticker, dt.date.fromisoformat(day), *[close] * 5, 10, True, AT) for ticker, day in days]
    frame = spark.createDataFrame(rows, "ticker string, trade_date date, a int, b int, c int, d int, e int, "
                                        "volume long, ohlc_valid boolean, created_at timestamp")
    return frame.toDF(*schemas.DAILY_STOCK_PRICE.names)


def closes(store, **kwargs):
    return sorted((r.ticker, str(r.trade_date), int(r.close_price))
                  for r in store.read("daily_stock_price", **kwargs).collect())


def test_a_write_that_stops_midway_leaves_the_old_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.create_tables()
    store.merge(prices(spark, ("A", "2025-01-02")), "daily_stock_price")
    before = store.read("daily_stock_price")
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.merge(prices(spark, ("A", "2025-01-02"), close=2), "daily_stock_price")
        store.write(prices(spark), "daily_stock_price")
        raise ZeroDivisionError
    for reader in (store, Store(spark, str(tmp_path))):
        assert closes(reader) == [("A", "2025-01-02", 1)]
    with store.transaction():
        store.write(prices(spark, ("B", "2025-01-02")), "daily_stock_price")
        store.clear("company")
        assert closes(Store(spark, str(tmp_path))) == [("A", "2025-01-02", 1)]
    assert closes(Store(spark, str(tmp_path))) == [("B", "2025-01-02", 1)]
    assert before.count() == 1  # a plan made before still reads what it was made for


def test_the_newest_row_of_a_key_counts_before_and_after_merging(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "MERGED_LAYERS", 4)
    store = Store(spark, str(tmp_path))
    store.write(prices(spark, ("A", "2024-12-31"), ("A", "2024-12-31"), ("A", "2025-01-02"), ("B", "2023-05-05")),
                "daily_stock_price")
    expected = [("A", "2024-12-31", 1)] * 2 + [("A", "2025-01-02", 1), ("B", "2023-05-05", 1)]
    for close in range(2, 8):
        store.merge(prices(spark, ("A", "2025-01-02"), ("C", f"2025-02-0{close}"), close=close),
                    "daily_stock_price")
        expected = [r for r in expected if r[:2] != ("A", "2025-01-02")] + [
            ("A", "2025-01-02", close), ("C", f"2025-02-0{close}", close)]
        assert closes(store) == sorted(expected)
        assert closes(store, years=[2025]) == sorted(r for r in expected if r[1] > "2025")
    newer = [replaces for _, replaces, _ in store.layers("daily_stock_price")]
    assert sum(newer) < 4 and newer.count(False) == 2


def test_a_small_load_neither_moves_nor_shuffles_stored_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write(prices(spark, *[(f"T{i}", "2025-01-02") for i in range(50)]), "daily_stock_price")
    first = store.layers("daily_stock_price")
    store.merge(prices(spark, ("T1", "2025-01-02"), close=2), "daily_stock_price")
    assert store.layers("daily_stock_price")[:1] == first
    plan = store.read("daily_stock_price")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_tables_of_others_are_read_where_they_lie(spark, tmp_path):
    given = str(tmp_path / "given.parquet")
    prices(spark, ("A", "2025-01-02"), ("B", "2024-01-02")).write.parquet(given)
    store = Store(spark, str(tmp_path / "store"))
    store.attach("daily_stock_price", given)
    store.replace_years(prices(spark, ("C", "2025-03-03")), "daily_stock_price", [2025])
    assert closes(store) == [("B", "2024-01-02", 1), ("C", "2025-03-03", 1)]
    assert spark.read.parquet(given).count() == 2
    with pytest.raises(ValueError, match="lacks columns"):
        store.attach("company", given)
        store.read("company")


def test_kept_state_ends_with_the_table_it_was_taken_from(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write(prices(spark, ("A", "2025-01-02")), "daily_stock_price")
    store.write(spark.range(1), "price_tail")
    assert store.exists("price_tail")
    store.append(prices(spark, ("A", "2025-01-03")).where(F.lit(True)), "daily_stock_price")
    assert not store.exists("price_tail")
