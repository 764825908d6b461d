"""Audited write jobs over a store: idempotent reruns, the rejection gate, partition writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake import queries, schemas
from tickerlake.plans import jobs
from tickerlake.sources.tables import load
from tickerlake.storage import Store

T1 = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2027, 1, 2, tzinfo=dt.timezone.utc)


def seeded(spark, data_dir, tmp_path, scale="sf0.01"):
    store = Store(spark, str(tmp_path / "store"))
    for table in schemas.TABLES:
        store.write(load(spark, str(data_dir / scale), table), table)
    return store


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_price_refresh_twice_gives_the_same_rows(spark, data_dir, tmp_path):
    store = seeded(spark, data_dir, tmp_path)
    jobs.refresh_prices(store, at=T1)
    first = rows(store.read("daily_stock_price"))
    first_ind = rows(store.read("daily_stock_indicator"))
    jobs.refresh_prices(store, at=T2)
    assert rows(store.read("daily_stock_price")) == first
    assert rows(store.read("daily_stock_indicator")) == first_ind
    history = store.read("etl_job_history").orderBy(F.col("job_id").desc()).limit(2).collect()
    assert [h.job_status for h in history] in (["success"] * 2, ["partial_success"] * 2)


def test_rejected_batch_changes_no_data_table(spark, data_dir, tmp_path):
    store = seeded(spark, data_dir, tmp_path)
    before = rows(store.read("daily_stock_price"))
    before_ind = rows(store.read("daily_stock_indicator"))
    landed = store.read("landed_bars")
    # A made-up landing with high below low for an active ticker.
    ticker = store.read("company").where("is_active").first().ticker
    bad = spark.createDataFrame(
        [(10**9, 10**9, ticker, "2026-12-31", 10.0, 9.0, 11.0, 10.0, 10.0, 100.0, T1)],
        schemas.LANDED_BARS)
    with pytest.raises(jobs.BatchRejected):
        jobs.refresh_prices(store, landed=landed.unionByName(bad), at=T1)
    assert rows(store.read("daily_stock_price")) == before
    assert rows(store.read("daily_stock_indicator")) == before_ind
    job = store.read("etl_job_history").orderBy(F.col("job_id").desc()).first()
    assert job.job_status == "failed" and job.total_record is None and job.ended_at is not None
    err = store.read("etl_error_log").where(F.col("job_id") == job.job_id).collect()
    assert len(err) == 1 and err[0].ticker is None and err[0].pipeline_step == "load"
    assert err[0].error_type == "BatchRejected"


def test_archive_replaces_only_the_years_that_receive_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path / "archive"))

    def bar(day, adj, rid):
        return (rid, 1, "T", day, 10.0, 11.0, 9.0, 10.0, adj, 100.0, T1)

    first = spark.createDataFrame([bar("2025-06-02", 1.0, 1), bar("2026-06-02", 1.0, 2)],
                                  schemas.LANDED_BARS)
    jobs.compact_landed_bars(store, first)
    later = spark.createDataFrame([bar("2026-06-02", 2.0, 3)], schemas.LANDED_BARS)
    out = {r.trade_date.year: r.adj_close_price
           for r in jobs.compact_landed_bars(store, later).collect()}
    assert out == {2025: 1.0, 2026: 2.0}


def test_first_load_into_an_empty_store(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    store = Store(spark, str(tmp_path / "new"))
    for table in ("landed_bars", "bar_requests", "constituent_pages", "profile_responses"):
        store.write(load(spark, source, table), table)
    store.create_tables()
    assert store.read("daily_stock_price").count() == 0
    jobs.refresh_companies(store, at=T1)
    jobs.refresh_prices(store, at=T1)
    prices, indicators = store.read("daily_stock_price"), store.read("daily_stock_indicator")
    assert prices.count() == indicators.count() > 0
    assert store.read("company").where("is_active").count() > 0


def test_archive_keeps_earlier_landings_of_a_year(spark, tmp_path):
    def landing(day, close, at, request=1):
        return (request, 1, "MADEUP", day, close, close, close, close, close, 10.0, at)
    store = Store(spark, str(tmp_path / "archive"))

    def archive(*rows):
        out = jobs.compact_landed_bars(store, spark.createDataFrame(rows, schemas.LANDED_BARS))
        return sorted((str(r.trade_date), float(r.close_price)) for r in out.collect())
    archive(landing("2026-06-01", 5.0, T1))
    both = archive(landing("2026-06-02", 6.0, T1), landing("2026-06-01", 7.0, T2))
    assert both == [("2026-06-01", 7.0), ("2026-06-02", 6.0)]
    assert archive(landing("2026-06-01", 5.0, T1)) == both


def test_a_first_load_equals_the_jobs_called_one_by_one(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    pages, landed = load(spark, source, "constituent_pages"), load(spark, source, "landed_bars")

    def ids(table):
        return sorted(r[0] for r in table.select("run_id").distinct().collect())
    stock = ids(landed)[:8]
    company = [run for run in ids(pages) if run <= stock[-1]]
    assert len(company) > 1
    # A made-up bar with high below low makes one run fail.
    ticker = landed.where("ticker <> 'ZQIDX'").agg(F.min("ticker")).first()[0]
    bad = spark.createDataFrame([(-1, stock[4], ticker, "2026-10-08", 10.0, 9.0, 11.0, 10.0, 10.0, 1.0, T1)],
                                schemas.LANDED_BARS)
    landed = landed.where(F.col("run_id").isin(stock)).unionByName(bad)

    def landing(path):
        store = Store(spark, str(tmp_path / path))
        store.write(landed, "landed_bars")
        store.write(pages.where(F.col("run_id").isin(company)), "constituent_pages")
        for table in ("bar_requests", "profile_responses"):
            store.write(load(spark, source, table).where(F.col("run_id").isin(company + stock)), table)
        return store
    single = landing("single")
    single.create_tables()
    for run, is_stock in sorted([(r, False) for r in company] + [(r, True) for r in stock]):
        part = Store(spark, str(tmp_path / f"run-{run}-{is_stock}"))
        if is_stock:
            try:
                jobs.refresh_prices(single, landed.where(F.col("run_id") == run),
                                    single.read("bar_requests").where(F.col("run_id") == run), T1)
            except jobs.BatchRejected:
                pass
        else:
            part.write(pages.where(F.col("run_id") == run), "constituent_pages")
            single.attach("constituent_pages", part.path("constituent_pages"))
            jobs.refresh_companies(single, T1)

    whole = landing("whole")
    for _ in range(2):
        jobs.first_load(whole, T1)
        for table in ("company", "daily_stock_price", "daily_stock_indicator", "etl_job_history"):
            assert rows(whole.read(table)) == rows(single.read(table)), table
        assert whole.read("etl_error_log").count() == single.read("etl_error_log").count()
    statuses = [r.job_status for r in whole.read("etl_job_history").collect()]
    assert statuses.count("failed") == 1 and "running" not in statuses


def test_a_repair_equals_the_forced_backfill_and_writes_only_changes(spark, data_dir, tmp_path):
    landed = load(spark, str(data_dir / "sf0.01"), "landed_bars")
    middle = landed.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    stores = [seeded(spark, data_dir, tmp_path / name) for name in ("repaired", "rebuilt")]
    for store in stores:
        jobs.rebuild_from_landing(store, landed.where(F.col("run_id") <= middle), T1)
    repaired, rebuilt = stores
    jobs.repair_from_landing(repaired, landed, T2)
    jobs.rebuild_from_landing(rebuilt, landed, T2)
    for table in ("daily_stock_price", "daily_stock_indicator"):
        assert rows(repaired.read(table)) == rows(rebuilt.read(table)), table
        newest = repaired.layers(table)[-1][0]
        assert 0 < spark.read.parquet(newest).count() < repaired.read(table).count() / 2
