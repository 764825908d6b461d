"""The per-run stream equals the batch job applied run by run, and restarts apply nothing twice."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import incremental
from tickerlake.operators.incremental import bars_by_restart
from tickerlake.plans import jobs
from tickerlake.sources.tables import load
from tickerlake.storage import Store
from tickerlake.streaming.arrival import (LATE_BARS, applied_runs, apply_runs,
                                          refresh_on_arrival)

AT = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def seeded(spark, root, path, runs, broken_run):
    """A store with the landed bars of ``runs``; a made-up bar breaks a rule in one of them."""
    store = Store(spark, str(path))
    for table in schemas.TABLES:
        df = load(spark, root, table)
        if table == "landed_bars":
            df = df.where(F.col("run_id").isin(runs))
            ticker = load(spark, root, "company").where("is_active").agg(F.min("ticker")).first()[0]
            df = df.unionByName(spark.createDataFrame(
                [(-9, broken_run, ticker, "2026-12-31", 7.0, 6.0, 8.0, 7.0, 7.0, 50.0, AT)],
                schemas.LANDED_BARS))
        store.write(df, table)
    return store


def rows(store, table):
    return sorted(map(tuple, store.read(table).collect()), key=repr)


def test_stream_equals_runs_applied_in_order(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    runs = sorted(r[0] for r in load(spark, root, "landed_bars").select("run_id").distinct()
                  .collect())[:4]
    streamed = seeded(spark, root, tmp_path / "streamed", runs, runs[2])
    refresh_on_arrival(streamed, checkpoint=str(tmp_path / "ckpt"), at=AT)

    batch = seeded(spark, root, tmp_path / "batch", runs, runs[2])
    landed = batch.read("landed_bars")
    for run in runs:
        try:
            jobs.refresh_prices(batch, landed.where(F.col("run_id") == run),
                                batch.read("bar_requests").where(F.col("run_id") == run), AT)
        except jobs.BatchRejected:
            pass
    for table in ("daily_stock_price", "daily_stock_indicator", "etl_job_history"):
        assert rows(streamed, table) == rows(batch, table)
    assert applied_runs(streamed) == set(runs)
    newest = streamed.read("etl_job_history").orderBy(F.desc("job_id")).limit(4).collect()
    assert [r.job_status == "failed" for r in newest] == [False, True, False, False]

    # One more made-up bar of a run that was applied before arrives late.
    late = streamed.read("landed_bars").limit(1).withColumn("request_id", F.lit(-1).cast("long"))
    assert apply_runs(streamed, late, AT) == []
    assert [r.request_id for r in streamed.read(LATE_BARS).collect()] == [-1]

    n_jobs = streamed.read("etl_job_history").count()
    refresh_on_arrival(streamed, checkpoint=str(tmp_path / "ckpt"), at=AT)
    assert streamed.read("etl_job_history").count() == n_jobs
    assert rows(streamed, "daily_stock_price") == rows(batch, "daily_stock_price")


def test_restart_dates_follow_the_earlier_runs(spark):
    # Made-up days: ticker A has two stored days, B has none.
    def days(data):
        return spark.createDataFrame(data, "ticker string, trade_date string, run_id long"
                                     ).withColumn("trade_date", F.to_date("trade_date"))
    stored = days([("A", "2024-01-02", None), ("A", "2024-01-03", None)]).drop("run_id")
    landed = [("A", "2024-01-01", 1), ("A", "2024-01-02", 1), ("A", "2024-01-04", 1),
              ("A", "2024-01-02", 2), ("A", "2024-01-03", 2), ("A", "2024-01-03", 2),
              ("B", "2023-05-01", 1), ("B", "2023-04-01", 2), ("B", "2023-04-01", 3),
              ("B", "2023-03-01", 3)]
    kept = bars_by_restart(days(landed), stored)
    found = sorted((r.ticker, str(r.trade_date), r.run_id) for r in kept.collect())
    left_out = [("A", "2024-01-01", 1), ("A", "2024-01-02", 2), ("B", "2023-03-01", 3)]
    assert found == sorted(row for row in landed if row not in left_out)


def test_a_stop_within_a_micro_batch_leaves_no_trace(spark, data_dir, tmp_path, monkeypatch):
    root = str(data_dir / "sf0.01")
    runs = sorted(r[0] for r in load(spark, root, "landed_bars").select("run_id").distinct()
                  .collect())[:4]
    whole = seeded(spark, root, tmp_path / "whole", runs, runs[1])
    refresh_on_arrival(whole, checkpoint=str(tmp_path / "ckpt-whole"), at=AT)

    # The runs after the rejected one stop once their prices are written, before the commit.
    stopped, merge = seeded(spark, root, tmp_path / "stopped", runs, runs[1]), jobs.merge_prices_into

    def merge_and_stop(store, *args):
        merge(store, *args)
        if applied_runs(store):
            raise KeyboardInterrupt
    landed = stopped.read("landed_bars")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(jobs, "merge_prices_into", merge_and_stop)
        apply_runs(stopped, landed, AT, batch_id=0)
    assert applied_runs(stopped) == set(runs[:2])
    again = Store(spark, stopped.root)
    assert apply_runs(again, landed, AT, batch_id=0) == runs[2:]
    assert not again.exists(LATE_BARS)
    for table in ("daily_stock_price", "daily_stock_indicator", "etl_job_history"):
        assert rows(again, table) == rows(whole, table)


def test_rejected_runs_do_not_make_the_others_load_again(spark, data_dir, tmp_path, monkeypatch):
    root = str(data_dir / "sf0.001")
    runs = sorted(r[0] for r in load(spark, root, "landed_bars").select("run_id").distinct()
                  .collect())[:7]
    stores = [seeded(spark, root, tmp_path / name, runs, runs[1]) for name in ("together", "single")]
    # Made-up bars with high below low in two more runs. The older one counts in its run only
    # because the rejected run before it left no days.
    ticker = load(spark, root, "company").where("is_active").agg(F.min("ticker")).first()[0]
    landed = stores[0].read("landed_bars").unionByName(spark.createDataFrame(
        [(-8, run, ticker, day, 7.0, 6.0, 8.0, 7.0, 7.0, 50.0, AT)
         for run, day in ((runs[3], "2026-12-30"), (runs[5], "2026-12-29"))], schemas.LANDED_BARS))

    loads, merge = [], jobs.merge_prices_into
    with monkeypatch.context() as patched:
        patched.setattr(jobs, "merge_prices_into", lambda *args: loads.append(1) or merge(*args))
        apply_runs(stores[0], landed, AT)
    assert len(loads) <= 2
    for run in runs:
        try:
            jobs.refresh_prices(stores[1], landed.where(F.col("run_id") == run),
                                stores[1].read("bar_requests").where(F.col("run_id") == run), AT)
        except jobs.BatchRejected:
            pass
    for table in ("daily_stock_price", "daily_stock_indicator", "etl_job_history"):
        assert rows(stores[0], table) == rows(stores[1], table)
    failed = stores[0].read("etl_job_history").orderBy(F.desc("job_id")).limit(7).collect()[::-1]
    assert [r.job_status == "failed" for r in failed] == [i in (1, 3, 5) for i in range(7)]


def test_indicators_of_many_runs_do_not_repeat_the_history(spark, monkeypatch):
    # Made-up bars: the first run loads 300 days, each later one the two newest and a new one.
    # Run 9 lacks its middle day, so that day keeps the value of run 8.
    loaded = [(1, day) for day in range(300)] + [
        (run, 296 + run + i) for run in range(2, 22) for i in range(3) if (run, i) != (9, 1)]
    bars = spark.createDataFrame([(run, day, 10.0 + run + day) for run, day in loaded],
                                 "run_id long, day int, adj_close_price double").select(
        F.lit("MADEUP").alias("ticker"), "run_id", F.expr("date'2024-01-01' + day").alias("trade_date"),
        "adj_close_price", F.lit(5).cast("long").alias("volume"),
        F.when(F.col("run_id") > 1, F.to_date(F.lit("2024-01-01"))).alias("start_date"))
    stored = spark.createDataFrame([], schemas.DAILY_STOCK_PRICE)
    series, compute = [], incremental.with_indicators
    monkeypatch.setattr(incremental, "with_indicators",
                        lambda rows, **how: series.append(rows) or compute(rows, **how))
    found = {r.trade_date: r for r in incremental.indicators_by_run(bars, stored).collect()}
    assert len(found) == len({day for _, day in loaded})
    assert sum(rows.count() for rows in series) < 3 * len(found)

    for day in (150, 306, 310, 318):
        at = max(run for run, d in loaded if d == day)
        known = {d: 10.0 + run + d for run, d in loaded if run <= at}
        last = [known[d] for d in sorted(known) if d <= day][-5:]
        assert float(found[dt.date(2024, 1, 1) + dt.timedelta(day)].ma5) == pytest.approx(sum(last) / 5)
