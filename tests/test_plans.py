"""Plan shape: shuffles, partial aggregation and no Python outside the page parser."""

from tickerlake import queries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_indicators_use_one_exchange_and_no_python(spark, data_dir):
    plan = plan_text(queries.backfill_indicators(spark, str(data_dir / "sf0.01")))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_landed_dedupe_aggregates_before_the_exchange(spark, data_dir):
    plan = plan_text(queries.dedupe_landed_bars(spark, str(data_dir / "sf0.01")))
    assert "partial_max_by" in plan


def test_scans_read_only_the_needed_columns(spark, data_dir):
    df = queries.refresh_start_dates(spark, str(data_dir / "sf0.01"))
    plan = plan_text(df)
    assert "ReadSchema: struct<ticker:string,trade_date:date>" in plan or \
        "struct<ticker:string,trade_date:date>" in plan
