"""Job rows, company merges and landing files; all rows are made up."""

import datetime as dt

from tickerlake import schemas
from tickerlake.operators import audit
from tickerlake.sources.landing import read_landed_bars

AT = dt.datetime(2026, 6, 1, 8, tzinfo=dt.timezone.utc)
THEN = dt.datetime(2026, 6, 1, 8)


def history(spark, *rows):
    return spark.createDataFrame(rows, schemas.ETL_JOB_HISTORY)


def test_a_job_opens_under_the_next_id_and_closes_with_its_counts(spark):
    old = (7, "stock_etl", THEN, THEN, "success", 1, 1, 0)
    opened = audit.start_job(history(spark, old), "company_etl", AT)
    assert [tuple(r) for r in opened.orderBy("job_id").collect()] == [
        old, (8, "company_etl", THEN, None, "running", None, None, None)]
    assert audit.start_job(history(spark, old).limit(0), "x", AT).first().job_id == 1
    summary = spark.createDataFrame([(8, 5, 4, 1, "partial_success"), (99, 1, 1, 0, "success")],
                                    "run_id long, total_record int, success_record int, failed_record int, "
                                    "job_status string")
    closed = audit.finish_job(opened, summary, AT).orderBy("job_id").collect()
    assert [tuple(r) for r in closed] == [old, (8, "company_etl", THEN, THEN, "partial_success", 5, 4, 1)]


def test_landed_bars_read_alike_from_every_format(spark, tmp_path):
    bars = spark.createDataFrame([(1, 2, "MADEUP", "2026-06-01", 1.5, 2.0, 1.0, 1.25, 1.25, 10.0, AT),
                                  (3, 2, "MADEUP", "2026-06-02", None, 2.0, 1.0, 1.25, 1.25, None, AT)],
                                 schemas.LANDED_BARS)
    for fmt in ("parquet", "json", "csv"):
        path = str(tmp_path / fmt)
        bars.write.format(fmt).option("header", "true").save(path)
        assert sorted(read_landed_bars(spark, path, fmt).collect()) == sorted(bars.collect()), fmt
