"""Audit trail: fetch outcomes, run summaries, job rows and the error log.

Job and error tables are small (one row per run or per failure), but their inputs are
not: fetch attempts and landed bars grow with the tickers. Counts are partial
aggregations per run or request; new error ids are dense and deterministic, numbered
within each run and offset by the counts of earlier runs, so no single task orders
all errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.numeric import seconds_between
from tickerlake.operators.bars import complete
from tickerlake.operators.companies import _resolve
from tickerlake.operators.incremental import FETCH_TASK, NO_DATA_MSG, NO_DATA_TYPE


def _now(at) -> Column:
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def resolve_bar_attempts(requests: DataFrame) -> DataFrame:
    """Per stock run and ticker: first 'ok' attempt, else the last failed or empty one."""
    r = _resolve(requests, F.col("outcome") == "ok", "request_id",
                 ["row_count", "outcome", "error_type", "error_msg", "requested_at"])
    ok = F.col("ok").isNotNull()
    last_empty = F.col("last.outcome") == "empty"
    return r.select(
        "run_id", "ticker",
        F.when(ok, F.lit("ok")).otherwise(F.lit("failed")).alias("outcome"),
        F.when(ok, F.col("ok.attempt")).otherwise(F.col("last.attempt")).alias("attempt"),
        F.when(ok, F.col("ok.request_id")).otherwise(F.col("last.request_id")).alias("request_id"),
        F.when(ok, F.col("ok.row_count")).otherwise(F.col("last.row_count")).alias("row_count"),
        F.when(ok, F.lit(None)).when(last_empty, F.lit(NO_DATA_TYPE))
        .otherwise(F.col("last.error_type")).alias("error_type"),
        F.when(ok, F.lit(None)).when(last_empty, F.lit(NO_DATA_MSG))
        .otherwise(F.col("last.error_msg")).alias("error_msg"),
        F.when(ok, F.col("ok.requested_at")).otherwise(F.col("last.requested_at"))
        .alias("requested_at"),
    )


def _status(failed: Column) -> Column:
    return F.when(failed > 0, F.lit("partial_success")).otherwise(F.lit("success"))


def run_summary(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Per stock run: tickers requested, tickers with clean rows, tickers failed, status."""
    requested = requests.groupBy("run_id").agg(F.count_distinct("ticker").alias("total"))
    clean = (landed.where(complete(landed)).groupBy("run_id")
             .agg(F.count_distinct("ticker").alias("ok")))
    failed = (resolve_bar_attempts(requests).where(F.col("outcome") == "failed")
              .groupBy("run_id").agg(F.count(F.lit(1)).alias("bad")))
    j = requested.join(clean, "run_id", "left").join(failed, "run_id", "left")
    bad = F.coalesce("bad", F.lit(0)).cast("int")
    return j.select("run_id", F.col("total").cast("int").alias("total_record"),
                    F.coalesce("ok", F.lit(0)).cast("int").alias("success_record"),
                    bad.alias("failed_record"), _status(bad).alias("job_status"))


def fetch_errors(requests: DataFrame) -> DataFrame:
    """One extract error per failed (run_id, ticker), stamped with its run and attempt time."""
    return (resolve_bar_attempts(requests).where(F.col("outcome") == "failed")
            .select(F.col("run_id").alias("job_id"), "ticker",
                    F.lit("extract").alias("pipeline_step"), F.lit(FETCH_TASK).alias("task_name"),
                    "error_type", "error_msg", F.col("requested_at").alias("occurred_at")))


def new_error_rows(log: DataFrame, errors: DataFrame) -> DataFrame:
    """``errors`` under new, distinct ids above every stored id.

    Ids are numbered by (job_id, ticker, error_type, occurred_at) within each job and
    offset by the error counts of earlier jobs; the per-job counts table is small.
    """
    base = log.select(F.coalesce(F.max("error_id"), F.lit(0))).scalar()
    per_job = errors.groupBy("job_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_job.select(
        "job_id", (F.sum("_n").over(Window.orderBy("job_id")) - F.col("_n")).alias("_off"))
    w = Window.partitionBy("job_id").orderBy("ticker", "error_type", "occurred_at", "error_msg")
    new = (errors.join(offsets, "job_id")
           .select((base + F.col("_off") + F.row_number().over(w)).alias("error_id"),
                   *[c for c in schemas.ERROR_COLUMNS if c != "error_id"]))
    return new


def append_errors(log: DataFrame, errors: DataFrame) -> DataFrame:
    """The error log, unchanged, plus ``errors`` under new ids."""
    return log.select(*schemas.ERROR_COLUMNS).unionByName(new_error_rows(log, errors))


def start_job(history: DataFrame, job_name: str, at=None) -> DataFrame:
    """Job history plus a new 'running' row with the next job id (1 for an empty table)."""
    next_id = history.select(F.coalesce(F.max("job_id"), F.lit(0)) + 1).scalar()
    new = (history.sparkSession.range(1)
           .select(next_id.cast("long").alias("job_id"), F.lit(job_name).alias("job_name"),
                   _now(at).alias("started_at"), F.lit(None).cast("timestamp").alias("ended_at"),
                   F.lit("running").alias("job_status"),
                   *[F.lit(None).cast("int").alias(c)
                     for c in ("total_record", "success_record", "failed_record")]))
    return history.select(*schemas.JOB_COLUMNS).unionByName(new)


def finish_job(history: DataFrame, summary: DataFrame, at=None) -> DataFrame:
    """Close the runs found in ``summary`` (job_id/run_id, counts, status) at time ``at``."""
    s = summary.select(F.col("run_id").alias("job_id"), F.lit(True).alias("_fin"),
                       F.col("job_status").alias("_st"),
                       F.col("total_record").alias("_t"), F.col("success_record").alias("_s"),
                       F.col("failed_record").alias("_f"))
    j = history.join(s, "job_id", "left")
    fin = F.col("_fin").isNotNull()
    return j.select(
        "job_id", "job_name", "started_at",
        F.when(fin, _now(at)).otherwise(F.col("ended_at")).alias("ended_at"),
        F.when(fin, F.col("_st")).otherwise(F.col("job_status")).alias("job_status"),
        *[F.when(fin, F.col(short).cast("int")).otherwise(F.col(c)).alias(c)
          for short, c in (("_t", "total_record"), ("_s", "success_record"),
                           ("_f", "failed_record"))])


def fail_job(history: DataFrame, *job_ids: int, at=None) -> DataFrame:
    """Mark runs failed with NULL counts."""
    hit = F.col("job_id").isin(*job_ids)
    return history.select(
        "job_id", "job_name", "started_at",
        F.when(hit, _now(at)).otherwise(F.col("ended_at")).alias("ended_at"),
        F.when(hit, F.lit("failed")).otherwise(F.col("job_status")).alias("job_status"),
        *[F.when(hit, F.lit(None).cast("int")).otherwise(F.col(c)).alias(c)
          for c in ("total_record", "success_record", "failed_record")])


def error_summary(log: DataFrame, history: DataFrame) -> DataFrame:
    """Errors per (job, step, type), beside the job's name and status."""
    agg = log.groupBy("job_id", "pipeline_step", "error_type").agg(
        F.count(F.lit(1)).alias("n_errors"), F.count_distinct("ticker").alias("n_tickers"),
        F.min("occurred_at").alias("first_at"))
    jobs = history.select("job_id", "job_name", "job_status")
    return agg.join(jobs, "job_id", "left")


def job_durations(history: DataFrame) -> DataFrame:
    """Per job name and status: runs, unfinished runs, mean and max seconds of the rest."""
    secs = seconds_between(F.col("ended_at"), F.col("started_at"))
    return history.groupBy("job_name", "job_status").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if(F.col("ended_at").isNull()).alias("n_unfinished"),
        F.avg(secs).alias("avg_seconds"), F.max(secs).alias("max_seconds"))


def failing_tickers(requests: DataFrame) -> DataFrame:
    """Tickers with failed runs: runs, failed runs, longest failing streak, last error type.

    Streaks are islands of consecutive failed runs in each ticker's run order: the
    difference of two row numbers is constant within an island.
    """
    r = resolve_bar_attempts(requests)
    w = Window.partitionBy("ticker").orderBy("run_id")
    wf = Window.partitionBy("ticker", "outcome").orderBy("run_id")
    numbered = r.select("ticker", "run_id", "outcome", "error_type",
                        (F.row_number().over(w) - F.row_number().over(wf)).alias("_island"))
    failed = numbered.where(F.col("outcome") == "failed")
    streaks = (failed.groupBy("ticker", "_island").agg(F.count(F.lit(1)).alias("_len"))
               .groupBy("ticker").agg(F.max("_len").cast("int").alias("longest_streak")))
    totals = numbered.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("outcome") == "failed").alias("n_failed_runs"),
        F.max_by(F.when(F.col("outcome") == "failed", F.col("error_type")),
                 F.when(F.col("outcome") == "failed", F.col("run_id"))).alias("last_error_type"))
    return (totals.where(F.col("n_failed_runs") > 0).join(streaks, "ticker")
            .select("ticker", "n_runs", "n_failed_runs", "longest_streak", "last_error_type"))


def late_landings(landed: DataFrame, history: DataFrame, hours: float = 24.0) -> DataFrame:
    """Fetch responses whose first row landed ``hours`` or more after their run started."""
    req = landed.groupBy("request_id").agg(
        F.min("run_id").alias("run_id"), F.min("ticker").alias("ticker"),
        F.min("landed_at").alias("first_landed_at"))
    jobs = history.select(F.col("job_id").alias("run_id"), "started_at")
    late = seconds_between(F.col("first_landed_at"), F.col("started_at")) / 3600.0
    return (req.join(jobs, "run_id")
            .select("request_id", "run_id", "ticker", "first_landed_at", "started_at",
                    late.alias("hours_late"))
            .where(F.col("hours_late") >= hours))


def landing_reconciliation(requests: DataFrame, landed: DataFrame) -> DataFrame:
    """Successful requests whose reported row count differs from the rows landed, and
    landed requests with no successful request row."""
    got = landed.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("landed"), F.count_distinct("bar_date").alias("n_distinct_dates"),
        F.min("run_id").alias("_lrun"), F.min("ticker").alias("_lticker"))
    ok = requests.where(F.col("outcome") == "ok").select(
        "request_id", F.col("run_id").alias("_rrun"), F.col("ticker").alias("_rticker"),
        F.col("row_count").alias("reported"), F.lit(True).alias("_req"))
    j = ok.join(got, "request_id", "full")
    landed_n = F.coalesce("landed", F.lit(0))
    keep = F.when(F.col("_req"), F.col("reported") != landed_n).otherwise(F.lit(True))
    return j.where(keep).select(
        "request_id", F.coalesce("_rrun", "_lrun").alias("run_id"),
        F.coalesce("_rticker", "_lticker").alias("ticker"), "reported",
        landed_n.alias("landed"), F.coalesce("n_distinct_dates", F.lit(0)).alias("n_distinct_dates"))
