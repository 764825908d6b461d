"""The price refresh applied to landed bars as a stream of stock runs.

Landed bar files are read with Structured Streaming; each micro-batch is handed to
``foreachBatch``, which applies the stock runs it contains in increasing run_id order, whatever
their landing time. The stored prices are the job state: each run restarts from the prices the
earlier runs left. A run whose batch breaks a storage rule is recorded as a failed job and
changes no data table; later runs still apply.

The table ``stream_runs`` names the job row of each run, the micro-batch that brought it and
whether it was applied. It changes in the same commit as the prices. After a stop, Spark hands
over the last micro-batch again: runs that it had already applied are passed over, and the others
go on under the job rows they had. Bars that a later micro-batch brings for an applied run are
late; they are kept in ``late_landed_bars``, from where the forced rebuild can take them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.plans.jobs import next_job_id, refresh_prices_of_runs
from tickerlake.session import work_dir
from tickerlake.storage import Store

RUNS = "stream_runs"
LATE_BARS = "late_landed_bars"


def known_runs(store: Store) -> dict[int, tuple[int, int, bool]]:
    """Job id, micro-batch and whether it was applied, for each run (one small row each)."""
    if not store.exists(RUNS):
        return {}
    return {r.run_id: (r.job_id, r.batch_id, r.applied) for r in store.read(RUNS).collect()}


def applied_runs(store: Store) -> set[int]:
    return {run for run, (_, _, applied) in known_runs(store).items() if applied}


def _note(store: Store, runs: dict[int, int], batch_id: int, applied: bool) -> None:
    rows = store.spark.createDataFrame(
        [(run, job, batch_id, applied) for run, job in runs.items()],
        "run_id long, job_id long, batch_id long, applied boolean")
    (store.merge if store.exists(RUNS) else store.write)(rows, RUNS)


def apply_runs(store: Store, batch: DataFrame, at: dt.datetime | None = None, batch_id: int = -1
               ) -> list[int]:
    """Apply each not-yet-applied run in ``batch`` in run order; return the runs applied.

    ``batch_id`` is the micro-batch's number, which stays the same when it is handed over again.
    Only the distinct run ids reach the driver.
    """
    known = known_runs(store)
    folder = work_dir(store.spark, "landed")
    batch.withColumn("_run", F.col("run_id")).write.partitionBy("_run").parquet(folder)
    batch = store.spark.read.parquet(folder)
    runs = sorted(r[0] for r in batch.select("_run").distinct().collect() if r[0] is not None)
    batch = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))

    late = [run for run in runs if run in known and known[run][2] and (
        known[run][1] != batch_id or batch_id < 0)]
    stored = store.exists(LATE_BARS) and batch_id >= 0 and not store.read(LATE_BARS).where(
        F.col("batch_id") == batch_id).isEmpty()
    if late and not stored:
        store.append(batch.where(F.col("_run").isin(late)).select(
            *schemas.LANDED_BARS.names, "batch_id"), LATE_BARS)

    new = [run for run in runs if run not in known or not known[run][2]]
    if new:
        first = next_job_id(store)
        fresh = [run for run in new if run not in known]
        jobs = {run: known[run][0] for run in new if run in known} | dict(
            zip(fresh, range(first, first + len(fresh))))
        if fresh:
            _note(store, {run: jobs[run] for run in fresh}, batch_id, False)
        refresh_prices_of_runs(
            store, batch.where(F.col("_run").isin(new)).select(*schemas.LANDED_BARS.names),
            store.read("bar_requests").where(F.col("run_id").isin(new)), new, at,
            [jobs[run] for run in new],
            applied=lambda done: _note(store, {run: jobs[run] for run in done}, batch_id, True))
    return new


def refresh_on_arrival(store: Store, checkpoint: str, landing_path: str | None = None,
                       at: dt.datetime | None = None) -> None:
    """Consume all landed bar files present now (``availableNow``) and apply their runs."""
    spark = store.spark
    source = (spark.readStream.schema(schemas.LANDED_BARS)
              .parquet(landing_path or store.path("landed_bars")))

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        apply_runs(store, batch, at, epoch_id)

    query = (source.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
