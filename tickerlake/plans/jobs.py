"""Audited jobs that merge batches into a store of tables.

Every job opens a 'running' row in ``etl_job_history``, names the step it is in, and
closes the row with counts and a status. If a step fails, the row is marked 'failed'
with NULL counts, one error with a NULL ticker names the step and task, and the
exception is re-raised; each audit write is best effort, so an audit failure never
hides the original error.

The batch is validated before anything is written. Prices, indicators, errors and the closed
job row then become valid in one commit of the store, so a job that stops at any point has
either changed all of them or none. A refresh reads no stored prices: each ticker's newest
rows are kept as a small table beside them, which every load moves on.
"""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import audit, companies, incremental, merge, quality, repairs
from tickerlake.operators.bars import (LANDING, clean_bars, dedupe_landed_bars,
                                       incomplete_bars, newest_bars)
from tickerlake.operators.indicators import with_indicators
from tickerlake.operators.reports import overlay_landings, restated_rows
from tickerlake.operators.series_reports import price_versions
from tickerlake.session import written
from tickerlake.storage import Store, years_of


class BatchRejected(Exception):
    """The refresh batch breaks a storage rule; nothing was written."""


class JobRun:
    """One audited run of a job over a store, or several runs that are applied together."""

    def __init__(self, store: Store, job_name: str, at: dt.datetime | None = None,
                 job_ids: list[int] | None = None):
        self.store = store
        self.job_name = job_name
        self.at = at
        self.job_ids = job_ids
        self.step = "extract"
        self.task = job_name

    @property
    def job_id(self) -> int:
        return self.job_ids[0]

    def open(self) -> None:
        """Write a 'running' row for each run, by default one under the next job id."""
        self.job_ids = self.job_ids or [next_job_id(self.store)]
        history = self.store.read("etl_job_history").limit(0)
        row = audit.start_job(history, self.job_name, self.at).select(
            F.explode(F.lit(self.job_ids).cast("array<long>")).alias("job_id"),
            *schemas.JOB_COLUMNS[1:])
        self.store.merge(row, "etl_job_history")

    def at_step(self, step: str, task: str) -> None:
        self.step, self.task = step, task

    def log_errors(self, errors: DataFrame) -> None:
        """Append error rows (job_id, ticker, step, task, type, msg, occurred_at)."""
        log = self.store.read("etl_error_log")
        self.store.append(audit.new_error_rows(log, errors), "etl_error_log")

    def _rows(self, job_ids: list[int]) -> DataFrame:
        return self.store.read("etl_job_history").where(F.col("job_id").isin(job_ids))

    def finish(self, counts: dict[int, tuple[int, int, int]]) -> None:
        """Close runs, given by job id, with their (total, success, failed) records."""
        summary = self.store.spark.createDataFrame(
            [(job_id, *count, "partial_success" if count[2] > 0 else "success")
             for job_id, count in counts.items()],
            "run_id long, total_record int, success_record int, failed_record int, "
            "job_status string")
        self.store.merge(audit.finish_job(self._rows(list(counts)), summary, self.at),
                         "etl_job_history")

    def _mark_failed(self, job_ids: list[int]) -> None:
        self.store.merge(audit.fail_job(self._rows(job_ids), *job_ids, at=self.at),
                         "etl_job_history")

    def _log_failures(self, failures: dict[int, BaseException]) -> None:
        at = self.at or dt.datetime.now(dt.timezone.utc)
        self.log_errors(self.store.spark.createDataFrame(
            [(job_id, None, self.step, self.task, type(exc).__name__, str(exc) or
              type(exc).__name__, at) for job_id, exc in failures.items()],
            "job_id long, ticker string, pipeline_step string, task_name string, "
            "error_type string, error_msg string, occurred_at timestamp"))

    def fail(self, exc: BaseException, job_ids: list[int] | None = None) -> None:
        """Record a failure as far as that can be done; ``exc`` matters more than its record."""
        job_ids = self.job_ids if job_ids is None else job_ids
        for record in (self._mark_failed,
                       lambda ids: self._log_failures(dict.fromkeys(ids, exc))):
            try:
                record(job_ids)
            except Exception:
                pass

    def reject(self, rejections: dict[int, BatchRejected]) -> None:
        """Record which runs, given by job id, were rejected, so that they count as applied."""
        self._mark_failed(list(rejections))
        self._log_failures(rejections)


@contextmanager
def audited(store: Store, job_name: str, at: dt.datetime | None = None,
            job_ids: list[int] | None = None):
    """Run a block as audited job runs; failures are recorded, then re-raised."""
    run = JobRun(store, job_name, at, job_ids)
    run.open()
    try:
        yield run
    except BaseException as exc:
        run.fail(exc)
        raise


def next_job_id(store: Store) -> int:
    return store.read("etl_job_history").select(F.coalesce(F.max("job_id"), F.lit(0))).first()[0] + 1


def stored_tail(store: Store) -> DataFrame:
    """Each ticker's newest stored rows: the kept state, or taken from the prices anew."""
    if store.exists("price_tail"):
        return store.read("price_tail")
    return written(incremental.price_tail(store.read("daily_stock_price")), "tail")[0]


def merge_prices_into(store: Store, batch: DataFrame, run_at=None, tail: DataFrame | None = None
                      ) -> int:
    """Upsert the batch into the stored prices and move the tail on; return its tickers.

    Where ``tail`` holds every stored day of the batch, as for a refresh batch, no stored price
    is read.
    """
    stored = store.read("daily_stock_price", years_of(batch)) if tail is None else tail
    rows, _ = written(merge.stamped(merge.price_rows(batch), stored, run_at), "prices")
    moved = incremental.moved_tail(stored_tail(store) if tail is None else tail, rows)
    moved, counts = written(moved, "tail", tickers=F.count_if("loaded"))
    with store.transaction():
        store.merge(rows, "daily_stock_price")
        store.write(moved.drop("loaded"), "price_tail")
    return counts["tickers"] or 0


def merge_indicators_into(store: Store, rows: DataFrame, run_at=None) -> None:
    """Upsert indicator rows into the stored indicators; stored rows stay where they are."""
    stored = store.read("daily_stock_indicator", years_of(rows))
    store.merge(merge.stamped(rows, stored, run_at), "daily_stock_indicator")


def _job_of(run_id: Column, jobs: dict[int, int]) -> Column:
    return F.create_map(*(F.lit(x) for pair in jobs.items() for x in pair))[run_id]


def _breach() -> Column:
    """True for a batch row that breaks any storage rule."""
    return reduce(or_, quality.batch_rules().values())


def _rejection(n: int) -> BatchRejected:
    return BatchRejected(f"{n} refresh batch rows break a storage rule")


def refresh_prices(store: Store, landed: DataFrame | None = None,
                   requests: DataFrame | None = None, at: dt.datetime | None = None,
                   log_fetch_errors: bool = True) -> int:
    """Refresh stored prices and indicators from landed bars of active tickers.

    The batch is validated first; any breach rejects the whole load (BatchRejected,
    recorded as a failed run) and no data table changes. Returns the job id.
    """
    landed = store.read("landed_bars") if landed is None else landed
    requests = store.read("bar_requests") if requests is None else requests
    with audited(store, "stock_etl", at) as run:
        run.at_step("extract", "plan_refresh")
        tail = stored_tail(store)
        plan, planned = written(incremental.plan_refresh(store.read("company"), tail), "plan",
                                n=F.count("*"))
        run.at_step("extract", "select_refresh_bars")
        batch, found = written(incremental.select_refresh_bars(landed, plan), "batch",
                               n=F.count("*"), bad=F.count_if(_breach()))
        run.at_step("load", "validate_price_batch")
        if found["bad"]:
            raise _rejection(found["bad"])
        with store.transaction():
            loaded = 0
            if found["n"]:
                run.at_step("transform", "compute_indicators")
                rows, _ = written(incremental.compute_indicators(batch, plan, tail), "indicators")
                run.at_step("load", "upsert_indicators")
                merge_indicators_into(store, rows, at)
                run.at_step("load", "upsert_prices")
                loaded = merge_prices_into(store, batch, at, tail)
            failed = 0
            if log_fetch_errors:
                run.at_step("load", "append_errors")
                errors, counts = written(audit.fetch_errors(requests), "errors", n=F.count("*"))
                failed = counts["n"] or 0
                if failed:
                    run.log_errors(errors)
            run.at_step("load", "finish_job")
            run.finish({run.job_id: (planned["n"] or 0, loaded, failed)})
        return run.job_id


def refresh_prices_of_runs(store: Store, landed: DataFrame, requests: DataFrame, runs: list[int],
                           at: dt.datetime | None = None, job_ids: list[int] | None = None,
                           active: dict[int, int] | None = None, applied=None) -> None:
    """Apply several stock runs in order, as if ``refresh_prices`` was called for one after another.

    Restart dates, batches and indicators of all runs come from one plan, in which each run sees
    what the stored prices and the runs before it hold. Runs that break a storage rule are
    rejected by themselves; all of them are found before anything is written. The first rejected
    run and those before it become valid in one commit, all later runs in a second one.

    ``landed`` and ``requests`` hold the rows of these runs. Without ``job_ids``, the next ids are
    taken, and failed fetches are logged under their run's id, as ``refresh_prices`` does. By default the active companies of
    the store limit them; with ``active``, which gives the number of active tickers of each run,
    they are taken as limited already. ``applied`` is called with the runs of each commit,
    within it.
    """
    first = next_job_id(store)
    jobs = dict(zip(runs, job_ids or range(first, first + len(runs)), strict=True))
    if active is None:
        tickers = incremental.active_tickers(store.read("company"))
        landed, active = landed.join(tickers, "ticker", "left_semi"), dict.fromkeys(runs, tickers.count())
    with audited(store, "stock_etl", at, list(jobs.values())) as job:
        job.at_step("extract", "select_refresh_bars")
        tail = stored_tail(store)
        bars = incremental.loadable_bars(
            clean_bars(landed.where(F.col("run_id").isin(runs)), keep=("run_id", *LANDING)), tail)
        values = [c for c in bars.columns if c not in ("ticker", "run_id", "trade_date")]
        bars, _ = written(bars.groupBy("ticker", "run_id", "trade_date").agg(
            F.max_by(F.struct(*values), F.struct(*LANDING)).alias("v")).select(
            "ticker", "run_id", "trade_date", "v.*"), "bars")
        days, _ = written(incremental.known_days(bars, tail), "days")
        errors, _ = written(audit.fetch_errors(requests).withColumn("run_id", F.col("job_id")), "errors")
        if job_ids:
            errors = errors.withColumn("job_id", _job_of(F.col("run_id"), jobs))
        failed = dict(errors.groupBy("run_id").count().collect())
        job.at_step("load", "validate_price_batch")
        rejected = _rejected_runs(bars, days)
        batch, _ = written(incremental.bars_from(
            bars.where(~F.col("run_id").isin(list(rejected))),
            incremental.restart_dates(days, list(rejected))), "batch")
        loaded = dict(batch.groupBy("run_id").agg(F.count_distinct("ticker")).collect())

        first_rejected = min(rejected, default=runs[-1] if runs else 0)
        for part in ([run for run in runs if run <= first_rejected],
                     [run for run in runs if run > first_rejected]):
            if not part:
                continue
            job.job_ids = [jobs[run] for run in runs if run >= part[0]]
            good = [run for run in part if run not in rejected]
            with store.transaction():
                if loaded.keys() & set(good):
                    tail, new = stored_tail(store), batch.where(F.col("run_id").isin(good))
                    job.at_step("transform", "compute_indicators")
                    rows, _ = written(incremental.indicators_by_run(new, tail), "indicators")
                    job.at_step("load", "upsert_indicators")
                    merge_indicators_into(store, rows, at)
                    job.at_step("load", "upsert_prices")
                    newest, _ = written(newest_bars(new, ("run_id",)), "newest")
                    merge_prices_into(store, newest, at, tail)
                if failed.keys() & set(good):
                    job.at_step("load", "append_errors")
                    job.log_errors(errors.where(F.col("run_id").isin(good)))
                job.at_step("load", "finish_job")
                if good:
                    job.finish({jobs[run]: (active[run], loaded.get(run, 0), failed.get(run, 0))
                                for run in good})
                if len(good) < len(part):
                    job.at_step("load", "validate_price_batch")
                    job.reject({jobs[run]: _rejection(rejected[run]) for run in part
                                if run in rejected})
                if applied:
                    applied(part)


def _rejected_runs(bars: DataFrame, days: DataFrame) -> dict[int, int]:
    """The runs whose batch breaks a storage rule, with the number of such rows.

    A rejected run leaves no days behind, so later runs may restart earlier and reach further
    breaches. Only the breaches and the newest days of each run are looked at again for that,
    until no run is added.
    """
    breaches, _ = written(bars.where(_breach()).select("ticker", "run_id", "trade_date"), "breaches")
    days, _ = written(days.join(breaches.select("ticker").distinct(), "ticker", "left_semi"), "days")
    rejected = {}
    while True:
        found = dict(incremental.bars_from(
            breaches, incremental.restart_dates(days, list(rejected))).groupBy("run_id").count().collect())
        if found.keys() == rejected.keys():
            return found
        rejected = found


def refresh_companies(store: Store, at: dt.datetime | None = None) -> int:
    """Apply the newest company run to the company dimension, with audit."""
    with audited(store, "company_etl", at) as run:
        run.at_step("extract", "list_members")
        pages = companies.newest_run_pages(store.read("constituent_pages"))
        listed, _ = written(companies.listed_symbols(pages), "listed")
        newest = pages.select("run_id").distinct()
        responses = store.read("profile_responses").join(newest, "run_id", "left_semi")
        run.at_step("extract", companies.PROFILE_TASK)
        profiles, _ = written(companies.profiles_of(listed, responses).drop("run_id"), "profiles")
        with store.transaction():
            run.at_step("load", "update_companies")
            store.write(merge.refresh_company_dimension(store.read("company"), listed, profiles),
                        "company")
            run.at_step("load", "append_errors")
            _log_failed_lookups(run, listed, responses, {})
            run.at_step("load", "finish_job")
            counts = companies.run_counts(newest, listed, responses).first()
            run.finish({run.job_id: tuple(counts)[1:4] if counts else (0, 0, 0)})
        return run.job_id


def _log_failed_lookups(run: JobRun, listed: DataFrame, responses: DataFrame, jobs: dict[int, int]
                        ) -> None:
    """Log the failed lookups of each run under its job id, by default under the only one."""
    job_id = _job_of(F.col("run_id"), jobs) if jobs else F.lit(run.job_id)
    at = F.current_timestamp() if run.at is None else F.lit(run.at).cast("timestamp")
    errors, counts = written(companies.failed_lookup_errors(listed, responses).select(
        job_id.cast("long").alias("job_id"), "ticker", "pipeline_step", "task_name", "error_type",
        "error_msg", at.alias("occurred_at")), "errors", n=F.count("*"))
    if counts["n"]:
        run.log_errors(errors)


def first_load(store: Store, at: dt.datetime | None = None) -> None:
    """Build all stored tables from the landing tables alone, as the scheduled jobs would have.

    The five stored tables start empty, whatever they held. All company and stock runs then apply
    in the order of their run ids, the company run first if both share one. Each has its own job
    row, and a stock run loads the companies that were active at its time. The history of the
    companies is worked out for all their runs at once, and so are the batches of the stock runs.
    """
    with store.transaction():
        for name in ("company", "daily_stock_price", "daily_stock_indicator", "etl_job_history",
                     "etl_error_log"):
            store.clear(name)
    pages, responses = store.read("constituent_pages"), store.read("profile_responses")
    landed, requests = store.read("landed_bars"), store.read("bar_requests")

    def run_ids(table: DataFrame) -> list[int]:
        return [r[0] for r in table.select("run_id").distinct().collect() if r[0] is not None]
    order = sorted([(run, 0) for run in run_ids(pages)] + [(run, 1) for run in run_ids(landed)])
    company_jobs, stock_jobs = ({run: job for job, (run, kind) in enumerate(order, 1) if kind == k}
                                for k in (0, 1))

    periods = store.spark.createDataFrame(
        [], "ticker string, from_run_id bigint, to_run_id bigint")
    if company_jobs:
        with audited(store, "company_etl", at, list(company_jobs.values())) as job:
            job.at_step("extract", "list_members")
            listed, _ = written(companies.listed_symbols(pages), "listed")
            job.at_step("load", "update_companies")
            history, _ = written(companies.company_history(
                pages.select("run_id", "fetched_at"), listed, responses), "history")
            with store.transaction():
                store.write(history.where("valid_to is null").select(*schemas.COMPANY_COLUMNS), "company")
                _log_failed_lookups(job, listed, responses, company_jobs)
                counts = companies.run_counts(pages, listed, responses).collect()
                job.finish({company_jobs[r.run_id]: tuple(r)[1:4] for r in counts})
        periods, _ = written(companies.active_during(history), "periods")
    if stock_jobs:
        during = (F.col("run_id") >= F.col("from_run_id")) & (
            F.col("to_run_id").isNull() | (F.col("run_id") < F.col("to_run_id")))
        members = periods.withColumnRenamed("ticker", "_ticker")
        active = landed.join(members, (F.col("ticker") == F.col("_ticker")) & during, "left_semi")
        changes = periods.select(F.explode(F.array(
            F.struct(F.col("from_run_id").alias("run"), F.lit(1).alias("n")),
            F.struct(F.col("to_run_id").alias("run"), F.lit(-1).alias("n")))).alias("c")
        ).groupBy("c.run").agg(F.sum("c.n")).where("run is not null").collect()
        runs = sorted(stock_jobs)
        refresh_prices_of_runs(
            store, active, requests, runs, at, [stock_jobs[run] for run in runs],
            {run: sum(n for since, n in changes if since <= run) for run in runs})


def compact_landed_bars(store: Store, landed: DataFrame, name: str = "landed_bar_archive"
                        ) -> DataFrame:
    """Write the newest complete landing per (ticker, day) as a year-partitioned archive.

    Landings are added to what the archive holds, and the newest one of a bar wins. Only the
    years that receive rows are rewritten; rerunning over the same landings changes nothing.
    """
    bars, _ = written(dedupe_landed_bars(landed), "bars")
    years = years_of(bars)
    if store.exists(name):
        archived = store.read(name, years).select(bars.columns)
        bars = newest_bars(archived.unionByName(bars))
    store.replace_years(bars, name, years)
    return store.read(name)


def quarantine_incomplete_bars(store: Store, landed: DataFrame,
                               name: str = "incomplete_bars") -> DataFrame:
    """Write the landed rows that cleaning drops to their own table."""
    store.write(incomplete_bars(landed), name)
    return store.read(name)


def write_price_versions(store: Store, landed: DataFrame, name: str = "price_versions") -> DataFrame:
    """Write every version of each landed bar, so that a report can be rerun as of any time."""
    store.write(price_versions(landed), name)
    return store.read(name)


def _all_indicators(store: Store, series: DataFrame, run_at) -> DataFrame:
    """Indicator rows for a whole price table; rows that are stored keep their creation time."""
    run_time = F.current_timestamp() if run_at is None else F.lit(run_at).cast("timestamp")
    stored_at = (store.read("daily_stock_indicator").groupBy(*schemas.KEY)
                 .agg(F.max("created_at").alias("_kept_at")))
    return (with_indicators(series).select(*schemas.INDICATOR_COLUMNS)
            .join(stored_at, schemas.KEY, "left")
            .select(*schemas.INDICATOR_COLUMNS,
                    F.coalesce("_kept_at", run_time).alias("created_at")))


def rebuild_from_landing(store: Store, landed: DataFrame, run_at=None) -> None:
    """Forced backfill: overlay the newest landings on stored prices, recompute every
    indicator, replace the whole indicator table and write the overlaid price table.

    No restart date limits the landed rows and no validation gate applies.
    """
    series, _ = written(overlay_landings(store.read("daily_stock_price"), landed, run_at), "series")
    with store.transaction():
        store.write(_all_indicators(store, series, run_at), "daily_stock_indicator")
        store.write(series, "daily_stock_price")


def repair_from_landing(store: Store, landed: DataFrame, run_at=None) -> None:
    """Bring restated prices in with the result of the forced backfill, at the cost of the changes.

    The newest landings are laid over the stored prices. Only rows that differ are written, and
    only indicators that a change reaches are computed anew: those of its day and of the ticker's
    next 119 rows. The stored indicators must fit the stored prices.
    """
    prices = store.read("daily_stock_price")
    series = overlay_landings(prices, landed, run_at)
    rows, _ = written(restated_rows(series, prices), "restated")
    indicators = with_indicators(rows).where("reached").select(*schemas.INDICATOR_COLUMNS)
    with store.transaction():
        merge_indicators_into(store, written(indicators, "indicators")[0], run_at)
        store.merge(rows.where("changed").select(*schemas.DAILY_STOCK_PRICE.names), "daily_stock_price")


def repair_stored_prices(store: Store, run_at=None, quarantine: str = "price_quarantine") -> None:
    """Keep the sound stored prices, move all other rows to a quarantine table, and fit indicators.

    The three tables change together. Quarantined rows have their ``reasons`` and are added to
    those of earlier repairs; a repair of repaired prices changes nothing.
    """
    checked, _ = written(repairs.checked_prices(store.read("daily_stock_price"), store.read("company"))
                         .withColumn("row_id", F.monotonically_increasing_id()), "checked")
    kept, _ = written(repairs.sound_prices(checked), "sound")
    prices = kept.drop("row_id")
    with store.transaction():
        store.append(repairs.set_aside(checked, kept), quarantine)
        store.write(_all_indicators(store, prices, run_at), "daily_stock_indicator")
        store.write(prices, "daily_stock_price")
