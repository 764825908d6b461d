"""Named queries over a folder of stored and landed tables.

Each function takes a session and the folder that holds the tables
(``<root>/<table>.parquet``) and returns a lazy DataFrame with the columns documented
by the operator it wraps. Nothing is collected; the caller triggers execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import audit, bars, companies, incremental, indicators
from tickerlake.operators import quality, repairs, series_reports
from tickerlake.session import written
from tickerlake.sources.landing import standardize_bars as _standardize
from tickerlake.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Indicators over stored prices.

def backfill_indicators(spark: SparkSession, root: str) -> DataFrame:
    return indicators.backfill_indicators(_t(spark, root).daily_stock_price)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return indicators.daily_returns(_t(spark, root).daily_stock_price)


def volume_change_rates(spark: SparkSession, root: str) -> DataFrame:
    return indicators.volume_change_rates(_t(spark, root).daily_stock_price)


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    return indicators.moving_averages(_t(spark, root).daily_stock_price)


# Landed bars.

def standardize_bars(spark: SparkSession, root: str) -> DataFrame:
    return _standardize(_t(spark, root).landed_bars)


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.clean_bars(_t(spark, root).landed_bars)


def incomplete_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.incomplete_bars(_t(spark, root).landed_bars)


def dedupe_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    return bars.dedupe_landed_bars(_t(spark, root).landed_bars)


def batch_tickers(spark: SparkSession, root: str) -> DataFrame:
    return bars.batch_tickers(_t(spark, root).landed_bars)


def quality_counts(spark: SparkSession, root: str) -> DataFrame:
    return bars.quality_counts(_t(spark, root).landed_bars)


# Refresh planning and the batch.

def active_tickers(spark: SparkSession, root: str) -> DataFrame:
    return incremental.active_tickers(_t(spark, root).company)


def refresh_start_dates(spark: SparkSession, root: str) -> DataFrame:
    return incremental.refresh_start_dates(_t(spark, root).daily_stock_price)


def plan_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return incremental.plan_refresh(t.company, t.daily_stock_price)


def history_tail(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return incremental.history_tail(t.daily_stock_price, plan_refresh(spark, root))


def select_refresh_bars(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return incremental.select_refresh_bars(t.landed_bars, plan_refresh(spark, root))


def missing_tickers(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return incremental.missing_tickers(plan_refresh(spark, root), t.landed_bars)


def compute_indicators(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    plan = plan_refresh(spark, root)
    batch = incremental.select_refresh_bars(t.landed_bars, plan)
    return incremental.compute_indicators(batch, plan, t.daily_stock_price)


def validate_price_batch(spark: SparkSession, root: str) -> DataFrame:
    return quality.validate_price_batch(select_refresh_bars(spark, root))


# Merges.


# Company runs.


def listed_tickers(spark: SparkSession, root: str) -> DataFrame:
    return companies.listed_tickers(_t(spark, root).constituent_pages)


def resolve_profile_attempts(spark: SparkSession, root: str) -> DataFrame:
    return companies.resolve_profile_attempts(_t(spark, root).profile_responses)


def company_profiles(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return companies.company_profiles(t.constituent_pages, t.profile_responses)


def company_run_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return companies.company_run_summary(t.constituent_pages, t.profile_responses)


def company_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each company; the pages are parsed once and their symbols written down."""
    t = _t(spark, root)
    pages = t.constituent_pages
    listed, _ = written(companies.listed_symbols(pages), "listed")
    return companies.company_history(pages.select("run_id", "fetched_at"), listed,
                                     t.profile_responses)


def membership_changes(spark: SparkSession, root: str) -> DataFrame:
    return companies.membership_changes(_t(spark, root).constituent_pages)


# Audit.

def resolve_bar_attempts(spark: SparkSession, root: str) -> DataFrame:
    return audit.resolve_bar_attempts(_t(spark, root).bar_requests).drop("requested_at")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audit.run_summary(t.bar_requests, t.landed_bars)


def append_errors(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audit.append_errors(t.etl_error_log, audit.fetch_errors(t.bar_requests))


def start_job(spark: SparkSession, root: str, job_name: str = "stock_etl", at=None) -> DataFrame:
    return audit.start_job(_t(spark, root).etl_job_history, job_name, at)


def finish_job(spark: SparkSession, root: str, at=None) -> DataFrame:
    t = _t(spark, root)
    return audit.finish_job(t.etl_job_history, run_summary(spark, root), at)


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audit.error_summary(t.etl_error_log, t.etl_job_history)


def job_durations(spark: SparkSession, root: str) -> DataFrame:
    return audit.job_durations(_t(spark, root).etl_job_history)


def failing_tickers(spark: SparkSession, root: str) -> DataFrame:
    return audit.failing_tickers(_t(spark, root).bar_requests)


def late_landings(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audit.late_landings(t.landed_bars, t.etl_job_history)


def landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return audit.landing_reconciliation(t.bar_requests, t.landed_bars)


# Storage rules.

def price_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.price_violations(_t(spark, root).daily_stock_price)


def indicator_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.indicator_violations(_t(spark, root).daily_stock_indicator)


def company_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.company_violations(_t(spark, root).company)


def job_history_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.job_history_violations(_t(spark, root).etl_job_history)


def error_log_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.error_log_violations(_t(spark, root).etl_error_log)


def _five(t: Tables):
    return (t.daily_stock_price, t.daily_stock_indicator, t.company, t.etl_job_history,
            t.etl_error_log)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(*_five(_t(spark, root)))


def orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows(*_five(_t(spark, root)))


# Reports.


def repair_stored_prices(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    checked = repairs.checked_prices(t.daily_stock_price, t.company)
    return repairs.sound_prices(checked).select(*t.daily_stock_price.columns)


# Reports over whole price histories.

def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    return series_reports.rolling_volatility(_t(spark, root).daily_stock_price)


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    return series_reports.monthly_bars(_t(spark, root).daily_stock_price)


def sector_performance(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return series_reports.sector_performance(t.company, t.daily_stock_price)


def benchmark_betas(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return series_reports.benchmark_betas(t.daily_stock_price, t.landed_bars)


def price_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return series_reports.price_gaps(t.daily_stock_price, t.landed_bars)


def price_versions(spark: SparkSession, root: str) -> DataFrame:
    return series_reports.price_versions(_t(spark, root).landed_bars)
