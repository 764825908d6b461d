"""Table and frame schemas, column lists and job parameters.

Stored tables follow the relational layout of the loader: prices and indicators are
keyed by (ticker, trade_date), the company dimension by ticker, and the audit tables
by job_id and error_id. Decimal types carry the storage scale, so every value that
reaches a stored table is rounded exactly once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)
RETURN = T.DecimalType(10, 6)

KEY = ["ticker", "trade_date"]

# Column names of the frames passed between operators, in storage order.
VENDOR_BAR_COLUMNS = ["ticker", "bar_date", "open_px", "high_px", "low_px", "close_px",
                      "adj_close_px", "volume"]
PRICE_VALUE_COLUMNS = ["open_price", "high_price", "low_price", "close_price", "adj_close_price"]
PRICE_COLUMNS = ["ticker", "trade_date", *PRICE_VALUE_COLUMNS, "volume", "ohlc_valid"]
INDICATOR_VALUE_COLUMNS = ["daily_return", "volume_change_rate", "ma5", "ma20", "ma60", "ma120"]
INDICATOR_COLUMNS = ["ticker", "trade_date", *INDICATOR_VALUE_COLUMNS]
COMPANY_ATTRIBUTES = ["company_name", "sector", "industry", "country", "exchange"]
COMPANY_COLUMNS = ["ticker", *COMPANY_ATTRIBUTES, "is_active"]
JOB_COLUMNS = ["job_id", "job_name", "started_at", "ended_at", "job_status", "total_record",
               "success_record", "failed_record"]
ERROR_COLUMNS = ["error_id", "job_id", "ticker", "pipeline_step", "task_name", "error_type",
                 "error_msg", "occurred_at"]

# Job parameters.
BACKFILL_START = _dt.date(2015, 1, 1)   # first day fetched for a ticker with no restart date
REFRESH_ROWS = 2                        # newest stored days fetched again by an incremental run
MA_WINDOWS = (5, 20, 60, 120)           # moving-average lengths, in rows
MAX_ATTEMPTS = 3                        # fetch attempts per ticker and run
HISTORY_ROWS = max(MA_WINDOWS) - 1 + REFRESH_ROWS  # stored rows an incremental ticker needs

# Value domains of the audit tables.
JOB_STATUSES = ["running", "success", "failed", "partial_success"]
PIPELINE_STEPS = ["extract", "transform", "load"]

# Text length limits of the stored tables (characters).
LENGTH_LIMITS = {
    "ticker": 10, "company_name": 200, "sector": 100, "industry": 100, "country": 50,
    "exchange": 50, "job_name": 100, "pipeline_step": 20, "task_name": 100, "error_type": 100,
}


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANDED_BARS = _struct([
    ("request_id", T.LongType()), ("run_id", T.LongType()), ("ticker", T.StringType()),
    ("bar_date", T.StringType()), ("open_px", T.DoubleType()), ("high_px", T.DoubleType()),
    ("low_px", T.DoubleType()), ("close_px", T.DoubleType()), ("adj_close_px", T.DoubleType()),
    ("volume", T.DoubleType()), ("landed_at", T.TimestampType()),
])

BAR_REQUESTS = _struct([
    ("request_id", T.LongType()), ("run_id", T.LongType()), ("ticker", T.StringType()),
    ("attempt", T.IntegerType()), ("start_date", T.DateType()), ("requested_at", T.TimestampType()),
    ("outcome", T.StringType()), ("error_type", T.StringType()), ("error_msg", T.StringType()),
    ("row_count", T.IntegerType()),
])

DAILY_STOCK_PRICE = _struct([
    ("ticker", T.StringType()), ("trade_date", T.DateType()),
    *[(c, PRICE) for c in PRICE_VALUE_COLUMNS],
    ("volume", T.LongType()), ("ohlc_valid", T.BooleanType()), ("created_at", T.TimestampType()),
])

DAILY_STOCK_INDICATOR = _struct([
    ("ticker", T.StringType()), ("trade_date", T.DateType()), ("daily_return", RETURN),
    ("volume_change_rate", PRICE), ("ma5", PRICE), ("ma20", PRICE), ("ma60", PRICE),
    ("ma120", PRICE), ("created_at", T.TimestampType()),
])

COMPANY = _struct([
    ("ticker", T.StringType()), ("company_name", T.StringType()), ("sector", T.StringType()),
    ("industry", T.StringType()), ("country", T.StringType()), ("exchange", T.StringType()),
    ("is_active", T.BooleanType()),
])

CONSTITUENT_PAGES = _struct([
    ("page_id", T.LongType()), ("run_id", T.LongType()), ("segment", T.IntegerType()),
    ("fetched_at", T.TimestampType()), ("url", T.StringType()), ("html", T.StringType()),
])

PROFILE_RESPONSES = _struct([
    ("response_id", T.LongType()), ("run_id", T.LongType()), ("ticker", T.StringType()),
    ("attempt", T.IntegerType()), ("requested_at", T.TimestampType()), ("payload", T.StringType()),
    ("error_type", T.StringType()), ("error_msg", T.StringType()),
])

ETL_JOB_HISTORY = _struct([
    ("job_id", T.LongType()), ("job_name", T.StringType()), ("started_at", T.TimestampType()),
    ("ended_at", T.TimestampType()), ("job_status", T.StringType()),
    ("total_record", T.IntegerType()), ("success_record", T.IntegerType()),
    ("failed_record", T.IntegerType()),
])

ETL_ERROR_LOG = _struct([
    ("error_id", T.LongType()), ("job_id", T.LongType()), ("ticker", T.StringType()),
    ("pipeline_step", T.StringType()), ("task_name", T.StringType()),
    ("error_type", T.StringType()), ("error_msg", T.StringType()),
    ("occurred_at", T.TimestampType()),
])

# Profile keys read from a lookup payload.
PROFILE_PAYLOAD = _struct([
    ("longName", T.StringType()), ("shortName", T.StringType()), ("sector", T.StringType()),
    ("industry", T.StringType()), ("country", T.StringType()), ("exchange", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "landed_bars": LANDED_BARS,
    "bar_requests": BAR_REQUESTS,
    "daily_stock_price": DAILY_STOCK_PRICE,
    "daily_stock_indicator": DAILY_STOCK_INDICATOR,
    "company": COMPANY,
    "constituent_pages": CONSTITUENT_PAGES,
    "profile_responses": PROFILE_RESPONSES,
    "etl_job_history": ETL_JOB_HISTORY,
    "etl_error_log": ETL_ERROR_LOG,
}

# Tables stored partitioned by the year of trade_date, so merges rewrite only touched years.
YEAR_PARTITIONED = {"daily_stock_price", "daily_stock_indicator", "landed_bar_archive"}

# Key of each stored table; newer rows replace those of the same key.
KEYS = {"daily_stock_price": KEY, "daily_stock_indicator": KEY, "company": ["ticker"],
        "etl_job_history": ["job_id"], "etl_error_log": ["error_id"], "stream_runs": ["run_id"]}

# Tables that other systems add files to.
LANDING_TABLES = {"landed_bars", "bar_requests", "constituent_pages", "profile_responses"}

# State that is derived from a table and no longer holds once the table changes.
DERIVED = {"daily_stock_price": ["price_tail"]}
