"""Backfill or incremental refresh: restart dates, fetch plan, batch and its indicators.

An incremental ticker restarts at its second-newest stored day, so each run fetches
the two newest stored days again (late corrections of those days are picked up).
Its indicators need the 119 stored rows before that day as well; with the 121-row
history tail the incremental result equals a full recompute over stored prices.

Top-k per ticker (restart dates, history tail) is a rank filter over trade dates alone; Spark
plans it as a ``WindowGroupLimit`` that prunes each map partition to the top dates before the
exchange. Rows that repeat one of those dates are sorted out after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.numeric import to_price
from tickerlake.operators.bars import LANDING, clean_bars, newest_bars
from tickerlake.operators.indicators import stored_series, with_indicators

NO_DATA_TYPE = "NoDataReturned"
NO_DATA_MSG = "no data returned from vendor"
FETCH_TASK = "extract_daily_stock_info"


def active_tickers(company: DataFrame) -> DataFrame:
    """Tickers of active companies; a NULL flag counts as inactive."""
    return company.where(F.col("is_active")).select("ticker")


def refresh_start_dates(prices: DataFrame, rows: int = schemas.REFRESH_ROWS) -> DataFrame:
    """Each stored ticker's ``rows``-th newest distinct trade_date; none with fewer dates."""
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    ranked = (prices.where(F.col("trade_date").isNotNull())
              .select("ticker", "trade_date", F.dense_rank().over(w).alias("_r")))
    # Repeats of that date share the rank; a per-ticker aggregate keeps one of them and
    # reuses the window's partitioning on ticker, so it adds no exchange.
    return (ranked.where(F.col("_r") == rows).groupBy("ticker")
            .agg(F.max("trade_date").alias("refresh_start_date")))


def plan_refresh(company: DataFrame, prices: DataFrame,
                 backfill_start=schemas.BACKFILL_START) -> DataFrame:
    """Per active ticker: start date and load mode ('incremental' or 'backfill')."""
    starts = refresh_start_dates(prices)
    return (active_tickers(company).join(starts, "ticker", "left")
            .select("ticker",
                    F.coalesce("refresh_start_date", F.lit(backfill_start)).alias("start_date"),
                    F.when(F.col("refresh_start_date").isNull(), F.lit("backfill"))
                    .otherwise(F.lit("incremental")).alias("load_mode")))


def newest_rows(prices: DataFrame, rows: int = schemas.HISTORY_ROWS,
                values: tuple[str, ...] = ("adj_close_price", "volume")) -> DataFrame:
    """The stored rows of each ticker's newest ``rows`` dates, one for each date."""
    w = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc())
    newest = (prices.where(F.col("trade_date").isNotNull())
              .select("ticker", "trade_date", "created_at", *(v for v in values if v != "created_at"),
                      F.dense_rank().over(w).alias("_r")).where(F.col("_r") <= rows))
    return stored_series(newest, values)


def history_tail(prices: DataFrame, plan: DataFrame, rows: int = schemas.HISTORY_ROWS
                 ) -> DataFrame:
    """Newest ``rows`` stored rows (one per date) of each incremental ticker."""
    incremental = plan.where(F.col("load_mode") == "incremental").select("ticker")
    return newest_rows(prices.join(incremental, "ticker", "left_semi"), rows)


def price_tail(prices: DataFrame) -> DataFrame:
    """What a refresh needs to know of the stored prices: each ticker's newest 121 rows.

    Restart dates, indicators and creation times can be taken from it as from the prices.
    """
    return newest_rows(prices, values=("adj_close_price", "volume", "created_at"))


def moved_tail(tail: DataFrame, batch: DataFrame, rows: int = schemas.HISTORY_ROWS) -> DataFrame:
    """The tail after a load; ``batch`` has the new price rows with their creation times.

    ``loaded`` is true for one row of each ticker in the batch.
    """
    columns = ["ticker", "trade_date", "adj_close_price", "volume", "created_at"]
    both = tail.select(*columns, F.lit(False).alias("_new")).unionByName(
        batch.select(*columns, F.lit(True).alias("_new")))
    w = Window.partitionBy("ticker").orderBy(F.desc("trade_date"), F.desc("_new"))
    newer = both.withColumns({
        "_after": F.lag("trade_date").over(w),
        "_any_new": F.max("_new").over(Window.partitionBy("ticker"))})
    dates = newer.where(F.col("_after").isNull() | (F.col("_after") != F.col("trade_date")))
    return (dates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= rows)
            .select(*columns, ((F.col("_r") == 1) & F.col("_any_new")).alias("loaded")))


def select_refresh_bars(landed: DataFrame, plan: DataFrame) -> DataFrame:
    """Deduplicated clean landed bars of planned tickers, from their start date on."""
    bars = (clean_bars(landed, keep=LANDING)
            .join(plan.select("ticker", "start_date"), "ticker", "inner")
            .where(F.col("trade_date") >= F.col("start_date")))
    return newest_bars(bars).select(*schemas.PRICE_COLUMNS)


def newest_days(rows: DataFrame, *by: str, n: int = schemas.REFRESH_ROWS) -> DataFrame:
    """The ``n`` newest distinct trade dates of each group, newest first, as ``days``."""
    w = Window.partitionBy(*by).orderBy(F.col("trade_date").desc())
    return (rows.where(F.col("trade_date").isNotNull())
            .select(*by, "trade_date", F.dense_rank().over(w).alias("_r")).where(F.col("_r") <= n)
            .groupBy(*by).agg(F.sort_array(F.collect_set("trade_date"), False).alias("days")))


def loadable_bars(bars: DataFrame, prices: DataFrame, n: int = schemas.REFRESH_ROWS,
                  backfill_start=schemas.BACKFILL_START) -> DataFrame:
    """The bars that a run could load if no other run came before it."""
    return bars.join(refresh_start_dates(prices, n), "ticker", "left").where(
        F.col("trade_date") >= F.coalesce("refresh_start_date", F.lit(backfill_start))
    ).drop("refresh_start_date")


def known_days(bars: DataFrame, prices: DataFrame, n: int = schemas.REFRESH_ROWS) -> DataFrame:
    """Each ticker's newest ``days`` in the stored prices (NULL ``run_id``) and in each run."""
    stored = newest_days(prices, "ticker", n=n).withColumn("run_id", F.lit(None).cast("long"))
    return stored.unionByName(newest_days(bars, "ticker", "run_id", n=n))


def restart_dates(days: DataFrame, rejected: list[int] | None = None, n: int = schemas.REFRESH_ROWS
                  ) -> DataFrame:
    """Each ticker's ``start_date`` in each run, from what ``known_days`` gives.

    It is the second-newest day among the stored prices and all earlier runs but the rejected
    ones, or NULL for a ticker that the run backfills.
    """
    earlier = Window.partitionBy("ticker").orderBy("run_id").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.when(F.col("run_id").isNull() | ~F.col("run_id").isin(rejected or []), F.col("days"))
    before = F.array_distinct(F.flatten(F.collect_list(left).over(earlier)))
    return days.select("ticker", "run_id", F.get(F.sort_array(before, False), F.lit(n - 1))
                       .alias("start_date"))


def bars_from(bars: DataFrame, starts: DataFrame) -> DataFrame:
    """The bars from their ticker's restart date in their run on, with that ``start_date``."""
    return (bars.join(starts, ["ticker", "run_id"])
            .where(F.col("start_date").isNull() | (F.col("trade_date") >= F.col("start_date"))))


def bars_by_restart(bars: DataFrame, prices: DataFrame, n: int = schemas.REFRESH_ROWS,
                    backfill_start=schemas.BACKFILL_START) -> DataFrame:
    """Clean bars of several runs, each from its ticker's restart date in that run on.

    A run restarts at the second-newest day among the stored prices and all earlier runs. Bars
    that an earlier run left out are older than that day, so they need not be told apart, and
    all runs are planned at once. ``start_date`` is NULL for a ticker that the run backfills.
    """
    bars = loadable_bars(bars, prices, n, backfill_start)
    return bars_from(bars, restart_dates(known_days(bars, prices, n), n=n))


def indicators_by_run(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """The indicators that stay after several runs, each computed from what its run knew.

    ``bars`` has one bar for each ticker, run and day, with ``start_date`` as above. The last run
    that loaded a day gives its indicators, from the values that the stored prices and the runs
    up to that one had. A backfilled ticker has nothing but the run's own bars.

    Runs load days in order, so nearly always these are the values that stay. One pass over the
    final series then gives the indicators. Only days that follow one which a later run loaded, or
    which a backfill did not know, are computed from the series as it was at their run.
    """
    bars = bars.select("ticker", "run_id", "trade_date", "volume",
                       to_price("adj_close_price").alias("adj_close_price"),
                       F.col("start_date").isNull().alias("alone"))
    stored = newest_rows(prices).withColumns({
        "run_id": F.lit(None).cast("long"), "alone": F.lit(False)})
    versions = stored.unionByName(bars)
    run = F.coalesce("run_id", F.lit(-2 ** 63))
    last = F.max_by(F.struct("adj_close_price", "volume", "run_id", "alone"), run)
    final = versions.groupBy("ticker", "trade_date").agg(last.alias("v")).select(
        "ticker", "trade_date", "v.*")

    w = Window.partitionBy("ticker").orderBy("trade_date")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changed = (run != F.lag(run).over(w)).cast("int")
    before = max(schemas.MA_WINDOWS) - 1
    marked = (with_indicators(final)
              .withColumns({"_newest": F.max(run).over(so_far), "_changed": changed})
              .withColumn("_changes", F.coalesce(F.sum("_changed").over(so_far), F.lit(0)))
              .withColumn("_own", F.col("_changes") == F.lag("_changes", before, 0).over(w))
              .where(F.col("run_id").isNotNull()))
    as_known = (F.col("_newest") <= F.col("run_id")) & (~F.col("alone") | F.col("_own"))
    settled = marked.where(as_known).select(*schemas.INDICATOR_COLUMNS)

    others = marked.where(~as_known).select("ticker", "trade_date", "alone", F.col("run_id").alias("of_run"))
    known = versions.drop("alone").join(
        others.select("ticker", "alone", "of_run").distinct(), "ticker").where(
        F.when(F.col("alone"), F.col("run_id") == F.col("of_run"))
        .otherwise(F.coalesce(F.col("run_id") <= F.col("of_run"), F.lit(True))))
    last = F.max_by(F.struct("adj_close_price", "volume"), run)
    series = known.groupBy("ticker", "of_run", "trade_date").agg(last.alias("v")).select(
        "ticker", "of_run", "trade_date", "v.*")
    rows = with_indicators(series, partition=["ticker", "of_run"]).join(
        others.drop("alone"), ["ticker", "of_run", "trade_date"], "left_semi")
    return settled.unionByName(rows.select(*schemas.INDICATOR_COLUMNS))


def missing_tickers(plan: DataFrame, landed: DataFrame) -> DataFrame:
    """Planned tickers with no landed row at all, as NoDataReturned fetch errors."""
    return (plan.select("ticker").join(landed.select("ticker").distinct(), "ticker", "left_anti")
            .select("ticker", F.lit("extract").alias("pipeline_step"),
                    F.lit(FETCH_TASK).alias("task_name"),
                    F.lit(NO_DATA_TYPE).alias("error_type"),
                    F.lit(NO_DATA_MSG).alias("error_msg")))


def compute_indicators(batch: DataFrame, plan: DataFrame, prices: DataFrame) -> DataFrame:
    """Indicators of the batch's rows over stored history overlaid by the batch.

    Incremental tickers: the stored tail where batch rows replace stored rows of the
    same date, plus new dates. Backfill tickers: the batch alone. Batch adjusted closes
    are rounded to storage scale first, so backfill and incremental results agree.
    Only batch rows get output; stored dates missing from the batch still feed windows.
    """
    new = batch.select("ticker", "trade_date", to_price("adj_close_price").alias("adj_close_price"),
                       "volume", F.lit(True).alias("_new"))
    old = history_tail(prices, plan).select("ticker", "trade_date", "adj_close_price", "volume",
                                            F.lit(False).alias("_new"))
    # A batch row replaces the stored row of its date: within the per-ticker ordering the
    # batch row sorts last among rows of one date, and only the last row of a date stays.
    w = Window.partitionBy("ticker").orderBy("trade_date", "_new")
    nxt = F.lead("trade_date").over(w)
    series = (new.unionByName(old).select("*", nxt.alias("_next"))
              .where(F.col("_next").isNull() | (F.col("_next") != F.col("trade_date")))
              .drop("_next"))
    return (with_indicators(series).where(F.col("_new"))
            .select(*schemas.INDICATOR_COLUMNS))
