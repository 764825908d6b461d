"""Reports over whole price histories: volatility, months, sectors, betas and missing days.

Sums of returns and of their products are exact integers, so results do not depend on how
the rows are partitioned, and equal returns have a deviation of exactly zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.numeric import (RETURN_SCALE, daily_return_of, from_units,
                                          rounded_mean_units, to_units)
from tickerlake.functions.text import trade_date_of
from tickerlake.operators.bars import clean_bars, complete
from tickerlake.operators.indicators import backfill_indicators, stored_series
from tickerlake.operators.reports import rebuild_indicators
from tickerlake.schemas import PRICE_VALUE_COLUMNS, RETURN

VOLATILITY_WINDOWS = (20, 60)
BENCHMARK_TICKER = "ZQIDX"


def _return_units(column: str = "daily_return") -> Column:
    return to_units(F.col(column), RETURN_SCALE).cast("decimal(11,0)")


def rolling_volatility(prices: DataFrame, windows: tuple[int, ...] = VOLATILITY_WINDOWS) -> DataFrame:
    """Sample standard deviation of the last N daily returns, current row included.

    NULL until N rows exist or while one of the N returns is NULL.
    """
    series = Window.partitionBy("ticker").orderBy("trade_date")
    x, deviations = F.col("_x"), []
    for n in windows:
        last = series.rowsBetween(1 - n, Window.currentRow)
        total = F.sum(x).over(last)
        spread = (F.sum(x * x).over(last) * n - total * total).cast("double")
        deviations.append(F.when(F.count(x).over(last) == n, F.sqrt(spread / (n * (n - 1)))
                                 / 10 ** RETURN_SCALE).alias(f"vol{n}"))
    returns = backfill_indicators(prices).select("ticker", "trade_date", _return_units().alias("_x"))
    return returns.select("ticker", "trade_date", *deviations)


def monthly_bars(prices: DataFrame) -> DataFrame:
    """One bar for each ticker and month with rows, and its return on the previous bar."""
    series = stored_series(prices, ("open_price", "high_price", "low_price", "close_price",
                                    "adj_close_price", "volume"))
    months = series.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.count("*").alias("n_days"), F.min_by("open_price", "trade_date").alias("open_price"),
        F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.max_by("close_price", "trade_date").alias("close_price"),
        F.max_by("adj_close_price", "trade_date").alias("adj_close_price"),
        F.try_sum("volume").alias("volume"))
    units = to_units("adj_close_price")
    before = F.lag(units).over(Window.partitionBy("ticker").orderBy("month"))
    return (months.withColumns({"_units": units, "_before": before})
            .withColumn("monthly_return", daily_return_of(F.col("_units"), F.col("_before")))
            .drop("_units", "_before"))


def sector_performance(company: DataFrame, prices: DataFrame) -> DataFrame:
    """Mean daily return of each sector's tickers, and how many rose and fell.

    A company's present sector holds for all its days, also after it left the list.
    """
    returns = backfill_indicators(prices).where("daily_return is not null")
    r, n = F.col("daily_return"), F.count("*")
    mean = rounded_mean_units(F.sum(to_units(r, RETURN_SCALE)), n)
    return (returns.join(company.select("ticker", "sector"), "ticker")
            .groupBy("trade_date", "sector")
            .agg(n.alias("n_tickers"), from_units(mean, RETURN_SCALE, RETURN).alias("avg_return"),
                 F.count_if(r > 0).alias("n_up"), F.count_if(r < 0).alias("n_down")))


def benchmark_betas(prices: DataFrame, landed: DataFrame,
                    benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Beta and correlation of every ticker's daily returns with those of a benchmark.

    Returns come from stored prices overlaid by the newest landings. Only days on which both
    have a return count, and a ticker needs two of them.
    """
    returns = rebuild_indicators(prices, landed).where("daily_return is not null")
    market = returns.where(F.col("ticker") == benchmark).select(
        "trade_date", _return_units().alias("x"))
    pairs = (returns.where(F.col("ticker") != benchmark)
             .select("ticker", "trade_date", _return_units().alias("y")).join(market, "trade_date"))
    x, y, n = F.col("x"), F.col("y"), F.count("*")

    def moment(a: Column, b: Column) -> Column:
        return (F.sum(a * b) * n - F.sum(a) * F.sum(b)).cast("double")

    sums = pairs.groupBy("ticker").agg(n.alias("n_days"), moment(x, x).alias("xx"),
                                       moment(x, y).alias("xy"), moment(y, y).alias("yy"))
    return sums.where("n_days > 1").select(
        "ticker", "n_days", F.try_divide("xy", "xx").alias("beta"),
        F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy")).alias("correlation"))


def price_gaps(prices: DataFrame, landed: DataFrame) -> DataFrame:
    """Runs of trading days that a ticker's stored and landed history lacks.

    A trading day is one on which any ticker has a row. ``n_incomplete`` counts the missing
    days for which a bar landed but lacked a field. The calendar is numbered in one task; it
    has a row for each trading day, however many tickers there are.
    """
    seen = (prices.select("ticker", "trade_date", F.lit(True).alias("whole"))
            .union(landed.select("ticker", trade_date_of(F.col("bar_date")), complete(landed)))
            .where("trade_date is not null")
            .groupBy("ticker", "trade_date").agg(F.max("whole").alias("whole")))
    calendar = Window.orderBy("trade_date")
    days = seen.where("whole").select("trade_date").distinct().select(
        "trade_date", F.row_number().over(calendar).alias("number"),
        F.lag("trade_date").over(calendar).alias("day_before"),
        F.lead("trade_date").over(calendar).alias("day_after"))
    series = Window.partitionBy("ticker").orderBy("trade_date")
    dropped = F.count_if(~F.col("whole")).over(series.rowsBetween(Window.unboundedPreceding, 0))
    rows = seen.join(days, "trade_date").withColumn("dropped", dropped).where("whole")
    return (rows.select("ticker", F.lag("day_after").over(series).alias("gap_start"),
                        F.col("day_before").alias("gap_end"),
                        (F.col("number") - F.lag("number").over(series) - 1).cast("long").alias("n_missing"),
                        (F.col("dropped") - F.lag("dropped").over(series)).alias("n_incomplete"))
            .where("n_missing > 0"))


def price_versions(landed: DataFrame) -> DataFrame:
    """Every version of each daily bar, with the time from which it was known and its end.

    A bar counts from when it landed, whatever its run. Landings that repeat the same prices and
    volume are one version; values that come back after a change start a new one. ``valid_to`` is
    NULL on the newest version. The window holds the landings of one bar, so a ticker that every
    run fetches in full spreads over its days.
    """
    values = [*PRICE_VALUE_COLUMNS, "volume", "ohlc_valid"]
    landings = clean_bars(landed, keep=("landed_at", "request_id")).groupBy(
        "ticker", "trade_date", "landed_at").agg(F.max_by(F.struct(*values), "request_id").alias("v"))
    bar = Window.partitionBy("ticker", "trade_date").orderBy("landed_at")
    changed = landings.withColumn("before", F.lag("v").over(bar)).where(
        ~F.col("v").eqNullSafe(F.col("before")))
    return changed.select("ticker", "trade_date", F.col("landed_at").alias("valid_from"),
                          F.lead("landed_at").over(bar).alias("valid_to"), "v.*")
