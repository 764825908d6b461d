"""Daily return, volume change and moving averages over per-ticker daily series.

Time is counted in rows: a ticker's series is its rows in trade_date order, with no
calendar and no gap filling, and rows flagged invalid count like any other.

Plan shape: the six indicators share one exchange on ``ticker`` and one sort. Moving
averages are differences of running sums (O(1) per row) instead of sliding frames
(O(window) per row): a running frame and ``lag`` are evaluated in one Window operator,
the lagged running sums in a second Window operator over the same ordering, so no
second exchange or sort is planned. All arithmetic is on exact longs.

Each window partition holds one ticker's deduplicated series, i.e. at most one row per
trading day (about 252 a year), however large the tables grow; repeated stored keys and
repeated landings are collapsed by a partial aggregation on (ticker, trade_date) first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.numeric import (PRICE, daily_return_of, from_units,
                                          rounded_mean_units, to_units, volume_change_of)



def _earliest():
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def latest_per_key(df: DataFrame, key: list[str], order: str, values: list[str]) -> DataFrame:
    """One row per ``key``: the values of the row with the greatest ``order``.

    A NULL ``order`` ranks below any value. Ties return any one row. Aggregates
    partially before the shuffle, so repeated keys cost no extra exchange volume.
    """
    best = F.max_by(F.struct(*values), F.coalesce(F.col(order), _earliest()))
    return (df.groupBy(*key).agg(best.alias("_v"))
            .select(*key, *[F.col(f"_v.{c}").alias(c) for c in values]))


def stored_series(prices: DataFrame, values: tuple[str, ...] = ("adj_close_price", "volume")
                  ) -> DataFrame:
    """One stored price row per (ticker, trade_date): the one created last (ties: any).

    The pick is made inside the per-ticker ordering the indicator windows use (a row is
    dropped when the next row has the same date), so deduplication and the windows
    share one exchange and one sort.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date", F.coalesce("created_at", _earliest()))
    nxt = F.lead("trade_date").over(w)
    return (prices.where(F.col("trade_date").isNotNull())
            .select("ticker", "trade_date", *values, nxt.alias("_next"))
            .where(F.col("_next").isNull() | (F.col("_next") != F.col("trade_date")))
            .drop("_next"))


def with_indicators(series: DataFrame, price: str = "adj_close_price", volume: str = "volume",
                    windows: tuple[int, ...] = schemas.MA_WINDOWS,
                    partition: str | list[str] = "ticker", order: str = "trade_date") -> DataFrame:
    """Add daily_return, volume_change_rate and ma<N> for each N in ``windows``.

    ``price`` must be ``decimal(12,4)`` and ``volume`` a long. daily_return is
    p / previous p - 1 to 6 decimals and volume_change_rate v / previous v - 1 to 4,
    NULL on the first row or after a zero. ma<N> is the mean of the last N prices,
    current row included, to 4 decimals; NULL until N rows exist or while the window
    holds a NULL. Rounding is half away from zero; too-large values are NULL.
    """
    w = Window.partitionBy(partition).orderBy(order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = to_units(F.col(price))
    staged = series.select(
        "*",
        u.alias("_u"),
        F.lag(u, 1).over(w).alias("_u_prev"),
        F.lag(F.col(volume), 1).over(w).alias("_v_prev"),
        F.coalesce(F.sum(u).over(running), F.lit(0)).alias("_cs"),
        F.count(u).over(running).alias("_cn"),
    )
    averages = []
    for n in windows:
        total = F.col("_cs") - F.lag("_cs", n, 0).over(w)
        count = F.col("_cn") - F.lag("_cn", n, 0).over(w)
        averages.append(
            F.when(count == n, from_units(rounded_mean_units(total, n), 4, PRICE)).alias(f"ma{n}"))
    out = staged.select(
        "*",
        daily_return_of(F.col("_u"), F.col("_u_prev")).alias("daily_return"),
        volume_change_of(F.col(volume), F.col("_v_prev")).alias("volume_change_rate"),
        *averages,
    )
    return out.drop("_u", "_u_prev", "_v_prev", "_cs", "_cn")


def backfill_indicators(prices: DataFrame) -> DataFrame:
    """All six indicators for every stored (ticker, trade_date), recomputed from prices."""
    return with_indicators(stored_series(prices)).select(*schemas.INDICATOR_COLUMNS)


def daily_returns(prices: DataFrame) -> DataFrame:
    return backfill_indicators(prices).select("ticker", "trade_date", "daily_return")


def volume_change_rates(prices: DataFrame) -> DataFrame:
    return backfill_indicators(prices).select("ticker", "trade_date", "volume_change_rate")


def moving_averages(prices: DataFrame) -> DataFrame:
    return backfill_indicators(prices).select(
        "ticker", "trade_date", *[f"ma{n}" for n in schemas.MA_WINDOWS])
