"""Repair of stored prices: sound rows stay, one for each day, and all others are set aside.

A row is sound if it keeps every rule of the price table, once its OHLC flag is taken anew from
its prices, and if its ticker has a company. No value is guessed: a day without a sound row is
left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators.quality import price_rules

NO_COMPANY = "no_company"
REPLACED = "replaced"


def checked_prices(prices: DataFrame, company: DataFrame) -> DataFrame:
    """Every price row with its flag taken anew and ``reasons``, the names of the rules it breaks."""
    within = (F.col("open_price").between(F.col("low_price"), F.col("high_price"))
              & F.col("close_price").between(F.col("low_price"), F.col("high_price")))
    known = company.select("ticker").distinct().withColumn("_known", F.lit(True))
    rules = price_rules() | {NO_COMPANY: F.col("_known").isNull()}
    broken = [F.when(rule, F.lit(name)) for name, rule in rules.items()]
    return (prices.withColumn("ohlc_valid", F.coalesce(within, F.lit(False)))
            .join(known, "ticker", "left")
            .withColumn("reasons", F.array_compact(F.array(*broken))).drop("_known"))


def sound_prices(checked: DataFrame) -> DataFrame:
    """The newest sound row of each ticker and day; of equally new ones, that with greater values.

    Repeated rows are reduced before the exchange, so a key that occurs very often is no burden.
    """
    values = [c for c in checked.columns if c not in (*schemas.KEY, "created_at", "reasons")]
    newest = F.max(F.struct("created_at", *values)).alias("row")
    best = checked.where(F.size("reasons") == 0).groupBy(*schemas.KEY).agg(newest)
    return best.select(*schemas.KEY, "row.*").select([c for c in checked.columns if c != "reasons"])


def set_aside(checked: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows that were not kept, with their reasons; both frames have a ``row_id``.

    A sound row that gave way to another one of its day has the reason ``replaced``.
    """
    rest = checked.join(kept.select("row_id"), "row_id", "left_anti").drop("row_id")
    return rest.withColumn("reasons", F.when(F.size("reasons") == 0, F.array(F.lit(REPLACED)))
                           .otherwise(F.col("reasons")))
