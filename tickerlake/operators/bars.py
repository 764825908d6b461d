"""Landed bars → typed price rows: completeness, OHLC flag, day and volume parsing.

None of these operators shuffles except the ones that group: ``dedupe_landed_bars``
groups by (ticker, trade_date) with map-side partial aggregation, so a ticker that is
landed many times over (a benchmark fund fetched in full by every run) is collapsed
before the exchange and its rows spread over dates rather than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.numeric import is_missing
from tickerlake.functions.text import trade_date_of
from tickerlake.sources.landing import standardize_bars

# Landing fields that must be present, in the order they are reported.
REQUIRED_FIELDS = ["ticker", "bar_date", "open_px", "high_px", "low_px", "close_px",
                   "adj_close_px", "volume"]
_TYPES = {f.name: f.dataType for f in schemas.LANDED_BARS.fields}


def _missing(field: str) -> Column:
    return is_missing(field, _TYPES[field])


def complete(landed: DataFrame) -> Column:
    """True when none of the required landing fields is NULL or NaN."""
    cond = None
    for f in REQUIRED_FIELDS:
        c = ~_missing(f)
        cond = c if cond is None else cond & c
    return cond


def ohlc_valid(open_: Column, high: Column, low: Column, close: Column) -> Column:
    """Open and close both within [low, high], bounds included; false when high < low."""
    return open_.between(low, high) & close.between(low, high)


def clean_bars(landed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed price rows from complete landed bars; repeats and flagged rows are kept.

    ``keep`` names extra landing columns to carry along (e.g. landed_at, request_id).
    """
    bars = landed.where(complete(landed))
    return bars.select(
        F.col("ticker"),
        trade_date_of(F.col("bar_date")).alias("trade_date"),
        F.col("open_px").alias("open_price"),
        F.col("high_px").alias("high_price"),
        F.col("low_px").alias("low_price"),
        F.col("close_px").alias("close_price"),
        F.col("adj_close_px").alias("adj_close_price"),
        F.col("volume").cast(T.LongType()).alias("volume"),
        ohlc_valid(F.col("open_px"), F.col("high_px"), F.col("low_px"),
                   F.col("close_px")).alias("ohlc_valid"),
        *[F.col(c) for c in keep],
    )


#: Columns that tell which landing of a bar is the newest.
LANDING = ("landed_at", "request_id")


def incomplete_bars(landed: DataFrame) -> DataFrame:
    """The landed rows that ``clean_bars`` drops, naming the missing fields."""
    missing = F.concat_ws(",", *[F.when(_missing(f), F.lit(f)) for f in REQUIRED_FIELDS])
    return (landed.where(~complete(landed))
            .select("request_id", "run_id", "ticker", F.col("bar_date").alias("date_text"),
                    missing.alias("missing")))


def dedupe_landed_bars(landed: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the newest complete landing.

    Newest is the latest landed_at, then the highest request_id. Incomplete rows never
    win.
    """
    return newest_bars(clean_bars(landed, keep=LANDING))


def newest_bars(cleaned: DataFrame, order: tuple[str, ...] = LANDING) -> DataFrame:
    """The newest landing of each (ticker, trade_date) among cleaned bars.

    ``order`` names the columns that rank them. ``max_by`` aggregates partially before the
    shuffle.
    """
    values = [c for c in schemas.PRICE_COLUMNS if c not in schemas.KEY] + list(LANDING)
    best = F.max_by(F.struct(*values), F.struct(*order))
    return (cleaned.groupBy(*schemas.KEY).agg(best.alias("b"))
            .select(*schemas.KEY, *[F.col(f"b.{c}").alias(c) for c in values]))


def batch_tickers(landed: DataFrame) -> DataFrame:
    """Per stock run: distinct tickers and rows landed, repeats and incomplete rows included."""
    return landed.groupBy("run_id").agg(
        F.count_distinct("ticker").alias("n_tickers"), F.count(F.lit(1)).alias("n_rows"))


def quality_counts(landed: DataFrame) -> DataFrame:
    """Per stock run: rows landed, dropped as incomplete, kept, flagged invalid, zero volume."""
    ok = complete(landed)
    valid = ohlc_valid(F.col("open_px"), F.col("high_px"), F.col("low_px"), F.col("close_px"))
    zero = F.col("volume").cast(T.LongType()) == 0
    n_rows = F.count(F.lit(1))
    n_incomplete = F.count_if(~ok)
    return landed.groupBy("run_id").agg(
        n_rows.alias("n_rows"),
        n_incomplete.alias("n_incomplete"),
        (n_rows - n_incomplete).alias("n_kept"),
        F.count_if(ok & ~valid).alias("n_invalid"),
        F.count_if(ok & F.when(ok, zero)).alias("n_zero_volume"),
    )


__all__ = ["standardize_bars", "clean_bars", "incomplete_bars", "dedupe_landed_bars", "newest_bars", "LANDING",
           "batch_tickers", "quality_counts", "complete", "ohlc_valid"]
