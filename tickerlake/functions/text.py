"""Scalar text helpers for tickers, company names and trading days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vendor_ticker(symbol: Column) -> Column:
    """Listing form to vendor form: every '.' becomes '-' (``ABCD.B`` → ``ABCD-B``)."""
    return F.replace(symbol, F.lit("."), F.lit("-"))


def company_name(long_name: Column, short_name: Column, ticker: Column) -> Column:
    """Long name, else short name, else the ticker. Only NULL and '' count as missing."""
    return F.coalesce(F.nullif(long_name, F.lit("")), F.nullif(short_name, F.lit("")), ticker)


def trade_date_of(bar_date: Column) -> Column:
    """The calendar day in the first ten characters; an offset suffix does not move it."""
    return F.substring(bar_date, 1, 10).cast("date")


def longer_than(c: Column, n: int) -> Column:
    """Length in characters above ``n``; NULL input breaks nothing."""
    return F.char_length(c) > n


def key_text(ticker: Column, trade_date: Column) -> Column:
    """Two-part key as text: ticker, '|', date as YYYY-MM-DD."""
    return F.concat(ticker, F.lit("|"), F.date_format(trade_date, "yyyy-MM-dd"))
