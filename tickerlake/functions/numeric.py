"""Exact decimal arithmetic for stored prices and indicators.

Stored prices are ``decimal(12,4)``; their unscaled values ("units" of 0.0001) fit in a
64-bit integer, so sums, means and relative changes are computed on longs and rounded
half away from zero in integer arithmetic. This is exact, stays inside whole-stage
code generation, and gives the same digits on every engine and partitioning, unlike
averaging doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schemas import PRICE, RETURN

PRICE_SCALE = 4
RETURN_SCALE = 6
# Largest magnitude (exclusive) whose operands can be scaled on longs without overflow.
_LONG_SAFE = 200_000_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: Column) -> Column:
    """Integer division of longs, truncating toward zero."""
    return F.call_function("div", a, b)


def to_units(price: Column | str, scale: int = PRICE_SCALE) -> Column:
    """Unscaled long of a decimal with ``scale`` digits (exact)."""
    return (_col(price) * F.lit(10 ** scale)).cast(T.LongType())


def from_units(units: Column, scale: int, dtype: T.DecimalType) -> Column:
    """Decimal of ``units`` × 10^-scale; NULL when it does not fit ``dtype``."""
    step = F.lit(Decimal(1).scaleb(-scale))
    return (units.cast(T.DecimalType(20, 0)) * step).try_cast(dtype)


def to_price(value: Column | str) -> Column:
    """A double or decimal as ``decimal(12,4)``, rounded half away from zero.

    Doubles are rounded from their shortest decimal form. NaN, infinity and values too
    large for the type become NULL; the storage rules report them.
    """
    return _col(value).try_cast(PRICE)


def rounded_mean_units(total: Column, n: int) -> Column:
    """Mean of ``n`` values whose sum is ``total`` units, rounded half away from zero."""
    magnitude = idiv(F.abs(total) * 2 + n, F.lit(2 * n))
    return F.when(total < 0, -magnitude).otherwise(magnitude)


def rounded_change_units(x: Column, y: Column, scale: int) -> Column:
    """(x / y - 1) × 10^scale rounded half away from zero, for long x and y.

    NULL when either is NULL or y is 0. Operands within ±2·10^14 use long arithmetic;
    larger ones take an exact decimal path.
    """
    d = x - y
    negative = (d < 0) != (y < 0)
    s = 10 ** scale
    small = (F.abs(x) < _LONG_SAFE) & (F.abs(y) < _LONG_SAFE)
    long_q = idiv(F.abs(d) * (2 * s) + F.abs(y), F.abs(y) * 2)
    big = T.DecimalType(38, 0)
    num = F.abs(d).cast(big) * F.lit(2 * s) + F.abs(y).cast(big)
    den = F.abs(y).cast(big) * F.lit(2)
    big_q = F.when(num < den * F.lit(10 ** 18), idiv(num, den))
    q = F.when(small, long_q).otherwise(big_q)
    return F.when(y != 0, q * F.when(negative, F.lit(-1)).otherwise(F.lit(1)))


def relative_change(x: Column, y: Column, scale: int, dtype: T.DecimalType) -> Column:
    """x / y - 1 as ``dtype`` with ``scale`` decimals, rounded half away from zero."""
    return from_units(rounded_change_units(x, y, scale), scale, dtype)


def daily_return_of(units: Column, prev_units: Column) -> Column:
    return relative_change(units, prev_units, RETURN_SCALE, RETURN)


def volume_change_of(volume: Column, prev_volume: Column) -> Column:
    return relative_change(volume, prev_volume, PRICE_SCALE, PRICE)


def is_missing(c: Column | str, dtype: T.DataType) -> Column:
    """True for SQL NULL, and for NaN in floating-point columns."""
    c = _col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def seconds_between(later: Column, earlier: Column) -> Column:
    """Signed difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
