"""Price arithmetic. Percentages are exact decimals; only log returns use floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENT_TYPE = "decimal(20,2)"
TRADING_DAYS = 252


def percent_of(value: Column, base: Column, *, strict: bool = False) -> Column:
    """Return ``100 * value / base``, rounded half away from zero to two decimal places.

    Returns null if either input is null. A zero ``base`` returns null, or raises if ``strict``.
    """
    percent = F.round(F.try_divide(value * 100, base), 2).cast(PERCENT_TYPE)
    if not strict:
        return percent
    return F.when(base == 0, F.raise_error("percentage of a zero rate")).otherwise(
        percent
    )


def percent_change(price: Column, base: Column, *, strict: bool = False) -> Column:
    """Return the percent change from ``base`` to ``price``, for spreads or changes over time."""
    return percent_of(price - base, base, strict=strict)


def log_return(price: Column, previous_price: Column) -> Column:
    """Return ``ln(price / previous_price)`` for positive prices with at most four decimal places.

    Prices are scaled to integers, which doubles represent exactly, before dividing. Equal ratios
    therefore give identical returns, and a constant-growth series has exactly zero volatility.
    """
    return F.log(to_ten_thousandths(price) / to_ten_thousandths(previous_price))


def to_ten_thousandths(price: Column) -> Column:
    """Scale a price with at most four decimal places to an integer-valued double."""
    return F.rint(price.cast("double") * 10_000)
