"""Rounding and ratio helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Purchase prices are stored divided by this factor.
PRICE_SCALE = 590


def cents(x: Column) -> Column:
    """Round to two decimals, halves to even (on the value's decimal text)."""
    return F.bround(x, 2)


def cents_sql(expr: str) -> str:
    return f"CAST(round_even(CAST({expr} AS DECIMAL(38, 9)), 2) AS DOUBLE)"


def shop_price(price: str | Column = "price") -> Column:
    """The shop price in currency units, rounded to cents."""
    c = F.col(price) if isinstance(price, str) else price
    return cents(c * F.lit(PRICE_SCALE))


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double; 0 when the whole is 0."""
    return F.coalesce(F.try_divide(F.lit(100.0) * part, whole), F.lit(0.0))
