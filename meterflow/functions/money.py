"""Decimal money helpers. Spark's ``round`` on decimals rounds half up."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

def hundredth() -> Column:
    """The exact decimal 0.01 (a double literal would lose exactness)."""
    return F.lit(Decimal("0.01"))


def dec(value, precision: int = 10, scale: int = 2) -> Column:
    return F.lit(value).cast(f"decimal({precision},{scale})")


def round_money(c: Column, precision: int = 10) -> Column:
    """Round half up to 2 places and fix the money type."""
    return F.round(c, 2).cast(f"decimal({precision},2)")


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
