"""Decimal money arithmetic that stays exact.

Sums of ``decimal(19,4)`` widen quickly; multiplying a ``decimal(38,4)`` by a
fraction would make Spark drop a digit of scale.  Amounts are therefore
narrowed to ``decimal(28,4)`` first and scaled by the exact decimal
reciprocal of the unit, which is a power of ten.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

BALANCE = "decimal(38,4)"
REPORT = "decimal(28,7)"


def in_units(amount: Column, unit: int = 1000) -> Column:
    """``amount / unit`` exactly, as ``decimal(28,7)``."""
    digits = len(str(unit)) - 1
    if unit <= 0 or 10**digits != unit or digits > 3:
        raise ValueError("unit must be 1, 10, 100 or 1000")
    reciprocal = F.lit(Decimal(1).scaleb(-digits)) if digits else F.lit(Decimal(1))
    return (amount.cast("decimal(28,4)") * reciprocal).cast(REPORT)


def zero(dtype: str = BALANCE) -> Column:
    return F.lit(0).cast(dtype)


def plain_text(amount: Column, scale: int) -> Column:
    """A decimal with ``scale`` digits after the point, never with an exponent.

    A cast to text would print zero as ``0E-7`` where ANSI mode is off."""
    return F.call_function("format_number", amount, F.lit("0." + "0" * scale if scale else "0"))
