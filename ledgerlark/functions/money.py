"""Exact decimal arithmetic for money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(total: Column, count: Column, scale: int = 2,
                 precision: int = 16) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places.

    The quotient is formed on the unscaled integers, so it is rounded exactly
    once. (``avg`` followed by a cast rounds twice: 10,001 orders totalling
    50.00 would average 0.01 instead of 0.00.) Null when ``count`` is 0.
    """
    units = (total * F.lit(10 ** scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    numerator = F.abs(units) * 2 + n
    denominator = n * 2
    # floor(a / b) without a rounded intermediate quotient: a - (a mod b) is a
    # multiple of b, so the division below is exact.
    quotient = ((numerator - F.pmod(numerator, denominator)) / denominator).cast("decimal(38,0)")
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, signed / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")


def round_half_up(value: Column, scale: int, precision: int) -> Column:
    """Round a decimal half away from zero and fit it to ``decimal(p, s)``."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")
