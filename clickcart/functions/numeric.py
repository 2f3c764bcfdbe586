"""Rates and rounding that agree exactly across engines.

Rates are divided in double.  Rounding to ``places`` decimals scales by
``10**places``, rounds half away from zero and scales back, which avoids the
different treatment of ``round(1.005, 2)`` by engines that look at the
shortest decimal form and those that look at the binary value.  Means of
already rounded values are computed in whole cents with integer arithmetic,
so ties are decided exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals, halves away from zero, as double.

    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** places)
    return F.round(_col(c).cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def pct(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator * 100`` in double, rounded; NULL for a zero divisor."""
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return round_half_away(ratio * F.lit(100.0), places)


def to_cents(c: Column | str, places: int = 2) -> Column:
    """A value already rounded to ``places`` decimals as a whole number of units."""
    return F.round(_col(c).cast("double") * F.lit(float(10 ** places))).cast("long")


def div_round_half_away(numerator: Column, denominator: Column) -> Column:
    """Integer quotient rounded half away from zero, exactly, for a positive divisor."""
    num = numerator.cast("long")
    den = denominator.cast("long")
    magnitude = F.call_function("div", F.abs(num) * 2 + den, den * 2)
    return F.when(num < 0, -magnitude).otherwise(magnitude)
