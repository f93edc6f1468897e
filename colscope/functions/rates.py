"""Exact rounded rates.

Rates such as ``100 * nulls / rows`` are rounded half away from zero. Doing the
division in floating point or at a fixed decimal scale can move a value that
lies a hair below a rounding boundary onto it, so the rounding is done with
integer arithmetic instead: ``round(n / d, p)`` is
``floor((2 * 10**p * |n| + d) / (2 * d)) / 10**p`` with the sign of ``n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def rounded_ratio(num: Column, den: Column, factor: int = 1, places: int = 2,
                  precision: int = 38) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places``.

    ``num`` and ``den`` are integral (or decimals scaled to integers by the
    caller). Returns ``decimal(precision, places)``; NULL when ``den`` is 0 or
    NULL, or ``num`` is NULL.
    """
    scale = 10 ** places
    n = F.abs(num).cast(_WIDE)
    d = den.cast(_WIDE)
    x = F.lit(2 * factor * scale).cast(_WIDE) * n + d
    y = F.lit(2).cast(_WIDE) * d
    quotient = ((x - F.pmod(x, y)) / y).cast(_WIDE)
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    value = (signed / F.lit(scale).cast(_WIDE)).cast(f"decimal({precision},{places})")
    return F.when((den != 0) & num.isNotNull(), value)


def pct(num: Column, den: Column, places: int = 2) -> Column:
    """``100 * num / den`` rounded half up, as ``decimal(5,2)`` by default."""
    return rounded_ratio(num, den, factor=100, places=places,
                         precision=5 if places == 2 else 38)


def cents(value: Column) -> Column:
    """A ``decimal(_,2)`` value as a whole number of hundredths."""
    return (value * F.lit(100)).cast("long")


def decimal_text(value: Column, places: int) -> Column:
    """Text of a number with exactly ``places`` digits after the point."""
    return value.cast(f"decimal(38,{places})").cast("string")
