"""Exact rounding helpers.

Rates and means are rounded half up from the exact fraction using integer
arithmetic, so that no binary floating-point step can move a value across a
rounding boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quotient(a: Column, b: Column) -> Column:
    """Whole quotient of two non-negative whole decimals. The remainder goes first: a quotient with places would be rounded."""
    return F.floor((a - a % b) / b)


def ratio_pct(part: Column, whole: Column) -> Column:
    """100 × part / whole, rounded half up to 2 places; 0 when whole is 0."""
    p = part.cast("decimal(38,0)")
    w = whole.cast("decimal(38,0)")
    hundredths = _quotient(p * 20000 + w, w * 2)
    return F.when(whole > 0, (hundredths / 100).cast("double")).otherwise(F.lit(0.0))


def mean_2dp(total: Column, n: Column) -> Column:
    """total / n rounded half up to 2 places (for non-negative totals); 0 when n is 0."""
    t = total.cast("decimal(38,0)")
    c = n.cast("decimal(38,0)")
    hundredths = _quotient(t * 200 + c, c * 2)
    return F.when(n > 0, (hundredths / 100).cast("double")).otherwise(F.lit(0.0))


def money_2dp(amount: Column, scale: int = 2) -> Column:
    """A decimal sum rounded half up to 2 places, kept as DECIMAL(38, scale)."""
    return F.round(amount, 2).cast(f"decimal(38,{scale})")
