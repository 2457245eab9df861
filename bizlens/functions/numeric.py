"""Exact rounding of ratios, means and shares.

Reports round half away from zero to a fixed number of decimals. Dividing two
decimals in Spark keeps only six fractional digits before a later ``round``,
and a double is not exact at all, so a quotient lying very near a half could
round the wrong way. These helpers divide integers exactly instead:

    round(n / d, s) = sign(n) * floor((2 * |n| * 10^s + d) / (2 * d)) / 10^s

for an integer ``n`` and a positive integer ``d``. All arithmetic runs on
``DECIMAL(38, 0)``, so large sums cannot overflow a 64-bit integer, and the
final integer division is exact because its dividend is made a multiple of
the divisor first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _whole(c) -> Column:
    c = c if isinstance(c, Column) else F.lit(c)
    return c.cast(WHOLE)


def round_ratio(num, den, scale: int = 2, factor: int = 1, precision: int = 18) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` are integer-valued columns. The result is
    ``DECIMAL(precision, scale)``; it is NULL when ``den`` is NULL or 0.
    """
    n = _whole(num) * F.lit(factor).cast(WHOLE)
    d = _whole(den)
    safe_d = F.when(d > 0, d)
    a = F.abs(n) * F.lit(2 * 10**scale).cast(WHOLE) + safe_d
    b = safe_d * F.lit(2).cast(WHOLE)
    q = (a - a % b) / b
    signed = F.when(n < 0, -q).otherwise(q)
    return (signed / F.lit(10**scale).cast(WHOLE)).cast(f"decimal({precision},{scale})")


def percent(num, den, scale: int = 2, precision: int = 5) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    return round_ratio(num, den, scale=scale, factor=100, precision=precision)


def unscaled(c, scale: int) -> Column:
    """A decimal column with ``scale`` digits as an exact whole number of units."""
    return (c * F.lit(10**scale)).cast(WHOLE)


def round_mean(total, count, total_scale: int = 0, scale: int = 2, precision: int = 18) -> Column:
    """Mean ``total / count`` rounded half away from zero.

    ``total`` is a sum with ``total_scale`` decimals (0 for integers), for
    example the sum of a ``DECIMAL(10,2)`` column with ``total_scale=2``.
    """
    return round_ratio(
        unscaled(total, total_scale),
        _whole(count) * F.lit(10**total_scale).cast(WHOLE),
        scale=scale,
        precision=precision,
    )


def round_half_up(c, scale: int = 2, precision: int = 18) -> Column:
    """Round an exact decimal column half away from zero (``ROUND`` on decimals)."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")
