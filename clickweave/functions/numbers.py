"""Exact ratios.

Ratios are rounded half-up to two decimals on integers, so the result does
not depend on binary floating point: 29 of 200 gives 0.15.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(num, den, scale: int = 2) -> Column:
    """``num / den`` rounded half-up to ``scale`` decimals; NULL when ``den`` is 0 or NULL."""
    num, den = _col(num).cast("bigint"), _col(den).cast("bigint")
    factor = 10 ** scale
    a = num * (2 * factor) + den
    b = den * 2
    q = (a - F.pmod(a, b)) / b
    return F.when(den != 0, q.cast("bigint") / F.lit(float(factor)))
