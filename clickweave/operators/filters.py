"""Optional-parameter predicates: an absent parameter passes every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def optional_range(c, lo=None, hi=None) -> Column:
    """Inclusive range applied only when both bounds are given; NULL then fails."""
    if lo is None or hi is None:
        return F.lit(True)
    return F.coalesce(_col(c).between(lo, hi), F.lit(False))


def any_of(c, values: Sequence | None) -> Column:
    """Scalar column equals one of ``values``; no values means no filter; NULL fails."""
    if not values:
        return F.lit(True)
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


def overlaps(arr, values: Sequence | None, element_type: str) -> Column:
    """Some array element is one of ``values``; no values means no filter; an empty array fails."""
    if not values:
        return F.lit(True)
    wanted = F.array(*[F.lit(v).cast(element_type) for v in values])
    return F.coalesce(F.arrays_overlap(_col(arr), wanted), F.lit(False))


def optional_equals(c, value=None) -> Column:
    if value is None:
        return F.lit(True)
    return F.coalesce(_col(c) == value, F.lit(False))


def present(c, null_words: Sequence[str] = ()) -> Column:
    """Not NULL and, for text, not one of ``null_words`` (for logs: ``''`` and ``'null'``)."""
    c = _col(c)
    cond = c.isNotNull()
    if null_words:
        cond = cond & ~c.isin(list(null_words))
    return cond
