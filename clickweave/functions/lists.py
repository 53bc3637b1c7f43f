"""Packed comma lists turned into typed arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_list(c, sep: str = ",") -> Column:
    """Split a packed id list into ``array<bigint>``.

    Empty and non-integer pieces are dropped; order and repeats are kept;
    NULL or ``''`` gives an empty array.
    """
    c = _col(c)
    pieces = F.split(c, sep, -1)
    ints = F.filter(F.transform(pieces, lambda x: x.try_cast("bigint")), lambda x: x.isNotNull())
    return F.when(c.isNull() | (c == ""), F.array().cast("array<bigint>")).otherwise(ints)


def text_list(c, sep: str = ",") -> Column:
    """Split a packed text list, keeping elements exactly but dropping blank ones."""
    pieces = F.split(_col(c), sep, -1)
    return F.filter(pieces, lambda x: F.trim(x) != "")


def nonempty_or_null(arr: Column) -> Column:
    """An empty array becomes NULL."""
    return F.when(F.size(arr) > 0, arr)


def joined(arr, sep: str = ",") -> Column:
    """Array elements joined with ``sep``; ``''`` when empty or NULL."""
    return F.coalesce(F.array_join(_col(arr).cast("array<string>"), sep), F.lit(""))
