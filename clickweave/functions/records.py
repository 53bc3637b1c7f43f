"""Pipe-separated ``key=value`` records, packed and unpacked with array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pack_fields(pairs: list[tuple[str, Column]]) -> Column:
    """``name=value`` pairs joined by ``|`` in the given order; a NULL value is written empty."""
    parts = []
    for name, value in pairs:
        parts.append(F.concat(F.lit(f"{name}="), F.coalesce(value.cast("string"), F.lit(""))))
    return F.concat_ws("|", *parts)


def record_entries(record) -> Column:
    """Entries of a record as ``array<struct<name, value>>``; entries without ``=`` are ignored."""
    pieces = F.split(_col(record), r"\|", -1)
    with_eq = F.filter(pieces, lambda e: F.instr(e, "=") > 0)
    return F.transform(
        with_eq,
        lambda e: F.struct(
            F.substring_index(e, "=", 1).alias("name"),
            F.substring(e, F.instr(e, "=") + 1, 1 << 30).alias("value"),
        ),
    )


def record_field(entries: Column, name: str) -> Column:
    """Value of the first entry called ``name``; an empty value is NULL."""
    first = F.get(F.filter(entries, lambda e: e["name"] == name), 0)
    return F.nullif(first["value"], F.lit(""))


def replace_field(record, name: str, value) -> Column:
    """Replace the value of an existing field; a record without that field is unchanged."""
    pieces = F.split(_col(record), r"\|", -1)
    new = F.transform(
        pieces,
        lambda e: F.when(F.substring_index(e, "=", 1) == name, F.concat(F.lit(f"{name}="), value.cast("string")))
        .otherwise(e),
    )
    return F.array_join(new, "|")
