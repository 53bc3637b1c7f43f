"""Time parsing and derived time keys, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a wall-clock action time: the hour may have one or two digits.
ACTION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
EPOCH_MILLIS_SHAPE = r"^[0-9]+\z"
# The last millisecond of the year 9999, where timestamps end.
LAST_MILLIS = 253402300799999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_timestamp(c: Column) -> Column:
    """Text of epoch milliseconds as a timestamp, NULL where no timestamp can hold it."""
    ms = c.try_cast("bigint")
    return F.when(ms.between(-LAST_MILLIS, LAST_MILLIS), F.timestamp_millis(ms))


def parse_action_time(c) -> Column:
    """``yyyy-MM-dd H:mm:ss`` (UTC) or epoch milliseconds as digits; anything else is NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(EPOCH_MILLIS_SHAPE), millis_timestamp(c))
        .when(c.rlike(ACTION_TIME_SHAPE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd H:mm:ss")))
    )


def parse_date_text(c) -> Column:
    """A ``yyyy-MM-dd`` text as a date, NULL when unreadable."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))))


def parse_iso_seconds(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` as a UTC timestamp, NULL when unreadable."""
    c = _col(c)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
    )


def epoch_millis(c) -> Column:
    """Digits-only text (optional minus) as epoch milliseconds, NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(r"^-?[0-9]+\z"), millis_timestamp(c))


def time_keys(ts) -> dict[str, Column]:
    """The grouping keys reports derive from a timestamp (session zone UTC)."""
    ts = _col(ts)
    event_date = F.to_date(ts)
    return {
        "event_date": event_date,
        "day_key": F.date_format(ts, "yyyyMMdd"),
        "hour_key": F.date_format(ts, "yyyy-MM-dd_HH"),
        "minute_key": F.date_format(ts, "yyyyMMddHHmm"),
        "hour": F.date_format(ts, "HH"),
        "minute": F.date_format(ts, "mm"),
        "previous_date": F.date_sub(event_date, 1),
    }


def seconds_between(start, end) -> Column:
    """Signed whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
