"""Joins and groups along time: the latest earlier row of a key, and visits split by inactivity.

Both work on slots of time first and then carry one row per slot over to the
next ones, so the rows of a busy key are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 3600


def _slot(time: Column, seconds: int) -> Column:
    return F.floor(F.unix_seconds(time) / seconds)


def latest_before(rows: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str, within_seconds: int,
                  tie: str, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Each row with ``event``, the latest event of the same key at or before it, as a struct; null if there is none.

    ``within_seconds`` is how far back an event may lie, its end included. Among
    events of one time the greatest ``tie`` wins. Rows and events without a key
    or a time match nothing; such rows stay, with a null ``event``.
    """
    seen = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(event_time).alias("_time"), F.struct(event_time, tie, *[c for c in events.columns if c not in (event_time, tie)]).alias("_event"))
    asked = rows.select(F.col(key).alias("_key"), F.col(row_time).alias("_time"), F.struct("*").alias("_row"))
    # rows come after the events of the same time
    both = seen.withColumn("_row", F.lit(None).cast(asked.schema["_row"].dataType)).unionByName(
        asked.withColumn("_event", F.lit(None).cast(seen.schema["_event"].dataType))).withColumn("_slot", _slot(F.col("_time"), slot_seconds))
    last = seen.groupBy("_key", _slot(F.col("_time"), slot_seconds).alias("_slot")).agg(F.max("_event").alias("_last")).unionByName(
        asked.where("_key is not null and _time is not null").select("_key", _slot(F.col("_time"), slot_seconds).alias("_slot")).distinct(), allowMissingColumns=True)
    earlier = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.groupBy("_key", "_slot").agg(F.max("_last").alias("_last")).select("_key", "_slot", F.max("_last").over(earlier).alias("_carried"))
    inside = Window.partitionBy("_key", "_slot").orderBy("_time", F.col("_row").isNotNull(), "_event").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_found", F.last("_event", ignorenulls=True).over(inside)).where("_row is not null").join(carried, ["_key", "_slot"], "left")
    event = F.coalesce("_found", "_carried")
    near = F.unix_micros(F.col("_time")) - F.unix_micros(event[event_time]) <= within_seconds * 1_000_000
    return found.select("_row.*", F.when(near, event).alias("event"))


def split_visits(views: DataFrame, key: str, time: str, gap_seconds: int, slot_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Views of a key, grouped into visits: a view more than ``gap_seconds`` after the one before starts a new visit.

    Gives the key, ``visit_start``, ``visit_end`` and ``views``. Views without a
    time are left out; a null key is a key like any other.
    """

    def merged(parts: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("visit_start", "visit_end")
        before = F.max("visit_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        idle = F.unix_micros("visit_start") - F.unix_micros(before) > gap_seconds * 1_000_000
        marked = parts.withColumn("_new", F.coalesce(idle, F.lit(True)).cast("int"))
        return marked.withColumn("_visit", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).groupBy(
            *keys, "_visit").agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("views").alias("views")).drop("_visit")

    single = views.where(F.col(time).isNotNull()).select(
        key, F.col(time).alias("visit_start"), F.col(time).alias("visit_end"), F.lit(1).cast("long").alias("views"), _slot(F.col(time), slot_seconds).alias("_slot"))
    return merged(merged(single, [key, "_slot"]).drop("_slot"), [key])
