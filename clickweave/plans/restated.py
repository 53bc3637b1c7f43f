"""Daily figures that stay right although actions are loaded late.

Every load date is one load. It is stored who was active on which day in each
load, and a load then writes the figures of the days it touched anew. A figure
as first published is the one that the load of its own day left behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.context import stored
from clickweave.streaming.tables import BatchTable

FIGURES = ["actions", "users", "sessions"]


class DailyFigures:
    """The stored figures under ``store``. Loads are numbered by their date, and a load that runs again overwrites its own part."""

    def __init__(self, spark: SparkSession, store: str):
        self.visits = BatchTable(spark, f"{store}/visits", "event_date date, user_id bigint, session_id string, actions bigint")
        self.figures = BatchTable(spark, f"{store}/figures", "event_date date, actions bigint, users bigint, sessions bigint")

    def take_in(self, typed: DataFrame) -> None:
        """Bring the figures up to date with typed actions, one or more whole loads, load by load.

        Copies of an action count once; rows without a load date belong to no load.
        """
        loaded = typed.where(F.col("action_date").isNotNull()).select(
            "action_id", F.unix_date("action_date").alias("epoch"), F.to_date("action_ts").alias("event_date"), "user_id", "session_id")
        new = stored(loaded.dropDuplicates(["action_id"]).groupBy("epoch", "event_date", "user_id", "session_id").agg(
            F.count("*").alias("actions")), "visits")
        # a load's rows lie sorted by day, so that reading some days skips the others
        new.sortWithinPartitions("epoch", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "epoch").parquet(self.visits.path)
        for load, days in new.groupBy("epoch").agg(F.collect_set(F.unix_date("event_date"))).orderBy("epoch").collect():
            self.restate(load, days)

    def restate(self, load: int, days: Sequence[int]) -> None:
        """Count the days that a load touched anew, over it and the loads before: users and sessions can't be added up.

        Days are numbered as loads are; Python has no dates for some that an odd time gives.
        """
        known = self.visits.read(before=load + 1).where(F.col("event_date").isin(*[F.date_from_unix_date(F.lit(d)) for d in days]))
        self.figures.write(known.groupBy("event_date").agg(
            F.sum("actions").alias("actions"), F.count_distinct("user_id").alias("users"), F.count_distinct("session_id").alias("sessions")), load)

    def restated(self) -> DataFrame:
        """Each day's figures as they are now and as first published (0 if nothing had come in), with the last load that changed them."""
        as_row = F.struct("epoch", *FIGURES)
        published = F.col("epoch") <= F.unix_date("event_date")
        days = self.figures.read().groupBy("event_date").agg(F.max(as_row).alias("now"), F.max(F.when(published, as_row)).alias("first"))
        return days.select("event_date", *[F.col(f"now.{c}").alias(c) for c in FIGURES],
                           *[F.coalesce(f"first.{c}", F.lit(0)).alias(f"first_{c}") for c in FIGURES],
                           F.date_from_unix_date(F.col("now.epoch").cast("int")).alias("last_load"))
