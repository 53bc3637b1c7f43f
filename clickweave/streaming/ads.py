"""Live ad-click statistics with a self-updating blacklist.

Clicks arrive as ``<epoch ms> <province> <city> <user_id> <ad_id>`` text.
A user whose running count on one ad in one day reaches the threshold is
banned for good; each batch is filtered by the bans made before it, so the
batch that crosses the threshold counts in full.

Two forms compute the same tables:

* the batch plan (``blacklist`` and friends) derives each user's ban batch
  in closed form from per-batch counts and a running sum, for backfills and
  for checking the live job;
* :class:`AdClickJob` runs the same logic incrementally inside one
  ``foreachBatch`` over a stream; each micro-batch writes its own part of every
  table, so a re-run batch or a restart changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweave.functions.times import millis_timestamp
from clickweave.operators.joins import prefix_lookup
from clickweave.operators.ranking import top_n_per_group
from clickweave.streaming.runner import run_foreach_batch
from clickweave.streaming.tables import BatchTable

ORIGIN = "2024-03-01 00:00:00"
INTEGER = r"^-?[0-9]+\z"
PARSED_COLUMNS = ["msg_offset", "click_ts", "click_date", "province", "city", "user_id", "ad_id"]

# Ordered province-prefix list: (prefix, canonical name, code); the first matching prefix wins.
PROVINCE_PREFIXES = [
    ("Orv", "Orvane", 11), ("Kal", "Kaldria", 12), ("Ves", "Vessmoor", 13), ("Ith", "Ithmere", 14),
    ("Nor", "Norrath", 15), ("Pel", "Pellun", 16), ("Za", "Zarkand", 17), ("Z", "Zone", 99),
]


def _fields() -> Column:
    return F.split(F.col("value"), " ", -1)


def _valid() -> Column:
    f = _fields()
    ms, user_id, ad_id = f[0], F.get(f, F.lit(3)), F.get(f, F.lit(4))  # null in a shorter message
    return (
        F.col("value").isNotNull() & (F.size(f) == 5)
        & ms.rlike(INTEGER) & user_id.rlike(INTEGER) & ad_id.rlike(INTEGER)
        & millis_timestamp(ms).isNotNull()
        & user_id.try_cast("bigint").isNotNull() & ad_id.try_cast("bigint").isNotNull()
    )


def parse_clicks(messages: DataFrame) -> DataFrame:
    """Typed clicks from messages with exactly five space-separated fields (first, fourth, fifth integers)."""
    ok = messages.where(F.coalesce(_valid(), F.lit(False)))
    f = _fields()
    ts = millis_timestamp(f[0])
    extra = [c for c in ("msg_ts",) if c in messages.columns]
    return ok.select(
        "msg_offset", ts.alias("click_ts"), F.to_date(ts).alias("click_date"),
        f[1].alias("province"), f[2].alias("city"),
        f[3].cast("bigint").alias("user_id"), f[4].cast("bigint").alias("ad_id"), *extra,
    )


def unreadable_click() -> Column:
    return ~F.coalesce(_valid(), F.lit(False))


def rejected_clicks(messages: DataFrame) -> DataFrame:
    return messages.where(unreadable_click()).select("msg_offset", "value")


def batch_index(ts: str = "msg_ts", batch_seconds: int = 5, origin: str = ORIGIN) -> Column:
    """Index of the ``batch_seconds`` interval holding ``ts``, counted from ``origin``."""
    start = F.unix_micros(F.to_timestamp(F.lit(origin)))
    return F.floor((F.unix_micros(F.col(ts)) - start) / F.lit(batch_seconds * 1_000_000)).cast("bigint")


def with_batches(parsed: DataFrame, batch_seconds: int = 5, origin: str = ORIGIN) -> DataFrame:
    return parsed.withColumn("batch", batch_index("msg_ts", batch_seconds, origin))


def first_crossings(per_batch: DataFrame, threshold: int, prior: DataFrame | None = None) -> DataFrame:
    """Per user, the first batch whose running (date, user, ad) count reaches ``threshold``.

    ``per_batch`` holds counts per (click_date, user_id, ad_id, batch);
    ``prior`` optional counts per (click_date, user_id, ad_id) from earlier
    batches. The running sum is a window per (date, user, ad) over batch
    order: at most one row per batch for each key.
    """
    keys = ["click_date", "user_id", "ad_id"]
    w = Window.partitionBy(*keys).orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum("n").over(w)
    if prior is not None:
        per_batch = per_batch.join(prior.withColumnRenamed("clicks", "_prior"), keys, "left")
        running = running + F.coalesce(F.col("_prior"), F.lit(0))
    crossed = per_batch.withColumn("_cum", running).where(F.col("_cum") >= threshold)
    return crossed.groupBy("user_id").agg(F.min("batch").alias("ban_batch"))


def _per_batch_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("click_date", "user_id", "ad_id", "batch").agg(F.count(F.lit(1)).alias("n"))


def _keep_unbanned(rows: DataFrame, bans: DataFrame) -> DataFrame:
    joined = rows.join(bans.select("user_id", "ban_batch"), "user_id", "left")
    return joined.where(F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch"))).drop("ban_batch")


# ---- batch plan ------------------------------------------------------------

def blacklist(batched: DataFrame, threshold: int = 100) -> DataFrame:
    """(user_id, ban_batch) for every user whose counts ever reach the threshold."""
    return first_crossings(_per_batch_counts(batched), threshold)


def kept_clicks(batched: DataFrame, threshold: int = 100) -> DataFrame:
    """Clicks the blacklist lets through: all of never-banned users, and up to the ban batch for the rest."""
    return _keep_unbanned(batched, blacklist(batched, threshold))


def user_daily_counts(kept: DataFrame) -> DataFrame:
    return kept.groupBy("click_date", "user_id", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def running_stats(kept: DataFrame) -> DataFrame:
    return kept.groupBy("click_date", "province", "city", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def province_top(stats: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads per (date, province), summed over cities; ties by ad id."""
    per_province = stats.groupBy("click_date", "province", "ad_id").agg(F.sum("clicks").cast("bigint").alias("clicks"))
    ranked = top_n_per_group(per_province, ["click_date", "province"], [F.col("clicks").desc(), F.col("ad_id").asc()], k)
    return ranked.select("click_date", "province", "ad_id", "clicks", F.col("rank").cast("int"))


def click_trend(parsed: DataFrame, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Clicks per ad and whole UTC minute; with ``as_of``, only minutes starting in the hour before it."""
    minute = F.date_trunc("minute", "click_ts")
    counts = parsed.groupBy(minute.alias("_minute"), "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    if as_of is not None:
        end = F.lit(as_of).cast("timestamp")
        counts = counts.where((F.col("_minute") >= end - F.expr("INTERVAL 60 MINUTES")) & (F.col("_minute") < end))
    return counts.select(
        F.to_date("_minute").alias("click_date"), F.hour("_minute").alias("hour"),
        F.minute("_minute").alias("minute"), "ad_id", "clicks",
    )


def province_lookup(parsed: DataFrame, entries=PROVINCE_PREFIXES) -> DataFrame:
    provinces = parsed.select("province").distinct()
    return prefix_lookup(provinces, "province", entries, ["canonical_name", "code"]).select(
        "province", "canonical_name", F.col("code").cast("int"))


# ---- live job --------------------------------------------------------------

class AdClickJob:
    """The ad job as one ``foreachBatch`` over a stream of raw messages.

    Tables under ``store``, one folder per micro-batch: ``quarantine`` and
    ``late_clicks``, the counts added to ``ad_user_click_count``, ``ad_stat`` and
    ``ad_click_trend``, the new bans of ``ad_blacklist``, and the rankings of the
    provinces that a batch touched in ``ad_province_top3``. What a batch reads is
    only what earlier ones wrote, so running it again gives the same rows.

    With ``delay_seconds``, a click more than that before the latest one of all
    earlier batches is late: it goes to ``late_clicks`` and counts nowhere. Dates
    that lie wholly before that mark never change again, and their counts are no
    longer read. Without it, late clicks count on their own date for ever.
    """

    def __init__(self, spark: SparkSession, store: str, threshold: int = 100, batch_seconds: int = 5,
                 origin: str = ORIGIN, k: int = 3, delay_seconds: int | None = None):
        self.threshold, self.batch_seconds, self.origin, self.k, self.delay = threshold, batch_seconds, origin, k, delay_seconds

        def table(name: str, schema: str) -> BatchTable:
            return BatchTable(spark, f"{store.rstrip('/')}/{name}", schema)

        self.quarantine = table("quarantine", "msg_offset bigint, value string")
        self.late = table("late_clicks", "msg_offset bigint, click_ts timestamp, click_date date, province string, city string, user_id bigint, ad_id bigint")
        self.marks = table("latest_clicks", "batch bigint, latest timestamp")
        self.user_counts = table("ad_user_click_count", "click_date date, user_id bigint, ad_id bigint, clicks bigint")
        self.bans = table("ad_blacklist", "user_id bigint, ban_batch bigint")
        self.stats = table("ad_stat", "click_date date, province string, city string, ad_id bigint, clicks bigint")
        self.top = table("ad_province_top3", "click_date date, province string, ad_id bigint, clicks bigint, rank int")
        self.trend = table("ad_click_trend", "click_date date, hour int, minute int, ad_id bigint, clicks bigint")

    def process(self, messages: DataFrame, epoch: int) -> None:
        """Handle one micro-batch (may be called again with the same ``epoch``)."""
        parsed = with_batches(parse_clicks(messages), self.batch_seconds, self.origin).persist()
        cached = [parsed]
        try:
            self.quarantine.write(rejected_clicks(messages), epoch)
            clicks = parsed if self.delay is None else self._in_time(parsed, epoch)
            earlier_bans = self.bans.rows(before=epoch)
            candidates = _keep_unbanned(clicks, earlier_bans).persist()
            cached.append(candidates)
            dates = candidates.agg(F.min("click_date"), F.max("click_date")).first()
            open_dates = F.col("click_date").between(*dates)
            # a user already banned can't be banned again
            counts = _per_batch_counts(candidates.join(earlier_bans, "user_id", "left_anti"))
            prior = self.user_counts.read(before=epoch).where(open_dates).groupBy("click_date", "user_id", "ad_id").agg(F.sum("clicks").alias("clicks"))
            self.bans.write(first_crossings(counts, self.threshold, prior), epoch)
            kept = _keep_unbanned(candidates, self.bans.read().where(F.col("epoch") == epoch)).persist()
            cached.append(kept)
            self.user_counts.write(user_daily_counts(kept), epoch)
            self.stats.write(running_stats(kept), epoch)
            self.trend.write(click_trend(clicks), epoch)
            touched = kept.select("click_date", "province").distinct()
            totals = self.stats.read(before=epoch + 1).where(open_dates).join(touched, ["click_date", "province"], "left_semi")
            self.top.write(province_top(totals, self.k), epoch)
        finally:
            for df in cached:
                df.unpersist()

    def _in_time(self, parsed: DataFrame, epoch: int) -> DataFrame:
        """The clicks that are not late; the others are written apart."""
        self.marks.write(parsed.groupBy("batch").agg(F.max("click_ts").alias("latest")), epoch)
        known = self.marks.rows(before=epoch + 1).groupBy("batch").agg(F.max("latest").alias("latest"))  # a row per batch
        earlier = Window.partitionBy(F.lit(0)).orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
        mark = known.select("batch", (F.max("latest").over(earlier) - F.make_interval(secs=F.lit(self.delay))).alias("mark"))
        marked = parsed.join(mark, "batch")
        late = F.coalesce(F.col("click_ts") < F.col("mark"), F.lit(False))
        self.late.write(marked.where(late), epoch)
        return marked.where(~late).drop("mark")

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        return run_foreach_batch(stream.select("msg_offset", "msg_ts", "value"), self.process, checkpoint, available_now)

    def running_stats(self) -> DataFrame:
        """Current clicks per date, province, city and ad."""
        return self.stats.totals("clicks")
