"""Parsers and aggregates for the log and message streams.

Every transform here is a plain DataFrame function, so the same code runs
on a streaming DataFrame (``readStream``) and on a stored table (batch
backfill). The functions that take a ``store`` run a stream with a checkpoint and
write its tables there.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.functions.text import space_tokens
from clickweave.functions.jsonfields import strict_json
from clickweave.functions.times import epoch_millis, parse_iso_seconds
from clickweave.streaming.runner import observed_counts, run_foreach_batch, run_to_files
from clickweave.streaming.tables import BatchTable

LOG_TOPICS = ["ad_click_log", "visit_log", "access_log", "item_log", "user_events", "word_feed"]
VISIT_SEPARATOR = r"\|~\|"

# Layout of an access-log line: fifteen fields, groups 1 to 15 (greedy).
ACCESS_LOG_PATTERN = (
    r'^(\S+)\s(\S+)\s(\W+)\s(\S+)\s(\[.+\])\s(".+")\s(".+")\s(\S+)\s(\S+)\s(".+")\s(".+")\s(".+")\s(".+")\s(".+")\s(".+")$'
)
USER_EVENT_SCHEMA = "uid string, os_type string, click_count string, event_time string"
WEB_FIELDS = ["ip", "browser", "source", "url", "requestType"]
DEFAULT_ITEM_HOST = "http://www.autonews.example/"
ITEM_FIELDS = ["vtime", "muid", "uid", "ucp", "category", "autoSid", "dealerId", "tuanId", "newsId"]
# Category text of a car-series news view: two fixed ids, then two nine-digit ids.
NEWS_CATEGORY_PATTERN = r"^100000726;100000730;[0-9]{9};[0-9]{9}\z"


# ---- visit log ---------------------------------------------------------------

def _visit_fields() -> Column:
    return F.split(F.col("value"), VISIT_SEPARATOR, -1)


def _visit_ok(cookie_index: int) -> Column:
    f = _visit_fields()
    return F.coalesce(
        F.col("value").isNotNull() & (F.size(f) > max(cookie_index, 2)) & parse_iso_seconds(f[0]).isNotNull(),
        F.lit(False),
    )


def parse_visits(lines: DataFrame, cookie_index: int = 4) -> DataFrame:
    f = _visit_fields()
    return lines.where(_visit_ok(cookie_index)).select(
        "msg_offset", F.substring(f[0], 1, 10).alias("day"), parse_iso_seconds(f[0]).alias("event_ts"),
        f[2].alias("ip"), f[cookie_index].alias("cookie"),
    )


def unreadable_visit(cookie_index: int = 4) -> Column:
    return ~_visit_ok(cookie_index)


def rejected_visits(lines: DataFrame, cookie_index: int = 4) -> DataFrame:
    return lines.where(unreadable_visit(cookie_index)).select("msg_offset", "value")


def pv_uv_per_minute(visits: DataFrame) -> DataFrame:
    """Page views and exact distinct IPs and cookies per whole-minute window of event time."""
    w = F.window("event_ts", "60 seconds")
    agg = visits.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("ip_count"),
        F.count_distinct("cookie").alias("cookie_count"))
    return agg.select(F.col("w.start").alias("window_start"), F.date_format("w.start", "yyyy-MM-dd").alias("day"),
                      "pv", "ip_count", "cookie_count")


def approx_daily_uv(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact page views and HyperLogLog++ estimates of distinct IPs and cookies per day."""
    return visits.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("ip", rsd).alias("ip_estimate"),
        F.approx_count_distinct("cookie", rsd).alias("cookie_estimate"),
    )


class VisitLogJob:
    """Archive parsed visits, keep bad lines apart, and count views and visitors per minute.

    Distinct counts can't be added up over micro-batches, so a batch counts the
    minutes it touched anew from the archive, where Parquet skips files of other
    times. Late lines update their own minute, whatever the batch cut.
    """

    def __init__(self, spark: SparkSession, store: str, cookie_index: int = 4):
        self.cookie_index = cookie_index
        self.archive = BatchTable(spark, f"{store}/user_logger", "msg_offset bigint, day string, event_ts timestamp, ip string, cookie string")
        self.rejects = BatchTable(spark, f"{store}/rejects", "msg_offset bigint, value string")
        self.datalog = BatchTable(spark, f"{store}/datalog", "window_start timestamp, day string, pv bigint, ip_count bigint, cookie_count bigint")

    def process(self, lines: DataFrame, epoch: int) -> None:
        self.rejects.write(rejected_visits(lines, self.cookie_index), epoch)
        self.archive.write(parse_visits(lines, self.cookie_index), epoch)
        minute = F.date_trunc("minute", "event_ts").alias("_minute")
        touched = self.archive.read().where(F.col("epoch") == epoch).select(minute).distinct()
        first, last = touched.agg(F.min("_minute"), F.max("_minute")).first()
        near = self.archive.rows(before=epoch + 1).where(F.col("event_ts").between(F.lit(first), F.lit(last) + F.expr("INTERVAL 1 MINUTE")))
        self.datalog.write(pv_uv_per_minute(near.withColumn("_minute", minute).join(touched, "_minute", "left_semi")), epoch)

    def run(self, stream: DataFrame, checkpoint: str):
        return run_foreach_batch(stream.select("msg_offset", "msg_ts", "value"), self.process, checkpoint)

    def counts(self) -> DataFrame:
        """Current views, IPs and cookies of each minute."""
        return self.datalog.latest("window_start")


# ---- user events ------------------------------------------------------------

def parse_user_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """JSON user events with typed click count and event time (NULL when unusable)."""
    j = strict_json("value", f"struct<{USER_EVENT_SCHEMA}>")
    clicks = j["click_count"]
    return events.select(
        "msg_offset", *keep, j["uid"].alias("uid"), j["os_type"].alias("os_type"),
        F.when(clicks.rlike(r"^[0-9]+\z") | clicks.rlike(r"^-[0-9]+\z") & F.col("value").rlike(r'"click_count"\s*:\s*-'),
               clicks.try_cast("bigint")).alias("click_count"),  # text counts only as digits, a number may be negative
        F.when(j["event_time"].rlike(r"^[0-9]+\z"), epoch_millis(j["event_time"])).alias("event_ts"),
    )


def _usable_clicks(need_time: bool = True) -> Column:
    cond = F.col("uid").isNotNull() & F.col("click_count").isNotNull()
    if need_time:
        cond = cond & F.col("event_ts").isNotNull()
    return F.coalesce(cond, F.lit(False))


def _watermarked(df: DataFrame, column: str, delay: str | None) -> DataFrame:
    """Apply an event-time watermark when one is given.

    Without one, late records keep updating their own window and streaming
    state is never dropped; with one, state older than ``delay`` is dropped
    and records later than that are ignored by windowed aggregates.
    """
    return df.withWatermark(column, delay) if delay else df


def user_clicks_per_minute(events: DataFrame, watermark: str | None = None) -> DataFrame:
    return _per_minute(_watermarked(parse_user_events(events).where(_usable_clicks()), "event_ts", watermark))


def _per_minute(parsed: DataFrame) -> DataFrame:
    agg = parsed.groupBy(F.window("event_ts", "60 seconds").alias("w"), "uid").agg(
        F.sum("click_count").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("events"))
    return agg.select(F.col("w.start").alias("window_start"), "uid", "clicks", "events")


def unusable_event() -> Column:
    """Whether an event, parsed by ``parse_user_events``, lacks a user, a click count or a time."""
    return ~_usable_clicks()


def rejected_user_events(events: DataFrame) -> DataFrame:
    parsed = parse_user_events(events, keep=("value",))
    return parsed.where(unusable_event()).select("msg_offset", "value")


def user_click_totals(events: DataFrame) -> DataFrame:
    parsed = parse_user_events(events).where(_usable_clicks(need_time=False))
    return parsed.groupBy("uid").agg(F.sum("click_count").cast("bigint").alias("clicks"),
                                     F.count(F.lit(1)).alias("events"))


def os_counts_per_minute(events: DataFrame, watermark: str | None = None) -> DataFrame:
    parsed = _watermarked(parse_user_events(events).where(F.col("event_ts").isNotNull()), "event_ts", watermark)
    agg = parsed.groupBy(F.window("event_ts", "60 seconds").alias("w"), "os_type").agg(
        F.count(F.lit(1)).alias("events"))
    return agg.select(F.col("w.start").alias("window_start"), "os_type", "events")


# ---- access log ---------------------------------------------------------------

def parse_access_log(lines: DataFrame) -> DataFrame:
    """Domain, IP, time, request, borrow type and platform of lines matching the 15-field layout.

    One pass of the pattern gives all groups, each after a line feed: no group
    can hold one, and a line that matches never starts with one.
    """
    groups = F.regexp_replace("value", ACCESS_LOG_PATTERN, "\n$1\n$2\n$5\n$6\n$11")
    matched = lines.select("msg_offset", F.explode(F.filter(F.array(groups), lambda g: g != F.col("value"))).alias("_g"))
    g = F.split("_g", "\n", -1)
    return matched.select(
        "msg_offset", g[1].alias("domain"), g[2].alias("ip"), F.substring(g[3], 2, 21).alias("time"),
        F.regexp_replace(g[4], '"', "").alias("request"), F.substring(g[5], 2, 12).alias("borrow_type"),
        F.substring(F.concat(g[5], g[2]), 15, 29).alias("platform"),
    )


def dropped_access_line() -> Column:
    return ~F.coalesce(F.col("value").rlike(ACCESS_LOG_PATTERN), F.lit(False))


def archive_access_log(stream: DataFrame, store: str) -> tuple[DataFrame, list[tuple]]:
    """Append the parsed lines of a stream to ``nginx_log``; returns that table and the lines read and dropped in each batch.

    The counts are taken while the batch runs.
    """
    counted = stream.observe("lines", F.count("*").alias("read"), F.count_if(dropped_access_line()).alias("dropped"))
    parsed = parse_access_log(counted)
    query = run_to_files(parsed, f"{store}/nginx_log", f"{store}/_checkpoint")
    return stream.sparkSession.read.schema(parsed.schema).parquet(f"{store}/nginx_log"), observed_counts(query, "lines")


def land_in_capped_files(stream: DataFrame, store: str, max_records: int) -> DataFrame:
    """The same topic as a stream of at most ``max_records`` records per batch.

    New records are first written to files of that size, and each batch takes
    one file. Both steps keep their progress in checkpoints. (A broker caps
    its batches by itself, see ``read_stream_table``.)
    """
    run_to_files(stream, f"{store}/landed", f"{store}/_landing", max_rows_per_file=max_records)
    return stream.sparkSession.readStream.schema(stream.schema).option("maxFilesPerTrigger", 1).parquet(f"{store}/landed")


def archive_in_capped_batches(stream: DataFrame, store: str, max_records: int, lanes: int = 8) -> DataFrame:
    """Archive the access log in batches of at most ``max_records`` records and return all rows written so far.

    Small batches cost more time to start than to run, so the topic is dealt to
    ``lanes`` by offset, as to the partitions of a broker. They run side by side,
    each with its own saved progress; a store keeps the number it began with.
    """
    def run(lane: int) -> DataFrame:
        own = stream.where(F.pmod(F.coalesce("msg_offset", F.lit(0)), F.lit(lanes)) == lane)
        return archive_access_log(land_in_capped_files(own, f"{store}/lane-{lane}", max_records), f"{store}/lane-{lane}")[0]

    with ThreadPoolExecutor(lanes) as pool:
        return reduce(DataFrame.unionByName, pool.map(run, range(lanes)))


# ---- item log ---------------------------------------------------------------

def _item_fields() -> Column:
    return F.split(F.col("value"), "&", -1)


def _item_ok() -> Column:
    f = _item_fields()
    vtime, auto_sid = F.get(f, F.lit(0)), F.get(f, F.lit(5))  # null in a shorter line
    return F.coalesce(
        (F.size(f) >= 9) & F.trim(vtime).rlike(r"^-?[0-9]+\z") & F.trim(auto_sid).rlike(r"^-?[0-9]+\z")
        & F.trim(vtime).try_cast("bigint").isNotNull() & F.trim(auto_sid).try_cast("bigint").isNotNull(),
        F.lit(False),
    )


def classify_items(lines: DataFrame, host: str = DEFAULT_ITEM_HOST) -> DataFrame:
    """Classify item views: ``nv``/``ns``/``ne`` news views, ``as`` car series, ``di`` dealer, ``ti`` group-buy."""
    f = _item_fields()
    fields = {name: f[i] for i, name in enumerate(ITEM_FIELDS)}
    article = "^" + re.escape(host) + r"[0-9]{4}-[0-9]{2}-[0-9]{2}/([0-9]{9})\.html\z"

    def present(c: Column) -> Column:
        return c.isNotNull() & (c != "null")

    auto_sid = F.trim(fields["autoSid"]).cast("bigint")
    is_article = F.coalesce(fields["ucp"].rlike(article), F.lit(False))
    news_item = F.regexp_extract(fields["ucp"], article, 1)
    with_category = present(fields["category"])
    kind = (
        F.when(with_category & is_article & F.coalesce(fields["category"].rlike(NEWS_CATEGORY_PATTERN), F.lit(False)), "nv")
        .when(with_category & is_article & present(fields["newsId"]), "ns")
        .when(with_category & is_article, "ne")
        .when(with_category, None)
        .when(auto_sid != 0, "as")
        .when(present(fields["dealerId"]), "di")
        .when(present(fields["tuanId"]), "ti")
    )
    item = (
        F.when(with_category, news_item)
        .when(auto_sid != 0, auto_sid.cast("string"))
        .when(present(fields["dealerId"]), fields["dealerId"])
        .when(present(fields["tuanId"]), fields["tuanId"])
    )
    ok = lines.where(_item_ok())
    classified = ok.select(
        "msg_offset", F.trim(fields["vtime"]).cast("bigint").alias("vtime"), fields["muid"].alias("muid"),
        fields["uid"].alias("uid"), item.alias("item"), kind.alias("type"),
    )
    return classified.where(present(F.col("muid")) & (F.col("muid") != "") & F.col("type").isNotNull())


def unreadable_item() -> Column:
    return ~_item_ok()


def rejected_items(lines: DataFrame) -> DataFrame:
    return lines.where(unreadable_item()).select("msg_offset", "value")


# ---- web messages -------------------------------------------------------------

def fan_out_messages(messages: DataFrame) -> DataFrame:
    """One keyed record per non-null data field: value ``<ms>_<url>:<field value>``."""
    ms = F.unix_millis("msg_ts").cast("string")
    url = F.coalesce(F.col("data.url"), F.lit(""))
    records = F.array(*[
        F.struct(F.lit(name).alias("key"), F.col(f"data.{name}").alias("_v")) for name in WEB_FIELDS
    ])
    kept = F.filter(records, lambda r: r["_v"].isNotNull())
    out = messages.select("msg_offset", "topic", F.inline(kept).alias("key", "_v"), ms.alias("_ms"), url.alias("_url"))
    return out.select("msg_offset", "topic", "key",
                      F.concat(F.col("_ms"), F.lit("_"), F.col("_url"), F.lit(":"), F.col("_v")).alias("value"))


def publish(records: DataFrame, store: str, servers: str | None = None) -> DataFrame | None:
    """Publish a stream of ``topic, key, value`` records: to the broker at ``servers``, or else to files by topic.

    The files are returned as a table with all columns of ``records``.
    """
    if servers:
        (records.select("topic", "key", "value").writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
         .option("checkpointLocation", f"{store}/_checkpoint").trigger(availableNow=True).start().awaitTermination())
        return None
    run_to_files(records, f"{store}/topics", f"{store}/_checkpoint", ("topic",))
    return records.sparkSession.read.schema(records.schema).parquet(f"{store}/topics").select(*records.columns)


def archive_topics(topics: dict[str, DataFrame], store: str) -> DataFrame:
    """Land the raw records of several topic streams in one archive by topic and arrival date.

    Nothing is parsed or dropped. A stopped job goes on where it was, and each record is in the archive once.
    """
    raw = [t.select(F.lit(name).alias("topic"), "msg_offset", "msg_ts", F.to_date("msg_ts").alias("arrival_date"), "value")
           for name, t in topics.items()]
    records = reduce(DataFrame.unionByName, raw)
    run_to_files(records, f"{store}/archive", f"{store}/_checkpoint", ("topic", "arrival_date"))
    return records.sparkSession.read.schema(records.schema).parquet(f"{store}/archive").select(*records.columns)


# ---- word feed ----------------------------------------------------------------

def _words(lines: DataFrame, watermark: str | None = None) -> DataFrame:
    return _watermarked(lines, "msg_ts", watermark).select("msg_ts", F.explode(space_tokens("value")).alias("word"))


def words_per_window(lines: DataFrame, seconds: int = 5, watermark: str | None = None) -> DataFrame:
    agg = _words(lines, watermark).groupBy(F.window("msg_ts", f"{seconds} seconds").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    return agg.select(F.col("w.start").alias("window_start"), "word", "count")


def words_per_sliding_window(lines: DataFrame, length: int = 20, slide: int = 10,
                             watermark: str | None = None) -> DataFrame:
    agg = _words(lines, watermark).groupBy(F.window("msg_ts", f"{length} seconds", f"{slide} seconds").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def _ingest_tokens() -> Column:
    return space_tokens("value")


def ingest_words(lines: DataFrame) -> DataFrame:
    t = _ingest_tokens()
    ok = lines.where(F.coalesce(F.size(t) >= 2, F.lit(False)))
    return ok.select("msg_offset", t[0].alias("name"), t[1].alias("count_text"))


def too_few_words() -> Column:
    return ~F.coalesce(F.size(_ingest_tokens()) >= 2, F.lit(False))


def rejected_ingest(lines: DataFrame) -> DataFrame:
    return lines.where(too_few_words()).select("msg_offset", "value")


def _int_ok() -> Column:
    v = F.col("value")
    return F.coalesce(v.rlike(r"^-?[0-9]+\z") & v.try_cast("int").isNotNull(), F.lit(False))


def square_integers(lines: DataFrame) -> DataFrame:
    v = F.col("value").cast("bigint")
    return lines.where(_int_ok()).select("msg_offset", (v * v).cast("string").alias("squared"))


def rejected_integers(lines: DataFrame) -> DataFrame:
    return lines.where(~_int_ok()).select("msg_offset", "value")
