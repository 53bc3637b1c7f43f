"""Streams equal their batch forms, whatever the micro-batch cut, and go on where they stopped."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickweave import jobs
from clickweave.sources.tables import TOPIC_SCHEMA, read_stream_table, read_table
from clickweave.streaming import ads as AD
from clickweave.streaming import logs as LG
from clickweave.streaming.runner import run_foreach_batch, write_aggregate, write_outputs
from clickweave.streaming.tables import BatchTable


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land(spark, df, folder, parts):
    """Write a topic table as ``parts`` files in offset order, for a stream of one file per batch."""
    lo, hi = df.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        df.where(F.col("msg_offset").between(lo + i * step, lo + (i + 1) * step - 1)).coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return [f"{folder}/part={i:03d}" for i in range(parts)]


def _stream_of(spark, folder):
    return (spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_batch_table_counts_a_repeated_batch_once(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), "g string, k string, n long")
    assert table.rows().count() == 0
    first, second = [("x", "a", 1), ("x", "b", 2), ("y", "c", 3)], [("x", "a", 5), (None, "a", 1)]
    for epoch, rows in ((0, first), (0, first), (1, second), (1, second)):
        table.write(spark.createDataFrame(rows, "g string, k string, n long"), epoch)
    assert Counter(map(tuple, table.totals("n").collect())) == Counter([("x", "a", 6), ("x", "b", 2), ("y", "c", 3), (None, "a", 1)])
    assert _rows(table.totals("n", before=1)) == first
    assert Counter(map(tuple, table.latest("g").collect())) == Counter([("x", "a", 5), ("y", "c", 3), (None, "a", 1)])
    assert BatchTable(spark, str(tmp_path / "t"), "g string, k string, n long").rows().count() == 5


def test_visit_log_stream_equals_batch(spark, sf001, tmp_path):
    topic = read_table(spark, sf001, "visit_log")
    _land(spark, topic, str(tmp_path / "visit"), 4)
    job = LG.VisitLogJob(spark, str(tmp_path / "store"))
    job.run(_stream_of(spark, str(tmp_path / "visit")), str(tmp_path / "ckpt"))
    assert _rows(job.counts()) == _rows(LG.pv_uv_per_minute(LG.parse_visits(topic)))
    assert _rows(job.archive.rows()) == _rows(LG.parse_visits(topic))
    assert job.rejects.rows().count() == LG.rejected_visits(topic).count() > 0


@pytest.mark.parametrize("delay", [None, 10**8])
def test_ad_job_restart_equals_uninterrupted(spark, sf001, tmp_path, delay):
    topic = read_table(spark, sf001, "ad_click_log")
    folder = str(tmp_path / "ads")
    parts = _land(spark, topic, str(tmp_path / "staged"), 4)
    job = AD.AdClickJob(spark, str(tmp_path / "store"), threshold=3, batch_seconds=3600, delay_seconds=delay)

    def twice(messages, epoch):
        job.process(messages, epoch)
        job.process(messages, epoch)

    os.makedirs(folder)
    for i, part in enumerate(parts):
        os.symlink(part, f"{folder}/part={i:03d}")
        if i in (1, 3):
            run_foreach_batch(_stream_of(spark, folder), twice, str(tmp_path / "ckpt"))
    batched = AD.with_batches(AD.parse_clicks(topic), 3600)
    kept = AD.kept_clicks(batched, 3)
    assert _rows(job.running_stats()) == _rows(AD.running_stats(kept))
    assert _rows(job.user_counts.totals("clicks")) == _rows(AD.user_daily_counts(kept))
    assert _rows(job.bans.rows()) == _rows(AD.blacklist(batched, 3))
    assert _rows(job.top.latest("click_date", "province")) == _rows(AD.province_top(AD.running_stats(kept)))
    assert _rows(job.trend.totals("clicks")) == _rows(AD.click_trend(AD.parse_clicks(topic)))
    assert job.quarantine.rows().count() == AD.rejected_clicks(topic).count() > 0 and job.late.rows().count() == 0


@pytest.mark.parametrize("files", [1, 5])
def test_late_clicks_count_nowhere(spark, tmp_path, files):
    """Made-up clicks, some hours late; the same rule is followed step by step in Python."""
    draw, start = random.Random(4), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for n in range(400):
        arrived = start + dt.timedelta(minutes=5 * n)
        late = draw.choice([0, 0, 0, 1800, 3600, 7200, 90_000])
        clicked = int((arrived - dt.timedelta(seconds=late)).timestamp() * 1000)
        rows.append((n, arrived, f"{clicked} Orvane City{n % 2} {draw.randrange(4)} {draw.randrange(2)}"))
    want, late_ids, banned, counts, latest = Counter(), set(), {}, Counter(), None
    batches = defaultdict(list)
    for n, arrived, value in rows:
        batches[int((arrived - start).total_seconds()) // 1800].append((n, value.split(" ")))
    for b in sorted(batches):
        seen, before = [], set(banned)
        for n, (ms, province, city, user, ad) in batches[b]:
            seen.append(int(ms))
            if latest is not None and int(ms) < latest - 3_600_000:
                late_ids.add(n)
            elif user not in before:
                day = dt.datetime.fromtimestamp(int(ms) / 1000, dt.timezone.utc).date()
                want[day, province, city, int(ad)] += 1
                counts[day, user, ad] += 1
                if counts[day, user, ad] >= 25:
                    banned[user] = b
        latest = max([*seen, latest or 0])
    _land(spark, spark.createDataFrame(rows, TOPIC_SCHEMA), str(tmp_path / "in"), files)
    job = AD.AdClickJob(spark, str(tmp_path / "store"), threshold=25, batch_seconds=1800, delay_seconds=3600)
    job.run(_stream_of(spark, str(tmp_path / "in")), str(tmp_path / "ckpt"))
    assert {r[:4]: r[4] for r in _rows(job.running_stats())} == want
    assert {r.msg_offset for r in job.late.rows().collect()} == late_ids and late_ids and banned


def test_capped_batches_resume_without_loss_or_repeat(spark, sf0001, tmp_path):
    topic, store = read_table(spark, sf0001, "access_log"), str(tmp_path / "resume")
    _land(spark, topic, str(tmp_path / "staged"), 2)
    os.makedirs(tmp_path / "in")
    for i in (0, 1):  # a stop between the two
        os.symlink(tmp_path / f"staged/part=00{i}", tmp_path / f"in/part=00{i}")
        table, counts = LG.archive_access_log(LG.land_in_capped_files(_stream_of(spark, str(tmp_path / "in")), store, 20), store)
        assert counts and max(read for _, read, _ in counts) <= 20
    assert _rows(table) == _rows(LG.parse_access_log(topic))


def test_capped_batches_run_side_by_side(spark, sf0001, tmp_path):
    store = tmp_path / "lanes"
    for _ in range(2):  # the second run finds nothing new
        table = jobs.access_log_resume(spark, sf0001, 20, str(store))
        assert _rows(table) == _rows(LG.parse_access_log(read_table(spark, sf0001, "access_log")))
    assert len(list(store.glob("*/_checkpoint/commits/0"))) == 8
    assert max(spark.read.parquet(str(f)).count() for f in store.glob("*/landed/*.parquet")) <= 20


def test_dropped_lines_are_counted(spark, sf001, tmp_path):
    topic = read_table(spark, sf001, "access_log")
    table, counts = LG.archive_access_log(read_stream_table(spark, sf001, "access_log"), str(tmp_path / "log"))
    assert sum(read for _, read, _ in counts) == topic.count()
    assert sum(dropped for *_, dropped in counts) == topic.where(LG.dropped_access_line()).count() == topic.count() - table.count() > 0


def test_aggregates_equal_batch(spark, sf001, tmp_path):
    events, words = read_table(spark, sf001, "user_events"), read_table(spark, sf001, "word_feed")
    _land(spark, events, str(tmp_path / "events"), 3)
    _land(spark, words, str(tmp_path / "words"), 3)
    totals = write_aggregate(LG.user_click_totals(_stream_of(spark, str(tmp_path / "events"))), str(tmp_path / "totals"))
    assert _rows(totals.latest("uid")) == _rows(LG.user_click_totals(events))
    counts = write_aggregate(LG.words_per_window(_stream_of(spark, str(tmp_path / "words")), 5, watermark="1 hour"), str(tmp_path / "counts"))
    assert _rows(counts.latest("window_start", "word")) == _rows(LG.words_per_window(words, 5))


def test_rows_and_rejects_go_to_their_tables(spark, sf001, tmp_path):
    topic = read_table(spark, sf001, "item_log")
    _land(spark, topic, str(tmp_path / "items"), 2)
    tables = write_outputs(_stream_of(spark, str(tmp_path / "items")), {"items": LG.classify_items, "rejects": LG.rejected_items}, str(tmp_path / "store"))
    assert _rows(tables["items"].rows()) == _rows(LG.classify_items(topic))
    assert _rows(tables["rejects"].rows()) == _rows(LG.rejected_items(topic))


def test_jobs_write_their_rejects(spark, sf001, tmp_path):
    for job, topic, rejects, folder in [
        (jobs.ad_parse, "ad_click_log", AD.rejected_clicks, "rejects"), (jobs.word_ingest_stream, "word_feed", LG.rejected_ingest, "rejects"),
        (jobs.user_click_stream, "user_events", LG.rejected_user_events, "records/rejects"),
        (jobs.topic_square_stream, "word_feed", LG.rejected_integers, "records/rejects"),
        (jobs.visit_log_stream, "visit_log", LG.rejected_visits, "rejects"), (jobs.item_log_stream, "item_log", LG.rejected_items, "rejects"),
    ]:
        store = str(tmp_path / job.__name__)
        first = job(spark, sf001, store=store).count()
        written = spark.read.parquet(f"{store}/{folder}").drop("epoch")
        key = lambda r: (r[0], str(r[1]))  # values may be null
        assert sorted(map(tuple, written.collect()), key=key) == sorted(map(tuple, rejects(read_table(spark, sf001, topic)).collect()), key=key)
        assert job(spark, sf001, store=store).count() == first  # nothing is taken twice


def test_published_messages(spark, sf0001, tmp_path):
    published = jobs.web_message_fan_out(spark, sf0001, str(tmp_path / "out"))
    assert _rows(published) == _rows(LG.fan_out_messages(read_table(spark, sf0001, "web_messages")))
    assert {p.name for p in (tmp_path / "out/topics").glob("topic=*")} == {f"topic={r.topic}" for r in published.select("topic").distinct().collect()}


def test_topics_archive_goes_on_where_it_stopped(spark, sf0001, tmp_path):
    for _ in range(2):
        archive = jobs.log_topics_archive(spark, sf0001, str(tmp_path / "archive"))
    want = Counter()
    for name in LG.LOG_TOPICS:
        want.update((name, *r) for r in read_table(spark, sf0001, name).select("msg_offset", "msg_ts", F.to_date("msg_ts"), "value").collect())
    assert Counter(map(tuple, archive.collect())) == want
