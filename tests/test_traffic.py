"""Searches, the traffic cube, restated figures, scores, recommendations and the intake report on small made-up rows."""

import datetime as dt
import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F
from clickweave.plans import traffic
from clickweave.plans.restated import DailyFigures
from clickweave.sources.tables import TOPIC_SCHEMA, read_table
from clickweave.streaming import ads, intake, logs
from clickweave.streaming.tables import BatchTable

START = dt.datetime(2024, 3, 1)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_search_effectiveness(spark):
    """A click answers the last search before it, one on the row of the next search too; ties in time go by id."""
    rows = [("s", 1, at(0), " Tea ", None), ("s", 1, at(0), " Tea ", None), ("s", 2, at(0), None, 5), ("s", 3, at(9), None, 6),
            ("s", 4, at(10), "TEA", None), ("s", 5, at(11), "ΟΔΟΣ", 7), ("s", 6, at(12), "  ", None), ("s", 7, at(13), "tea", None),
            ("t", 8, at(14), None, 8), ("t", 9, at(15), "SS", None)]
    table = spark.createDataFrame(rows, "session_id string, action_id long, action_ts timestamp, search_keyword string, click_product_id long")
    got = {tuple(r) for r in traffic.search_effectiveness(table).collect()}
    assert got == {("tea", 3, 1, 2, 0.67, 0.5), ("οδοσ", 1, 1, 0, 0.0, None), ("ss", 1, 1, 0, 0.0, None)}


def test_traffic_cube(spark):
    rows = [(1, 1, 10, at(0), 3, [3, 3], []), (1, 1, 10, at(0), 3, [3, 3], []), (2, None, 11, at(0), None, [], [4]), (3, 2, None, at(90_000), 3, [], []),
            (4, 2, 10, at(0), None, [], [])]
    table = spark.createDataFrame(rows, "action_id long, user_id long, city_id long, action_ts timestamp, click_category_id long, "
                                        "order_category_ids array<long>, pay_category_ids array<long>")
    cities = spark.createDataFrame([(10, "north"), (11, None)], "city_id long, area string")
    cube = traffic.traffic_cube(table, cities).collect()
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube}
    assert len(found) == len(cube)
    assert found[False, False, False, None, None, None] == (2, 2, 1, 2)
    assert found[False, True, False, None, None, None] == (1, 0, 1, 1)
    assert found[False, False, True, None, None, 3] == (2, 2, 0, 2)
    assert found[True, True, True, START.date(), "north", 3] == (1, 2, 0, 1)
    for choice in {r[:3] for r in found}:
        assert [sum(v[i] for k, v in found.items() if k[:3] == choice) for i in range(3)] == [2, 2, 1]
    assert traffic.traffic_cube(table.where("false"), cities).collect() == []


def test_cube_of_random_rows(spark):
    """Every choice against plain Python, with null users, cities and categories, and rows that come twice."""
    draw = random.Random(6)
    pick = lambda n: draw.choice([None, *range(n)])
    rows = [(i, pick(5), pick(4), at(draw.randrange(3) * 86_400), pick(3), draw.choice([[], [1], [2, 2]]), draw.choice([[], [0, 1]])) for i in range(150)]
    areas = {0: "north", 1: "south", 2: None}
    table = spark.createDataFrame(rows + rows[:40], "action_id long, user_id long, city_id long, action_ts timestamp, click_category_id long, "
                                                    "order_category_ids array<long>, pay_category_ids array<long>")
    want = {}
    for _, user, city, time, click, orders, pays in rows:
        for kind, ids in enumerate(([] if click is None else [click], orders or [], pays or [])):
            for values in ((time.date(), areas.get(city), c) for c in ids):
                for chosen in itertools.product((False, True), repeat=3):
                    counts, users = want.setdefault((*chosen, *(v if c else None for v, c in zip(values, chosen))), ([0, 0, 0], set()))
                    counts[kind] += 1
                    users |= {user} - {None}
    cube = traffic.traffic_cube(table, spark.createDataFrame(list(areas.items()), "city_id long, area string")).collect()
    assert len(cube) == len(want) and {tuple(r)[:6]: tuple(r)[6:] for r in cube} == {k: (*counts, len(users)) for k, (counts, users) in want.items()}


def test_restated_figures(spark, tmp_path):
    """Load by load, all at once and with a load run again: the same figures."""
    day = 86_400
    rows = [(1, 0, at(5), 1, "a"), (1, 0, at(5), 1, "a"), (2, 1, at(6), 2, "b"), (3, 1, at(day), 1, None), (4, 0, at(2 * day), 3, "c"), (5, None, at(0), 9, "z"),
            (6, 2, at(7), 1, "a")]
    table = spark.createDataFrame([(i, None if d is None else at(d * day).date(), t, u, s) for i, d, t, u, s in rows],
                                  "action_id long, action_date date, action_ts timestamp, user_id long, session_id string")
    first, second, third = (at(d * day).date() for d in range(3))
    want = {(first, 3, 2, 2, 1, 1, 1, third), (second, 1, 1, 0, 1, 1, 0, second), (third, 1, 1, 1, 1, 1, 1, first)}
    at_once, one_by_one = DailyFigures(spark, str(tmp_path / "a")), DailyFigures(spark, str(tmp_path / "b"))
    at_once.take_in(table)
    for date in (first, second, third, second):
        one_by_one.take_in(table.where(F.col("action_date") == F.lit(date)))
    assert {tuple(r) for r in at_once.restated().collect()} == {tuple(r) for r in one_by_one.restated().collect()} == want


def test_loads_read_only_the_days_they_touch(spark, tmp_path, monkeypatch):
    """A day before the year 1, which an odd time can give, is counted like any other."""
    table = spark.createDataFrame([(1, 0, 0, 1, "a"), (2, 1, 86_400_000, 2, "b"), (3, 1, 0, 2, "b"), (4, 2, -10**14, None, "c"), (5, 2, 172_800_000, 1, None)],
                                  "action_id long, load int, ms long, user_id long, session_id string")
    typed = table.select("action_id", F.date_from_unix_date("load").alias("action_date"), F.timestamp_millis("ms").alias("action_ts"), "user_id", "session_id")
    figures, plans, write = DailyFigures(spark, str(tmp_path)), [], BatchTable.write
    monkeypatch.setattr(BatchTable, "write", lambda self, rows, epoch: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), write(self, rows, epoch)))
    figures.take_in(typed)
    assert len(plans) == 3 and all(re.search(r"PushedFilters: \[.*(EqualTo|In)\(event_date,", p) for p in plans)
    got = figures.restated().withColumn("event_date", F.unix_date("event_date")).withColumn("last_load", F.unix_date("last_load")).collect()
    assert {tuple(r) for r in got} == {(0, 2, 2, 2, 1, 1, 1, 1), (1, 1, 1, 1, 1, 1, 1, 1), (2, 1, 1, 0, 1, 1, 0, 2), (-1_157_408, 1, 0, 1, 0, 0, 0, 2)}


def test_intake_counts_what_each_job_rejects(spark, sf0001, tmp_path):
    rejected = {"ad_click_log": ads.rejected_clicks, "visit_log": logs.rejected_visits, "item_log": logs.rejected_items,
                "user_events": logs.rejected_user_events, "word_feed": logs.rejected_ingest,
                "access_log": lambda lines: lines.where(logs.dropped_access_line())}
    streams = {}
    for name in logs.LOG_TOPICS:
        read_table(spark, sf0001, name).repartition(3).write.parquet(str(tmp_path / name))
        streams[name] = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / name))
    table = intake.count_intake(streams, str(tmp_path / "store"))
    assert table.read().select("epoch").distinct().count() >= 3
    before = sorted(map(tuple, intake.intake_report(table).collect()))
    for name, rejects in rejected.items():
        topic = read_table(spark, sf0001, name)
        mine = [r for r in before if r[0] == name]
        assert [sum(r[i] for r in mine) for i in (2, 3, 4)] == [topic.count(), topic.where("value is null").count(), rejects(topic).count()]
    assert sorted(map(tuple, intake.intake_report(intake.count_intake(streams, str(tmp_path / "store"))).collect())) == before
