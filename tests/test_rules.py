"""Hand-built cases for the session, funnel, product and ad rules, with odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickweave.functions.jsonfields import product_status
from clickweave.functions.numbers import half_up_ratio
from clickweave.functions.times import parse_action_time
from clickweave.plans import categories as C
from clickweave.plans import funnel as FN
from clickweave.plans import products as P
from clickweave.plans import sessions as S
from clickweave.plans.actions import session_rows, typed_actions
from clickweave.sources.tables import ACTION_SCHEMA
from clickweave.sources.text import write_lines
from clickweave.streaming import ads as AD
from clickweave.streaming import logs as LG

T0 = dt.datetime(2024, 3, 5, 10, 0, 0)
DEFAULT = object()


def action(i, session, seconds=0, page=1, user=1, date="2024-03-05", time=DEFAULT, kw=None, cat=None, prod=None,
           orders=None, pays=None, city=1):
    t = time if time is not DEFAULT else (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %-H:%M:%S")
    return (i, date, user, session, page, t, kw, cat, prod, orders, orders, pays, pays, city)


def actions_df(spark, rows):
    return spark.createDataFrame(rows, ACTION_SCHEMA)


def test_ratio_is_exact_half_up(spark):
    row = spark.createDataFrame([(29, 200), (1, 3), (2, 3), (5, 0)], "n long, d long").select(
        half_up_ratio("n", "d").alias("r")).collect()
    assert [r.r for r in row] == [0.15, 0.33, 0.67, None]


def test_time_parsing_and_id_lists(spark):
    rows = [
        action(1, "s", time="2024-03-05 9:05:01", orders=",12,1,x,", pays=""),
        action(2, "s", time="2024-03-05 09:05:02"),
        action(3, "s", time="1709629502000"),
        action(4, "s", time="2024-02-30 1:00:00"),
        action(5, "s", time=""),
        action(6, "s", time=None),
        action(6, "s", time=None),
    ]
    typed = typed_actions(actions_df(spark, rows)).orderBy("action_id").collect()
    assert [r.action_id for r in typed] == [1, 2, 3]
    assert typed[0].action_ts == dt.datetime(2024, 3, 5, 9, 5, 1)
    assert typed[0].order_category_ids == [12, 1] and typed[0].pay_category_ids == []
    assert typed[2].action_ts == dt.datetime(2024, 3, 5, 9, 5, 2)


def test_rule_a_buckets_and_zero_second_sessions(spark):
    lengths = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801]
    rows = []
    for i, secs in enumerate(lengths):
        rows.append(action(2 * i, f"s{i}", 0))
        rows.append(action(2 * i + 1, f"s{i}", secs))
    sessions = S.session_aggregate(session_rows(actions_df(spark, rows), "2024-03-01", "2024-03-30"))
    counts = sessions.agg(*S._stats_aggs()).first().asDict()
    assert counts["session_count"] == len(lengths)
    assert [counts[b[0]] for b in S.VISIT_BUCKETS] == [2, 2, 2, 2, 2, 2, 2, 2, 1]
    assert counts["step_1_3"] == len(lengths)


def test_rule_b_quotas(spark):
    rows = []
    i = 0
    for hour in (1, 2, 3):
        for s in range(5):
            rows.append(action(i, f"h{hour}s{s}", hour * 3600 - 36000 + 60 * s))
            i += 1
    sessions = S.session_aggregate(session_rows(actions_df(spark, rows), "2024-03-01", "2024-03-30"))
    sample = S.session_sample(sessions.withColumn("start_time", F.col("start_time")), n=10, seed=3)
    got = sample.collect()
    assert len(got) == 9
    per_hour = {}
    for r in got:
        per_hour[r.start_time.hour] = per_hour.get(r.start_time.hour, 0) + 1
    assert sorted(per_hour.values()) == [3, 3, 3]
    again = {r.session_id for r in S.session_sample(sessions, n=10, seed=3).collect()}
    assert again == {r.session_id for r in got}


def test_rule_c_funnel(spark):
    rows = [action(1, "a", 0, 1), action(2, "a", 1, 2), action(3, "a", 2, 3),
            action(4, "b", 0, 2), action(5, "b", 1, 3),
            action(6, "c", 0, 1), action(7, "c", 1, 4),
            action(8, "d", 0, None)]
    r = session_rows(actions_df(spark, rows), "2024-03-01", "2024-03-30")
    out = FN.page_funnel(spark, r, [1, 2, 3]).orderBy("step").collect()
    assert [(x.pv, x.rate) for x in out] == [(1, 0.5), (2, 2.0)]


def test_rule_d_labels(spark):
    products = spark.createDataFrame(
        [(1, "a", '{"product_status": 0}'), (2, "b", '{"product_status": "1"}'), (3, "c", '{"product_status": 0'),
         (4, "d", None), (5, "e", '{"product_status": "0", "x": 1}')],
        "product_id long, product_name string, extend_info string")
    got = {r.product_id: r.product_status for r in P.area_top_products(
        spark.createDataFrame([("China North ", i, 10 - i, "0:x") for i in range(1, 6)],
                              "area string, product_id long, click_count long, city_infos string"), products, 5).collect()}
    assert got == {1: "Self", 2: "Third Party", 3: "Third Party", 4: "Third Party", 5: "Self"}
    levels = P.product_status_table(products).orderBy("product_id").collect()
    assert [(r.product_status, r.has_extra_keys) for r in levels] == [(0, False), (1, False), (None, None),
                                                                       (None, None), (0, True)]


def test_filters_optional_range_and_lists(spark):
    sessions = spark.createDataFrame(
        [("s1", 1, T0, 5, 2, ["a"], [12, 1]), ("s2", 2, T0, 5, 2, [], [])],
        "session_id string, user_id long, start_time timestamp, visit_length long, step_length long, "
        "search_keywords array<string>, click_category_ids array<long>")
    users = spark.createDataFrame([(1, "u", "n", None, "x", "c", "male"), (2, "v", "m", 30, "y", "c", None)],
                                  "user_id long, username string, name string, age int, professional string, "
                                  "city string, sex string")
    only_start = S.enrich_and_filter(sessions, users, S.SessionFilter(start_age=40)).count()
    assert only_start == 2
    both = S.enrich_and_filter(sessions, users, S.SessionFilter(start_age=20, end_age=40)).collect()
    assert [r.session_id for r in both] == ["s2"]
    by_cat = S.enrich_and_filter(sessions, users, S.SessionFilter(category_ids=(1,))).collect()
    assert [r.session_id for r in by_cat] == ["s1"]


def test_top_sessions_ties_and_repeats(spark):
    rows = [action(1, "b", 0, cat=5), action(1, "b", 0, cat=5), action(2, "a", 0, cat=5), action(3, "a", 1, cat=5),
            action(4, "c", 0, cat=6)]
    r = session_rows(actions_df(spark, rows), "2024-03-01", "2024-03-30")
    counts = C.category_counts(r)
    top = C.top_sessions(r, C.top_categories(counts, 1), 2).orderBy("rank").collect()
    assert [(x.session_id, x.click_count) for x in top] == [("a", 2), ("b", 2)]


def _clicks(spark, rows):
    return spark.createDataFrame(rows, "msg_offset long, msg_ts timestamp, value string")


def test_rule_f_ban_timing(spark):
    # Made-up ad clicks for the test: one user on one ad, two clicks per batch, plus broken messages.
    base = dt.datetime(2024, 3, 1, 0, 0, 0)
    ms = int(base.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = []
    for i in range(6):
        batch = i // 2
        rows.append((i, base + dt.timedelta(seconds=5 * batch + 1), f"{ms + i} P C 9 7"))
    rows.append((6, base, "bad line"))
    rows.append((7, base, None))
    msgs = _clicks(spark, rows)
    batched = AD.with_batches(AD.parse_clicks(msgs), 5)
    bans = AD.blacklist(batched, 3).collect()
    assert [(b.user_id, b.ban_batch) for b in bans] == [(9, 1)]
    assert AD.kept_clicks(batched, 3).count() == 4
    assert AD.click_trend(AD.parse_clicks(msgs)).agg(F.sum("clicks")).first()[0] == 6
    assert {r.msg_offset for r in AD.rejected_clicks(msgs).collect()} == {6, 7}


def test_ad_job_batch_by_batch_replay_equals_closed_form(spark, tmp_path):
    # Made-up ad clicks for the test from two users.
    base = dt.datetime(2024, 3, 1, 0, 0, 0)
    ms = int(base.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = []
    for i in range(30):
        user = 9 if i % 3 else 8
        rows.append((i, base + dt.timedelta(seconds=2 * i), f"{ms + 2000 * i} P{i % 2} C{i % 3} {user} {i % 2}"))
    msgs = _clicks(spark, rows)
    job = AD.AdClickJob(spark, str(tmp_path / "store"), threshold=4, batch_seconds=5)
    cuts = [(0, 7), (7, 8), (8, 20), (20, 30)]
    for epoch, (a, b) in enumerate(cuts):
        part = msgs.where((F.col("msg_offset") >= a) & (F.col("msg_offset") < b))
        job.process(part, epoch)
        job.process(part, epoch)
    batched = AD.with_batches(AD.parse_clicks(msgs), 5)
    want = sorted(tuple(r) for r in AD.running_stats(AD.kept_clicks(batched, 4)).collect())
    got = sorted(tuple(r) for r in job.running_stats().collect())
    assert got == want
    assert sorted(tuple(r) for r in job.bans.rows().collect()) == sorted(
        tuple(r) for r in AD.blacklist(batched, 4).collect())
    assert sorted(tuple(r) for r in job.user_counts.totals("clicks").collect()) == sorted(
        tuple(r) for r in AD.user_daily_counts(AD.kept_clicks(batched, 4)).collect())


def test_rule_g_access_time(spark):
    # A made-up access-log line for the test.
    line = ('h.example 1.2.3.4 - - [17/Jan/2017:00:52:46 +0800] "GET /a HTTP/1.1" "text/html" 200 5 '
            '"http://r/" "bt=carloan09&pf=ios&ch=329" "agent" "-" "-" "id1"')
    df = spark.createDataFrame([(1, line), (2, "cut short")], "msg_offset long, value string")
    got = LG.parse_access_log(df).collect()
    assert len(got) == 1 and got[0].time == "17/Jan/2017:00:52:46 " and got[0].request == "GET /a HTTP/1.1"
    assert got[0].borrow_type == "bt=carloan09"


def test_rule_h_item_classes(spark):
    host = "http://www.autonews.example/"
    # Made-up item-log lines for the test, one per class plus broken ones.
    lines = [
        (1, f"1&m1&u&{host}2024-03-01/123456789.html&100000726;100000730;111111111;222222222&0&null&null&null"),
        (2, f"2&m2&u&{host}2024-03-01/123456789.html&77&0&null&null&55"),
        (3, f"3&m3&u&{host}2024-03-01/123456789.html&77&0&null&null&null"),
        (4, "4&m4&u&http://other/x.html&77&5&null&null&null"),
        (5, "5&m5&u&http://other/x.html&null& 8 &null&null&null"),
        (6, "6&m6&u&x&null&0&d9&null&null"),
        (7, "7&m7&u&x&null&0&null&t3&null"),
        (8, "8&&u&x&null&5&null&null&null"),
        (9, "9&m9&u&x&null"),
        (10, "x&m&u&x&null&1&null&null&null"),
    ]
    df = spark.createDataFrame(lines, "msg_offset long, value string")
    got = {r.msg_offset: (r.type, r.item) for r in LG.classify_items(df).collect()}
    assert got == {1: ("nv", "123456789"), 2: ("ns", "123456789"), 3: ("ne", "123456789"), 5: ("as", "8"),
                   6: ("di", "d9"), 7: ("ti", "t3")}
    assert {r.msg_offset for r in LG.rejected_items(df).collect()} == {9, 10}


def test_kv_round_trip(spark):
    sessions = spark.createDataFrame(
        [("s1", 1, T0, 5, 2, ["a b", "c"], [1, 12]), ("s2", None, T0, 0, 1, [], [])],
        "session_id string, user_id long, start_time timestamp, visit_length long, step_length long, "
        "search_keywords array<string>, click_category_ids array<long>")
    back = S.import_records(S.export_records(sessions))
    want = sorted(tuple(r) for r in sessions.drop("user_id").select(*back.columns).collect())
    assert sorted(tuple(r) for r in back.collect()) == want


def test_field_replacement_and_signed_durations(spark):
    from clickweave.functions.records import replace_field
    from clickweave.functions.times import seconds_between

    df = spark.createDataFrame([("a=1|b=2", T0, T0 - dt.timedelta(seconds=90))], "r string, t1 timestamp, t2 timestamp")
    row = df.select(replace_field("r", "b", F.lit(7)).alias("x"), replace_field("r", "c", F.lit(7)).alias("y"),
                    seconds_between("t1", "t2").alias("d")).first()
    assert (row.x, row.y, row.d) == ("a=1|b=7", "a=1|b=2", -90)


def test_typed_load_writes_partitions_and_rejects(spark, sf0001, tmp_path):
    from clickweave.sources.tables import read_table
    from clickweave.plans.actions import write_typed_actions

    raw = read_table(spark, sf0001, "user_visit_action")
    counts = write_typed_actions(raw, str(tmp_path / "typed"), str(tmp_path / "rejects"))
    assert counts["read"] == raw.count() and counts["kept"] == typed_actions(raw).count()
    assert counts["rejected"] == counts["read"] - counts["kept"]
    back = spark.read.parquet(str(tmp_path / "typed"))
    assert "action_date" in back.columns and back.count() == counts["kept"]
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert rejects.columns == raw.columns


def test_long_digit_times_and_line_ends(spark):
    rows = [("0000001709629502000",), ("1709629502000\n",), ("99999999999999999",), ("2024-03-05 9:05:02\n",)]
    got = [r.t for r in spark.createDataFrame(rows, "v string").select(parse_action_time("v").alias("t")).collect()]
    assert got[0] is not None and got[1:] == [None, None, None]


def test_strict_json(spark):
    rows = [('{"product_status":0}',), ("{'product_status':0}",), ('{"product_status":0} x',), ('{"product_status":0},{}',), ("",), (None,),
            ('{"product_status":0}] junk',), ('{"product_status":0,"x":NaN}',), ('{"product_status":0}} junk',), (' {"product_status": "1"} ',)]
    got = [r.s for r in spark.createDataFrame(rows, "v string").select(product_status("v").alias("s")).collect()]
    assert got == [0, None, None, None, None, None, None, None, None, 1]


def test_quoted_negative_click_count_is_unusable(spark):
    rows = [(1, '{"uid":"u","click_count":-1}'), (2, '{"uid":"u","click_count":"-1"}'), (3, '{"uid":"u","click_count":"4"}')]
    got = LG.parse_user_events(spark.createDataFrame(rows, "msg_offset long, value string")).orderBy("msg_offset").collect()
    assert [r.click_count for r in got] == [-1, None, 4]


def test_lines_keep_empty_fields(spark, tmp_path):
    write_lines(spark.createDataFrame([(1, None, "c")], "a int, b string, c string"), str(tmp_path / "out"))
    assert [r.value for r in spark.read.text(str(tmp_path / "out")).collect()] == ["1,,c"]


def test_typed_load_gathers_each_date(spark, tmp_path):
    from clickweave.plans.actions import write_typed_actions

    rows = [action(i, "s", i, date=f"2024-03-0{1 + i % 3}") for i in range(60)]
    write_typed_actions(actions_df(spark, rows).repartition(6), str(tmp_path / "typed"), str(tmp_path / "rejects"))
    assert [len(list(day.glob("*.parquet"))) for day in (tmp_path / "typed").glob("action_date=*")] == [1, 1, 1]
