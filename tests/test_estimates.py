"""Sampled and approximate reports stay within their stated error of the exact answer."""

import math

import pytest
from pyspark.sql import functions as F

from clickweave import jobs
from clickweave.sources.tables import read_table
from clickweave.streaming import logs as LG


def test_action_sample_size_and_repeatability(spark, sf001):
    raw = read_table(spark, sf001, "user_visit_action")
    n = raw.count()
    a = jobs.action_sample(spark, sf001, 0.1, 5)
    size = a.count()
    assert abs(size - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)
    assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in jobs.action_sample(spark, sf001, 0.1, 5).collect())
    assert a.exceptAll(raw).count() == 0


def test_random_split_is_disjoint_and_balanced(spark, sf001):
    parts = jobs.action_random_split(spark, sf001, (0.7, 0.3), 9)
    n = parts.count()
    zero = parts.where(F.col("part") == 0).count()
    assert abs(zero - 0.7 * n) <= 4 * math.sqrt(n * 0.7 * 0.3)
    assert parts.where(~F.col("part").isin(0, 1)).count() == 0


def test_hot_user_within_tolerance(spark, sf001):
    raw = read_table(spark, sf001, "user_visit_action")
    n = raw.count()
    exact = raw.groupBy("user_id").count().where(F.col("user_id").isNotNull()).orderBy(F.col("count").desc()).take(2)
    got = jobs.hot_user_detect(spark, sf001).first()
    if exact[0]["count"] >= 2 * exact[1]["count"]:
        assert got.user_id == exact[0].user_id
    true_share = raw.where(F.col("user_id") == got.user_id).count() / n
    assert abs(got.est_share - true_share) <= 0.05


def test_quantiles_rank_error(spark, sf001):
    sessions = jobs.session_aggregate(spark, sf001)
    s = sessions.count()
    for r in jobs.session_length_quantiles(spark, sf001).collect():
        below = sessions.where(F.col(r.measure) < r.value).count()
        at_or_below = sessions.where(F.col(r.measure) <= r.value).count()
        assert below <= (r.p + 0.01) * s and at_or_below >= (r.p - 0.01) * s


def test_daily_uv_estimates_within_five_percent(spark, sf001):
    visits = LG.parse_visits(read_table(spark, sf001, "visit_log"))
    exact = {r.day: r for r in visits.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("ips"), F.count_distinct("cookie").alias("cookies")).collect()}
    got = jobs.approx_daily_uv(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.day]
        assert r.pv == e.pv
        assert abs(r.ip_estimate - e.ips) <= 0.05 * e.ips and abs(r.cookie_estimate - e.cookies) <= 0.05 * e.cookies


@pytest.mark.parametrize("n", [100, 3000])
def test_sample_quota_law(spark, sf001, n):
    sessions = jobs.session_enrich_filter(spark, sf001)
    sample = jobs.session_sample(spark, sf001, n=n, seed=1)
    strata = sessions.select(F.to_date("start_time").alias("d"), F.hour("start_time").alias("h"))
    hours = {(r.d, r.h): r["count"] for r in strata.groupBy("d", "h").count().collect()}
    days = {}
    for (d, _), c in hours.items():
        days[d] = days.get(d, 0) + c
    per_day = n // len(days)
    want = {k: min(c, c * per_day // days[k[0]]) for k, c in hours.items()}
    got = {}
    for r in sample.collect():
        k = (r.start_time.date(), r.start_time.hour)
        got[k] = got.get(k, 0) + 1
    assert {k: v for k, v in want.items() if v} == got


def test_frequent_keywords_band(spark, sf001):
    raw = read_table(spark, sf001, "user_visit_action")
    kw = raw.where(F.col("search_keyword").isNotNull() & (F.col("search_keyword") != ""))
    n = kw.count()
    exact = {r.search_keyword: r["count"] for r in kw.groupBy("search_keyword").count().collect()}
    got = {r.keyword: r.est_count for r in jobs.approx_top_keywords(spark, sf001).collect()}
    assert all(k in got for k, c in exact.items() if c > 0.05 * n)
    assert all(exact[k] >= 0.01 * n and abs(c - exact[k]) <= 0.01 * n for k, c in got.items())
