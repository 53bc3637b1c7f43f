"""As-of joins, visits, baskets, funnels and cohorts on small made-up rows, against plain Python."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest

from clickweave.operators.baskets import pair_counts
from clickweave.operators.intime import latest_before, split_visits
from clickweave.plans import customers, funnel

START = dt.datetime(2024, 3, 1)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("slot", [10, 3600])
def test_latest_before(spark, slot):
    """Ties in time, repeated rows, and null keys and times; small slots make the search reach back over several."""
    draw = random.Random(1)
    events = [(draw.choice(["a", "b", None]), at(draw.randrange(300)), n, n % 5) for n in range(80)] + [("a", None, 900, 1), ("a", at(7), 901, 2), ("a", at(7), 902, 3)]
    asked = [(i, draw.choice(["a", "a", "b", "c", None]), at(draw.randrange(400))) for i in range(60)] + [(100, "a", None), (101, "a", at(7)), (101, "a", at(7))]
    got = latest_before(spark.createDataFrame(asked, "id long, k string, t timestamp"), spark.createDataFrame(events, "k string, at timestamp, n long, ad long"),
                        "k", "t", "at", 60, "n", slot).collect()

    def want(key, time):
        near = [(e[1], e[2], e[3]) for e in events if None not in (key, time, e[1]) and e[0] == key and 0 <= (time - e[1]).total_seconds() <= 60]
        return max(near)[1:] if near else None

    assert Counter((r.id, r.k, r.t, (r.event.n, r.event.ad) if r.event else None) for r in got) == Counter((*r, want(*r[1:])) for r in asked)


@pytest.mark.parametrize("slot", [7, 3600])
def test_split_visits(spark, slot):
    draw = random.Random(2)
    views = [(draw.choice(["a", "", None]), at(draw.randrange(2000))) for _ in range(150)] + [("edge", at(0)), ("edge", at(30)), ("edge", at(61)), ("none", None)]
    want = Counter()
    for key, group in itertools.groupby(sorted((v for v in views if v[1]), key=lambda v: (str(v[0]), v[1])), key=lambda v: v[0]):
        visit = []
        for _, time in group:
            if visit and (time - visit[-1]).total_seconds() > 30:
                want[key, visit[0], visit[-1], len(visit)] += 1
                visit = []
            visit.append(time)
        want[key, visit[0], visit[-1], len(visit)] += 1
    got = split_visits(spark.createDataFrame(views, "k string, t timestamp"), "k", "t", 30, slot).collect()
    assert Counter(tuple(r) for r in got) == want


@pytest.mark.parametrize("block", [2, 256])
def test_pair_counts(spark, block):
    draw = random.Random(3)
    items = [(b, draw.randrange(12)) for b in (1, 2, 3, 4) for _ in range(3 * b)] + [(None, 1), (None, 2), (5, None), (5, 1), (6, 1), (6, 1)]
    baskets = defaultdict(set)
    for b, i in items:
        if None not in (b, i):
            baskets[b].add(i)
    want = Counter(p for held in baskets.values() for p in itertools.combinations(sorted(held), 2))
    got = pair_counts(spark.createDataFrame(items, "b long, i long"), "b", "i", block).collect()
    assert {(r.item_a, r.item_b): r.baskets for r in got} == want and len(got) == len(want)


def test_session_funnel(spark):
    visits = {"s1": [1, 2, 3], "s2": [2, 3], "s3": [1, 4], "s4": [2, 3, 1, 2], "s5": [1, 2, 9, 1, 2, 2, 3], "s6": [None, 1, None, 2]}
    rows = [(s, i, p, at(i)) for s, pages in visits.items() for i, p in enumerate(pages)]
    table = spark.createDataFrame(rows, "session_id string, action_id long, page_id long, action_ts timestamp")
    got = [tuple(r) for r in funnel.session_funnel(table, [1, 2, 3]).collect()]
    assert got == [(1, 1, 2, 4, 0.67, 3, 0.6), (2, 2, 3, 4, 1.0, 2, 0.67)]
    assert [r[:5] for r in got] == [tuple(r) for r in funnel.page_funnel(spark, table, [1, 2, 3]).orderBy("step").collect()]
    assert [tuple(r) for r in funnel.session_funnel(table.where("false"), [1, 2, 3]).collect()] == [(1, 1, 2, 0, None, 0, None), (2, 2, 3, 0, None, 0, None)]


def test_retention(spark):
    day = 86_400
    rows = [(1, at(5)), (1, at(6)), (1, at(2 * day)), (2, at(day - 1)), (3, at(day)), (3, at(3 * day)), (None, at(0))]
    got = {tuple(r) for r in customers.retention_cohorts(spark.createDataFrame(rows, "user_id long, action_ts timestamp")).collect()}
    first, second = START.date(), (START + dt.timedelta(1)).date()
    assert got == {(first, 0, 2, 2, 1.0), (first, 2, 2, 1, 0.5), (second, 0, 1, 1, 1.0), (second, 2, 1, 1, 1.0)}


def test_attribution_credits_each_payment_once(spark):
    clicks = spark.createDataFrame([(1, at(10), 1, 7), (1, at(10), 2, 8), (1, at(700_000), 3, 9), (2, at(0), 4, 7)], "user_id long, click_ts timestamp, msg_offset long, ad_id long")
    paid = [(1, 1, at(10), [5]), (1, 1, at(10), [5]), (2, 1, at(604_810), [5]), (3, 1, at(604_811), [5]), (4, 2, at(9), []), (5, None, at(20), [5]), (6, 3, at(20), [5])]
    typed = spark.createDataFrame(paid, "action_id long, user_id long, action_ts timestamp, pay_product_ids array<long>")
    got = {tuple(r) for r in customers.payment_attribution(clicks, customers.payments(typed)).collect()}
    assert got == {(7, 2, 0, 0), (8, 1, 2, 1), (9, 1, 0, 0)}
