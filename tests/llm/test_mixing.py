"""The mixture of sources against targets worked out step by step."""

from collections import Counter

import pytest

from clickweave.llm import mixing

DOCS = "doc_id long, text string, source string, size int, target string"


def shared_by_weight(sizes, budget, weights=(1, 2, 3), most=3):
    """Share by weight, take off what is too much, and share that among the rest until all fits."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, free, rest = {}, set(names), budget
    while free:
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > most * sizes[s]}
        if not full:
            return targets | {s: weight[s] * level for s in free}
        targets |= {s: most * sizes[s] for s in full}
        rest -= sum(most * sizes[s] for s in full)
        free -= full
    return targets


def corpus():
    """Made up for the test: one large source, small ones that fill up, null and empty values, repeated rows."""
    rows = [(i, "word " * (1 + i % 7), "big") for i in range(900)]
    rows += [(1000 + i, "a\tb\n c", "small") for i in range(20)] + [(2000 + i, "one", None) for i in range(30)]
    rows += [(3000 + i, "x y z " * 5, "middle") for i in range(60)] + [(4000, None, "empty"), (4001, " \n", "empty"), (4002, "", "")]
    return rows + [(5000, "same row here", "twin")] * 12 + [(None, "no id", "Zone")] * 3


def test_takes_come_near_the_targets(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, "other") for r in rows], DOCS)
    got = mixing.mixing_plan(docs).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets = shared_by_weight(sizes, sum(sizes.values()))
    taken, largest = Counter(), Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
    assert len(got) == len(rows) and sum(taken.values()) <= sum(sizes.values())
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2 * largest[source]


def test_mixture_holds_what_the_plan_says(spark):
    docs = spark.createDataFrame([(*r, 1, "other") for r in corpus()], DOCS)
    planned = Counter()
    for r in mixing.mixing_plan(docs, budget=800).collect():
        planned[r.doc_id] += r.copies
    mixed = mixing.mix_sources(docs, budget=800)
    rows = mixed.collect()
    assert mixed.columns == docs.columns and Counter(r.doc_id for r in rows) == +planned
    # sources run side by side: the large one is neither first nor last as a whole
    half = Counter(r.source for r in rows[:len(rows) // 2])
    whole = Counter(r.source for r in rows)
    assert 0.35 < half["big"] / whole["big"] < 0.65


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mixing_plan(docs).count() == 0 and mixing.mix_sources(docs).count() == 0
