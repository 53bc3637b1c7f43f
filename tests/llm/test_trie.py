"""The trie of shared beginnings against one built from dictionaries."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from clickweave.llm import trie

TURNS = "conv_id long, turn long, role string, text string, depth int, a string"


def plain(rows, silent=()):
    talks = defaultdict(list, {c: [] for c in silent})
    for c, turn, role, text in rows:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(v)) for c, v in talks.items()}
    members, children = defaultdict(list), defaultdict(set)
    for c, path in talks.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[:d - 1]].add(path[:d])
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(talks[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node],
                 saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("counters, slice_turns", [(1 << 22, 1024), (64, 3)])
def test_equals_a_plain_trie(spark, monkeypatch, counters, slice_turns):
    """Turns are made up for the test. Small slices cut conversations apart; a small sketch proves less and changes nothing."""
    monkeypatch.setattr(trie, "SLICE", slice_turns)
    monkeypatch.setattr(trie, "ID_CHUNK", 7)
    draw = np.random.default_rng(5)
    rows = [(c, t, "user" if t % 2 else None, f"say {draw.integers(0, 2)} words" if t < 4 else f"own {c}") for c in range(120) for t in range(draw.integers(1, 9))]
    rows += [(200 + c, t, "user", f"long copy {t}") for c in range(25) for t in range(12)]  # one group of copies
    rows += [(300, None, "user", None), (300, None, "user", None), (301, None, None, ""), (302, -5, "user", " \n"), (None, 1, "user", "no conversation"), (-9, 0, "user", "say 0 words")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    silent = spark.createDataFrame([(500,), (0,), (501,)], "conv_id long")
    for ids, names in ((None, ()), (silent, (500, 501))):
        got = [tuple(r) for r in trie.prefix_trie(table, ids, counters).collect()]
        want = plain(rows, names)
        assert len(got) == len(want) and set(got) == want


def test_empty_table(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
