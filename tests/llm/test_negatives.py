"""Hard negatives against plain integer arithmetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweave.llm import negatives

VECTORS = "vec_id long, label int, embedding array<double>, score long"


def plain(rows, is_anchor, k=5, low=80, high=100, scale=256):
    sound = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for i, label, v in filter(lambda r: is_anchor(r[0]), sound):
        scored = sorted(((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in sound))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != i][:k]:
            fits = [(j, s) for s, j, other in scored if other != label and low * -p <= 100 * -s <= high * -p][:k]
            out |= {(i, positive, rank, j, -p, -s) for rank, (j, s) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("size", [1, 30_000])
def test_equals_plain_arithmetic(spark, size, monkeypatch):
    """Large components need more primes; small blocks make anchors meet many of them."""
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(3, 70))
    rows = [(i, int(i % 4), (size * (centres[i % 3] + draw.normal(size=70) / 3)).tolist()) for i in range(240)]
    rows += [(300 + i, i % 2, rows[0][2]) for i in range(12)]  # ties
    rows += [(400, None, rows[1][2]), (401, 1, None), (402, 1, [None] * 70), (403, 1, [math.nan] * 70), (404, 1, [math.inf] * 70),
             (405, 1, [1.0 * size]), (406, 2, []), (410, 1, [1e300] * 70), (None, 1, rows[2][2])]
    table = spark.createDataFrame([(*r, 0) for r in rows], VECTORS)
    got = [tuple(r) for r in negatives.mine_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == plain([r for r in rows if r[0] != 410], lambda i: i % 10 == 0)


def test_no_rows_or_anchors(spark):
    assert negatives.mine_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") == 0).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0, 2.0], 0)], VECTORS)
    assert negatives.mine_negatives(alone, F.col("vec_id") == 0).count() == 0
