"""Word weights of small made-up texts against plain Python."""

import math
from collections import Counter, defaultdict

from clickweave.plans import text


def test_tfidf_of_odd_documents(spark):
    """Texts of one id, and those without an id, are each one document; an empty text counts as a row but has no words."""
    rows = [(1, "b a  b\tA"), (2, ""), (3, None), (4, "b"), (4, "b c b"), (None, "a d"), (None, "d"), (5, " \n ")] + [(i, "e") for i in range(6, 40)]
    words, present = defaultdict(Counter), [(i, t) for i, t in rows if t is not None]
    for i, t in present:
        words[i].update(t.lower().split())
    df = Counter(w for found in words.values() for w in found)
    want = {(i, w): (tf, df[w], round(tf * math.log((len(present) + 1) / (df[w] + 1)), 9)) for i, found in words.items() for w, tf in found.items()}
    got = text.tfidf(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(want) and {(r.doc_id, r.word): (r.tf, r.df, round(r.weight, 9)) for r in got} == want
