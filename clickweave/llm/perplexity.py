"""Character n-gram language models with modified Kneser-Ney smoothing.

Spark counts the n-grams of every text, one count table per language. Each
language's model is then a few sorted arrays of n-gram codes with their log
probabilities, looked up by binary search. A code packs four symbols of 6 bits
(see ``bytetext.SYMBOLS``), so a language has at most 2**24 of them however
large the corpus is: that bounds both the task that smooths one language and
the model sent to the executors.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm.bytetext import BITS, blocks, frees_memory, symbol_grams

ORDER = 4


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang, gram, n``: how often each n-gram occurs in the texts of each language (null: ``''``)."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, rows in by_language(batch):
                for block in blocks(batch["text"].take(rows)):
                    grams, n = np.unique(symbol_grams(block.data, ORDER)[block.starts[0]:], return_counts=True)
                    if lang in seen:
                        grams, where = np.unique(np.concatenate((seen[lang][0], grams)), return_inverse=True)
                        n = np.bincount(where, np.concatenate((seen[lang][1], n))).astype(np.int64)
                    seen[lang] = grams, n
        for lang, (grams, n) in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
    return texts.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """Each language of the batch with its row numbers."""
    langs = np.array(["" if x is None else x for x in batch["lang"].to_pylist()], object)
    for lang in sorted(set(langs)):
        yield lang, pa.array(np.flatnonzero(langs == lang))


def fit_models(counts: DataFrame) -> dict[str, NgramModel]:
    """The smoothed model of each language, built in one task per language."""
    rows = counts.groupBy("lang").applyInPandas(
        lambda g: pd.DataFrame({"lang": g["lang"].iloc[:1], "model": [smooth(g["gram"].to_numpy(), g["n"].to_numpy())]}),
        "lang string, model binary").collect()
    return {r.lang: NgramModel(bytes(r.model)) for r in rows}


def discounts(n: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off each count: one amount each for 1, 2 and 3 or more."""
    of = [max(1, int((n == k).sum())) for k in range(1, 5)]
    y = of[0] / (of[0] + 2 * of[1])
    amounts = np.clip([k - (k + 1) * y * of[k] / of[k - 1] for k in (1, 2, 3)], 0.1, [0.9, 1.8, 2.7])
    return amounts[np.minimum(n, 3).astype(int) - 1]


def smooth(grams: np.ndarray, n: np.ndarray) -> bytes:
    """Log probabilities of the n-grams of all orders, and the weight each context leaves to the next lower order."""
    order = np.argsort(grams)
    levels = [(grams[order].astype(np.int64), n[order])]
    for k in range(ORDER - 1, 0, -1):  # lower orders count the different symbols that come before
        levels.append(np.unique(levels[-1][0] & ((1 << BITS * k) - 1), return_counts=True))
    arrays, below_keys, below = {}, None, None
    for k, (keys, c) in enumerate(reversed(levels), 1):
        contexts, where = np.unique(keys >> BITS, return_inverse=True)
        off, total = discounts(c), np.bincount(where, c)
        left = np.bincount(where, off) / total
        lower = 1 / (1 << BITS) if below is None else below[np.searchsorted(below_keys, keys & ((1 << BITS * (k - 1)) - 1))]
        below_keys, below = keys, (c - off) / total[where] + left[where] * lower
        arrays |= {f"keys{k}": keys.astype(np.int32), f"bits{k}": -np.log2(below).astype(np.float32),
                   f"contexts{k}": contexts.astype(np.int32), f"left{k}": -np.log2(left).astype(np.float32)}
    np.savez(out := io.BytesIO(), **arrays)
    return out.getvalue()


def gram_table() -> np.ndarray:
    """Room for a number for each n-gram; of use for many texts, and too large to keep between tasks."""
    return np.empty(1 << BITS * ORDER, np.float32)


class NgramsOf:
    """The n-gram that ends at each byte of a text, and the different ones, for the models of several languages."""

    def __init__(self, data: np.ndarray, by_gram: np.ndarray) -> None:
        self.grams = symbol_grams(data, ORDER)
        self.different = np.unique(self.grams)
        self.by_gram = by_gram  # room for the bits of all n-grams there can be, see gram_table


class NgramModel:
    """Sorted n-gram arrays of one language."""

    def __init__(self, stored: bytes) -> None:
        self.arrays = dict(np.load(io.BytesIO(stored)))

    def bits_of_text(self, text: NgramsOf) -> np.ndarray:
        """The bits of every byte; each different n-gram is looked up once."""
        text.by_gram[text.different] = self.bits(text.different)
        return text.by_gram[text.grams]

    def bits(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Minus the base-2 logarithm of each n-gram's last symbol given those before it."""
        if order == 0:
            return np.full(len(grams), BITS, np.float32)
        keys, bits = self.arrays[f"keys{order}"], self.arrays[f"bits{order}"]
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        out = bits[at]
        if len(unseen := np.flatnonzero(keys[at] != grams)):
            rest = grams[unseen]
            contexts, left = self.arrays[f"contexts{order}"], self.arrays[f"left{order}"]
            known = np.minimum(np.searchsorted(contexts, rest >> BITS), len(contexts) - 1)
            lower = self.bits(rest & np.int32((1 << BITS * (order - 1)) - 1), order - 1)
            out[unseen] = lower + np.where(contexts[known] == rest >> BITS, left[known], 0)
        return out
