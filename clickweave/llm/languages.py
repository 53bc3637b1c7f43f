"""Languages of a document and their shares, by expectation maximisation over its words.

Every word is taken to come from one of the learned languages. A language
gives a word the product of its character trigram probabilities; the shares of
the languages in a document are those that make its words likeliest. A further
language is accepted only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm import bytetext as bt
from clickweave.llm.perplexity import by_language

ORDER = 3
GRAMS = 1 << bt.BITS * ORDER
STEPS = 8
#: Likelihood that a further language must add, times the logarithm of the number of words.
PENALTY = 2.0
UNKNOWN = "und"
LETTER_SYMBOLS = np.isin(np.arange(64), [*range(1, 27), *range(34, 64)])


def gram_counts(docs: DataFrame) -> DataFrame:
    """``lang, gram, n`` over all texts with a language; at most 2**18 different trigrams each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in by_language(batch):
                total = seen.setdefault(lang, np.zeros(GRAMS, np.int64))
                for block in bt.blocks(batch["text"].take(rows)):
                    grams, n = np.unique(bt.symbol_grams(block.data, ORDER), return_counts=True)
                    total[grams] += n
        for lang, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(at, pa.int32()), pa.array(total[at])], ["lang", "gram", "n"])

    known = docs.where("lang is not null").select("lang", "text")
    return known.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages, and for each trigram and language the log probability of its last symbol (smoothed)."""
    rows = gram_counts(docs).toPandas()
    langs = sorted(rows["lang"].unique())
    n = np.zeros((GRAMS, len(langs)))
    n[rows["gram"], rows["lang"].map({x: i for i, x in enumerate(langs)}).astype(int)] = rows["n"]
    context = n.reshape(GRAMS >> bt.BITS, 1 << bt.BITS, len(langs)).sum(axis=1)
    return langs, np.log((n + 0.05) / (np.repeat(context, 1 << bt.BITS, axis=0) + 0.05 * (1 << bt.BITS))).astype(np.float32)


def word_likelihoods(block: bt.Block, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word with a letter: its text, and its likelihood in each language relative to the best one."""
    starts, _ = bt.runs(~bt.BLANK[block.data])
    if not len(starts):
        return np.zeros(0, int), np.zeros((0, model.shape[1]), np.float32)
    letters = LETTER_SYMBOLS[bt.SYMBOLS[block.data]]
    counted = letters.copy()
    counted[1:] |= letters[:-1]  # the symbol after a letter tells about word ends
    at = np.flatnonzero(counted)
    first = np.searchsorted(at, starts)
    full = np.diff(np.append(first, len(at))) > 0
    logs = np.add.reduceat(model[bt.symbol_grams(block.data, ORDER)[at]], first[full], axis=0) if full.any() else model[:0]
    owners = np.searchsorted(block.starts, starts[full], side="right") - 1
    return owners, np.exp(logs - logs.max(axis=1, keepdims=True)) if len(logs) else logs


def fit_shares(likely: np.ndarray, first: np.ndarray, sizes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each document, and the log likelihood of its words."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        parts = likely * np.repeat(shares, sizes, axis=0) + 1e-30
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, first, axis=0) / sizes[:, None] * allowed
    mixed = (likely * np.repeat(shares, sizes, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(mixed + 1e-30), first)


def mixtures(block: bt.Block, model: np.ndarray) -> np.ndarray:
    """The share of each language in each text after choosing its set of languages; zeros without a word."""
    out = np.zeros((block.rows, model.shape[1]), np.float32)
    if not model.shape[1]:
        return out
    owners, likely = word_likelihoods(block, model)
    if not len(owners):
        return out
    texts, first, sizes = np.unique(owners, return_index=True, return_counts=True)
    every = np.ones((len(texts), model.shape[1]), np.float32)
    full, most = fit_shares(likely, first, sizes, every)
    alone = np.add.reduceat(np.log(likely + 1e-30), first, axis=0)
    best, score = np.eye(model.shape[1], dtype=np.float32)[alone.argmax(axis=1)], alone.max(axis=1)
    ranked = np.argsort(-(full + 2 * best), axis=1)  # the best single language first, then by share
    penalty = PENALTY * np.log(sizes + 1)
    for k in range(2, model.shape[1] + 1):
        open_ = np.flatnonzero(most - (k - 1) * penalty > score)  # no set of k languages beats the full one
        if not len(open_):
            break
        words = np.concatenate([np.arange(first[i], first[i] + sizes[i]) for i in open_])
        allowed = np.zeros((len(open_), model.shape[1]), np.float32)
        np.put_along_axis(allowed, ranked[open_, :k], 1, axis=1)
        shares, found = fit_shares(likely[words], np.cumsum(sizes[open_]) - sizes[open_], sizes[open_], allowed)
        better = found - (k - 1) * penalty[open_] > score[open_]
        best[open_[better]], score[open_[better]] = shares[better], (found - (k - 1) * penalty[open_])[better]
    out[texts] = best
    return out


def predict_languages(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score, languages``: main language, its share, and all languages found, largest share first.

    A null text, or one without a letter, is ``und`` with score 0 and no
    languages, as is every text if nothing was learned. Of equal shares the
    language that is first by name leads. Only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = np.concatenate([mixtures(b, model) for b in bt.blocks(batch["text"])] or [np.zeros((0, len(langs)))])
            texts = batch["text"]
            names, found = [], []
            for i, row in enumerate(shares):
                if not row.any() or not any(c.isalpha() for c in texts[i].as_py()):
                    names.append(UNKNOWN), found.append([])
                else:
                    order = [k for k in np.argsort(-row, kind="stable") if row[k] > 0]
                    names.append(langs[order[0]])
                    found.append([{"lang": langs[k], "share": float(row[k])} for k in order])
            score = [min(1.0, f[0]["share"]) if f else 0.0 for f in found]
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(found, kind)],
                ["doc_id", "lang_pred", "score", "languages"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, lang_pred string, score double, languages array<struct<lang: string, share: double>>")
