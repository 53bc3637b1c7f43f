"""Toxicity by a factorization machine over hashed terms.

Each document is the set of its terms. Besides a weight per term the machine
learns a short vector per term, whose products weigh pairs of terms that occur
together: an insult with the mention of a group counts for more than both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm import bytetext as bt

#: Terms are hashed to this many slots.
SLOT_BITS = 20
#: The slots that tell most about the label take part; all others weigh nothing.
TERMS = 1024
#: A term must occur in so many documents of the sample.
MIN_DOCUMENTS = 4
FACTORS = 6
WORD = ~bt.byte_class([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def terms(block: bt.Block) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash slot of every word, lower-cased; repeated words repeat."""
    starts, ends = bt.runs(WORD[block.data])
    slots = bt.span_hashes(bt.LOWER[block.data], starts, ends) >> np.uint64(64 - SLOT_BITS)
    return np.repeat(np.arange(block.rows), np.diff(bt.text_bounds(block, starts))), slots.astype(np.int64)


class FactorizationMachine:
    """Log odds ``base + sum of w + sum over pairs of v * v`` over the terms present."""

    def __init__(self) -> None:
        self.index = np.full(1 << SLOT_BITS, -1, np.int16)
        self.w, self.v, self.base = np.zeros(0), np.zeros((0, FACTORS)), 0.0

    def odds(self, owners: np.ndarray, at: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each row, and the sum of the vectors of its terms."""
        total = np.stack([np.bincount(owners, self.v[at, f], rows) for f in range(FACTORS)], axis=1)
        own = np.bincount(owners, self.w[at] - 0.5 * (self.v[at] ** 2).sum(axis=1), rows)
        return self.base + own + 0.5 * (total**2).sum(axis=1), total

    def present(self, owners: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and terms without repeats, for the terms that take part."""
        at = self.index[slots]
        both = np.unique(owners[at >= 0].astype(np.int64) * TERMS + at[at >= 0])
        return both // TERMS, both % TERMS

    def fit(self, owners: np.ndarray, slots: np.ndarray, labels: np.ndarray, epochs: int = 300, rate: float = 0.03) -> None:
        """Choose the terms by their G statistic, then minimise the log loss by Adam. No row repeats a slot."""
        n, toxic = len(labels), labels.sum()
        self.base = float(np.log((toxic + 0.5) / (n - toxic + 0.5)))
        found = np.bincount(slots, minlength=1 << SLOT_BITS)
        hit = np.bincount(slots[labels[owners] > 0], minlength=1 << SLOT_BITS)
        common = np.flatnonzero(found >= MIN_DOCUMENTS)
        k, m, share = hit[common], found[common], toxic / n
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.nan_to_num(k * np.log(k / (m * share))) + np.nan_to_num((m - k) * np.log((m - k) / (m * (1 - share))))
        keep = common[np.argsort(-gain, kind="stable")[:TERMS]][: int((gain > 6).sum())]
        self.index[keep] = np.arange(len(keep))
        draw = np.random.default_rng(3)
        self.w, self.v = np.zeros(len(keep)), draw.normal(size=(len(keep), FACTORS)) * 0.05
        rows, at = self.present(owners, slots)
        if not len(keep):
            return
        state = [np.zeros_like(x) for x in (self.w, self.w, self.v, self.v)]
        for step in range(1, epochs + 1):
            odds, total = self.odds(rows, at, n)
            d = (1 / (1 + np.exp(-odds)) - labels) / n
            by_term = np.bincount(at, d[rows], len(keep))
            dv = np.stack([np.bincount(at, d[rows] * total[rows, f], len(keep)) for f in range(FACTORS)], axis=1)
            dv += -by_term[:, None] * self.v + 1e-4 * self.v
            for x, g, m1, m2 in ((self.w, by_term + 1e-5 * self.w, *state[:2]), (self.v, dv, *state[2:])):
                m1 += 0.1 * (g - m1)
                m2 += 0.01 * (g * g - m2)
                x -= rate * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.99**step)) + 1e-9)
            self.base -= rate * 10 * d.sum()


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20000) -> FactorizationMachine:
    """Fit on at most ``sample`` labelled documents (``doc_id, label``), chosen by a hash of their id."""
    chosen = F.broadcast(labels.where("doc_id is not null and label is not null").select("doc_id", "label").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample))  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bt.blocks(batch["text"]):
                owners, slots = terms(block)
                cuts = np.searchsorted(owners, np.arange(1, block.rows))
                sets = [np.unique(x).astype(np.int32).tobytes() for x in np.split(slots, cuts)]
                yield pa.RecordBatch.from_arrays([batch["label"].slice(block.first, block.rows), pa.array(sets)], ["label", "terms"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("label").cast("int"), "text").mapInArrow(
        run, "label int, terms binary").orderBy("label", "terms").collect()
    machine = FactorizationMachine()
    if rows:
        slots = [np.frombuffer(r.terms, np.int32) for r in rows]
        owners = np.repeat(np.arange(len(rows), dtype=np.int32), [len(s) for s in slots])
        machine.fit(owners, np.concatenate(slots), np.array([r.label for r in rows], float))
    return machine


def score_toxicity(docs: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``doc_id, score``: the chance that each whole text is toxic.

    Null and empty texts have no terms and get the share of toxic documents in
    the sample, as all texts do if nothing was learned (then 0.5). Only
    ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bt.blocks(batch["text"]):
                odds, _ = machine.odds(*machine.present(*terms(block)), block.rows)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, block.rows), pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
