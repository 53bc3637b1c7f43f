"""How usual the word pairs of a text are: a word-pair model over the whole corpus.

Each pair of neighbouring words counts once for every different text that
holds it, and a text is judged by the counts of all others. The pairs are dealt
over parts by their hash, and each part is a sorted array of hashes with their
counts. The number of parts follows the corpus, so no task and no machine ever
holds the whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm import bytetext as bt

#: Words of the corpus for each part of the model.
PART_WORDS = 4_000_000
#: Word runs of one text that are counted with one number.
LONGEST = (1 << 16) - 1
#: Stands for the count of a run that no other text holds.
UNSEEN = 0.5
#: Word runs of a part that are looked up at a time.
LOOKED_UP = 1 << 18


def grams_of(texts: pa.Array, width: int, together: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the different runs of ``width`` words of each text, text by text, and how many each has.

    About ``together`` neighbouring runs share one hash. A run's own hash tells whether
    a new group starts with it, so equal passages are grouped alike wherever they stand.
    """
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for block in bt.blocks(texts):
        data = bt.LOWER[block.data]
        starts, ends = bt.runs(~bt.BLANK[data])
        owners = np.repeat(np.arange(block.rows), np.diff(bt.text_bounds(block, starts)))
        grams = bt.window_hashes(bt.span_hashes(data, starts, ends), width)
        inside = owners[width - 1:] == owners[:len(grams)]
        grams, owners = grams[inside], owners[:len(grams)][inside]
        if together > 1 and len(grams):
            starts = np.flatnonzero((grams % np.uint64(together) == 0) | (np.diff(owners, prepend=-1) != 0))
            grams, owners = np.add.reduceat(grams, starts), owners[starts]
        later = bt.repeated(grams, owners)[1]
        found.append(np.delete(grams, later))
        sizes.append(np.bincount(np.delete(owners, later), minlength=block.rows))
    return np.concatenate(found), np.concatenate(sizes)


def in_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have any, and how many; a number above 16 bits takes several runs of its row."""
    rows = np.flatnonzero(counts)
    parts = (counts[rows] + LONGEST - 1) // LONGEST
    sizes = np.full(parts.sum(), LONGEST)
    sizes[np.cumsum(parts) - 1] = counts[rows] - (parts - 1) * LONGEST
    return np.repeat(rows, parts).astype(np.uint16), sizes.astype(np.uint16)


def deal_grams(docs: DataFrame, parts: int, width: int, together: int) -> DataFrame:
    """The word runs of each batch of texts by part, as packed arrays.

    A part gets nothing of the texts without runs in it, 4 bytes and a 16-bit
    mark for each of the others, and 3 bytes for each run: what is sent follows
    the words of the corpus, however many parts there are. The keys of a batch's
    texts travel once.
    """

    @bt.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(at, 1 << 16) for batch in batches for at in range(0, batch.num_rows, 1 << 16))  # rows have 16 bits
        for n, batch in enumerate(slices):
            keys = batch["text_key"].to_numpy()
            grams, sizes = grams_of(batch["text"], width, together)
            owners = np.repeat(np.arange(len(keys)), sizes)
            # words of one language are others in the next
            grams = bt.mix(grams ^ batch["lang_key"].to_numpy().view(np.uint64)[owners])
            part = ((grams >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(parts + 1))
            low, owners = grams[order].astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3], owners[order]
            marks, found = (keys & 0xFFFF).astype(np.uint16), []
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                own = k == n % parts
                if a < b or own:
                    rows, counts = in_runs(np.bincount(owners[a:b], minlength=len(keys)))
                    found.append((TaskContext.get().partitionId() << 32 | n, k, keys.tobytes() if own else b"", rows.tobytes(), counts.tobytes(),
                                  marks[rows].tobytes(), low[a:b].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), *[pa.binary()] * 5))],
                ["batch", "part", "keys", "rows", "sizes", "marks", "grams"])

    return docs.mapInArrow(run, "batch long, part int, keys binary, rows binary, sizes binary, marks binary, grams binary")


def rate_part(rows: pd.DataFrame, of: str) -> pd.DataFrame:
    """For each batch, sums over each text's word runs in this part: the log of how many other texts hold the run, or whether any does."""
    each = np.concatenate([np.frombuffer(x, np.uint16) for x in rows["sizes"]]).astype(np.int64)
    grams = np.zeros((each.sum(), 4), np.uint8)
    grams[:, :3] = np.frombuffer(b"".join(rows["grams"]), np.uint8).reshape(-1, 3)
    grams = grams.view("<u4").ravel()
    held = grams.astype(np.uint64)  # a part is the largest thing that a task holds, so it is worked on in place
    held <<= np.uint64(16)
    held |= np.repeat(np.frombuffer(b"".join(rows["marks"]), np.uint16), each)
    held.sort()
    held = held[np.concatenate(([True], held[1:] != held[:-1]))[:len(held)]]  # copies of a text count once
    held >>= np.uint64(16)
    held = held.astype(np.uint32)
    first = np.flatnonzero(np.concatenate(([True], held[1:] != held[:-1]))[:len(held)]).astype(np.int32)
    known, n = held[first], np.diff(first, append=np.int32(len(held)))
    del held, first
    values = (np.log2(np.maximum(n - 1, UNSEEN)) if of == "log_count" else n > 1).astype(np.float32)
    del n
    found = np.empty(len(grams), np.float32)
    for a in range(0, len(grams), LOOKED_UP):
        found[a:a + LOOKED_UP] = values[np.searchsorted(known, grams[a:a + LOOKED_UP])]
    sums = np.add.reduceat(found, np.cumsum(each) - each, dtype=np.float64).astype(np.float32)  # every text here has a run
    sums = np.split(sums, np.cumsum([len(x) // 2 for x in rows["sizes"]])[:-1])
    del grams, known, values, found
    bt.free_memory()
    return rows[["batch", "keys", "rows", "sizes"]].assign(sums=[x.tobytes() for x in sums])


def add_parts(rows: pd.DataFrame, of: str) -> pd.DataFrame:
    """The mean over all parts for each text of one batch that has any word runs."""
    keys = np.frombuffer(b"".join(rows["keys"]), np.int64)
    at = np.frombuffer(b"".join(rows["rows"]), np.uint16)
    n = np.bincount(at, np.frombuffer(b"".join(rows["sizes"]), np.uint16), len(keys))
    total = np.bincount(at, np.frombuffer(b"".join(rows["sums"]), np.float32), len(keys))
    some = n > 0
    return pd.DataFrame({"text_key": keys[some], of: total[some] / n[some]})


def known_grams(docs: DataFrame, words: int, of: str, width: int = 2, together: int = 1) -> DataFrame:
    """``text_key`` and the measure ``of``: one row for each different text of at least ``width`` words.

    ``log_count`` is the mean base-2 logarithm of how many other texts of the
    language hold each of the text's runs of ``width`` words, ``known`` the share
    of its runs that any other text holds. About ``together`` neighbouring runs
    count as one, which another text holds if it has them all. ``docs`` has
    ``text_key, lang_key, text``; ``words`` is about how many words it has.
    """
    dealt = deal_grams(docs.select("text_key", "lang_key", "text"), 1 + words // together // PART_WORDS, width, together)
    rated = dealt.groupBy("part").applyInPandas(lambda rows: rate_part(rows, of), "batch long, keys binary, rows binary, sizes binary, sums binary")
    found = rated.groupBy("batch").applyInPandas(lambda rows: add_parts(rows, of), f"text_key long, {of} double")
    return found.groupBy("text_key").agg(F.min(of).alias(of))
