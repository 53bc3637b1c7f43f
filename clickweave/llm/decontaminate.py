"""Benchmark decontamination with a generalised suffix automaton of the test items.

The words of all items form one automaton. A document's words run through it,
which gives the length of the longest item passage that ends at each word. A
passage counts from ``window`` words on, or when it is a whole shorter item.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickweave.llm import bytetext as bt

WINDOW = 13
#: A document is contaminated if one word in so many is hit.
COVERAGE = 20
#: Words of items in one automaton (about 0.5 kB a word); a larger benchmark is searched in several passes.
SHARD_WORDS = 500_000
WORD = ~bt.byte_class([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def words_of(block: bt.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each lower-cased word."""
    data = bt.LOWER[block.data]
    starts, ends = bt.runs(WORD[data])
    return bt.span_hashes(data, starts, ends), starts, ends


@dataclass
class ItemIndex:
    """Suffix automaton over items given as arrays of word hashes."""

    window: int = WINDOW
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: By state: passages to report there, as length -> items.
    passages: dict[int, dict[int, set]] = field(default_factory=dict)

    @classmethod
    def build(cls, items: list[tuple[object, np.ndarray]], window: int = WINDOW) -> ItemIndex:
        index = cls(window)
        items = [(item, words) for item, words in items if len(words)]
        for _, words in items:
            last = 0
            for w in words.tolist():
                last = index._extend(last, w)
        for item, words in items:
            size = min(window, len(words))
            for at, state, _ in index.longest(words.tolist()):
                if at + 1 >= size:
                    while index.length[index.link[state]] >= size:
                        state = index.link[state]
                    index.passages.setdefault(state, {}).setdefault(size, set()).add(item)
        index.shortest = min((min(window, len(words)) for _, words in items), default=1)
        grams = [bt.window_hashes(words, min(index.shortest, 4)) for _, words in items]
        index.grams = np.unique(np.concatenate([*grams, np.zeros(0, np.uint64)]))
        return index

    def _extend(self, last: int, word: int) -> int:
        """Add a word after state ``last``; gives the state of the longer text."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter texts of state ``known`` a state of their own."""
        copy = self._state(dict(self.next[known]), self.length[last] + 1, self.link[known])
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[int, int], length: int, link: int) -> int:
        self.next.append(following), self.length.append(length), self.link.append(link)
        return len(self.next) - 1

    def longest(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its position, the state and the length of the longest passage that ends there."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield at, state, length

    def hits(self, hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, list[tuple[int, object]]]:
        """Which words lie in a passage, and (owner, item) for the passages. Only runs whose every few words occur in an item are searched."""
        hit, found = np.zeros(len(hashes), bool), []
        width = min(self.shortest, 4)
        grams = bt.window_hashes(hashes, width)
        if not len(self.grams) or not len(grams):
            return hit, found
        known = self.grams[np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)] == grams
        inside = np.flatnonzero(known & (owners[width - 1:] == owners[:len(grams)]))
        if not len(inside):
            return hit, found
        cuts = np.flatnonzero((np.diff(inside) > 1) | np.diff(owners[inside]).astype(bool)) + 1
        for first, last in zip(inside[np.append(0, cuts)], inside[np.append(cuts, len(inside)) - 1] + width):
            if last - first < self.shortest:
                continue
            for at, state, length in self.longest(hashes[first:last].tolist()):
                while state > 0 and length >= self.shortest:
                    for size, items in self.passages.get(state, {}).items():
                        if size <= length:
                            hit[first + at + 1 - size:first + at + 1] = True
                            found += [(int(owners[first]), item) for item in items]
                    state = self.link[state]
                    length = self.length[state]
        return hit, found


def item_indexes(items: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS) -> Iterator[ItemIndex]:
    """Automata over all items of ``item_id, text``, each of about ``shard_words`` words."""
    shard: list[tuple[object, np.ndarray]] = []
    size = 0
    for row in items.where("text is not null").select("item_id", "text").toLocalIterator():
        words = np.concatenate([words_of(b)[0] for b in bt.blocks(pa.array([row.text]))])
        shard.append((row.item_id, words))
        size += len(words)
        if size >= shard_words:
            yield ItemIndex.build(shard, window)
            shard, size = [], 0
    if shard:
        yield ItemIndex.build(shard, window)


def search(texts: pa.Array, index: ItemIndex) -> Iterator[tuple[int, list, list]]:
    """For each text: its number of words, the items found, and runs of hit words as (word, word, byte, byte) with ends exclusive."""
    for block in bt.blocks(texts):
        hashes, starts, ends = words_of(block)
        bounds = bt.text_bounds(block, starts)
        hit, found = index.hits(hashes, np.repeat(np.arange(block.rows), np.diff(bounds)))
        items: dict[int, set] = {}
        for owner, item in found:
            items.setdefault(owner, set()).add(item)
        for i in range(block.rows):
            a, b = bounds[i], bounds[i + 1]
            spans = [[int(x), int(y), int(starts[a + x] - block.starts[i]), int(ends[a + y - 1] - block.starts[i])]
                     for x, y in zip(*bt.runs(hit[a:b]))] if i in items else []
            yield int(b - a), sorted(items.get(i, ()), key=str), spans


def find_passages(docs: DataFrame, items: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """One row per document: ``doc_id, text_key, n_words, n_hit, items, spans, contaminated``.

    ``text_key`` is a hash of the text, which tells rows of one id apart. Null
    texts have no words; null or wordless items can't be found; rows of one item
    id count as one item. Other columns are ignored. An empty benchmark hits nothing.
    """
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType
    schema = f"doc_id {id_type}, text_key long, n_words long, items array<{item_type.simpleString()}>, spans array<array<long>>"

    def one(index: ItemIndex) -> DataFrame:
        @bt.frees_memory
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts, found, spans = zip(*search(batch["text"], index)) if batch.num_rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(found, pa.list_(to_arrow_type(item_type))),
                     pa.array(spans, pa.list_(pa.list_(pa.int64())))], ["doc_id", "text_key", "n_words", "items", "spans"])

        return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(run, schema)

    shards = [one(i) for i in item_indexes(items, shard_words=shard_words)] or [one(ItemIndex.build([]))]
    found = shards[0]
    if len(shards) > 1:  # a document's hits from all parts of the benchmark
        found = reduce(DataFrame.unionAll, shards).groupBy("doc_id", "text_key", "n_words").agg(
            F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
            F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    words = F.expr("size(array_distinct(flatten(transform(spans, s -> sequence(s[0], s[1] - 1)))))").cast("long")
    return found.withColumn("n_hit", words).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (COVERAGE * F.col("n_hit") >= F.col("n_words")))


def remove_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with the hit passages cut out of the texts of contaminated documents.

    Documents of which no word is left are dropped; all others keep their
    columns. ``n_chars``, where there is one, follows the new text.
    """
    cut = find_passages(docs, items).where("contaminated").select(
        F.struct("doc_id", "text_key").alias("__key"), F.col("spans").alias("__spans")).dropDuplicates(["__key"])

    @F.arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut_bytes(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    joined = docs.withColumn("__key", F.struct("doc_id", F.xxhash64("text").alias("text_key"))).join(
        cut, "__key", "left").withColumn("__new", F.when(F.col("__spans").isNotNull(), without("text", "__spans")))
    left = joined.where("__spans is null or __new is not null")
    new = {"text": F.coalesce("__new", "text"), "n_chars": F.when(F.col("__new").isNotNull(), F.length("__new")).otherwise(
        F.col("n_chars")) if "n_chars" in docs.columns else None}
    return left.select(*[
        new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"`{c}`") for c in docs.columns])


def cut_bytes(text: str | None, spans: list[list[int]] | None) -> str | None:
    """The text without the spans; null if no word is left."""
    if text is None or spans is None:
        return text
    data, parts, at = text.encode(), [], 0
    for _, _, a, b in sorted(spans, key=lambda s: s[2]):
        parts.append(data[at:max(at, a)])
        at = max(at, b)
    rest = b"\n".join([*parts, data[at:]])
    return rest.decode() if WORD[np.frombuffer(rest, np.uint8)].any() else None
