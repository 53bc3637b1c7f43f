"""Exact join of near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts of equal n-gram sets are one set from the start. Each set lists itself
under the n-grams of its prefix, in an order that puts frequent n-grams last:
two sets of the wanted similarity always meet in some list. Relations between
sets then save work twice:

* First each set is compared only with a leader or two, the sets in its lists
  that have most n-grams in common with others. Many copies of one text fall
  into one group this way, since that text leads them.
* What a group already links is not compared again: in a second pass lists
  skip whole blocks of members of one group and of unfit size, and give only
  pairs across groups. Bitmaps of the sets bound the overlap of these, and
  exact comparison settles the few that are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.context import shuffles_released, stored
from clickweave.llm import bytetext as bt

NGRAM = 5
#: Similarity in hundredths.
PERCENT = 80
#: N-grams in more than one of so many documents are put last, so at most this many times the mean set size are.
COMMON_SHARE = 60_000
BITMAP_BITS = 2048
#: Texts whose list entries a task holds at a time.
LISTED_TEXTS = 500
FILTER_BITS = 1 << 26
#: Bytes of each n-gram hash that are sent for the last comparison. Equal n-grams stay equal, so no link is lost.
SENT_BYTES = 6


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """A stored intermediate result whose shuffle files are gone before the next step fills the disks."""
    with shuffles_released(df.sparkSession):
        return stored(df, purpose)


def ngram_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted n-gram hashes of each text; a shorter text is one n-gram, one without words has none."""
    for block in bt.blocks(texts):
        data = bt.LOWER[block.data]
        starts, ends = bt.runs(~bt.BLANK[data])
        words = bt.span_hashes(data, starts, ends)
        grams = bt.window_hashes(words, NGRAM)
        bounds = bt.text_bounds(block, starts)
        for a, b in zip(bounds[:-1], bounds[1:]):
            n = b - a
            yield np.unique(grams[a:b - NGRAM + 1]) if n >= NGRAM else bt.window_hashes(words[a:b], n) if n else grams[:0]


def set_key(grams: np.ndarray) -> int:
    """An id of the set: a hash of its sorted members."""
    if not len(grams):
        return 0
    place = np.arange(1, len(grams) + 1, dtype=np.uint64)
    return int(bt.mix(np.bitwise_xor.reduce(bt.mix(grams * (place | np.uint64(1)) + place), keepdims=True)).view(np.int64)[0])


def least_overlap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many members sets of these sizes must share."""
    return -(-PERCENT * (a + b) // (100 + PERCENT))


def bitmap(grams: np.ndarray) -> bytes:
    """Which of ``BITMAP_BITS`` classes of n-grams the set has members in."""
    present = np.zeros(BITMAP_BITS, np.uint8)
    present[grams % np.uint64(BITMAP_BITS)] = 1
    return np.packbits(present).tobytes()


def packed(grams: np.ndarray) -> bytes:
    """The lower ``SENT_BYTES`` of each hash."""
    return np.ascontiguousarray(grams, "<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    grams = np.zeros((len(data) // SENT_BYTES, 8), np.uint8)
    grams[:, :SENT_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, SENT_BYTES)
    return grams.view("<u8")[:, 0]


def profile(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, bits`` of every text."""

    @bt.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(g), set_key(g), bitmap(g)) for g in ngram_sets(batch["text"])]
            sizes, keys, bits = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bits"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_shingles long, set_key long, bits binary")


def common_ngrams(docs: DataFrame, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams in more than ``n_docs / COMMON_SHARE`` documents (5 at least), sorted, and the magnitude of their frequency.

    A task reports the n-grams that it saw twice or more. Missing one would
    cost time, not results, since any order of n-grams gives the same join.
    """

    @bt.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = np.concatenate([*ngram_sets(batch["text"]), np.zeros(0, np.uint64)])
            every.sort()
            grams = np.unique(every[1:][every[1:] == every[:-1]])
            n = np.searchsorted(every, grams, side="right") - np.searchsorted(every, grams)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], ["gram", "n"])

    rows = docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(
        F.col("n") > max(4, n_docs // COMMON_SHARE)).toPandas()
    grams = rows["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], np.log2(rows["n"].to_numpy(float))[order].astype(np.uint8)


def prefix_lists(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``gram, set_key, size, left, lead1, lead2``: each set under its first n-grams, rare ones first.

    ``left`` counts its n-grams from that one on. Only lists of several sets are given. Leaders (``common, leader``) are the
    members of the list with the largest share of common n-grams among sets of
    about one size, by two ways to divide the sizes.
    """
    known, magnitude = common

    @bt.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for texts in (b["text"].slice(at, LISTED_TEXTS) for b in batches for at in range(0, b.num_rows, LISTED_TEXTS)):
            parts: list[tuple[np.ndarray, ...]] = []
            for grams in ngram_sets(texts):
                key = set_key(grams)
                if len(grams) and key not in seen:
                    seen.add(key)
                    rank = np.zeros(len(grams), np.uint8)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                        rank = np.where(known[at] == grams, magnitude[at], 0).astype(np.uint8)
                    n = len(grams) - (-(-PERCENT * len(grams) // 100)) + 1
                    first = np.argsort(rank, kind="stable")[:n]
                    parts.append((grams[first], np.full(n, key), np.full(n, len(grams)), np.full(n, 1000 * np.count_nonzero(rank) // len(grams)), len(grams) - np.arange(n)))
            if parts:
                grams, keys, sizes, common, left = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams.view(np.int64)), pa.array(keys), pa.array(sizes.astype(np.int32)), pa.array(common.astype(np.int32)),
                     pa.array(left.astype(np.int32))], ["gram", "set_key", "size", "common", "left"])

    listed = docs.select("text").mapInArrow(run, "gram long, set_key long, size int, common int, left int")
    lists = listed.repartition("gram").dropDuplicates(["gram", "set_key"]).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("gram")))
    leader = F.max(F.struct("common", F.col("set_key").alias("leader")))
    alike = [Window.partitionBy("gram", F.floor(F.log("size") * 4 + shift)) for shift in (0, 0.5)]
    return lists.where("n > 1").select("gram", "set_key", "size", "left", leader.over(alike[0]).alias("lead1"), leader.over(alike[1]).alias("lead2"))


def whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``gram``, regrouped so that none of the lists is cut."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([*(rest.to_batches() if rest else []), batch])
        grams = table["gram"].to_numpy()
        cut = len(grams) - int(np.argmax(grams[::-1] != grams[-1])) if len(grams) and grams[0] != grams[-1] else 0
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest


def pairs_across_groups(lists: DataFrame) -> DataFrame:
    """``a, b``: pairs of sets that share a list, can be similar by their sizes and places there, and are in different groups (column ``grp``)."""

    @bt.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_lists(batches):
            gram, grp, key, size, left = (table[c].to_numpy() for c in ("gram", "grp", "set_key", "size", "left"))
            last = np.searchsorted(np.flatnonzero(np.append(gram[1:] != gram[:-1], True)), np.arange(len(gram)))
            list_end = np.flatnonzero(np.append(gram[1:] != gram[:-1], True))[last] + 1
            edge = np.flatnonzero(np.append((gram[1:] != gram[:-1]) | (grp[1:] != grp[:-1]), True))
            skip_to = edge[np.searchsorted(edge, np.arange(len(gram)))] + 1  # past the members of the own group
            todo = np.cumsum(list_end - skip_to)
            at = 0
            while at < len(gram):
                stop = max(at + 1, int(np.searchsorted(todo, (todo[at - 1] if at else 0) + 1_000_000, side="right")))
                n = (list_end - skip_to)[at:stop]
                a = np.repeat(np.arange(at, stop), n)
                b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(skip_to[at:stop], n)
                # In the list of their first common n-gram, that much must be left of both; other lists may miss the pair.
                fit = np.minimum(left[a], left[b]) >= least_overlap(size[a].astype(np.int64), size[b].astype(np.int64))
                x, y = key[a[fit]], key[b[fit]]
                pairs = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)], axis=1), axis=0)
                if len(pairs):
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
                at = stop

    mixed = lists.withColumn("several", F.min("grp").over(Window.partitionBy("gram")) < F.max("grp").over(Window.partitionBy("gram")))
    rows = mixed.where("several").select("gram", "grp", "set_key", "size", "left").sortWithinPartitions("gram", "grp")
    return rows.mapInArrow(run, "a long, b long").distinct()


def sets_of(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``set_key, size, grams`` of the sets in the pairs.

    A table of 2**26 bits tells the tasks which sets are asked for, so only
    those leave them. It may let others through, but misses none.
    """
    slot = F.pmod(F.col("set_key"), F.lit(FILTER_BITS)) + 1
    asked = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).select(slot.alias("slot")).groupBy(
        F.expr("bitmap_bucket_number(slot)").alias("part")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits"))
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in asked.toLocalIterator():  # 4 kB each
        wanted[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    wanted = docs.sparkSession.sparkContext.broadcast(wanted)

    @bt.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                sets = {}
                for grams in ngram_sets(batch["text"].slice(at, 500)):
                    slot = (key := set_key(grams)) % FILTER_BITS
                    if wanted.value[slot >> 3] >> (slot & 7) & 1 and key not in seen:
                        sets[key] = grams
                seen |= sets.keys()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets, pa.int64()), pa.array([len(g) for g in sets.values()], pa.int64()),
                     pa.array([packed(g) for g in sets.values()], pa.binary())], ["set_key", "size", "grams"])

    found = docs.select("text").mapInArrow(run, "set_key long, size long, grams binary")
    return found.dropDuplicates(["set_key"])


def compared(pairs: DataFrame, sets: DataFrame, content: str) -> DataFrame:
    """The pairs ``a, b`` that can be similar by their ``bits``, or that are by their ``grams``."""

    def overlaps(a: list[bytes], b: list[bytes], sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        if content == "grams":
            return np.array([len(np.intersect1d(unpacked(x), unpacked(y), assume_unique=True)) for x, y in zip(a, b)])
        x, y = (np.frombuffer(b"".join(v), np.uint64).reshape(-1, BITMAP_BITS // 64) for v in (a, b))
        return np.minimum(sizes[0] - np.bitwise_count(x & ~y).sum(axis=1), sizes[1] - np.bitwise_count(y & ~x).sum(axis=1))

    @bt.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sizes = batch["size_a"].to_numpy(), batch["size_b"].to_numpy()
                shared = overlaps(batch["of_a"].to_pylist(), batch["of_b"].to_pylist(), sizes)
                yield batch.select(["a", "b"]).filter(pa.array(shared >= least_overlap(*sizes)))

    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_key").alias(side), F.col("size").alias(f"size_{side}"), F.col(content).alias(f"of_{side}")), side)
    return pairs.mapInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``node, grp`` for every node of the links ``a, b``: the smallest node that it reaches.

    Nodes take over the smallest group of their neighbours, and then the group
    of that group's own node, which halves long chains in each step.
    """
    both = kept(links.union(links.select("b", "a")).distinct(), "links")
    groups = kept(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("grp")).select("node", F.least("node", "grp").alias("grp")), "groups")
    while True:
        near = both.join(groups.select(F.col("node").alias("b"), "grp"), "b").groupBy(F.col("a").alias("node")).agg(F.min("grp").alias("near"))
        step = groups.join(near, "node").select("node", F.col("grp").alias("old"), F.least("grp", "near").alias("to"))
        jump = groups.select(F.col("node").alias("to"), F.col("grp").alias("further"))
        done = kept(step.join(jump, "to").select("node", "old", F.least("to", "further").alias("grp")), "groups")
        groups = done.select("node", "grp")
        if done.where("old != grp").isEmpty():
            return groups


def group_similar(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by a similarity of ``PERCENT`` or more share the smallest id.

    Null, empty and blank texts have no n-grams and stay alone, as does a text
    like no other. Repeated rows each give a row; ids that are null don't name a
    group. Only ``doc_id`` and ``text`` are read.
    """
    profiles = kept(profile(docs), "set-profiles")
    lists = kept(prefix_lists(docs, common_ngrams(docs, profiles.count())), "prefix-lists")
    bitmaps = profiles.groupBy("set_key").agg(F.first("n_shingles").alias("size"), F.first("bits").alias("bits"))

    def similar(pairs: DataFrame) -> DataFrame:
        likely = kept(compared(pairs, bitmaps, "bits"), "pairs")
        return compared(likely, sets_of(docs, likely), "grams")

    best = lists.groupBy(F.col("set_key").alias("a")).agg(F.max("lead1").alias("lead1"), F.max("lead2").alias("lead2"))
    led = best.select("a", F.explode(F.array_distinct(F.array("lead1.leader", "lead2.leader"))).alias("b")).where("a != b")
    groups = components(similar(led))
    grouped = lists.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("grp", F.coalesce("grp", "set_key"))
    found = similar(pairs_across_groups(grouped))
    links = found.union(groups.select("node", "grp"))
    final = components(links).select(F.col("node").alias("set_key"), "grp")

    of_doc = profiles.join(final, "set_key", "left").withColumn("grp", F.coalesce("grp", "set_key"))
    smallest = of_doc.where("n_shingles > 0").groupBy("grp").agg(F.min("doc_id").alias("smallest"))
    return of_doc.join(smallest, "grp", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("smallest", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are similar to one of a smaller id, directly or through others."""
    copies = group_similar(docs).where("component_id != doc_id").select(F.col("doc_id").alias("__copy"))
    return docs.join(copies, F.col("doc_id") == F.col("__copy"), "left_anti")
