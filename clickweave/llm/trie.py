"""The trie of shared conversation beginnings, for training that computes a shared prefix once.

Each distinct sequence of a conversation's first turns is a node. A digest of
every prefix goes through a count-min sketch first: an estimate of one proves
that no other conversation has the prefix, so its node is finished on the spot.
Only prefixes that may be shared are shuffled and grouped exactly.

Sums over subtrees need no walk over the tree. A node belongs to its smallest
member, and what a conversation owns is always the tail of its path. So the
members of a node tell all about its subtree: how many of them own a leaf, and
how many words they have from this depth on, in total and in nodes they own.

Long conversations are worked on in slices of ``SLICE`` turns, so that no task
has to hold one as a whole.

``conversations`` has ``conv_id, turn, role, text``; other columns are ignored.
Turns are ordered by ``turn``, null first, and equal ones by a hash of role and
text; a repeated row is a turn of its own. A null role or text counts as empty.
Rows without a ``conv_id`` take no part. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.context import stored
from clickweave.llm.mixing import word_count

SLICE = 1024
#: Rows of the sketch, and counters a row, a power of two. More of them prove more singletons in a larger corpus.
ROWS, COUNTERS = 3, 1 << 22
BLOCK = 1 << 16
#: A parent is joined apart from the others if it has more than one in so many of all children.
HOT = 1000
#: Conversations whose ids are written out together before hashing.
ID_CHUNK = 4096


def up_to(*keys: str) -> Window:
    return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(column: str, order: str, total=F.sum) -> Column:
    """The total over the earlier slices of the conversation."""
    w = Window.partitionBy("conv_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(total(column).over(w), F.lit(0))


def prefixes(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, 0 included.

    ``a, b`` are the digest of the first ``depth`` turns and ``pa, pb`` that of
    one turn less; ``below`` counts the words from this turn to the end.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    turns = stored(conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("x"), F.xxhash64(F.lit(2), *said).alias("y"), word_count("text").alias("words"),
        F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-1 << 62)).alias("slice")), "trie-turns")
    key = ["conv_id", "slice"]
    starts = turns.groupBy(*key).agg(F.count("*").alias("n")).select(*key, before("n", "slice").alias("start"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.asc_nulls_first("turn"), "x", "y"))
    placed = turns.withColumn("place", place).join(starts, key).select(
        *key, (F.col("start") + F.col("place")).alias("depth"), "x", "y", "words")
    placed = stored(placed.withColumns({k: F.xxhash64(F.lit(i), "depth", "x", "y") for i, k in ((1, "x"), (2, "y"))}), "trie-places")

    slices = placed.groupBy(*key).agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("words").alias("words"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    slices = stored(slices.select(
        *key, before("x", "slice", F.bit_xor).alias("xs"), before("y", "slice", F.bit_xor).alias("ys"), before("words", "slice").alias("spoken"),
        F.sum("words").over(whole).alias("all_words"), F.sum("n").over(whole).alias("turns")), "trie-slices")
    own = up_to(*key).orderBy("depth")
    a = F.col("xs").bitwiseXOR(F.bit_xor("x").over(own))
    b = F.col("ys").bitwiseXOR(F.bit_xor("y").over(own))
    joined = placed.join(slices, key)
    rows = joined.select("conv_id", "turns", "depth", a.alias("a"), b.alias("b"), "x", "y",
                         (F.col("all_words") - F.col("spoken") - F.sum("words").over(own) + F.col("words")).alias("below"))
    rows = rows.select("conv_id", "turns", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("pa"),
                       F.col("b").bitwiseXOR(F.col("y")).alias("pb"), "below")
    heads = slices.groupBy("conv_id").agg(F.max("turns").alias("turns"), F.max("all_words").alias("below"))
    if conv_ids is not None:
        silent = conv_ids.where("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("turns"), F.lit(0).cast("long").alias("below"))
        heads = heads.unionByName(silent).groupBy("conv_id").agg(F.max("turns").alias("turns"), F.max("below").alias("below"))
    none = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "pa", "pb")]
    return rows.unionByName(heads.select("conv_id", "turns", *none, "below"))


def slots(a: np.ndarray, b: np.ndarray, width: int) -> Iterator[np.ndarray]:
    for k in range(ROWS):
        yield (a.view(np.uint64) + np.uint64(k) * b.view(np.uint64)) >> np.uint64(32) & np.uint64(width - 1)


def sketch_prefixes(paths: DataFrame, width: int) -> np.ndarray:
    """Count-min counters of all digests; they stop at 2, since only 1 and more than 1 matter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((ROWS, width), np.uint8)
        for batch in batches:
            for row, at in zip(seen, slots(batch["a"].to_numpy(), batch["b"].to_numpy(), width)):
                at, n = np.unique(at, return_counts=True)
                row[at] = np.minimum(row[at] + n, 2)
        for at in range(0, width, BLOCK):
            if (part := seen[:, at:at + BLOCK]).any():
                yield block(at, part)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch["at"].to_pylist(), batch["counts"]):
                part = np.frombuffer(zlib.decompress(counts.as_py()), np.uint8)
                sums[at] = np.minimum(sums.get(at, 0) + part, 2)
        yield from (block(at, part) for at, part in sums.items())

    def block(at: int, part: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([at]), pa.array([zlib.compress(part.tobytes(), 1)])], ["at", "counts"])

    schema = "at long, counts binary"
    sketch = np.zeros((ROWS, width), np.uint8)
    for r in paths.where("depth > 0").select("a", "b").mapInArrow(count, schema).repartition("at").mapInArrow(add, schema).collect():
        sketch[:, r["at"]:r["at"] + BLOCK] = np.frombuffer(zlib.decompress(r["counts"]), np.uint8).reshape(ROWS, -1)
    return sketch


def screen(paths: DataFrame, sketch: np.ndarray) -> DataFrame:
    """``paths`` with whether the sketch proves the prefix, and the one before it, to be of one conversation only."""
    shared = paths.sparkSession.sparkContext.broadcast(sketch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth = batch["depth"].to_numpy()
            for name, least, pair in (("single", 1, ("a", "b")), ("parent_single", 2, ("pa", "pb"))):
                at = slots(*(batch[c].to_numpy() for c in pair), shared.value.shape[1])
                few = np.min([row[s] for row, s in zip(shared.value, at)], axis=0) == 1
                batch = batch.append_column(name, pa.array(few & (depth >= least)))
            yield batch

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in paths.schema)
    return paths.mapInArrow(run, f"{fields}, single boolean, parent_single boolean")


def end_hashes(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: the hash of the ids of the conversations that end at a node, ascending and comma-joined.

    Ids are written out in chunks, and the chunks of a node pass through its hash one after the other.
    """
    chunks = ends.groupBy("a", "b", F.floor(F.col("conv_id") / ID_CHUNK).alias("chunk")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if node == (a, b):
                    digest.update(b"," + ids.encode())
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = (a, b), hashlib.sha256(ids.encode())
            yield rows(done)
        yield rows([(*node, digest.hexdigest())] if node else [])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends_sha256"])

    return chunks.repartition("a", "b").sortWithinPartitions("a", "b", "chunk").mapInArrow(run, "a long, b long, ends_sha256 string")


def add_parents(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """``children`` with ``parent_conv_id``, the smallest member of the node with the digest ``pa, pb``.

    At most ``HOT`` nodes can have more than that share of all children. They are
    broadcast, and the other children are few for each parent.
    """
    total = nodes.agg(F.sum("n_children")).first()[0] or 0
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.broadcast(parents.where(F.col("n_children") * HOT > total).drop("n_children"))
    rest = children.join(hot, ["pa", "pb"], "left_anti").join(parents.drop("n_children"), ["pa", "pb"])
    return children.join(hot, ["pa", "pb"]).unionByName(rest)


def prefix_trie(conversations: DataFrame, conv_ids: DataFrame | None = None, counters: int = COUNTERS) -> DataFrame:
    """One row per node, the root (depth 0) included.

    ``conv_id`` is the smallest conversation that starts with the node's turns,
    so ``conv_id, depth`` names the node and its text; ``parent_conv_id`` is that
    of the parent. ``n_convs`` counts the conversations that start so,
    ``n_children`` the child nodes, ``n_leaves`` the childless nodes of the
    subtree, and ``saved_tokens`` the words that need no second pass when each
    node of the subtree is computed once. ``ends_sha256`` hashes the ids of the
    conversations that end here. ``conv_ids`` may name conversations without turns,
    and ``counters`` is the width of the sketch.
    """
    paths = stored(prefixes(conversations, conv_ids), "trie-paths")
    rows = stored(screen(paths, sketch_prefixes(paths, counters)), "trie-screened").withColumn("last", F.col("depth") == F.col("turns"))
    single, maybe = rows.where("single"), rows.where("not single")

    nodes = stored(maybe.groupBy("a", "b").agg(
        F.min("depth").alias("depth"), F.min("pa").alias("pa"), F.min("pb").alias("pb"), F.min("parent_single").alias("parent_single"),
        F.count("*").alias("n_convs"),
        F.min(F.struct("conv_id", "below", "turns")).alias("own"), F.count_if("last").alias("n_ends"), F.sum("below").alias("said")), "trie-shared")
    # the topmost node that each conversation owns, and whether it owns a leaf
    owned = single.select("conv_id", "turns", "depth", "below", F.col("last").alias("leaf")).unionByName(
        nodes.select("own.conv_id", "own.turns", "depth", "own.below", (F.col("n_ends") == F.col("n_convs")).alias("leaf")))
    owners = owned.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("below").alias("owned"), F.max("leaf").alias("leaf"),
                                          F.max("turns").alias("turns"))
    owners = owners.select("conv_id", "top", "owned", "leaf", F.explode(F.sequence(F.lit(0), F.floor(F.col("turns") / SLICE))).alias("slice"))
    inside = maybe.withColumn("slice", F.floor(F.col("depth") / SLICE)).select("conv_id", "slice", "a", "b", "depth", "below", "last").join(
        owners, ["conv_id", "slice"])
    subtrees = inside.groupBy("a", "b").agg(
        F.count_if("leaf").alias("n_leaves"), F.sum(F.least("below", "owned")).alias("once"),
        F.count_if(~F.col("last") & (F.col("top") <= F.col("depth") + 1)).alias("n_children"))
    shared = nodes.join(subtrees, ["a", "b"]).join(end_hashes(maybe.where("last")), ["a", "b"], "left")
    no_end = F.sha2(F.lit(""), 256)
    shared = stored(shared.select(
        "a", "b", "pa", "pb", "parent_single", "own.conv_id", "depth", "n_convs", "n_children", "n_leaves", (F.col("said") - F.col("once")).alias("saved_tokens"),
        F.coalesce("ends_sha256", no_end).alias("ends_sha256")), "trie-nodes")

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    alone = single.select(
        "pa", "pb", "parent_single", "conv_id", "depth", one.alias("n_convs"), F.when(F.col("last"), none).otherwise(one).alias("n_children"),
        one.alias("n_leaves"), none.alias("saved_tokens"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(no_end).alias("ends_sha256"))
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    root = shared.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    rest = alone.unionByName(shared.where("depth > 0").drop("a", "b"))
    # a parent of one conversation only has the same smallest member
    own_parent = rest.where("parent_single").withColumn("parent_conv_id", F.col("conv_id"))
    return add_parents(rest.where("not parent_single"), shared).select(out).unionByName(own_parent.select(out)).unionByName(root.select(out))
