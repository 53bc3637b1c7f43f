"""Hard negatives for contrastive training, by exact integer scores.

Vectors are rounded down to steps of ``1 / scale`` and scored by inner product in
a residue number system: for each of a few small primes the matrices of remainders are multiplied
in float32, where every sum stays below 2**24 and so exact, and the signed score
follows from its remainders by Chinese remaindering.

Anchors are a set of queries against all rows. Both are packed into blocks of
some thousand vectors, every block of anchors meets every block of rows, and a
task passes on only the best rows it has seen for each anchor. Windows then
select the final ones.

Vectors of different widths are compared as if padded with zeros. Rows with a
null id, label or vector, a component that is null or not finite, or a squared
length above ``MAX_NORM`` steps (whose scores may not fit) take no part. Rows that share an id are
never partners of each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweave.context import stored

#: With remainders of at most 510 in size, sums of 64 products stay below 2**24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
DEPTH = 64
MAX_NORM = 5 * 10**17
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 1024
#: Anchors scored against a block at once.
STRIP = 128
BLOCK = "ids binary, labels binary, vecs binary"
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainder of least size, for whole float32 numbers below 2**24."""
    return values - np.float32(prime) * np.rint(values * np.float32(1 / prime))


class Remainders:
    """A block of vectors by its remainders for each prime."""

    def __init__(self, vecs: np.ndarray) -> None:
        self.vecs = vecs
        self.longest = float(np.sqrt((vecs.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))
        self.parts: list[np.ndarray] = []

    def of(self, k: int) -> np.ndarray:
        while len(self.parts) <= k:
            p = PRIMES[len(self.parts)]
            self.parts.append(((self.vecs.astype(np.int64) + p // 2) % p - p // 2).astype(np.float32))
        return self.parts[k]


def exact_scores(a: Remainders, b: Remainders, some: slice) -> np.ndarray:
    """Inner products of the vectors ``some`` of ``a`` with all of ``b``, as whole numbers."""
    most, base, digits = 2 * a.longest * b.longest + 2, 1, []
    total = np.zeros((len(a.vecs[some]), len(b.vecs)), np.int64)
    for k, p in enumerate(PRIMES):
        left, right = a.of(k)[some], b.of(k)
        width = min(left.shape[1], right.shape[1])
        rest = np.zeros(total.shape, np.float32)
        for at in range(0, width, DEPTH):
            to = min(at + DEPTH, width)
            rest = centred(rest + centred(left[:, at:to] @ right[:, at:to].T, p), p)
        for q, digit in zip(PRIMES, digits):  # the next digit in mixed radix
            inverse = (pow(q, -1, p) + p // 2) % p - p // 2
            rest = centred((rest - digit) * np.float32(inverse), p)
        total += rest.astype(np.int64) * base
        digits.append(rest)
        base *= p
        if base > most:
            break
    return total


def first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` entries of each group: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def pack(rows: DataFrame, size: int, extra: str = "") -> DataFrame:
    """``vec_id, label, vec`` in blocks; a column named by ``extra`` (lists of pairs of numbers) is packed as well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                out = [part["vec_id"].to_numpy().tobytes(), part["label"].to_numpy().astype(np.int64).tobytes(), matrix(part["vec"]).tobytes()]
                if extra:
                    pairs = [[(i, x["vec_id"], x["score"]) for x in r] for i, r in enumerate(part[extra].to_pylist())]
                    out.append(np.array(sum(pairs, []), np.int64).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in out], [c.split()[0] for c in schema.split(", ")])

    schema = BLOCK + (f", {extra} binary" if extra else "")
    return rows.mapInArrow(run, schema)


def matrix(lists: pa.Array) -> np.ndarray:
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def unpack(ids: bytes, labels: bytes, vecs: bytes) -> tuple[np.ndarray, np.ndarray, Remainders]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(labels, np.int64), Remainders(np.frombuffer(vecs, np.int32).reshape(len(ids), -1))


def search(anchors: DataFrame, rows: DataFrame, k: int, low: int, high: int) -> DataFrame:
    """The best rows that each task finds for each anchor (``FOUND``).

    Anchors without ``positives`` are given their first ``k`` rows of the same
    label; with them, the first ``k`` rows of other labels for each positive that
    score between ``low`` and ``high`` hundredths of it.
    """
    negatives = "positives" in anchors.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, pending, last = np.zeros((0, 5), np.int64), [], (None, None)
        for batch in batches:
            for pair in batch.to_pylist():
                # one side stays the same over many pairs
                if last[0] != (key := pair["ids"]):
                    last = key, unpack(pair["ids"], pair["labels"], pair["vecs"])
                one = unpack(pair["a_ids"], pair["a_labels"], pair["a_vecs"])
                positives = np.frombuffer(pair["positives"], np.int64).reshape(-1, 3) if negatives else None
                pending.append(best_rows(one, last[1], positives, k, low, high))
                if sum(map(len, pending)) > 1_000_000:
                    best, pending = keep_best(np.concatenate([best, *pending]), k), []
        best = keep_best(np.concatenate([best, *pending]), k)
        for at in range(0, len(best), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in best[at:at + 10_000].T], [c.split()[0] for c in FOUND.split(", ")])

    sides = anchors.select(*[F.col(c).alias(f"a_{c}") for c in ("ids", "labels", "vecs")], *["positives"] * negatives)
    return rows.crossJoin(sides).mapInArrow(run, FOUND)  # pairs of blocks, not of rows


def keep_best(found: np.ndarray, k: int) -> np.ndarray:
    group = np.unique(found[:, :2], axis=0, return_inverse=True)[1].ravel()
    return found[first_of_each(group, found[:, 4], found[:, 3], k)]


def best_rows(anchors, rows, positives: np.ndarray | None, k: int, low: int, high: int) -> np.ndarray:
    """The first ``k`` fitting rows of one block for the anchors of another, in the order of ``FOUND``."""
    a_ids, a_labels, a = anchors
    ids, labels, b = rows
    out = [np.zeros((0, 5), np.int64)]
    for at in range(0, len(a_ids), STRIP):
        some = slice(at, at + STRIP)
        scores = exact_scores(a, b, some)
        same = a_labels[some, None] == labels
        if positives is None:
            scores[~(same & (a_ids[some, None] != ids))] = np.iinfo(np.int64).min
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), np.iinfo(np.int64).min)
            i, j = np.nonzero((scores >= least[:, None]) & (scores > np.iinfo(np.int64).min))
            keep = first_of_each(i, scores[i, j], ids[j], k)
            i, j = i[keep], j[keep]
            own, none = a_ids[some][i], np.zeros(len(i), np.int64)
            out.append(np.stack((own, none, none, ids[j], scores[i, j]), axis=1))
            continue
        mine = positives[(positives[:, 0] >= at) & (positives[:, 0] < at + STRIP)]  # in order of the anchors
        if not len(mine):
            continue
        places = mine[:, 0] - at
        worst, top = np.full(len(scores), np.iinfo(np.int64).max), np.full(len(scores), -1)
        np.minimum.at(worst, places, mine[:, 2])
        np.maximum.at(top, places, mine[:, 2])
        # a cheap look over all scores, then the exact bounds of each positive
        i, j = np.nonzero((scores >= (worst * (low / 100) - 1)[:, None]) & (scores <= top[:, None] * (high / 100) + 1) & ~same)
        for n in range(np.bincount(places).max()):
            nth = np.full(len(scores), -1)
            first = np.searchsorted(places, np.arange(len(scores)))
            has = np.bincount(places, minlength=len(scores)) > n
            nth[has] = first[has] + n
            x, y = i[nth[i] >= 0], j[nth[i] >= 0]
            positive, score = mine[nth[x]], scores[x, y]
            fits = (low * positive[:, 2] <= 100 * score) & (100 * score <= high * positive[:, 2])
            x, y, positive, score = x[fits], y[fits], positive[fits], score[fits]
            keep = first_of_each(x, score, ids[y], k)
            out.append(np.stack((a_ids[some][x], positive[:, 1], positive[:, 2], ids[y], score), axis=1)[keep])
    return np.concatenate(out)


def ranked(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``. For each anchor
    its ``positives`` best rows of the same label are found, and for each of
    those the ``negatives`` best rows of other labels that score from ``low`` to
    ``high`` percent of it: nearly as close, but wrong. ``rank`` counts from 1.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = vectors.where(usable).select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double") * scale).alias("vec"))
    short = F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x) <= MAX_NORM
    rows = steps.where(short).select("vec_id", "label", F.transform("vec", lambda x: F.floor(x).cast("int")).alias("vec"))
    anchors = stored(rows.where(is_anchor), "anchors")
    blocks = stored(pack(rows, BLOCK_ROWS), "vector-blocks")
    near = ranked(search(pack(anchors, BLOCK_ANCHORS), blocks, positives, low, high), ["anchor_id"], positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    with_positives = stored(anchors.join(near, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), "anchor-positives")
    found = search(pack(with_positives, BLOCK_ANCHORS, "positives"), blocks, negatives, low, high)
    return ranked(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
