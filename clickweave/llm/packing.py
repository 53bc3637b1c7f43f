"""Pack tokenised documents into training sequences of one length.

Documents are cut into pieces that fit a sequence. Packing looks only at the
histogram of piece lengths: longest lengths first, each goes to the shortest
packs that still have room, and packs of equal make-up are one pattern with a
count. Pieces then find their place by their rank among those of equal length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweave.context import stored
from clickweave.llm import bytetext as bt

SEQUENCE = 1024
END_ID = 0
#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Blanks beyond ASCII.
OTHER_BLANK = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
ODD_BLANK = bt.byte_class([*range(9, 14), *range(28, 33)])
BLOCK_BYTES = 1 << 19
#: Words whose ids are kept from block to block, at most.
KNOWN_WORDS = 2_000_000


class ByteBpe:
    """Encodes with the vocabulary of a byte-level BPE ``tokenizer.json``; an added token in a text gets its own id.

    The split always cuts before a blank that stands alone, so a word's ids
    never depend on its neighbours. Each different word of a block of texts is
    therefore encoded once, together with the blank before it, and kept.
    """

    def __init__(self, spec: str) -> None:
        spec = json.loads(spec)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
        odd = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(odd)}
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = re.compile(b"|".join(re.escape(t.encode()) for t in special) or b"(?!)")
        ranks = {bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.opens_word = np.zeros(max(ranks.values()) + 1, bool)
        self.opens_word[[i for word, i in ranks.items() if word.startswith(b" ")]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.at, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = [np.zeros(0, "<u4")]

    def learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Index of each of these different words among those known; new ones are encoded in one go."""
        where = np.searchsorted(self.known, hashes)
        new = np.append(self.known, 0)[where] != hashes
        if new.any():
            ids = self.plain(gather(data, starts[new], ends[new] - starts[new]).tobytes())
            first = np.flatnonzero(self.opens_word[ids])
            stored_ids = sum(map(len, self.ids))
            self.known = np.insert(self.known, where[new], hashes[new])
            self.at = np.insert(self.at, where[new], first + stored_ids)
            self.sizes = np.insert(self.sizes, where[new], np.diff(np.append(first, len(ids))))
            self.ids = [np.concatenate((*self.ids, ids))]
            where = np.searchsorted(self.known, hashes)
        return where

    def plain(self, text: bytes) -> np.ndarray:
        return np.array(self.encoding.encode(text.decode(), allowed_special="all"), "<u4")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for block in bt.blocks(texts, BLOCK_BYTES):
            data = block.data
            at = np.flatnonzero(data == 32)  # every word but a text's first follows one
            bounds = bt.text_bounds(block, at)
            owners = np.repeat(np.arange(block.rows), np.diff(bounds))
            wide = np.zeros(block.rows, bool)
            wide[owners[ODD_BLANK[data[at - 1]] | ODD_BLANK[data[at + 1]]]] = True
            if OTHER_BLANK.search(data):
                wide[:] = True
            added = [m.start() for m in self.special.finditer(data)]
            wide[np.searchsorted(block.starts, added, side="right") - 1] = True
            ends = np.append(at[1:], len(data))
            last = bounds[1:][np.diff(bounds) > 0] - 1
            ends[last] = block.ends[np.diff(bounds) > 0]
            usable = np.flatnonzero(~wide[owners])
            at, ends = at[usable], ends[usable]
            hashes, one, which = np.unique(bt.span_hashes(data, at, ends), return_index=True, return_inverse=True)
            if len(self.known) > KNOWN_WORDS:
                self.forget()
            word = self.learn(hashes, data, at[one], ends[one])[which]
            sizes = self.sizes[word]
            ids = gather(self.ids[0], self.at[word], sizes)
            cut = np.searchsorted(at, block.starts)
            heads = np.append(at, len(data))[cut]  # where each text's first word ends
            cut = np.append(cut, len(at))
            total = np.concatenate(([0], np.cumsum(sizes)))[cut]
            for i in range(block.rows):
                a, b = block.starts[i], block.ends[i]
                if wide[i]:
                    yield self.plain(data[a:b].tobytes())
                else:
                    yield np.concatenate((self.plain(data[a:min(heads[i], b)].tobytes()), ids[total[i]:total[i + 1]]))


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of values of these starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


def cut_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE) -> DataFrame:
    """Tokenised pieces with the task that made them and their rank there among pieces of equal length."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @bt.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, task, ranks = ByteBpe(spec.value), TaskContext.get().partitionId(), Counter()
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            encoded = enumerate(bpe.encode(batch["text"]))
            while some := list(islice(encoded, 256)):
                rows, ids = [], []
                for i, found in some:
                    data = found.tobytes() + end
                    for start in range(0, len(data), 4 * length):
                        piece = data[start:start + 4 * length]
                        n = len(piece) // 4
                        rows.append((i, start // 4, n, zlib.crc32(piece), len(data) // 4, task, ranks[n]))
                        ids.append(piece)
                        ranks[n] += 1
                row, *columns = zip(*rows)
                ends = np.cumsum([0, *columns[1]]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), *(pa.array(c, pa.int64()) for c in columns), tokens],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, (
        f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, task long, nth long, ids array<int>"))


def shortest_pack_first(counts: dict[int, int], length: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths, each with the number of sequences that follow it."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by tokens used
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            used = next((u for u in range(size, length - size + 1) if packs.get(u)), 0)
            pattern, n = packs[used].pop() if used else ((), left)
            placed = min(n, left)
            if n > placed:
                packs[used].append((pattern, n - placed))
            packs[used + size].append(((*pattern, size), placed))
            left -= placed
    return [p for u in sorted(packs, reverse=True) for p in packs[u]]


class Places:
    """Sequence and offset of the n-th piece of each length."""

    def __init__(self, patterns: list[tuple[tuple[int, ...], int]]) -> None:
        taken, sequence, slots = Counter(), 0, []
        for pattern, n in patterns:
            offset = 0
            for size in pattern:
                slots.append((size << 44 | taken[size], sequence, offset))
                taken[size] += n
                offset += size
            sequence += n
        slots.sort()
        self.keys, self.sequences, self.offsets = np.array(slots or [(0, 0, 0)], np.int64).T

    def find(self, sizes: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = sizes << 44 | ranks
        slot = np.searchsorted(self.keys, keys, side="right") - 1
        return self.sequences[slot] + keys - self.keys[slot], self.offsets[slot]


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE) -> DataFrame:
    """Every piece with its ``ids`` and its place: ``sequence_id`` and ``offset`` there.

    Each document is its ids and then id 0; a null or empty text is that id
    alone. ``start`` counts the document's ids before the piece. Sequences fill
    without gaps from 0. Repeated rows are packed one by one; only ``doc_id``
    and ``text`` are read. An empty table gives no pieces.
    """
    pieces = stored(cut_pieces(docs, tokenizer_file, length), "packing-pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = Places(shortest_pack_first(counts, length))

    @F.arrow_udf("sequence_id long, offset long")
    def place(sizes: pa.Array, ranks: pa.Array) -> pa.Array:
        sequence, offset = places.find(sizes.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    ranked = pieces.join(before, ["task", "length"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset", "ids")
