"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for what they miss.

The field tags each token as outside, begin or inside of a secret from its
shape, the words and signs beside it and features of the whole text. It learns
from the places that the patterns find, and then tags secrets whose names or
forms no pattern lists.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm import bytetext as bt

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ["assign", "access", "hex", "tagged"]
MASK = "[secret]"

OUT, BEGIN, INSIDE = range(3)
TOKEN = bt.byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-") | bt.byte_class(range(128, 256))
LOWER, UPPER, DIGIT = bt.byte_class(range(97, 123)), bt.byte_class(range(65, 91)), bt.byte_class(range(48, 58))
WORD_SLOTS = 1 << 12
#: Number of values of each feature: shape, changes of character class, signs around, word before, word after, text.
FEATURES = [16 * 8, 16, 16, WORD_SLOTS, WORD_SLOTS, 8]
WINDOW = 12  # tokens on each side of a training example
MIN_TAGGED = 12  # characters of a span that only the field finds


def pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    """Kind, start, end, and where the secret itself starts, in code points, by start and kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span(), m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def token_features(block: bt.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each token of the block, and its feature values."""
    data = block.data
    starts, ends = bt.runs(TOKEN[data])
    size = ends - starts

    def inside(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int32)))
        return total[ends] - total[starts]

    lower, upper, digit = inside(LOWER[data]), inside(UPPER[data]), inside(DIGIT[data])
    kind = LOWER[data] + 2 * DIGIT[data].view(np.uint8)
    changes = inside(np.append(kind[1:] != kind[:-1], False)) - 1
    other = size - lower - upper - digit
    shape = (lower > 0) + 2 * (upper > 0) + 4 * (digit > 0) + 8 * (other > 0) + 16 * np.searchsorted([4, 8, 12, 16, 20, 32, 40], size, side="right")
    before, after = data[starts - 1], np.append(data, 10)[ends]
    sign = np.zeros(256, np.int64)
    sign[list(b"=:")], sign[list(b"\"'`<>[]{}|")], sign[list(b".,;!?")] = 1, 2, 3
    gap = np.concatenate(([3], starts[1:] - ends[:-1])) if len(starts) else size
    two = np.where((gap > 1) & (sign[before] == 0), sign[data[starts - 2]], sign[before])  # the sign may stand before a blank
    words = (bt.span_hashes(bt.LOWER[data], starts, ends) % np.uint64(WORD_SLOTS)).astype(np.int64)
    digits, signs = block.per_text(DIGIT[data]), block.per_text(data == ord("="))
    length = np.maximum(1, block.ends - block.starts)
    text = np.searchsorted([1, 0.01 * 1000, 50], 1000 * digits / length, side="right") + 4 * (signs > 0)
    owners = np.searchsorted(block.starts, starts, side="right") - 1
    values = np.stack([
        shape, np.clip(changes, 0, 7) + 8 * (digit > 0), two + 4 * sign[after], np.append(0, words[:-1])[:len(words)],
        np.append(words[1:], 0)[:len(words)], text[owners]], axis=1)
    return starts, ends, values


class TagField:
    """Weights of feature values and of neighbouring tags."""

    def __init__(self) -> None:
        self.offsets = np.concatenate(([0], np.cumsum(FEATURES)[:-1]))
        self.weights = np.zeros((sum(FEATURES), 3))
        self.moves = np.zeros((3, 3))

    def scores(self, values: np.ndarray) -> np.ndarray:
        return reduce(np.add, (self.weights[o + values[..., k]] for k, o in enumerate(self.offsets)))

    def expected(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each tag at each token and the expected number of moves, by the forward-backward recursion over (row, token, tag)."""
        n, length, _ = scores.shape
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1)
        for t in range(length - 2, -1, -1):
            back[:, t] = np.logaddexp.reduce(self.moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        pairs = ahead[:, :-1, :, None] + self.moves + (scores[:, 1:] + back[:, 1:])[:, :, None, :]
        return np.exp(ahead + back - total), np.exp(pairs - total[..., None]).sum(axis=(0, 1))

    def fit(self, values: np.ndarray, tags: np.ndarray, steps: int = 120, rate: float = 0.1) -> None:
        """Maximise the likelihood of the tags of equally long examples, with Adam and a penalty on large weights."""
        n, known = len(tags), np.eye(3)[tags]
        moved = np.einsum("nta,ntb->ab", known[:, :-1], known[:, 1:])
        state = [np.zeros_like(x) for x in (self.weights, self.weights, self.moves, self.moves)]
        for step in range(1, steps + 1):
            chance, moves = self.expected(self.scores(values))
            off = (chance - known) / n
            slope = np.stack([sum(np.bincount((o + values[..., k]).ravel(), off[..., tag].ravel(), len(self.weights))
                                  for k, o in enumerate(self.offsets)) for tag in range(3)], axis=1)
            for x, g, m1, m2 in ((self.weights, slope + 1e-4 * self.weights, *state[:2]), (self.moves, (moves - moved) / n + 1e-3 * self.moves, *state[2:])):
                m1 += 0.1 * (g - m1)
                m2 += 0.01 * (g * g - m2)
                x -= rate * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.99**step)) + 1e-8)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags of one chain, by Viterbi.

        A token is surely outside if that tag wins whatever its neighbours are;
        only the runs between such tokens need the recursion.
        """
        tags = np.zeros(len(scores), np.int8)
        gain = [(self.moves[:, k] - self.moves[:, OUT]).max() + (self.moves[k] - self.moves[OUT]).max() for k in (BEGIN, INSIDE)]
        open_ = (scores[:, BEGIN] + gain[0] >= scores[:, OUT]) | (scores[:, INSIDE] + gain[1] >= scores[:, OUT])
        for first, last in zip(*bt.runs(open_)):
            best, came = scores[first] + (self.moves[OUT] if first else 0), []
            for t in range(first + 1, last):
                each = best[:, None] + self.moves
                came.append(each.argmax(axis=0))
                best = each.max(axis=0) + scores[t]
            tag = int((best + (self.moves[:, OUT] if last < len(scores) else 0)).argmax())
            for t in range(last - 1, first - 1, -1):
                tags[t] = tag
                tag = int(came[t - first - 1][tag]) if t > first else tag
        return tags


def learn_tags(docs: DataFrame, sample: int = 3000) -> TagField | None:
    """Fit on windows around pattern matches and, from every 50th text without any, its middle; at most ``sample`` of each, by hash."""

    @bt.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            spans = [pattern_spans(t) if t else [] for t in texts]
            chosen = [i for i, s in enumerate(spans) if s or texts[i] and hash_of(texts[i]) % 50 == 0]
            rows = []
            for block in bt.blocks(pa.array([texts[i] for i in chosen], pa.string())):
                starts, ends, values = token_features(block)
                bounds = bt.text_bounds(block, starts)
                for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    text, found = texts[chosen[block.first + k]], spans[chosen[block.first + k]]
                    tags = np.zeros(b - a + 2 * WINDOW, np.int8)
                    for _, _, end, secret in found:
                        at, to = (block.starts[k] + len(text[:x].encode()) for x in (secret, end))
                        hit = WINDOW + np.flatnonzero((starts[a:b] < to) & (ends[a:b] > at))
                        tags[hit], tags[hit[:1]] = INSIDE, BEGIN
                    padded = np.pad(values[a:b], ((WINDOW, WINDOW), (0, 0)))
                    for m in np.flatnonzero(tags == BEGIN) if found else [len(tags) // 2]:
                        part = slice(m - WINDOW, m + WINDOW)
                        if len(tags[part]) == 2 * WINDOW:
                            rows.append((bool(found), hash_of(text) + int(m), padded[part].astype(np.int32).tobytes(), tags[part].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["found", "place", "features", "tags"])

    examples = docs.select("text").mapInArrow(run, "found boolean, place long, features binary, tags binary")
    rows = [r for found in (True, False) for r in examples.where(F.col("found") == found).orderBy("place", "features").limit(sample).collect()]
    if not any(r.found for r in rows):
        return None
    field = TagField()
    field.fit(np.stack([np.frombuffer(r.features, np.int32).reshape(-1, len(FEATURES)) for r in rows]),
              np.stack([np.frombuffer(r.tags, np.int8) for r in rows]))
    return field


def hash_of(text: str) -> int:
    data = np.frombuffer(text.encode(), np.uint8)
    return int(bt.span_hashes(data, np.array([0]), np.array([len(data)]))[0] >> np.uint64(2))


def secret_spans(texts: pa.Array, field: TagField | None) -> Iterator[list[tuple[str, int, int]]]:
    """Kind, start and end of the secrets of each text, by start and kind, in code points.

    Pattern matches always stay; the field adds spans that touch none of them.
    """
    for block in bt.blocks(texts):
        tagged: dict[int, list[tuple[int, int]]] = {}
        if field:
            starts, ends, values = token_features(block)
            scores, bounds = field.scores(values), bt.text_bounds(block, starts)
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                tags = field.decode(scores[a:b])
                for first in np.flatnonzero((tags != OUT) & ((tags == BEGIN) | np.append(True, tags[:-1] == OUT)[:len(tags)])):
                    last = first + 1
                    while last < len(tags) and tags[last] == INSIDE:
                        last += 1
                    tagged.setdefault(k, []).append((int(starts[a + first] - block.starts[k]), int(ends[a + last - 1] - block.starts[k])))
        for k in range(block.rows):
            text = texts[block.first + k].as_py() or ""
            found = [s[:3] for s in pattern_spans(text)]
            for at, to in tagged.get(k, []):
                data = text.encode()
                start = len(data[:at].decode())
                end = start + len(data[at:to].decode())
                if end - start >= MIN_TAGGED and not any(start < e and s < end for _, s, e in found):
                    found.append(("tagged", start, end))
            yield sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, field: TagField | None = None) -> DataFrame:
    """``doc_id, spans``: the secrets of every text as an array of kind, start and end.

    A null or empty text has none. Without a ``field`` only the patterns
    count. Repeated rows each give a row; only ``doc_id`` and ``text`` are read.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @bt.frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in secret_spans(batch["text"], field)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, spans array<struct<kind: string, start: long, end: long>>")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``MASK``; ``n_chars``, where there is one, follows the new text."""
    field = learn_tags(docs)

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), secret_spans(texts, field)):
            parts, at = [], 0
            for _, start, end in spans:
                if end > at:
                    parts += [text[at:start], MASK] if start >= at else []
                    at = end
            out.append("".join([*parts, text[at:]]) if spans else text)
        return pa.array(out, pa.string())

    new = docs.withColumn("text", masked("text"))
    return new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else new
