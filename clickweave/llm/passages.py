"""Document quality by attention over passages.

A document is a bag of passages. Each passage is encoded as shares of character
class pairs and of repeated words; a gated attention layer, learned from the
document labels alone, weighs the passages; the weighted sum is scored. So a
document with one bad part can be told from a sound one, and long documents
from short ones only by what is in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.llm import bytetext as bt

PASSAGE_WORDS = 96
#: Classes of bytes: blank, line end, lower and upper letters, digits, sentence marks, bars, signs, other marks, other scripts.
CLASSES = np.full(256, 8)
CLASSES[list(b" \t\x0b\x0c\r")] = 0
CLASSES[10] = 1
CLASSES[97:123] = 2
CLASSES[65:91] = 3
CLASSES[48:58] = 4
CLASSES[list(b".,;:!?'\"-()")] = 5
CLASSES[ord("|")] = 6
CLASSES[list(b"#*$%&<>")] = 7
CLASSES[128:] = 9
PAIRS = 100
WIDTH = PAIRS + 5
HIDDEN = 24


def encode(block: bt.Block) -> tuple[np.ndarray, np.ndarray]:
    """The text of each passage, and its features. A text without words is one passage of zeros."""
    data = block.data
    starts, ends = bt.runs(~bt.BLANK[data])
    bounds = bt.text_bounds(block, starts)
    sizes = np.diff(bounds)
    passages = np.maximum(1, -(-sizes // PASSAGE_WORDS))
    first = np.cumsum(passages) - passages
    owners = np.repeat(np.arange(block.rows), passages)
    of_word = np.repeat(first, sizes) + (np.arange(len(starts)) - np.repeat(bounds[:-1], sizes)) // PASSAGE_WORDS
    out = np.zeros((len(owners), WIDTH), np.float32)
    if not len(starts):
        return owners, out
    last = np.append(starts[1:], len(data))  # a word and the blanks after it
    last = np.minimum(last, block.ends[np.repeat(np.arange(block.rows), sizes)])
    new = np.flatnonzero(np.diff(of_word, prepend=-1))  # first word of each passage with words
    full = of_word[new]
    begin, end = starts[new], last[np.append(new[1:], len(starts)) - 1]
    codes = CLASSES[data]
    pairs = codes[:-1] * 10 + codes[1:]
    where = np.repeat(full * PAIRS, end - begin)
    at = np.repeat(begin - np.concatenate(([0], np.cumsum(end - begin)[:-1])), end - begin) + np.arange(len(where))
    at = np.minimum(at, len(pairs) - 1)
    out[:, :PAIRS] = np.bincount(where + pairs[at], minlength=len(owners) * PAIRS).reshape(-1, PAIRS)
    n_words = np.bincount(of_word, minlength=len(owners)).astype(np.float32)
    out[:, :PAIRS] /= np.maximum(1, out[:, :PAIRS].sum(axis=1, keepdims=True))
    hashes = bt.span_hashes(bt.LOWER[data], starts, ends)
    again = bt.repeated(hashes, of_word)[1]
    out[:, PAIRS] = np.bincount(of_word[again], minlength=len(owners)) / np.maximum(1, n_words)
    for k in (1, 2):
        same = np.flatnonzero((hashes[k:] == hashes[:-k]) & (of_word[k:] == of_word[:-k]))
        out[:, PAIRS + k] = np.bincount(of_word[same], minlength=len(owners)) / np.maximum(1, n_words)
    out[:, PAIRS + 3] = np.log1p(n_words)
    out[:, PAIRS + 4] = np.log1p(np.bincount(of_word, ends - starts, len(owners)) / np.maximum(1, n_words))
    return owners, out


class AttentionModel:
    """Gated attention over the passages of each document, trained by Adam on the log loss."""

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (WIDTH, HIDDEN), "bias": (HIDDEN,), "value": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
                  "weigh": (HIDDEN,), "score": (HIDDEN,), "base": (1,)}
        self.p = {k: (draw.normal(size=s) / np.sqrt(s[0]) if k not in ("bias", "base") else np.zeros(s)) for k, s in shapes.items()}
        self.mean, self.scale = np.zeros(WIDTH), np.ones(WIDTH)

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """``first`` is the index of each document's first passage."""
        p, sizes = self.p, np.diff(np.append(first, len(x)))
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ p["encode"] + p["bias"])
        v, g = np.tanh(h @ p["value"]), 1 / (1 + np.exp(-(h @ p["gate"])))
        e = (v * g) @ p["weigh"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, first), sizes))
        a /= np.repeat(np.add.reduceat(a, first), sizes)
        z = np.add.reduceat(a[:, None] * h, first, axis=0)
        return {"x": x, "h": h, "v": v, "g": g, "a": a, "z": z, "y": 1 / (1 + np.exp(-(z @ p["score"] + p["base"]))), "sizes": sizes}

    def gradients(self, f: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        p, (x, h, v, g, a, z) = self.p, (f[k] for k in "xhvgaz")
        d = (f["y"] - labels) / len(labels)
        dz = np.repeat(d[:, None] * p["score"], f["sizes"], axis=0)
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, np.cumsum(f["sizes"]) - f["sizes"]), f["sizes"]))
        dv, dg = de[:, None] * p["weigh"] * g * (1 - v * v), de[:, None] * p["weigh"] * v * g * (1 - g)
        dh = (a[:, None] * dz + dv @ p["value"].T + dg @ p["gate"].T) * (1 - h * h)
        return {"encode": x.T @ dh, "bias": dh.sum(axis=0), "value": h.T @ dv, "gate": h.T @ dg,
                "weigh": (v * g).T @ de, "score": z.T @ d, "base": d.sum(keepdims=True)}

    def fit(self, x: np.ndarray, sizes: np.ndarray, labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 5e-3) -> None:
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        first = np.cumsum(sizes) - sizes
        draw, step = np.random.default_rng(1), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        for epoch in range(epochs):
            order = draw.permutation(len(labels))
            for docs in np.array_split(order, max(1, len(order) // batch)):
                rows = np.concatenate([np.arange(first[i], first[i] + sizes[i]) for i in docs])
                got = self.gradients(self.forward(x[rows], np.cumsum(sizes[docs]) - sizes[docs]), labels[docs])
                step += 1
                for k, d in got.items():
                    m, s = moments[k]
                    d = d + 1e-5 * self.p[k]
                    m += 0.1 * (d - m)
                    s += 0.001 * (d * d - s)
                    self.p[k] -= rate * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> AttentionModel | None:
    """Fit on at most ``sample`` labelled documents (``doc_id, label``), chosen by a hash of their id; null without any."""
    chosen = F.broadcast(labels.where("doc_id is not null and label is not null").select("doc_id", "label").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample))  # bounded by the sample

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bt.blocks(batch["text"]):
                owners, x = encode(block)
                sizes = np.bincount(owners, minlength=block.rows)
                cuts = np.split(x.astype(np.float16), np.cumsum(sizes)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(block.first, block.rows), pa.array([c.tobytes() for c in cuts])], ["label", "passages"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("label").cast("int"), "text").mapInArrow(
        run, "label int, passages binary").orderBy("label", "passages").collect()
    if not rows:
        return None
    parts = [np.frombuffer(r.passages, np.float16).reshape(-1, WIDTH) for r in rows]
    model = AttentionModel()
    model.fit(np.concatenate(parts).astype(np.float32), np.array([len(x) for x in parts]), np.array([r.label for r in rows]))
    return model


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``doc_id, score, passages, attention``: chance of a good document, its number of passages and the largest attention weight.

    Null and empty texts are scored as one passage without words. Without a
    model every score is 0.5. Only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bt.blocks(batch["text"]):
                owners, x = encode(block)
                sizes = np.bincount(owners, minlength=block.rows)
                first = np.cumsum(sizes) - sizes
                f = model.forward(x, first) if model else {"y": np.full(block.rows, 0.5), "a": np.repeat(1 / sizes, sizes)}
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, block.rows), pa.array(f["y"]), pa.array(sizes),
                     pa.array(np.maximum.reduceat(f["a"], first))], ["doc_id", "score", "passages", "attention"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double, passages long, attention double")
