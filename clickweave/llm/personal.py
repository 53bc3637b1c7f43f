"""Personal data in texts: patterns propose spans, checks confirm them, nearby words adjust their score."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehinds only save time: a match that started inside a run of digits would have started at its first digit.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9])")

#: Kinds in the order in which spans of one start are listed, with the score of a confirmed match.
KINDS = {"email": 0.9, "ip": 0.6, "card": 0.9, "phone": 0.7, "iban": 0.9, "local_phone": 0.2}
#: Words that raise the score when they stand shortly before a span.
CONTEXT = {
    "email": "mail contact write", "ip": "ip host address server", "card": "card visa credit payment",
    "phone": "phone tel call mobile fax", "iban": "iban account bank", "local_phone": "phone tel call mobile fax",
}
CONTEXT_PATTERNS = {k: re.compile(rf"\b(?:{v.replace(' ', '|')})", re.IGNORECASE) for k, v in CONTEXT.items()}
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
#: Kinds without a check of their own count from this score on, and so only with a context word.
THRESHOLD = 0.5


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether the check digits of a bank account number fit."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each ``@``, the run of name characters before it and the domain after it; linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that their pattern proposes and their check confirms."""
    for start, end in emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 14 <= len(d := digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in IBAN.finditer(text):
        if mod97(m[0].replace(" ", "")):
            yield "iban", *m.span()
    for m in LOCAL_PHONE.finditer(text):
        yield "local_phone", *m.span()


def personal_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (exclusive, in code points) and score of each span, by start and kind.

    Email, IP, card and phone matches always stay. The other kinds need a score
    of ``THRESHOLD`` and must not overlap one of those.
    """
    found: list[tuple[str, int, int, float]] = []
    rank = list(KINDS).index
    for kind, start, end in candidates(text or ""):
        near = CONTEXT_PATTERNS[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = min(1.0, KINDS[kind] + CONTEXT_SCORE * bool(near))
        extra = rank(kind) >= 4
        if not extra or score >= THRESHOLD and not any(start < e and s < end for _, s, e, _ in found):
            found.append((kind, start, end, round(score, 2)))
    return sorted(found, key=lambda x: (x[1], rank(x[0])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: the spans of every text as an array of kind, start, end and score.

    A null or empty text has none. Repeated rows each give a row. Only
    ``doc_id`` and ``text`` are read.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in personal_spans(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, spans array<struct<kind: string, start: long, end: long, score: double>>")
